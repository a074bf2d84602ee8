"""Predefined report jobs over a folder containing ``documents``, ``labels`` and ``benchmark`` tables.

Each report applies one operator to every document. All except ``benchmark_search`` return one row per document.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    lower,
    make_valid_utf8,
    sha2,
    size,
    transform,
    when,
)

from dockcast.llm import decontamination, lexical_search, mixing, quality, sharding
from dockcast.llm.corpus import doc_id, text_bytes
from dockcast.llm.exact_duplicates import DigestIndex, find_exact_duplicates
from dockcast.llm.language import (
    LanguageProfiles,
    identify_languages,
    fit_language_profiles,
)
from dockcast.llm.licenses import scan_licenses
from dockcast.llm.merkle import Manifest
from dockcast.llm.near_duplicates import find_near_duplicates
from dockcast.llm.ordinal import OrdinalModel
from dockcast.llm.repeats import remove_repeated_substrings
from dockcast.llm.saved_models import load_or_fit
from dockcast.llm.secret_scan import PATTERN_KINDS, scan_secrets
from dockcast.llm.token_counts import count_tokens, load_vocabulary
from dockcast.session import resolve_output_dir
from dockcast.stores.versions import VersionedFolder

JUNK, TOXIC, CLEAN = range(3)


def read(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    """Read ``<table>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> OrdinalModel:
    """Fit a model on the folder's labels with three grades: junk, well-formed but toxic, and clean.

    Labels whose grade cannot be determined because of nulls are ignored.
    """
    well_formed_grade = when(col("toxic") == 0, CLEAN).when(col("toxic") != 0, TOXIC)
    grade = when(col("quality") == 0, JUNK).when(col("quality") != 0, well_formed_grade)
    return quality.train_quality_model(
        docs, read(spark, folder, "labels").select("doc_id", grade.alias("grade"))
    )


def digest_index(spark: SparkSession, output_dir: str | None = None) -> DigestIndex:
    """Open the index under ``output_dir`` that later loads deduplicate against, or a new index if none is given."""
    return DigestIndex(spark, resolve_output_dir(spark, output_dir, "digest_index"))


def build_training_mix(docs: DataFrame) -> mixing.Mixture:
    """Mix sources with cyclic weights 5, 2 and 1, targeting 150% of the total word count and at most two epochs each."""
    return mixing.mix_sources(
        docs, mixing.cyclic_weights(5, 2, 1), volume=1.5, max_epochs=2
    )


def language_id(
    spark: SparkSession, folder: str, *, model_dir: str | None = None
) -> DataFrame:
    """Predict each document's language. A third of the documents are ``held_out`` from training to measure accuracy.

    Profiles are saved to ``model_dir``, if given. Once they are saved, the ``lang`` column is no longer required.
    """
    docs = read(spark, folder)
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    profiles = load_or_fit(
        spark,
        LanguageProfiles,
        model_dir,
        lambda: fit_language_profiles(docs.filter(~held_out)),
    )
    return identify_languages(docs, profiles).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_dedup(
    spark: SparkSession, folder: str, *, output_dir: str | None = None
) -> DataFrame:
    """Report each document's exact-duplicate group, keeping the largest id. The index is loaded in two batches."""
    duplicate_groups = find_exact_duplicates(
        read(spark, folder), digest_index(spark, output_dir), steps=2
    )
    return duplicate_groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def token_counts(
    spark: SparkSession,
    folder: str,
    *,
    tokenizer_file: str | None = None,
    context_length: int = 512,
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds ``context_length``.

    The default tokenizer is ``$TOKENIZER_DIR/byte_bpe_50k.json``.
    """
    vocabulary = load_vocabulary(
        tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    over_limit = (col("n_tokens") > context_length).alias("over_limit")
    return count_tokens(read(spark, folder), vocabulary).select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_whole"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order, and report the best match."""
    return decontamination.flag_contamination(
        read(spark, folder), read(spark, folder, "benchmark")
    )


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes, and report each document's removed spans and remaining text.

    Lengths and the removed ``spans``, formatted as ``start:end``, are in bytes.
    In ``kept_text``, a multi-byte character split by a span boundary is replaced with U+FFFD.
    """
    removed_bytes = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return remove_repeated_substrings(read(spark, folder), min_length=400).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("remaining", 256).alias("kept_sha256"),
        (size("spans") > 0).alias("has_repeats"),
        array_join(
            transform("spans", lambda span: concat_ws(":", span["start"], span["end"])),
            ",",
        ).alias("spans"),
        make_valid_utf8(col("remaining").cast("string")).alias("kept_text"),
    )


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate group, keeping the smallest id."""
    return find_near_duplicates(read(spark, folder)).drop("doc")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's best-matching license and its Dice coefficient (null if none), plus all matches."""
    best_match = get("licenses", 0)
    return scan_licenses(read(spark, folder)).select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["dice"].alias("dice"),
        array_join("licenses.license", ",").alias("licenses"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words the training mix samples from each document, along with its source's size and target."""
    return build_training_mix(read(spark, folder)).usage()


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with counts by kind and a digest of the pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return scan_secrets(read(spark, folder)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size(filter_spans("random")).cast("long").alias("n_random"),
    )


def quality_grades(
    spark: SparkSession, folder: str, *, model_dir: str | None = None
) -> DataFrame:
    """Report each document's expected grade, its probability of being clean, and whether it passes the filter.

    The model is saved to ``model_dir``, if given. Once it is saved, the ``labels`` table is no longer required.
    """
    docs = read(spark, folder)
    model = load_or_fit(
        spark, OrdinalModel, model_dir, lambda: fit_quality_model(spark, docs, folder)
    )
    return quality.grade_documents(docs, model, min_grade=CLEAN)


def benchmark_search(spark: SparkSession, folder: str, *, top: int = 50) -> DataFrame:
    """Return the ``top`` documents by BM25 score for each benchmark item, to surface its closest corpus matches."""
    return lexical_search.search(
        read(spark, folder), read(spark, folder, "benchmark"), top
    )


def balanced_shards(
    spark: SparkSession, folder: str, *, shards: int = 8, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as shards of similar byte size, then read back each document's location and checksum.

    Identical texts are stored adjacently. Changing the shard count moves every boundary, so ``grown_shard`` is null.
    """
    output_path = resolve_output_dir(spark, output_dir, "shards")
    sharding.write_shards(
        sharding.assign_shards(read(spark, folder), shards, group_copies=True),
        output_path,
    )
    return sharding.read_shards(spark, output_path).select(
        doc_id(),
        sharding.record_size(),
        crc32(text_bytes()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def build_verification_report(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Report each manifest row's digests, a digest of its Merkle proof, and whether it is unchanged in ``docs``."""
    proof_digest = sha2(array_join("proof.siblings", ""), 256).alias("proof_sha256")
    return manifest.verify(docs).select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )


def manifest_check(
    spark: SparkSession, folder: str, *, output_dir: str | None = None
) -> DataFrame:
    """Verify every document against the Merkle manifest under ``output_dir``, creating it on the first call."""
    docs = read(spark, folder)
    manifest_path = resolve_output_dir(spark, output_dir, "manifest")
    if not VersionedFolder(spark, manifest_path).exists():
        Manifest.build(docs).save(manifest_path)
    return build_verification_report(Manifest.load(spark, manifest_path), docs)
