"""Mix sources to target weights in shuffled shards, without a global shuffle.

Each source's documents are concatenated and split into blocks with a fixed word count. A source's target
determines its exact block quota, and a hypergeometric splitting tree distributes the quotas across shards.
Each shard then takes its own range of each source's permuted blocks and shuffles them locally. Blocks are
sampled without replacement within an epoch, and each source contributes exactly its rounded word target.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    xxhash64,
)

from dockcast.llm.corpus import doc_key, valid_text
from dockcast.llm.expressions import let
from dockcast.llm.hashing import hash_strings, mix
from dockcast.llm.sampling import permute_indexes, shard_quotas
from dockcast.llm.tasks import map_rows
from dockcast.session import store

# One row per source is collected to the driver and broadcast, so higher cardinalities are rejected.
MAX_SOURCES = 100_000

_WORD = r"[^\x20\x09-\x0D]+"
_WORD_WITH_SPACING = rf"[\x20\x09-\x0D]*+{_WORD}[\x20\x09-\x0D]*"
# Duplicate rows share a document key but have different offsets within the source.
_DOCUMENT_OFFSET_COLUMNS = ["doc", "source_number", "offset"]

# A source-to-weight mapping (missing sources default to 0), or a function that builds one from the sorted sources.
Weights = (
    Mapping[str | None, float]
    | Callable[[Sequence[str | None]], Mapping[str | None, float]]
)


def cyclic_weights(*pattern: float) -> Weights:
    """Assign the weights in ``pattern`` round-robin to the sources, sorted by code point with null last."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def capped_targets(
    sizes: Sequence[int], weights: Sequence[float], volume: float, max_epochs: float
) -> list[Fraction]:
    """Allocate ``volume * sum(sizes)`` words by weight, redistributing any excess over ``max_epochs * size``."""
    active_weights = {i: Fraction(weight) for i, weight in enumerate(weights) if weight}
    remaining_words = Fraction(volume) * sum(sizes)
    remaining_weight = sum(active_weights.values())
    targets = [Fraction(0)] * len(sizes)
    for i in sorted(active_weights, key=lambda i: sizes[i] / active_weights[i]):
        targets[i] = min(
            remaining_words * active_weights[i] / remaining_weight,
            Fraction(max_epochs) * sizes[i],
        )
        remaining_words = remaining_words - targets[i]
        remaining_weight = remaining_weight - active_weights[i]
    return targets


@dataclass(frozen=True)
class MixLayout:
    """Block size, shard size and random seed for a mixture."""

    block_words: int = 1024
    shard_blocks: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.block_words, self.shard_blocks) < 1 or self.seed < 0:
            raise ValueError(
                f"sizes must be positive and the seed not negative, got {self}"
            )

    def blocks_in(self, num_words: int) -> int:
        """Return the number of blocks needed to hold ``num_words`` words."""
        return -(-num_words // self.block_words)

    def quota(self, size: int, target: int) -> int:
        """Return the number of blocks needed to sample ``target`` words from a source of ``size`` words."""
        return (
            target // size * self.blocks_in(size) + self.blocks_in(target % size)
            if size
            else 0
        )

    def drawn_blocks(
        self, source: int, size: int, target: int, sample_indexes: np.ndarray
    ) -> np.ndarray:
        """Return (source, epoch, block, words used) per sample index. A partial block comes last in each epoch."""
        epochs, positions = np.divmod(sample_indexes, self.blocks_in(size))
        num_full_blocks = size // self.block_words
        blocks = positions.copy()
        is_full = positions < num_full_blocks
        keys = mix(
            hash_strings([f"{self.seed}/{source}"]) + epochs[is_full].astype(np.uint64)
        )
        blocks[is_full] = permute_indexes(positions[is_full], num_full_blocks, keys)
        remaining = (
            np.minimum(target - epochs * size, size) - positions * self.block_words
        )
        return np.column_stack(
            [
                np.full(len(sample_indexes), source),
                epochs,
                blocks,
                np.minimum(remaining, self.block_words),
            ]
        )


@dataclass(frozen=True)
class Mixture:
    """The sampling plan for a data mixture.

    ``documents`` has one row per input row. ``pieces`` has one row per document span within a block:
    ``shard``, ``position`` (of the block), ``block_offset``, ``epoch``, ``first_word`` and ``n_words``.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source`` for each input row.

        ``taken`` is the number of words sampled, including repeats.
        """
        word_counts = self.pieces.groupBy(*_DOCUMENT_OFFSET_COLUMNS).agg(
            F.sum("n_words").alias("taken")
        )
        joined = self.documents.join(
            word_counts, _DOCUMENT_OFFSET_COLUMNS, "left"
        ).fillna({"taken": 0})
        return joined.select(
            "doc.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return each span with its ``text``, preserving whitespace. Each shard is in one partition, in read order."""
        fields = [
            "shard",
            "position",
            "block_offset",
            "epoch",
            "source",
            "first_word",
            "n_words",
        ]

        def add_span_texts(words: Column) -> Column:
            def extract_text(span: Column) -> Column:
                start, length = (
                    span[name].cast("int") for name in ("first_word", "n_words")
                )
                return array_join(F.slice(words, start + 1, length), "")

            return transform(
                "pieces", lambda span: span.withField("text", extract_text(span))
            )

        doc_spans = self.pieces.groupBy(*_DOCUMENT_OFFSET_COLUMNS).agg(
            collect_list(struct(*fields)).alias("pieces")
        )
        # Use a string join key: a struct key would be cast for the join, causing an extra shuffle of the texts.
        join_key = col("doc").cast("string").alias("key")
        texts = (
            docs.select(doc_key(), valid_text().alias("whole"))
            .select(join_key, "whole")
            .dropDuplicates(["key"])
        )
        words = regexp_extract_all("whole", lit(_WORD_WITH_SPACING), 0)
        joined = texts.join(
            doc_spans.select(join_key, "doc.doc_id", "pieces").hint("merge"), "key"
        )
        spans = joined.select("doc_id", inline(let(words, add_span_texts)))
        return spans.repartition("shard").sortWithinPartitions(
            "shard", "position", "block_offset"
        )


def _assign_source_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add each document's word ``offset`` within its source, ordering documents pseudo-randomly.

    The prefix sum over n documents uses about sqrt(n) hash buckets (``lane``), so no task holds a whole source.
    """

    def exclusive_prefix_sum(partition_cols: list[str], *order_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - col("size")

    bucket_cols = ["source_number", "lane"]
    bucketed = doc_sizes.withColumn("turn", xxhash64(lit(seed), "doc")).withColumn(
        "lane", pmod("turn", "lanes")
    )
    bucket_sizes = bucketed.groupBy(*bucket_cols).agg(F.sum("size").alias("size"))
    starts = bucket_sizes.select(
        *bucket_cols,
        exclusive_prefix_sum(["source_number"], "lane").alias("lane_start"),
    )
    joined = bucketed.join(starts.hint("merge"), bucket_cols)
    offset = col("lane_start") + exclusive_prefix_sum(bucket_cols, "turn", "doc")
    return joined.withColumn("offset", offset).drop(
        "turn", "lane", "lanes", "lane_start"
    )


def _sample_blocks(
    spark: SparkSession, sizes: list[int], targets: list[int], layout: MixLayout
) -> DataFrame:
    """Return every sampled block with its shard and position. Each task derives its own shards from the seed."""
    quotas = np.array(list(map(layout.quota, sizes, targets)), np.int64)
    num_shards = -(-int(quotas.sum()) // layout.shard_blocks)

    def generate_shard(shard: int) -> Iterator[tuple]:
        offsets, counts = shard_quotas(quotas, shard, num_shards, layout.seed)
        sampled = [
            layout.drawn_blocks(
                source,
                sizes[source],
                targets[source],
                offsets[source] + np.arange(counts[source]),
            )
            for source in np.flatnonzero(counts).tolist()
        ]
        shuffled = np.random.default_rng([layout.seed, shard, shard + 1]).permutation(
            np.concatenate(sampled)
        )
        for position, block in enumerate(shuffled.tolist()):
            yield shard, position, *block

    schema = (
        "shard long, position int, source_number int, epoch int, block long, used long"
    )
    return map_rows(spark.range(num_shards), generate_shard, schema)


def _split_into_block_spans(
    documents: DataFrame, sampled_blocks: DataFrame, block_words: int
) -> DataFrame:
    offset = col("offset")
    end = col("offset") + col("size")
    blocks = sequence(floor(offset / block_words), floor((end - 1) / block_words))
    exploded = documents.filter(col("size") > 0).withColumn("block", explode(blocks))
    block_start = col("block") * block_words
    start = greatest(offset, block_start)
    spans = exploded.join(
        sampled_blocks.hint("merge"), ["source_number", "block"]
    ).withColumns(
        {
            "block_offset": start - block_start,
            "first_word": start - offset,
            "n_words": least(end, block_start + col("used")) - start,
        }
    )
    return spans.filter(col("n_words") > 0)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    volume: float = 1.0,
    max_epochs: float = 1.0,
    layout: MixLayout = MixLayout(),
) -> Mixture:
    """Plan a mixture of ``volume`` times the corpus word count, with at most ``max_epochs`` epochs per ``source``.

    Words are split on ASCII whitespace. A null source is treated like any other. Null and empty texts have size
    0 and are never sampled. Duplicate rows are separate documents, and null ids are passed through. The result
    is deterministic for the same rows and settings, regardless of partitioning.
    Texts are never truncated, other columns are ignored, and empty input gives an empty result.
    """
    spark = docs.sparkSession
    size = regexp_count(valid_text(), lit(_WORD)).cast("long")
    doc_sizes = store(
        docs.select(
            doc_key(), col("source").cast("string").alias("source"), size.alias("size")
        )
    )
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("words"), count("*").alias("documents")
    )
    source_stats = (
        totals.orderBy(asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
    )
    if len(source_stats) > MAX_SOURCES:
        raise ValueError(
            f"cannot weigh more than {MAX_SOURCES} sources; group them first"
        )
    names = [row.source for row in source_stats]
    sizes = [row.words for row in source_stats]
    source_weights = weights if isinstance(weights, Mapping) else weights(names)
    if min(volume, max_epochs, *source_weights.values()) < 0:
        raise ValueError("weights, volume and max_epochs must not be negative")
    targets = capped_targets(
        sizes, [source_weights.get(name, 0) for name in names], volume, max_epochs
    )
    sources = pa.table(
        {
            "name": pa.array(names, pa.string()),
            "source_number": pa.array(range(len(names)), pa.int32()),
            "source_size": pa.array(sizes, pa.int64()),
            "target": pa.array(map(float, targets), pa.float64()),
            "lanes": pa.array(
                [math.isqrt(row.documents) for row in source_stats], pa.int64()
            ),
        }
    )
    joined = doc_sizes.join(
        broadcast(spark.createDataFrame(sources)), col("source").eqNullSafe(col("name"))
    )
    documents = store(_assign_source_offsets(joined.drop("name"), layout.seed))
    sampled_blocks = _sample_blocks(spark, sizes, list(map(round, targets)), layout)
    return Mixture(
        documents,
        _split_into_block_spans(documents, sampled_blocks, layout.block_words),
    )
