"""Quality grading by ordinal cumulative-link regression (McCullagh, 1980) on hashed text features.

A single weight vector gives each text a score s, and ordered thresholds divide the score range into grades:
P(grade >= g) = sigmoid(s - threshold[g]). This yields an expected grade and a tail probability to filter on.

Scores are additive, so enough clean text would mask a low-quality section. Each passage is therefore also scored
separately, and the final score is the minimum over all passages and the full text.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import accumulate, chain, pairwise
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, xxhash64

from dockcast.llm.corpus import doc_id, doc_key, valid_text
from dockcast.llm.hashing import hash_strings, mix, sorted_distinct
from dockcast.llm.ordinal import OrdinalModel, TrainingConfig, fit_ordinal
from dockcast.llm.tasks import filter_rows, map_rows
from dockcast.session import store

_FEATURE_BITS = 31
_TOKEN = re.compile(r"\w+|[^\w\s]+")
_SHORTEST_STEM, _LONGEST_STEM = 3, 8
_CHAR_POSITION_KEYS = mix(np.arange(1, _LONGEST_STEM + 1, dtype=np.uint64))
_RATIO_BINS = 20
PASSAGE_WORDS = 100


def _hash_stems(tokens: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each token's stems (prefixes of 3 to 8 characters) and the stem count per token."""
    code_points = (
        np.array(tokens, f"U{_LONGEST_STEM}").view(np.uint32).reshape(-1, _LONGEST_STEM)
    )
    is_stem = code_points > 0
    is_stem[:, : _SHORTEST_STEM - 1] = False
    return mix(
        np.cumsum(code_points * _CHAR_POSITION_KEYS, axis=1)[is_stem]
    ), is_stem.sum(axis=1)


def _shape_features(words: Sequence[str]) -> list[str]:
    """Return features for text length and the ratios of repeated, uppercase and non-alphabetic words.

    Each value is thermometer-encoded (one feature per bin reached), so its effect can be any nonlinear curve.
    """
    word_counts = {
        "repeated": sum(map(eq, words, words[1:])),
        "capitals": sum(map(str.isupper, words)),
        "not plain": len(words) - sum(map(str.isalpha, words)),
    }
    bins = {
        name: _RATIO_BINS * count // (len(words) + 2)
        for name, count in word_counts.items()
    }
    bins["length"] = len(words).bit_length()
    return [
        f"{name} {bin_index}"
        for name, n_bins in bins.items()
        for bin_index in range(n_bins)
    ]


def _extract_features(
    tokenised: Sequence[tuple[set[str], list[str]]],
) -> tuple[np.ndarray, np.ndarray]:
    """Extract each text's distinct features from its (tokens, words) pair, as parallel text index and feature arrays."""

    def pack_keys(text_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return text_indices << _FEATURE_BITS | hashes >> 64 - _FEATURE_BITS

    groups = [tokens for tokens, _ in tokenised] + [
        _shape_features(words) for _, words in tokenised
    ]
    feature_names = list(chain.from_iterable(groups))
    text_indices = np.repeat(
        np.arange(len(groups), dtype=np.uint64) % len(tokenised), list(map(len, groups))
    )
    stems, stem_counts = _hash_stems(
        feature_names[: sum(len(tokens) for tokens, _ in tokenised)]
    )
    stem_text_indices = np.repeat(text_indices[: len(stem_counts)], stem_counts)
    stem_keys = np.sort(pack_keys(stem_text_indices, mix(stems)))
    shared_stems = stem_keys[1:][stem_keys[1:] == stem_keys[:-1]]
    keys = sorted_distinct(
        np.concatenate(
            [
                pack_keys(text_indices, hash_strings(feature_names)),
                pack_keys(stem_text_indices, stems),
                shared_stems,
            ]
        )
    )
    return (keys >> _FEATURE_BITS).astype(np.intp), (
        keys & 2**_FEATURE_BITS - 1
    ).astype(np.int32)


def _distinct_tokens(text: str) -> set[str]:
    return set(_TOKEN.findall(text.lower()))


def text_features(text: str) -> np.ndarray:
    """Return the distinct hashed token, stem and shape features of a full text.

    A stem shared by several tokens produces an additional feature. This distinguishes a text that uses
    several related words from one in which a single word happens to have the same prefix.
    """
    return _extract_features([(_distinct_tokens(text), text.split())])[1]


def _min_passage_score(
    model: OrdinalModel, text: str, passage_words: int | None
) -> float:
    """Return the minimum score over the full text and its evenly sized passages of at least ``passage_words`` words."""
    words = text.split()
    n_passages = max(len(words) // passage_words, 1) if passage_words else 1
    passages = [
        words[start:end]
        for start, end in pairwise(
            len(words) * i // n_passages for i in range(n_passages + 1)
        )
    ]
    tokenised = [(_distinct_tokens(" ".join(passage)), passage) for passage in passages]
    if n_passages > 1:
        tokenised.append((set().union(*(tokens for tokens, _ in tokenised)), words))
    text_indices, features = _extract_features(tokenised)
    return np.bincount(text_indices, model.weights_of(features), len(tokenised)).min()


def _grade_text(
    model: OrdinalModel,
    text: str,
    min_grade: int,
    min_probability: float,
    passage_words: int | None,
) -> tuple:
    """Return the expected grade, P(grade >= ``min_grade``), and whether that is at least ``min_probability``."""
    if model.is_blank:
        return None, None, True
    probabilities = model.chances(_min_passage_score(model, text, passage_words))
    keep_probability = float(probabilities[model.grades >= min_grade].sum())
    return (
        float(probabilities @ model.grades),
        keep_probability,
        keep_probability >= min_probability,
    )


def _collect_training_sample(
    featurised: DataFrame, sizes: dict[int, int]
) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect the features and grades for the sample keys in ``sizes``, in that order.

    The keys must be the lowest values of the ``turn`` column. Rows are streamed one partition at a time
    into a preallocated array, so the Spark driver holds only one copy of the sample.
    """
    buffer = np.empty(sum(sizes.values()), np.int32)
    features = dict(zip(sizes, np.split(buffer, list(accumulate(sizes.values())))))
    grades = {}
    for sample_key, grade, feature_bytes in featurised.filter(
        col("turn") <= max(sizes, default=None)
    ).toLocalIterator():
        features[sample_key][:], grades[sample_key] = (
            np.frombuffer(feature_bytes, np.int32),
            grade,
        )
    return list(features.values()), np.array(
        [grades[sample_key] for sample_key in sizes], np.int32
    )


def train_quality_model(
    docs: DataFrame, ratings: DataFrame, config: TrainingConfig = TrainingConfig()
) -> OrdinalModel:
    """Train a model on the documents labelled in ``ratings`` (``doc_id``, integer ``grade``, higher is better).

    Ratings with a null field or no matching document are ignored, and a document with multiple ratings
    uses its lowest grade. Rows with the same id and text are deduplicated.
    """

    def featurise(sample_key: int, grade: int, text: str) -> Iterator[tuple]:
        yield sample_key, grade, text_features(text).tobytes()

    labels = (
        ratings.select(doc_id(), "grade")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
    )
    matched_labels = labels.join(docs.select(doc_id()), "doc_id", "left_semi")
    sampled_labels = store(
        matched_labels.orderBy(xxhash64("doc_id")).limit(config.max_documents)
    )
    texts = docs.select(
        doc_id(), xxhash64(doc_key()).alias("turn"), valid_text().alias("text")
    )
    labelled = texts.join(broadcast(sampled_labels), "doc_id").select(
        "turn", col("grade").cast("int"), "text"
    )
    featurised = store(
        map_rows(
            labelled, featurise, "turn long, grade int, features binary"
        ).dropDuplicates(["turn"])
    )
    n_features = (length("features") / np.dtype(np.int32).itemsize).cast("int")
    sizes = (
        featurised.select("turn", n_features)
        .orderBy("turn")
        .limit(config.max_documents)
        .collect()
    )
    running_totals = accumulate(size for _, size in sizes)
    selected_sizes = {
        key: size
        for (key, size), total in zip(sizes, running_totals)
        if total <= config.max_features
    }
    return fit_ordinal(*_collect_training_sample(featurised, selected_sizes), config)


def grade_documents(
    docs: DataFrame,
    model: OrdinalModel,
    *,
    min_grade: int,
    min_probability: float = 0.5,
    passage_words: int | None = PASSAGE_WORDS,
) -> DataFrame:
    """Grade each input row, returning ``doc_id``, ``expected_grade``, ``keep_probability`` and ``kept``.

    ``keep_probability`` is the probability of ``min_grade`` or higher, and a document is kept if that is at
    least ``min_probability``. Null and empty texts have no features and are graded by the thresholds
    alone. A model trained without ratings keeps every row and returns null for both metrics. Null and
    duplicate ids are passed through. Both metrics come from the lowest-scoring passage or the full text,
    whichever is lower; if ``passage_words`` is None, only the full text is scored.
    Texts are never truncated, other columns are ignored, and empty input gives an empty result.
    """

    def grade_row(document_id: int | None, text: str) -> Iterator[tuple]:
        yield document_id, *_grade_text(
            model, text, min_grade, min_probability, passage_words
        )

    schema = "doc_id long, expected_grade double, keep_probability double, kept boolean"
    return map_rows(docs.select(doc_id(), valid_text()), grade_row, schema)


def drop_low_quality(
    docs: DataFrame,
    model: OrdinalModel,
    *,
    min_grade: int,
    min_probability: float = 0.5,
    passage_words: int | None = PASSAGE_WORDS,
) -> DataFrame:
    """Return the rows that ``grade_documents`` marks as kept, preserving all columns and avoiding a shuffle."""
    grading_args = min_grade, min_probability, passage_words
    return filter_rows(
        docs, valid_text(), lambda text: _grade_text(model, text, *grading_args)[-1]
    )
