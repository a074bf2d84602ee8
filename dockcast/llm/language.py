"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character 1-, 2- and 3-grams. A text is assigned the language whose
profile has the smallest out-of-place distance to the text's own most frequent n-grams.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, desc, inline, row_number

from dockcast.llm.corpus import doc_id, valid_text
from dockcast.llm.hashing import run_starts
from dockcast.llm.tasks import map_partitions, map_rows, iter_batches

UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")
_WORD_SEPARATOR = regex.compile(r"[^\p{L}\p{M}]+")
# Three 21-bit code points pack into one int64, so n-grams are counted exactly, without hash collisions.
_CODE_POINT_BITS = 21
_CHARACTERS_PER_CHUNK = 1 << 19

# Distinct n-grams in ascending order, and their counts.
_NgramCounts = tuple[np.ndarray, np.ndarray]


def _merge_ngram_counts(partial_counts: Iterable[_NgramCounts]) -> _NgramCounts:
    ngrams, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(ngrams)
    starts = run_starts(ngrams[order])
    return ngrams[order[starts]], np.add.reduceat(counts[order], starts)


def _count_ngrams(text: str) -> _NgramCounts:
    """Count the character n-grams of a text, after lowercasing it and delimiting each word with single spaces."""
    normalized = _WORD_SEPARATOR.sub(" ", f" {text.lower()} ")
    chunk_counts = []
    for start in range(0, len(normalized), _CHARACTERS_PER_CHUNK):
        chunk = normalized[start : start + _CHARACTERS_PER_CHUNK + 2]
        unigrams = np.frombuffer(chunk.encode("utf-32-le"), np.uint32).astype(np.int64)
        bigrams = unigrams[:-1] << _CODE_POINT_BITS | unigrams[1:]
        trigrams = bigrams[:-1] << _CODE_POINT_BITS | unigrams[2:]
        ngrams = np.concatenate(
            [
                unigrams[:_CHARACTERS_PER_CHUNK],
                bigrams[:_CHARACTERS_PER_CHUNK],
                trigrams,
            ]
        )
        chunk_counts.append(np.unique(ngrams, return_counts=True))
    return (
        chunk_counts[0] if len(chunk_counts) == 1 else _merge_ngram_counts(chunk_counts)
    )


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram frequency ranks for each language.

    ``ranks[i, j]`` is the rank of ``grams[i]`` in ``languages[j]``, or -1 if it is not in the top ``size``.
    """

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    @property
    def is_blank(self) -> bool:
        """Whether the profiles contain no languages."""
        return not self.languages

    def classify(self, text: str, document_grams: int) -> tuple[str, float]:
        """Return the nearest language and its score, ``1 - distance / maximum possible distance``."""
        if self.is_blank or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        ngrams, counts = _count_ngrams(text)
        top_ngrams = ngrams[
            np.argsort(-counts, kind="stable")[: min(document_grams, self.size)]
        ]
        indices = np.searchsorted(self.grams, top_ngrams) % len(self.grams)
        ranks = self.ranks[indices]
        in_profile = (ranks >= 0) & (self.grams[indices] == top_ngrams)[:, None]
        out_of_place = np.abs(ranks - np.arange(len(top_ngrams))[:, None])
        distances = np.where(in_profile, out_of_place, self.size).sum(axis=0)
        return self.languages[distances.argmin()], 1 - float(distances.min()) / (
            self.size * len(top_ngrams)
        )


def _count_ngrams_by_language(rows: Iterator[tuple]) -> Iterator[tuple]:
    for batch in iter_batches(rows):
        counts_by_language = defaultdict(list)
        for language, text in batch:
            if _LETTER.search(text):
                counts_by_language[language].append(_count_ngrams(text))
        for language, partial_counts in counts_by_language.items():
            yield language, *_merge_ngram_counts(partial_counts)


def fit_language_profiles(
    labeled_docs: DataFrame, *, size: int = 1000
) -> LanguageProfiles:
    """Count the n-grams in ``text`` by ``lang``, and collect the ``size`` most frequent for each language.

    Rows with a null language or no letters are ignored. Duplicate rows are counted each time. Frequency
    ties are broken by n-gram length, shortest first, then by code point.
    """
    texts = labeled_docs.filter(col("lang").isNotNull()).select("lang", valid_text())
    partial_counts = map_partitions(
        texts,
        _count_ngrams_by_language,
        "lang string, gram array<long>, count array<long>",
    )
    counts = partial_counts.select("lang", inline(arrays_zip("gram", "count")))
    totals = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "gram"))
    entries = (
        totals.select("lang", "gram", rank.alias("rank"))
        .filter(col("rank") <= size)
        .collect()
    )
    languages = tuple(sorted({entry.lang for entry in entries}))
    ngrams = np.array(sorted({entry.gram for entry in entries}), np.int64)
    ranks = np.full((len(ngrams), len(languages)), -1, np.int32)
    for entry in entries:
        ranks[np.searchsorted(ngrams, entry.gram), languages.index(entry.lang)] = (
            entry.rank - 1
        )
    return LanguageProfiles(languages, ngrams, ranks, size)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, *, document_grams: int = 300
) -> DataFrame:
    """Classify each row using only its text, returning ``doc_id``, ``lang_pred`` and ``score`` (0 to 1).

    The result is ``und`` with a score of 0 if the text is null or has no letters, or if the profiles are empty.
    Ties go to the first language in code point order. Null and duplicate ids are passed through.
    Texts are never truncated, extra columns are ignored, and empty input produces an empty result.
    """

    def classify(document_id: int | None, text: str) -> Iterator[tuple]:
        yield document_id, *profiles.classify(text, document_grams)

    return map_rows(
        docs.select(doc_id(), valid_text()),
        classify,
        "doc_id long, lang_pred string, score double",
    )
