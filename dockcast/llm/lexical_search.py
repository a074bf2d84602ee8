"""Exact top-k BM25 search over geometrically blocked posting lists (after Bruch et al., 2024, without their pruning).

The index is partitioned by document, so common terms do not become hot keys and postings are never shuffled.
Queries are processed in batches of bounded size. For each batch:

1. A single pass counts the batch's terms in every document, and Spark aggregates the corpus statistics.
2. Each task splits its documents into segments. It clusters a segment's posting lists into blocks, stores their
   summaries, and scores only the blocks whose upper bound reaches the query's *threshold*, a score that
   k documents have already reached.
3. One sixteenth of the partitions are searched first. Their merged results set the initial thresholds for the rest.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    posexplode,
    row_number,
    spark_partition_id,
)

from dockcast.llm.corpus import doc_id, text_bytes
from dockcast.llm.posting_blocks import Blocks, SegmentIndex, summary_terms
from dockcast.llm.sharding import assign_global_order
from dockcast.llm.tasks import map_partitions, map_rows
from dockcast.session import store

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_TERM_TRANSLATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()
# Each task stores a segment's impact scores in a term-document matrix, at four bytes per cell.
_SEGMENT_CELLS = 1 << 24
_SEGMENT_BYTES = 1 << 21
_FIRST_PASS_SIZE = 16
_TERM_COUNTS_SCHEMA = (
    "doc_id long, length long, terms binary, counts binary, holders array<long>"
)
_HITS_SCHEMA = "query int, item_id long, doc_id long, score long"


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 scoring, so that ranks never depend on summation order. k1 is in tenths and b in percent."""

    k1_tenths: int = 20
    b_percent: int = 50

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                f"k1 must not be negative and b must be from 0 to 100%, got {self}"
            )

    @staticmethod
    def weight(doc_freq: int, num_docs: int) -> int:
        """Return a term's inverse document frequency, in thousandths."""
        return math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq + 1)))

    def damping(self, doc_length: int, num_docs: int, total_length: int) -> int:
        """Return k1 times the document length normalization factor, in thousandths."""
        return self.k1_tenths * (
            100
            - self.b_percent
            + self.b_percent * doc_length * num_docs // total_length
        )

    @staticmethod
    def impacts(term_freqs: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies, in millionths."""
        term_freqs = term_freqs.astype(np.int64)
        return (10**9 * term_freqs // (1000 * term_freqs + length_norms)).astype(
            np.int32
        )


@dataclass(frozen=True)
class BlockConfig:
    """Index layout settings. These do not affect search results.

    ``block_size`` is the mean number of documents per block. ``batch_bytes`` limits the data that is collected and
    broadcast: a batch has at most this many bytes of distinct query terms, plus one query.
    """

    block_size: int = 16
    segment_documents: int = 4096
    batch_bytes: int = 1 << 17

    def __post_init__(self) -> None:
        if min(self.block_size, self.segment_documents, self.batch_bytes) < 1:
            raise ValueError(f"all sizes must be positive, got {self}")


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_TERM_TRANSLATION_TABLE).split()


def _iter_query_batches(queries: DataFrame, batch_bytes: int) -> Iterator[list[Row]]:
    """Collect each query's ``item_id`` and distinct ``terms`` one batch at a time, skipping queries with no terms."""

    def tokenize_query(item_id: int | None, text: bytes) -> Iterator[tuple]:
        if terms := b" ".join(sorted(set(_tokenize(text)))):
            yield item_id, terms, len(terms) + 1

    texts = queries.select(col("item_id").cast("long"), text_bytes())
    ordering = assign_global_order(
        map_rows(
            texts, tokenize_query, "item_id long, terms binary, size long"
        ).distinct(),
        ["item_id", "terms"],
    )
    query_offsets = store(ordering.rows.select("item_id", "terms", ordering.offset))
    for start in range(0, ordering.total, batch_bytes):
        if batch := query_offsets.filter(
            col("offset").between(start, start + batch_bytes - 1)
        ).collect():
            yield batch


def _count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Return the ``length`` and term frequencies of each document that has at least one term.

    Each partition also emits one row with its document frequency for each term, in ``holders``.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_partition(rows: Iterable[tuple]) -> Iterator[tuple]:
        doc_freqs = np.zeros(len(broadcast_vocab.value), np.int64)
        for document_id, text in rows:
            if tokens := _tokenize(text):
                term_freqs = Counter(map(broadcast_vocab.value.get, tokens))
                del term_freqs[None]
                terms, counts = (
                    np.fromiter(part, np.int32, len(term_freqs))
                    for part in (term_freqs, term_freqs.values())
                )
                doc_freqs[terms] += 1
                yield document_id, len(tokens), terms.tobytes(), counts.tobytes(), None
        yield None, None, None, None, doc_freqs

    term_counts = map_partitions(
        docs.select(doc_id(), text_bytes()), count_partition, _TERM_COUNTS_SCHEMA
    )
    return store(
        term_counts.withColumn(
            "goes_first", spark_partition_id() % _FIRST_PASS_SIZE == 0
        )
    )


@dataclass(frozen=True)
class _QueryBatch:
    """State broadcast to every task: query ids and term ids, per-term weights and coordinates, and corpus totals."""

    item_ids: list[int | None]
    queries: list[np.ndarray]
    weights: np.ndarray
    coordinates: list[np.ndarray]
    documents: int
    total_length: int


def _build_query_batch(
    queries: list[Row], vocabulary: dict[bytes, int], term_counts: DataFrame
) -> _QueryBatch:
    num_docs, total_length = term_counts.agg(count("length"), F.sum("length")).first()
    doc_freqs = dict(
        term_counts.select(posexplode("holders")).groupBy("pos").sum("col").collect()
    )
    weights = np.array(
        [
            Bm25.weight(doc_freqs.get(term, 0), num_docs)
            for term in range(len(vocabulary))
        ],
        np.int64,
    )
    query_term_ids = (
        np.array(sorted(map(vocabulary.get, query.terms.split())), np.int32)
        for query in queries
    )
    terms_by_idf = [
        terms[np.argsort(-weights[terms], kind="stable")] for terms in query_term_ids
    ]
    coordinates = summary_terms(terms_by_idf, len(vocabulary))
    return _QueryBatch(
        [query.item_id for query in queries],
        terms_by_idf,
        weights,
        coordinates,
        num_docs,
        total_length,
    )


def _iter_segments(rows: Iterable[tuple], max_docs: int) -> Iterator[list[tuple]]:
    segment, num_bytes = [], 0
    for row in rows:
        segment.append(row)
        num_bytes += len(row[-1])
        if len(segment) >= max_docs or num_bytes >= _SEGMENT_BYTES:
            yield segment
            segment, num_bytes = [], 0
    if segment:
        yield segment


def _indexed(
    rows: Iterable[tuple], batch: _QueryBatch, bm25: Bm25, blocking: BlockConfig
) -> Iterator[tuple[tuple, SegmentIndex]]:
    """Yield each segment's document ids, in tie-breaking order, and its index. All segments reuse one matrix buffer."""
    vocab_size = len(batch.weights)
    max_docs = max(min(blocking.segment_documents, _SEGMENT_CELLS // vocab_size), 1)
    buffer = np.zeros(vocab_size * max_docs, np.int32)
    for segment in _iter_segments(rows, max_docs):
        ids, lengths, *packed = zip(
            *sorted(segment, key=lambda row: math.inf if row[0] is None else row[0])
        )
        terms, counts = (np.frombuffer(b"".join(arrays), np.int32) for arrays in packed)
        doc_indices = np.repeat(
            np.arange(len(ids)), [len(array) // terms.itemsize for array in packed[0]]
        )
        length_norms = np.array(
            [
                bm25.damping(length, batch.documents, batch.total_length)
                for length in lengths
            ],
            np.int64,
        )
        impacts = buffer[: vocab_size * len(ids)].reshape(vocab_size, len(ids))
        impacts[terms, doc_indices] = bm25.impacts(counts, length_norms[doc_indices])
        blocks = Blocks.cluster(
            impacts, batch.weights, batch.coordinates, blocking.block_size
        )
        yield ids, SegmentIndex(impacts, batch.weights, batch.coordinates, blocks)
        impacts[terms, doc_indices] = 0


def _search_batch(
    docs: DataFrame, queries: list[Row], k: int, bm25: Bm25, blocking: BlockConfig
) -> DataFrame:
    terms = sorted({term for query in queries for term in query.terms.split()})
    vocabulary = {term: term_id for term_id, term in enumerate(terms)}
    term_counts = _count_terms(docs, vocabulary)
    broadcast_batch = docs.sparkSession.sparkContext.broadcast(
        _build_query_batch(queries, vocabulary, term_counts)
    )

    def run_search_pass(
        partition_filter: Column, thresholds: dict[int, int]
    ) -> DataFrame:
        def search_partition(rows: Iterable[tuple]) -> Iterator[tuple]:
            batch = broadcast_batch.value
            top_scores = [np.empty(0, np.int64)] * len(batch.queries)
            for ids, segment in _indexed(rows, batch, bm25, blocking):
                for query_index, item_id in enumerate(batch.item_ids):
                    threshold = (
                        top_scores[query_index][0]
                        if len(top_scores[query_index]) == k
                        else thresholds.get(query_index, 1)
                    )
                    doc_indices, scores = segment.search(
                        batch.queries[query_index], k, threshold
                    )
                    top_scores[query_index] = np.sort(
                        np.append(top_scores[query_index], scores)
                    )[-k:]
                    for doc_index, score in zip(doc_indices.tolist(), scores.tolist()):
                        yield query_index, item_id, ids[doc_index], score

        doc_terms = term_counts.filter(
            partition_filter & col("length").isNotNull()
        ).select("doc_id", "length", "terms", "counts")
        return map_partitions(doc_terms, search_partition, _HITS_SCHEMA)

    first_pass_hits = _top_k_per_query(run_search_pass(col("goes_first"), {}), k)
    kth_scores = dict(
        first_pass_hits.filter(col("rank") == k).select("query", "score").collect()
    )
    return _top_k_per_query(
        first_pass_hits.drop("rank").union(
            run_search_pass(~col("goes_first"), kth_scores)
        ),
        k,
    )


def _top_k_per_query(hits: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` hits for each query.

    Spark also applies the limit before the shuffle, so each task emits at most ``k`` rows per query.
    """
    rank_window = Window.partitionBy("query").orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    return store(
        hits.withColumn("rank", row_number().over(rank_window)).filter(col("rank") <= k)
    )


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    bm25: Bm25 = Bm25(),
    blocking: BlockConfig = BlockConfig(),
) -> DataFrame:
    """Return the top ``k`` documents for each query (``item_id``, ``text``).

    The output columns are ``item_id``, ``rank`` (starting at 1), ``doc_id`` and ``score``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Repeated terms in a
    query count once. Only positive scores are returned, and ties go to the smaller id, with nulls last.
    Null and empty texts have no terms and are excluded from the corpus statistics. Every row of ``docs`` counts
    as a document, including duplicates. Queries with the same id and terms are deduplicated; all others are
    ranked separately, even if they share an id.
    Texts are never truncated, extra columns are ignored, and empty input produces an empty result.
    """
    if k < 1:
        raise ValueError(f"k must be positive, got {k}")
    empty_df = docs.sparkSession.createDataFrame(
        [], "item_id long, rank int, doc_id long, score long"
    ).limit(0)
    batch_results = (
        _search_batch(docs, batch, k, bm25, blocking)
        for batch in _iter_query_batches(queries, blocking.batch_bytes)
    )
    return reduce(
        DataFrame.union,
        (df.select(*empty_df.columns) for df in batch_results),
        empty_df,
    )
