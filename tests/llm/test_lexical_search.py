"""Tests for BM25 search against a brute-force reference that scores every query-document pair."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from dockcast.llm import jobs
from dockcast.llm.lexical_search import BlockConfig, Bm25, search
from dockcast.llm.posting_blocks import Blocks, SegmentIndex, summary_terms
from tests.llm.corpora import (
    LONG,
    NAMELESS,
    EDGE_CASE_ROWS,
    REPEATED,
    benchmark,
    documents,
    stored_rows,
    words,
)
from tests.support import assert_same_rows, collect_rows


def tokenize_terms(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowercased)


def brute_force_search(
    docs: list[tuple], queries: list[tuple], k: int, k1: int = 20, b: int = 50
) -> list[tuple]:
    doc_terms = [
        (doc_id, term_freqs)
        for doc_id, text, *_ in docs
        if (term_freqs := Counter(tokenize_terms(text)))
    ]
    doc_freqs = Counter(term for _, term_freqs in doc_terms for term in term_freqs)
    num_docs = len(doc_terms)
    total_length = sum(term_freqs.total() for _, term_freqs in doc_terms)

    def compute_score(term_freqs: Counter, query_terms: set[str]) -> int:
        length_norm = 100 - b + b * term_freqs.total() * num_docs // total_length
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + k1 * length_norm))
            for term in query_terms & term_freqs.keys()
        )

    ranking = []
    for item_id, query_terms in {
        (item_id, frozenset(tokenize_terms(text))) for item_id, text in queries
    }:
        hits = [
            (doc_id, score)
            for doc_id, term_freqs in doc_terms
            if (score := compute_score(term_freqs, query_terms))
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        ranking += [(item_id, rank, *hit) for rank, hit in enumerate(hits[:k], start=1)]
    return ranking


def generate_zipf_texts(count: int, max_words: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    vocabulary = [*words(400, 0), "Éa", "éa", "ABC", "abc", "a_b", "東京", "x y", "42"]
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)][::-1]
    return [
        (n, " ".join(rng.choices(vocabulary, weights, k=rng.randint(1, max_words))))
        for n in range(count)
    ]


def test_report_matches_brute_force(spark, medium):
    report = jobs.benchmark_search(spark, medium)
    assert report.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    docs = [(row["doc_id"], row["text"]) for row in stored_rows(medium)]
    queries = [
        (row["item_id"], row["text"]) for row in stored_rows(medium, "benchmark")
    ]
    assert_same_rows(report, brute_force_search(docs, queries, 50))


@pytest.mark.parametrize(
    ("k", "bm25", "blocking"),
    [
        (1, Bm25(), BlockConfig(block_size=1)),
        (
            7,
            Bm25(12, 75),
            BlockConfig(block_size=4, segment_documents=50, batch_bytes=4000),
        ),
        (2000, Bm25(0, 0), BlockConfig(block_size=1000)),
    ],
)
def test_ranking_is_independent_of_index_layout(spark, k, bm25, blocking):
    docs = generate_zipf_texts(700, 80, seed=1)
    queries = generate_zipf_texts(20, 300, seed=2)
    result_df = search(
        documents(spark, docs),
        benchmark(spark, queries),
        k,
        bm25=bm25,
        blocking=blocking,
    )
    assert_same_rows(
        result_df, brute_force_search(docs, queries, k, bm25.k1_tenths, bm25.b_percent)
    )


def test_breaks_ties_by_lowest_id_and_ignores_zero_idf_terms(spark):
    docs = [
        (None, "the copy"),
        *((-i, "the copy" if i % 3 else "the rest") for i in range(900)),
    ]
    queries = benchmark(spark, [(1, "Copy, the copy!"), (2, "the"), (3, "unknown")])
    result_df = search(
        documents(spark, docs), queries, 3, blocking=BlockConfig(segment_documents=40)
    )
    assert_same_rows(
        result_df.drop("score"), [(1, 1, -899), (1, 2, -898), (1, 3, -896)]
    )


def test_handles_edge_case_documents_and_queries(spark, odd_docs):
    queries = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, REPEATED),
        (4, REPEATED),
        (4, NAMELESS),
        (None, LONG[:200_000]),
    ]
    result_df = search(
        odd_docs,
        benchmark(spark, queries).withColumns({"terms": lit(0), "doc_id": lit(0)}),
        5,
    )
    assert_same_rows(result_df, brute_force_search(EDGE_CASE_ROWS, queries, 5))


def test_empty_input_returns_empty_ranking(spark, odd_docs, no_docs):
    assert collect_rows(search(no_docs, benchmark(spark, [(1, "word")]), 5)) == []
    assert collect_rows(search(odd_docs, benchmark(spark, []), 5)) == []


@pytest.fixture(scope="module")
def two_topics():
    """Cluster 600 documents: term 0 is in all of them, terms 1 and 2 in a third, and terms 3 and 4 in the rest."""
    rng = np.random.default_rng(0)
    impacts = rng.integers(500, 1000, (5, 600), np.int32)
    is_first_topic = rng.permutation(600) < 200
    impacts[1:3, ~is_first_topic] = impacts[3:5, is_first_topic] = 0
    weights = np.ones(5, np.int64)
    queries = [np.array([0, 1, 2]), np.array([0, 3, 4])]
    coordinates = summary_terms(queries, 5)
    return (
        impacts,
        weights,
        coordinates,
        Blocks.cluster(impacts, weights, coordinates, block_size=10),
    )


def test_blocks_cluster_similar_documents_and_store_max_impacts(two_topics):
    impacts, _, _, blocks = two_topics
    num_blocks = blocks.per_term[0]
    members = np.split(blocks.members[:600], np.cumsum(blocks.sizes[: num_blocks - 1]))
    assert sorted(np.concatenate(members)) == list(range(600))
    for block, summary in zip(
        members,
        blocks.summaries[: 5 * num_blocks].reshape(5, num_blocks).T,
        strict=True,
    ):
        assert list(summary) == list(impacts[:, block].max(axis=1))
        assert summary[1] == 0 or summary[3] == 0


def test_pruning_skips_most_documents_but_keeps_top_k(two_topics):
    exact_scores = two_topics[0][:3].sum(axis=0)
    scores = SegmentIndex(*two_topics).scores(np.array([0, 1, 2]), k=5, floor=1)
    assert np.count_nonzero(scores) < 100
    assert all(scores[exact_scores >= np.sort(exact_scores)[-5]]) and all(
        (scores == 0) | (scores == exact_scores)
    )
