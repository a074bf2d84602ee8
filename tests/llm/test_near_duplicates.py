"""Test near-duplicate clustering against an all-pairs reference, plus MinHash, sketches and connected components."""

import random
from collections.abc import Iterable
from itertools import combinations, pairwise

import numpy as np
import pytest

from dockcast.files import FileSystem
from dockcast.llm import jobs
from dockcast.llm.components import connected_components
from dockcast.llm.hashing import mix
from dockcast.llm.minhash import OnePermutationHasher, SimilarityConfig, parity_sketch
from dockcast.llm.near_duplicates import find_near_duplicates
from dockcast.session import session_settings, get_shared_dir
from tests.llm.corpora import documents, make_numbered_docs, stored_rows, words
from tests.support import assert_same_rows, collect_rows
from tests.test_lookup_costs import count_shuffled_rows


def find_reference_components(
    nodes: Iterable[int], edges: Iterable[tuple]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(texts: dict[int, str]) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        tokens = text.encode().lower().split()
        shingle_sets[doc_id] = {
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
        }
    non_empty = [
        (doc_id, shingles) for doc_id, shingles in shingle_sets.items() if shingles
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(non_empty, 2)
        if 7 * len(x & y) >= 3 * (len(x) + len(y))
    ]
    return [
        (node, len(shingle_sets[node]), root, node == root)
        for node, root in find_reference_components(shingle_sets, edges).items()
    ]


def make_sorted_hashes(start: int, stop: int) -> np.ndarray:
    return np.sort(mix(np.arange(start, stop, dtype=np.uint64)))


@pytest.mark.parametrize("size", [7, 70, 7000])
def test_signature_agreement_estimates_jaccard_similarity(size):
    hasher = OnePermutationHasher(40, 5)
    shift = size // 7
    agreement = [
        hasher.signature(make_sorted_hashes(start, start + size))
        == hasher.signature(make_sorted_hashes(start + shift, start + shift + size))
        for start in range(1, 2_000_000, 10_000)
    ]
    assert np.mean(agreement) == pytest.approx(0.75, abs=0.015)


@pytest.mark.parametrize(("size", "extra"), [(1, 0), (15, 3), (120, 20), (500, 30)])
def test_parity_sketch_never_overestimates_symmetric_difference(size, extra):
    small = parity_sketch(make_sorted_hashes(0, size))
    large = parity_sketch(make_sorted_hashes(0, size + extra))
    folded = np.bitwise_xor.reduce(large.reshape(-1, len(small)))
    assert (
        extra // 2 <= np.bitwise_count((folded ^ small).view(np.uint64)).sum() <= extra
    )


def test_components_of_long_chain_and_star(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [*pairwise(chain), *((500, leaf) for leaf in range(100, 160)), (900, 900)]
    expected = find_reference_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert_same_rows(
        actual, [(node, root) for node, root in expected.items() if node != root]
    )


def test_dense_component_shuffles_fewer_rows_than_nodes(spark):
    edges = spark.createDataFrame(list(combinations(range(100), 2)), "a long, b long")
    actual = []
    assert (
        count_shuffled_rows(
            spark, lambda: actual.extend(collect_rows(connected_components(edges)))
        )
        < 100
    )
    assert_same_rows(actual, [(node, 0) for node in range(1, 100)])


@pytest.mark.parametrize("edges_per_batch", [7, 400])
def test_components_spanning_multiple_batches(spark, edges_per_batch):
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *pairwise(chain),
        *combinations(range(100, 130), 2),
        *((500, leaf) for leaf in range(200, 230)),
    ] * 2
    expected = find_reference_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        spark.createDataFrame([*edges, (None, 3)], "a long, b long"), edges_per_batch
    )
    assert_same_rows(
        actual, [(node, root) for node, root in expected.items() if node != root]
    )


def make_near_duplicate_texts() -> list[str]:
    return [
        " ".join(words(60 + extra, group))
        for group in range(20)
        for extra in (0, 0, 3, 20, 45)
    ]


def test_small_corpus_does_not_write_one_file_per_shuffle_partition(spark):
    shared_dir = get_shared_dir(spark)
    fs = FileSystem(spark, shared_dir)
    texts = make_near_duplicate_texts()
    existing_tables = set(fs.names(shared_dir))
    settings = {
        "spark.sql.shuffle.partitions": "30",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        assert_same_rows(
            find_near_duplicates(make_numbered_docs(spark, texts)).drop("doc"),
            brute_force_clusters(dict(enumerate(texts))),
        )
    files_per_table = [
        fs.names(f"{shared_dir}/{table}")
        for table in set(fs.names(shared_dir)) - existing_tables
    ]
    max_file_count = max(
        sum(name.endswith(".parquet") for name in names) for names in files_per_table
    )
    assert max_file_count <= spark.sparkContext.defaultParallelism


@pytest.mark.usefixtures("no_broadcasts")
def test_clusters_match_reference_without_broadcast_joins(spark):
    texts = make_near_duplicate_texts()
    assert_same_rows(
        find_near_duplicates(make_numbered_docs(spark, texts)).drop("doc"),
        brute_force_clusters(dict(enumerate(texts))),
    )


def test_threshold_boundary_case_folding_and_short_texts(spark):
    base, other = words(104, 1), words(105, 2)
    texts = [" ".join(part) for part in (base, base[:79], other, other[:79])]
    texts += [
        "Two\tWORDS",
        "two  words\n",
        "two words more",
        "Été",
        "été",
        "a\xa0b",
        "a b",
        "",
        "",
    ]
    expected = brute_force_clusters(dict(enumerate(texts)))
    assert [row[2] for row in expected] == [0, 0, 2, 3, 4, 4, 6, 7, 8, 9, 10, 11, 12]
    assert_same_rows(
        find_near_duplicates(make_numbered_docs(spark, texts)).drop("doc"), expected
    )


def test_finds_pairs_dissimilar_to_bucket_center(spark):
    """With one LSH bucket, comparing only against its center would miss similar pairs that differ from the center."""
    single_bucket_config = SimilarityConfig(bands=1, rows=1)
    passage = words(100, 0)
    texts = [
        " ".join(passage + words(length, pair + 1))
        for pair in range(40)
        for length in (25, 40)
    ]
    min_hash = single_bucket_config.shingle_hashes(" ".join(passage).encode())[0]
    texts = [
        text
        for text in texts
        if single_bucket_config.shingle_hashes(text.encode())[0] == min_hash
    ]
    expected = brute_force_clusters(dict(enumerate(texts)))
    assert len({component for _, _, component, kept in expected if not kept}) > 10
    assert_same_rows(
        find_near_duplicates(
            make_numbered_docs(spark, texts), single_bucket_config
        ).drop("doc"),
        expected,
    )


def test_large_group_with_similarities_above_and_below_threshold(spark):
    rng, rows = random.Random(3), []
    for doc_id in range(150):
        edited = words(132, 0)[: rng.randint(120, 132)]
        for position in rng.sample(range(120), rng.choice([0, 1, 3, 4, 5])):
            edited[position] = "other"
        rows.append((doc_id, " ".join(edited)))
    expected = brute_force_clusters(dict(rows))
    assert 5 < sum(kept for *_, kept in expected) < 100
    assert_same_rows(
        find_near_duplicates(documents(spark, rows * 2)).drop("doc"), expected * 2
    )


def test_report_matches_all_pairs_reference(spark, medium):
    expected = brute_force_clusters(
        {row["doc_id"]: row["text"] for row in stored_rows(medium)}
    )
    assert_same_rows(jobs.near_dedup(spark, medium), expected)


def test_edge_case_rows(odd_docs):
    empty_rows = [
        (1, 0, 1, True),
        (2, 0, 2, True),
        (3, 0, 3, True),
        (None, 0, None, True),
    ]
    non_empty_rows = [
        (4, 86, 4, True),
        (4, 86, 4, True),
        (4, 66, 4, True),
        (5, 99_996, 5, True),
        (None, 76, None, True),
    ]
    assert_same_rows(
        find_near_duplicates(odd_docs).drop("doc"), empty_rows + non_empty_rows
    )


def test_empty_table(no_docs):
    assert collect_rows(find_near_duplicates(no_docs)) == []
