"""Test source mixing: targets, recursive quota splitting, and the round trip from shards back to texts."""

import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from dockcast.llm import jobs
from dockcast.llm.mixing import MixLayout, capped_targets, mix_sources, cyclic_weights
from dockcast.llm.sampling import (
    multivariate_hypergeometric,
    permute_indexes,
    shard_quotas,
)
from tests.llm.corpora import documents, generate_text, stored_rows
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def test_excess_is_redistributed_until_no_target_exceeds_cap():
    assert capped_targets([10, 100, 1000, 0], [5, 2, 1, 5], 1.5, 2) == [
        20,
        200,
        1445,
        0,
    ]
    assert capped_targets([100, 100, 100], [3, 1, 0], 0.5, 2) == [112.5, 37.5, 0]
    assert capped_targets([10, 10], [1, 1], 5, 2) == [20, 20]


def test_draws_have_hypergeometric_mean_and_variance():
    rng = np.random.default_rng(0)
    counts = np.array([50, 30, 20, 0])
    draws = np.array(
        [multivariate_hypergeometric(counts, 40, rng) for _ in range(4000)]
    )
    proportions = counts / 100
    assert set(draws.sum(axis=1)) == {40}
    assert draws.mean(axis=0) == pytest.approx(40 * proportions, abs=0.15)
    assert draws.var(axis=0) == pytest.approx(
        40 * proportions * (1 - proportions) * 60 / 99, rel=0.1
    )


@pytest.mark.parametrize("quotas", [[5, 0, 9], [10**12, 3, 10**11]])
def test_shard_quotas_are_contiguous_and_balanced(quotas):
    cumulative_counts = np.zeros(3, np.int64)
    sizes = []
    for shard in range(13):
        offsets, counts = shard_quotas(np.array(quotas), shard, 13, seed=1)
        assert list(offsets) == list(cumulative_counts)
        cumulative_counts += counts
        sizes.append(counts.sum())
    assert list(cumulative_counts) == quotas and max(sizes) - min(sizes) <= 1


@pytest.mark.parametrize("size", [0, 1, 2, 5, 64, 1000])
def test_blocks_are_permuted(size):
    order = permute_indexes(np.arange(size), size, np.full(size, 7, np.uint64)).tolist()
    assert sorted(order) == list(range(size)) and (size < 64 or order != sorted(order))


def test_shards_contain_exactly_the_planned_words(spark):
    rows = [
        (i, f" {generate_text(i % 40, i)}\n", None, ["b", "a", None, "a"][i % 4])
        for i in range(120)
    ]
    docs = documents(spark, rows)
    layout = MixLayout(block_words=16, shard_blocks=20)
    mixture = mix_sources(
        docs, {"a": 1, "b": 9, None: 1}, volume=1.25, max_epochs=2, layout=layout
    )
    usage = mixture.usage().collect()
    chunks = mixture.texts(docs).collect()

    words_per_doc = Counter()
    input_positions = Counter()
    output_positions = Counter()
    for chunk in chunks:
        assert chunk.text in rows[chunk.doc_id][1]
        assert (
            chunk.text.split()
            == rows[chunk.doc_id][1].split()[chunk.first_word :][: chunk.n_words]
        )
        words_per_doc[chunk.doc_id] += chunk.n_words
        input_positions.update(
            (chunk.doc_id, chunk.epoch, chunk.first_word + i)
            for i in range(chunk.n_words)
        )
        output_positions.update(
            (chunk.shard, chunk.position, chunk.block_offset + i)
            for i in range(chunk.n_words)
        )
    assert set(input_positions.values()) == set(output_positions.values()) == {1}
    assert all(row.taken == words_per_doc[row.doc_id] <= 2 * row.size for row in usage)
    assert {
        source: sum(row.taken for row in usage if row.source == source)
        for source in ("a", "b", None)
    } == {
        "a": 922,
        "b": 1080,
        None: 922,
    }
    assert all(
        len({c.source for c in chunks if c.shard == shard}) == 3
        for shard in {c.shard for c in chunks}
    )
    repartitioned_mixture = mix_sources(
        docs.repartition(2),
        {"a": 1, "b": 9, None: 1},
        volume=1.25,
        max_epochs=2,
        layout=layout,
    )
    assert_same_rows(repartitioned_mixture.texts(docs), map(tuple, chunks))


def compute_reference_targets(sizes: list[int], weights: list[int]) -> list[Fraction]:
    """Allocate 150% of the total size by weight, iteratively capping each target at twice its source size."""
    capped = set()
    while True:
        remaining = Fraction(3, 2) * sum(sizes) - sum(2 * sizes[i] for i in capped)
        per_weight = remaining / sum(
            weight for i, weight in enumerate(weights) if i not in capped
        )
        targets = [
            2 * sizes[i] if i in capped else per_weight * weight
            for i, weight in enumerate(weights)
        ]
        if not (
            over_cap := {i for i, target in enumerate(targets) if target > 2 * sizes[i]}
        ):
            return targets
        capped |= over_cap


def test_targets_match_reference_including_ties():
    for sizes, weights in np.random.default_rng(0).integers(1, 5, (200, 2, 6)).tolist():
        assert capped_targets(sizes, weights, 1.5, 2) == compute_reference_targets(
            sizes, weights
        )


def test_text_is_shuffled_once_for_chunking_and_once_for_sharding(spark, small):
    docs = jobs.read(spark, small)
    exchanges = re.findall(
        r"\(\d+\) Exchange\n(.*)",
        get_physical_plan(jobs.build_training_mix(docs).texts(docs)),
    )
    assert (
        sum(bool(re.search(r"\b(whole|first|text)#", columns)) for columns in exchanges)
        == 2
    )


def test_report_meets_every_target(spark, medium):
    sizes = {
        row["doc_id"]: len(row["text"].encode().split()) for row in stored_rows(medium)
    }
    rows_by_source = defaultdict(list)
    for row in jobs.source_mix(spark, medium).collect():
        assert row.size == sizes.pop(row.doc_id) and 0 <= row.taken <= 2 * row.size
        rows_by_source[row.source].append(row)
    groups = [rows_by_source[name] for name in sorted(rows_by_source)]
    totals = [sum(row.size for row in rows) for rows in groups]
    targets = compute_reference_targets(
        totals, [(5, 2, 1)[i % 3] for i in range(len(groups))]
    )
    assert not sizes and sum(targets) == 1.5 * sum(totals)
    for rows, total, target in zip(groups, totals, targets):
        assert {(row.source_size, row.target) for row in rows} == {
            (total, float(target))
        }
        assert sum(row.taken for row in rows) == round(target)


def test_edge_case_rows(odd_docs):
    mixture = mix_sources(odd_docs, cyclic_weights(1), volume=2, max_epochs=2)
    sizes = [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 90),
        (4, 90),
        (4, 70),
        (5, 100_000),
        (None, 80),
        (None, 0),
    ]
    assert_same_rows(
        mixture.usage().select("doc_id", "size", "taken"),
        [(doc_id, size, 2 * size) for doc_id, size in sizes],
    )
    assert (
        sum(len(row.text.split()) for row in mixture.texts(odd_docs).collect())
        == 2 * 100_330
    )


def test_empty_table(no_docs):
    assert collect_rows(mix_sources(no_docs, {}).usage()) == []
