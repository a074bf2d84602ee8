"""Test balanced sharding against a brute-force search for split points."""

import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from dockcast.llm import jobs
from dockcast.llm.sharding import (
    assign_shards,
    assign_global_order,
    read_shards,
    write_shards,
)
from dockcast.session import session_settings
from tests.llm.corpora import EDGE_CASE_ROWS, make_numbered_docs, stored_rows
from tests.support import assert_same_rows, collect_rows

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "11",
    "spark.sql.adaptive.enabled": "false",
}


def size_of(text: str | None) -> int:
    return len((text or "").encode()) + 1


def brute_force_shards(sizes: list[int], num_shards: int) -> list[tuple]:
    """Return each row's index, shard and slot. If two row boundaries are equally close to a target, use the later one."""
    boundaries = list(accumulate(sizes, initial=0))
    targets = (
        Fraction(boundaries[-1] * shard, num_shards) for shard in range(num_shards + 1)
    )
    split_points = [
        min(range(len(boundaries)), key=lambda i: (abs(boundaries[i] - target), -i))
        for target in targets
    ]
    return [
        (i, shard, i - start)
        for shard, (start, end) in enumerate(pairwise(split_points))
        for i in range(start, end)
    ]


def assert_contiguous_slots(assignments: list[tuple]) -> None:
    counts = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]


@pytest.mark.parametrize(("rows", "shards"), [(300, 8), (300, 1), (300, 67), (3, 8)])
def test_splits_rows_in_id_order_at_boundaries_nearest_to_targets(spark, rows, shards):
    rng = random.Random(shards)
    texts = ["é" * int(rng.paretovariate(1.2) * 10) for _ in range(rows)]
    with session_settings(spark, MANY_PARTITIONS_CONF):
        assignments = assign_shards(make_numbered_docs(spark, texts), shards).select(
            "doc_id", "shard", "slot"
        )
    assert_same_rows(assignments, brute_force_shards(list(map(size_of, texts)), shards))


def test_row_centered_on_target_goes_to_earlier_shard(spark):
    assignments = assign_shards(make_numbered_docs(spark, ["a", "b", "c"]), 2).select(
        "doc_id", "shard", "slot"
    )
    assert_same_rows(assignments, [(0, 0, 0), (1, 0, 1), (2, 1, 0)])


def test_report_matches_written_files(spark, medium, tmp_path):
    report = jobs.balanced_shards(spark, medium, output_dir=str(tmp_path))
    column_types = ["bigint", "bigint", "bigint", "string", "int", "bigint", "int"]
    assert report.dtypes == list(
        zip(
            ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"],
            column_types,
        )
    )
    rows = stored_rows(medium)
    expected = [
        (
            row["doc_id"],
            size_of(row["text"]),
            zlib.crc32(row["text"].encode()),
            "bytes",
            None,
        )
        for row in rows
    ]
    assert_same_rows(report.drop("shard", "slot"), expected)
    assert_contiguous_slots(collect_rows(report.select("shard", "slot")))
    sizes = [size for _, size, *_ in expected]
    for shard in range(8):
        [shard_dir] = tmp_path.glob(f"shards/*/shard={shard}")
        shard_size = sum(map(size_of, pq.read_table(shard_dir)["text"].to_pylist()))
        assert abs(shard_size - sum(sizes) / 8) <= max(sizes)


def test_duplicates_are_colocated_unless_they_would_skew_shards(spark):
    hot_text = "a third of all rows"
    texts = ["x" * 100, *[hot_text] * 300, *(f"text {i % 120}" for i in range(600))]
    with session_settings(spark, MANY_PARTITIONS_CONF):
        rows = assign_shards(
            make_numbered_docs(spark, texts), 8, group_copies=True
        ).collect()
    shards_by_text = defaultdict(set)
    shard_sizes = Counter()
    for row in rows:
        shards_by_text[row.text].add(row.shard)
        shard_sizes[row.shard] += size_of(row.text)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        hot_text
    ]
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 8) <= 101 for shard in range(8)
    )
    assert_contiguous_slots([(row.shard, row.slot) for row in rows])


@pytest.mark.parametrize("group_copies", [False, True])
def test_edge_case_rows_get_slots_and_preserve_columns(
    spark, odd_docs, tmp_path, group_copies
):
    write_shards(assign_shards(odd_docs, 4, group_copies=group_copies), str(tmp_path))
    shards = read_shards(spark, str(tmp_path))
    assert_same_rows(shards.drop("shard", "slot"), odd_docs.drop("shard", "slot"))
    assert_contiguous_slots(collect_rows(shards.select("shard", "slot")))
    if not group_copies:
        ordered_ids = [row.doc_id for row in shards.orderBy("shard", "slot").collect()]
        assert ordered_ids == [None, None, *(row[0] for row in EDGE_CASE_ROWS[:-2])]


def test_empty_corpus_overwrites_existing_shards(spark, no_docs, tmp_path):
    for docs in (make_numbered_docs(spark, ["old"]), no_docs):
        write_shards(assign_shards(docs, 8), str(tmp_path))
    assert collect_rows(read_shards(spark, str(tmp_path))) == []
    with pytest.raises(ValueError, match="shards must be"):
        assign_shards(no_docs, 0)


def test_prefix_sum_of_identical_rows_is_spread_across_partitions(spark):
    identical_df = spark.range(0, 4000, numPartitions=8).select(
        lit(7).alias("key"), lit(2**40).alias("size")
    )
    with session_settings(spark, MANY_PARTITIONS_CONF):
        global_order = assign_global_order(identical_df, ["key"])
    assert len(global_order.rows.inputFiles()) >= 6
    assert_same_rows(
        global_order.rows.select("position", global_order.offset),
        [(i, i * 2**40) for i in range(4000)],
    )
