"""Test scalability on large, skewed tables: pruned scans, few shuffles and no single-task bottlenecks."""

import re
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, explode, lit, spark_partition_id, when
from dockcast.operators.joins import (
    BROADCAST_LIMIT,
    deduplicate_lookup,
    semi_join_keys,
    lookup_join,
    salted_join,
)
from dockcast.operators.numbering import with_row_index
from dockcast.operators.shipments import (
    WAREHOUSE_DAY_KEY,
    filter_with_warehouse_day,
    with_keys,
)
from dockcast.plans import carriers, network, runs
from dockcast.session import materialize, session_settings, get_shared_dir
from dockcast.sources.tables import read_table
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def steps(plan: str, operator_pattern: str) -> list[str]:
    """Return the physical plan's detail blocks for operators whose name matches ``operator_pattern``."""
    return [
        block
        for block in plan.split("\n\n")
        if re.match(rf"\s*\(\d+\) {operator_pattern}\b", block)
    ]


def find_item_scans(plan: str) -> list[str]:
    return [scan for scan in steps(plan, "Scan parquet") if "shipment_id" in scan]


@pytest.fixture
def whole_plan(spark, monkeypatch):
    """Return a variant of ``get_physical_plan`` that also includes the plans of checkpointed DataFrames."""
    df_class = type(spark.range(0))
    checkpoint_plans = []
    original_checkpoint = df_class.checkpoint

    def record_and_checkpoint(df):
        checkpoint_plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", record_and_checkpoint)
    return lambda df: "\n\n".join([*checkpoint_plans, get_physical_plan(df)])


@pytest.mark.parametrize(
    "job", [network.demand_plan_own_mix, network.demand_plan_changes]
)
def test_sample_day_filter_prunes_history_partitions(
    spark, small, tmp_path, whole_plan, job
):
    source = {
        name: read_table(spark, small, name)
        for name in ("forecast", "shipment_items", "option_groups")
    }
    source["shipment_items"].limit(50).write.partitionBy("ship_day").parquet(
        f"{tmp_path}/by_day"
    )
    source["shipment_items"] = spark.read.parquet(f"{tmp_path}/by_day")
    [scan] = find_item_scans(whole_plan(job(spark, source)))
    assert re.search(r"PartitionFilters: .*ship_day#\d+ IN \(2024-01-08,", scan)


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    "job",
    [runs.demand_plan_all_runs, runs.run_demand_losses, runs.run_sample_completeness],
)
def test_runs_share_one_date_bounded_history_scan_without_broadcasts(
    spark, small, whole_plan, job
):
    plan = whole_plan(job(spark, small))
    [scan] = find_item_scans(plan)
    assert "GreaterThanOrEqual(ship_day" in scan and "LessThanOrEqual(ship_day" in scan
    assert "REPARTITION" not in plan


def test_mix_is_broadcast_when_measured_size_is_small(spark, small):
    plan = get_physical_plan(network.demand_plan_own_mix(spark, small))
    assert steps(plan, "BroadcastHashJoin") and len(steps(plan, "Scan parquet")) == 1


@pytest.mark.parametrize(("rows", "shuffles"), [(100, 0), (1_000_000, 1)])
def test_deduplicate_lookup_skips_shuffle_only_for_tiny_input(spark, rows, shuffles):
    keys_df = deduplicate_lookup(
        spark.range(0, rows, numPartitions=4).select((col("id") % 3).alias("key"))
    )
    assert len(steps(get_physical_plan(keys_df), "Exchange")) == shuffles
    assert_same_rows(keys_df, [(0,), (1,), (2,)])


def test_peak_departures_applies_window_group_limit_before_shuffle(spark, small):
    limits = steps(
        get_physical_plan(carriers.peak_departures(spark, small)), "WindowGroupLimit"
    )
    assert any("Partial" in limit for limit in limits)


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows share one key and some keys are null."""
    key = when(col("id") < 4000, 0).when(col("id") > 4100, col("id"))
    return spark.range(12_000).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    return spark.range(8000).select(
        col("id").alias("key"), explode(lit([1, 2])).alias("copy")
    )


def test_large_highly_compressed_lookup_is_not_broadcast(
    spark, hot_rows, lookup, tmp_path
):
    assert steps(
        get_physical_plan(lookup_join(hot_rows, lookup, ["key"])), "BroadcastHashJoin"
    )
    spark.range(70_000).select(
        lit(1).alias("key"), lit("x" * 1000).alias("name")
    ).write.parquet(f"{tmp_path}/d")
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 100_000
    assert not steps(
        get_physical_plan(
            lookup_join(hot_rows, spark.read.parquet(f"{tmp_path}/d"), ["key"])
        ),
        "Broadcast.*",
    )


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("join", [lookup_join, salted_join])
def test_salted_join_matches_plain_join(hot_rows, lookup, join, how):
    assert_same_rows(
        join(hot_rows, lookup, ["key"], how), hot_rows.join(lookup, "key", how)
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_salted_join_handles_mixed_int_and_long_keys(hot_rows, lookup):
    int_key_df, int_key_lookup_df = (
        df.withColumn("key", col("key").cast("int")) for df in (hot_rows, lookup)
    )
    expected = collect_rows(hot_rows.join(lookup, "key"))
    assert_same_rows(salted_join(int_key_df, lookup, ["key"]), expected)
    assert_same_rows(salted_join(hot_rows, int_key_lookup_df, ["key"]), expected)


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("join", [lookup_join, salted_join])
def test_salting_distributes_hot_key_across_partitions(spark, hot_rows, lookup, join):
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"},
    ):
        partition_counts = collect_rows(
            join(hot_rows, lookup, ["key"]).groupBy(spark_partition_id()).count()
        )
    assert max(count for _, count in partition_counts) < 0.15 * sum(
        count for _, count in partition_counts
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_aqe_skew_join_splits_identical_rows_with_same_salt(spark, lookup):
    duplicates_df = spark.range(0, 200_000, numPartitions=8).select(
        (col("id") / 10**6).cast("long").alias("key")
    )
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with session_settings(spark, low_skew_thresholds):
        totals_df = (
            lookup_join(duplicates_df, lookup.groupBy("key").count(), ["key"])
            .groupBy("key")
            .sum("count")
        )
        assert totals_df.collect() == [(0, 400_000)]
        assert "skew=true" in get_physical_plan(totals_df)


@pytest.mark.parametrize(("limit", "is_salted"), [("1000", False), ("5", True)])
def test_semi_join_measures_keys_with_large_size_estimate_before_shuffling(
    spark, hot_rows, lookup, limit, is_salted
):
    with session_settings(spark, {BROADCAST_LIMIT: limit}):
        matched_df = semi_join_keys(
            hot_rows, lookup.filter(col("key").isin(0, 5000, 6000)).select("key")
        )
    assert ("_salt" in get_physical_plan(matched_df)) == is_salted
    assert matched_df.count() == 4002


def test_materialized_df_can_be_joined_back_to_its_source(spark, small):
    items_df = with_keys(read_table(spark, small, "shipment_items"))
    # A checkpoint only retains its partitioning columns when adaptive query execution is disabled.
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        warehouse_days_df = materialize(
            items_df.groupBy(*WAREHOUSE_DAY_KEY).count()
        ).select(*WAREHOUSE_DAY_KEY)
    assert (
        semi_join_keys(items_df, warehouse_days_df).count()
        == filter_with_warehouse_day(items_df).count()
    )


def test_lookup_join_rejects_join_type_incompatible_with_salting(hot_rows, lookup):
    with pytest.raises(ValueError, match="unmatched lookup rows"):
        lookup_join(hot_rows, lookup, ["key"], "full")


def test_row_index_is_sequential_across_uneven_partitions(spark):
    expected_ids = [row_id for row_id in range(900) if not 100 <= row_id < 450]
    indexed_df = with_row_index(
        spark.range(0, 900, numPartitions=9).filter(~col("id").between(100, 449))
    )
    assert indexed_df.rdd.getNumPartitions() > 1
    assert sorted(collect_rows(indexed_df)) == list(enumerate(expected_ids))


def test_row_index_is_stable_after_shuffle_file_loss(spark, hot_rows, lookup):
    indexed_df = with_row_index(
        lookup_join(hot_rows, lookup, ["key"]).repartition(5, "id")
    )
    expected = collect_rows(indexed_df)
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert not steps(get_physical_plan(indexed_df), "Exchange")
    assert_same_rows(indexed_df, expected)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        get_shared_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )
