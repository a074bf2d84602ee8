"""Lookup join optimisations: cached table sizes and Bloom filtering before the shuffle."""

import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from dockcast.operators import bloom, joins
from dockcast.operators.joins import BROADCAST_LIMIT, semi_join_keys
from dockcast.plans import steps
from dockcast.session import materialize, session_settings
from tests.builders import OPTIONS, make_arrow_table, option, write_tables
from tests.support import assert_same_rows, get_physical_plan


def collect_job_ids(spark, action) -> list[int]:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return sc.statusTracker().getJobIdsForGroup(job_group)


@pytest.mark.parametrize("job", [steps.option_lookup])
def test_dimension_size_is_cached_until_its_files_change(spark, tmp_path, job):
    (tmp_path / "with a blank").mkdir()
    source = write_tables(tmp_path / "with a blank", option_groups=OPTIONS)
    with session_settings(
        spark, {BROADCAST_LIMIT: "5000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        first_run_jobs, second_run_jobs = (
            collect_job_ids(spark, lambda: job(spark, source)) for _ in range(2)
        )
        assert "BroadcastHashJoin" in get_physical_plan(job(spark, source))
        # Spark itself runs one schema inference job for each of the two tables.
        assert (len(first_run_jobs), len(second_run_jobs)) == (3, 2)
        large_dimension = [option(str(i), "STANDARD") for i in range(100)]
        pq.write_table(
            make_arrow_table("option_groups", large_dimension),
            f"{source}/option_groups.parquet",
        )
        assert "BroadcastHashJoin" not in get_physical_plan(job(spark, source))


def count_shuffled_rows(spark, action) -> int:
    sc = spark.sparkContext
    job_ids = collect_job_ids(spark, action)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }
    return sum(
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_semi_join_filters_most_rows_before_shuffle_when_keys_exceed_broadcast_limit(
    spark,
):
    def with_join_keys(df, key_type: str):
        return df.select(
            "id",
            (col("id") % 20_000).cast(key_type).alias("number"),
            lit("WH0").alias("name"),
        )

    df = with_join_keys(spark.range(200_000), "long")
    keys_df = with_join_keys(spark.range(0, 20_000, 20), "int").drop("id")
    matched_df = semi_join_keys(df, keys_df)
    assert count_shuffled_rows(spark, matched_df.collect) < 200_000 / 10
    assert_same_rows(matched_df.select("id"), [(i,) for i in range(0, 200_000, 20)])


@pytest.mark.parametrize(
    ("most_words", "most_passed"), [(10_000, 0.01), (1000, 0.1), (10, 1)]
)
def test_saturated_bloom_filter_has_more_false_positives_but_no_false_negatives(
    spark, monkeypatch, most_words, most_passed
):
    monkeypatch.setattr(bloom, "_MOST_WORDS", most_words)
    df = spark.range(-100_000, 10_000)
    filtered_df = df.filter(
        bloom.build_bloom_filter_condition(df, spark.range(10_000), 10_000)
    )
    assert (
        filtered_df.filter("id >= 0").count() == 10_000
        and filtered_df.filter("id < 0").count() <= most_passed * 100_000
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_large_lookup_is_not_replicated_for_small_join_output(spark, monkeypatch):
    monkeypatch.setattr(joins, "_COPIED_BYTES_PER_TASK", 250_000)
    df = materialize(spark.range(1000).join(spark.range(2000), "id"))
    lookup_df = spark.range(5000).withColumn("twice", 2 * col("id"))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        joined_df = joins.lookup_join(df, lookup_df, ["id"])
        assert count_shuffled_rows(spark, joined_df.collect) < 2 * (1000 + 5000)
    assert_same_rows(joined_df, [(i, 2 * i) for i in range(1000)])
