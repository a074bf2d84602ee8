"""Test that reports with shuffles do not depend on executor-local state."""

import pytest

from dockcast.llm import jobs
from tests.support import assert_same_rows


def simulate_executor_loss(spark) -> None:
    """Drop all cached blocks and shuffle outputs, as Spark does when their executor is lost."""
    jsc = spark.sparkContext._jsc
    for rdd in jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize(
    "report",
    [
        jobs.exact_dedup,
        jobs.near_dedup,
        jobs.suffix_dedup,
        jobs.benchmark_contamination,
        jobs.source_mix,
        jobs.benchmark_search,
        jobs.balanced_shards,
        jobs.manifest_check,
    ],
)
def test_report_is_recomputed_identically_after_executor_loss(spark, small, report):
    report_df = report(spark, small)
    expected = report_df.collect()
    simulate_executor_loss(spark)
    assert expected
    assert_same_rows(map(tuple, report_df.collect()), map(tuple, expected))
