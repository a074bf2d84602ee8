"""Stage checkpoints: when results are reused and when they are recomputed."""

import json

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, col, lit

from dockcast.llm.stages import StageCheckpoints, fingerprint
from tests.support import assert_same_rows


def run_pipeline_stages(
    spark, output_dir, input_fingerprint: str, stage_names: str
) -> str:
    """Run one stage per letter in ``stage_names`` and return the letters of the stages that were computed."""
    checkpoints = StageCheckpoints(spark, str(output_dir), input_fingerprint)
    computed = []
    for name in stage_names:
        checkpoints.advance(name, lambda: computed.append(name) or spark.range(1))
    return "".join(computed)


def test_stage_is_recomputed_only_when_input_changes(spark, tmp_path):
    assert run_pipeline_stages(spark, tmp_path, "january", "ab") == "ab"
    assert run_pipeline_stages(spark, tmp_path, "january", "abc") == "c"
    assert run_pipeline_stages(spark, tmp_path, "january", "axbc") == "xbc"
    assert run_pipeline_stages(spark, tmp_path, "february", "ax") == "ax"


def test_partially_written_checkpoint_is_ignored(spark, tmp_path):
    numbers_df = spark.range(0, 8, numPartitions=4)
    failing_df = numbers_df.filter(assert_true(col("id") < 7).isNull())
    with pytest.raises(SparkRuntimeException):
        StageCheckpoints(spark, str(tmp_path), "").advance("a", lambda: failing_df)
    assert_same_rows(
        StageCheckpoints(spark, str(tmp_path), "").advance("a", lambda: numbers_df),
        numbers_df,
    )
    assert (
        json.loads((tmp_path / "a/version=00000002/_manifest.json").read_text())["rows"]
        == 8
    )


@pytest.mark.parametrize("corpus", ["odd_docs", "no_docs"])
def test_checkpoint_round_trips_edge_case_rows_and_empty_tables(
    spark, tmp_path, request, corpus
):
    docs_df = request.getfixturevalue(corpus).withColumn("version", lit("draft"))
    checkpoint_df = StageCheckpoints(spark, str(tmp_path), "").advance(
        "a", lambda: docs_df
    )
    assert checkpoint_df.dtypes == docs_df.dtypes
    assert_same_rows(checkpoint_df, docs_df)


def test_fingerprint_changes_only_when_table_files_change(spark, tmp_path):
    table_path = f"{tmp_path}/documents.parquet"
    spark.range(1).withColumn("part", lit(1)).write.parquet(
        table_path, partitionBy="part"
    )
    initial_fingerprint = fingerprint(spark, [table_path])
    spark.range(1).write.parquet(f"{tmp_path}/other.parquet")
    assert fingerprint(spark, [table_path]) == initial_fingerprint
    spark.range(1).write.parquet(f"{table_path}/part=2")
    assert fingerprint(spark, [table_path]) != initial_fingerprint
