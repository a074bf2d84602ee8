"""Test helpers for comparing results and inspecting Spark execution."""

import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dockcast.operators.joins import BROADCAST_LIMIT
from dockcast.sources.schemas import SCHEMAS

# Disable broadcast joins, as if every lookup table exceeded the threshold.
NO_BROADCAST_CONF = {
    BROADCAST_LIMIT: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
# A time zone in which 2024-03-31 02:30 falls in the DST gap and does not exist.
DST_TIMEZONE_CONF = {"spark.sql.session.timeZone": "Europe/Berlin"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    return connect_duckdb(data_dir).sql(sql).fetchall()


def _to_tuples(table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples."""
    return _to_tuples(df.toArrow())


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan: the operator tree followed by details for each operator."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


class StageMetrics(NamedTuple):
    """Operator graph and execution metrics of a Spark stage."""

    operators: str
    tasks: int
    rows_read: int
    rows_shuffled: int


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[StageMetrics]:
    """Run ``action`` and return metrics for its completed stages, excluding skipped stages."""
    sc = spark.sparkContext
    description = uuid.uuid4().hex
    sc.setJobDescription(description)
    try:
        action()
    finally:
        sc.setJobDescription(None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jvm = sc._jvm
    status_store = sc._jsc.sc().statusStore()
    complete_status = jvm.org.apache.spark.status.api.v1.StageStatus.COMPLETE
    stages = status_store.stageList(
        [complete_status], False, False, sc._gateway.new_array(jvm.double, 0), []
    )
    to_dot = jvm.org.apache.spark.ui.scope.RDDOperationGraph.makeDotFile
    return [
        StageMetrics(
            to_dot(status_store.operationGraphForStage(stage.stageId())),
            stage.numCompleteTasks(),
            stage.inputRecords(),
            stage.shuffleWriteRecords(),
        )
        for stage in map(stages.apply, range(stages.size()))
        if stage.description().contains(description)
    ]


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Corrupt the files for the duration of a ``with`` block so that any attempt to read them fails."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(b"?" * len(content))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def _normalize_row(row: tuple) -> tuple:
    return tuple(
        "NaN" if value != value else tuple(value) if isinstance(value, list) else value
        for value in row
    )


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order. Floats use a small tolerance."""
    actual_counts, expected_counts = (
        Counter(
            map(
                _normalize_row,
                collect_rows(rows) if isinstance(rows, DataFrame) else rows,
            )
        )
        for rows in (actual, expected)
    )
    extra, missing = (
        sorted(diff.elements(), key=_sort_key)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert len(extra) == len(
        missing
    ), f"unexpected: {extra[:5]}; missing: {missing[:5]}"
    for left, right in zip(extra, missing):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} != {right}"


def _format_field(field: pa.Field) -> str:
    return (
        f"{field.name} {field.type.value_type}[]"
        if pa.types.is_list(field.type)
        else f"{field.name} {field.type}"
    )


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the SQL query result."""
    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    actual_schema, expected_schema = (
        list(map(_format_field, table.schema)) for table in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))
