"""Builders for small input tables. Defaults let each test specify only the values relevant to it."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from dockcast.sources.schemas import SCHEMAS


def jan(day: int) -> date:
    """Return a date in January 2024. The default run is on Friday the 19th and samples the 8th to the 14th."""
    return date(2024, 1, day)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_forecast_row(
    target_date: date | None, metric_value: float | None, **others
) -> dict:
    defaults = dict(
        region="R1",
        org="O1",
        forecast_date=jan(18),
        warehouse_id="WH0",
        flow="out",
        metric_name="shipments",
    )
    return defaults | dict(target_date=target_date, metric_value=metric_value, **others)


def item(
    shipment_id: int | None,
    ship_day: date | None,
    ship_option: str | None = "std",
    **others,
) -> dict:
    defaults = dict(
        package_id=1, warehouse_id="WH0", ship_method="ground", region_id=1, entity_id=1
    )
    defaults["loaded_at"] = at(f"{ship_day or jan(1)} 20:00")
    return defaults | dict(
        shipment_id=shipment_id, ship_day=ship_day, ship_option=ship_option, **others
    )


def packages(ship_day: date, warehouse_id: str = "WH0", **counts: int) -> list[dict]:
    """Build the given number of single-item packages for each ship option."""
    options = [option for option, count in counts.items() for _ in range(count)]
    return [
        item(shipment_id, ship_day, option, warehouse_id=warehouse_id)
        for shipment_id, option in enumerate(options)
    ]


def option(ship_option: str | None, group_name: str | None, **others) -> dict:
    defaults = dict(region_id=1, entity_id=1, group_type="outbound")
    return defaults | dict(ship_option=ship_option, group_name=group_name, **others)


def routed(cutoff: str | None, nb_packages: int | None, **others) -> dict:
    defaults = dict(
        run_title="run-a", scenario_id="scenario", carrier="C1", sort_code="S1"
    )
    return defaults | dict(
        cutoff_ts=cutoff and at(cutoff), nb_packages=nb_packages, **others
    )


def logged_run(run_id: int, run_title: str, **others) -> dict:
    defaults = dict(
        org="O1", warehouse_id="WH0", entity_id=1, run_date=jan(19), horizon_days=3
    )
    return defaults | dict(run_id=run_id, run_title=run_title, **others)


def make_file_lines(
    file_name: str, *lines: str | None, received: str = "2024-01-18 08:00"
) -> list[dict]:
    numbered_lines = enumerate(lines, start=1)
    return [
        dict(
            file_name=file_name,
            line_no=line_no,
            received_at=at(received),
            line_text=text,
        )
        for line_no, text in numbered_lines
    ]


OPTIONS = [
    option("std", "STANDARD"),
    option("next", "PREMIUM-NEXT"),
    option("same", "PREMIUM-SAME"),
    option("two", "PREMIUM-TWO"),
    option("eco", "ECONOMY"),
    option("odd", "OTHER"),
]


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def make_source(spark: SparkSession, **rows: list[dict]) -> dict[str, DataFrame]:
    """Build DataFrames keyed by table name. ``option_groups`` defaults to ``OPTIONS``."""
    return {
        name: make_df(spark, name, table_rows)
        for name, table_rows in ({"option_groups": OPTIONS} | rows).items()
    }


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write every input table to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
