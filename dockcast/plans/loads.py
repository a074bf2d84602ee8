"""Ingestion jobs that validate, quarantine, store and merge raw rows and text lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from dockcast.operators import network_demand, shipments
from dockcast.plans.inputs import Inputs
from dockcast.session import resolve_output_dir
from dockcast.settings import DEFAULT_RUN, RunSettings
from dockcast.sources.lines import (
    LINE_KEY,
    deduplicate_lines,
    parse_demand_lines,
    parse_forecast_lines,
)
from dockcast.sources.schemas import STATUS_OK
from dockcast.sources.tables import Source
from dockcast.stores.demand import DemandTable
from dockcast.stores.forecast import ForecastTable
from dockcast.stores.history import TARGET_FILE_BYTES, ShipmentHistory
from dockcast.stores.keyed import ValidatedTable


def forecast_feed_load(
    spark: SparkSession,
    source: Source,
    run: RunSettings = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Parse forecast export lines into the ``forecast_lines`` table and return each line's status and values.

    Invalid lines are quarantined with their raw text. Reloading a file is idempotent.
    """
    table = ValidatedTable(
        spark, resolve_output_dir(spark, output_dir, "forecast_lines"), LINE_KEY
    )
    table.load(
        parse_forecast_lines(
            deduplicate_lines(Inputs(spark, source, run).table("forecast_feed"))
        )
    )
    return table.read().drop("received_at", "line_text", "area")


def forecast_feed_upsert(
    spark: SparkSession,
    source: Source,
    run: RunSettings = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert new and corrected export lines into the ``forecast`` table, initialized from the forecast input."""
    inputs = Inputs(spark, source, run)
    valid_lines_df = parse_forecast_lines(inputs.table("forecast_feed")).filter(
        col("status") == STATUS_OK
    )
    table = ForecastTable(spark, resolve_output_dir(spark, output_dir, "forecast"))
    if not table.exists():
        table.start_from(inputs.table("forecast"))
    table.merge(valid_lines_df)
    return table.read().withColumn("source_file", col("line.file_name")).drop("line")


def demand_file_import(
    spark: SparkSession,
    source: Source,
    run: RunSettings = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Parse manual demand files into the ``demand_lines`` table and return each line's status and values.

    Lines that are invalid for the routing system are quarantined with their raw text.
    """
    table = ValidatedTable(
        spark, resolve_output_dir(spark, output_dir, "demand_lines"), LINE_KEY
    )
    table.load(
        parse_demand_lines(
            Inputs(spark, source, run).table("manual_demand"), run.labels.values()
        )
    )
    return table.read().drop("line_text", "area")


def demand_table_upsert(
    spark: SparkSession,
    source: Source,
    run: RunSettings = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert the own-mix plan into the manually maintained ``demand_table``, replacing entire warehouse-days."""
    inputs = Inputs(spark, source, run)
    plan_df = network_demand.build_own_mix_plan(
        inputs.current_demand(), inputs.sampled_history()
    )
    table = DemandTable(spark, resolve_output_dir(spark, output_dir, "demand_table"))
    if not table.exists():
        lines_df = parse_demand_lines(
            inputs.table("manual_demand"), run.labels.values()
        )
        table.start_from(lines_df.filter(col("status") == STATUS_OK))
    table.merge(plan_df)
    return table.read()


def shipment_history_load(
    spark: SparkSession,
    source: Source,
    run: RunSettings = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Load shipment items into ``shipment_history``, partitioned by ship day; return row counts per day and status.

    Invalid rows are quarantined unchanged. A load overwrites only the ship day partitions present
    in its input, in both the history and the quarantine.
    """
    table_dir = resolve_output_dir(spark, output_dir, "shipment_history")
    table = ValidatedTable(spark, table_dir, ["ship_day"], partition_by=["ship_day"])
    table.load(
        shipments.with_status(Inputs(spark, source, run).table("shipment_items"))
    )
    by_day_and_status = table.read().groupBy("ship_day", "status")
    return by_day_and_status.agg(
        count("*").alias("item_rows"),
        count_distinct("warehouse_id").alias("warehouses"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def shipment_history_retention(
    spark: SparkSession,
    source: Source,
    run: RunSettings = DEFAULT_RUN,
    output_dir: str | None = None,
    archive_dir: str | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Load new items into ``live_history``, archive the days that runs no longer sample, and compact small files.

    Only valid items are loaded. Returns totals read back from the live and archive tables. The job is idempotent
    and safe to rerun after an interruption.
    """
    output_dir = output_dir or resolve_output_dir(spark, None, "run")
    archive_dir = archive_dir or resolve_output_dir(
        spark, output_dir, "archived_history"
    )
    history = ShipmentHistory(
        spark, resolve_output_dir(spark, output_dir, "live_history"), archive_dir
    )
    history.load(shipments.accepted(Inputs(spark, source, run).table("shipment_items")))
    history.maintain(run.run_date, file_bytes=file_bytes)
    return history.totals()
