"""Operators on the planning run log: select the latest attempts and derive the days each run covers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from dockcast.functions.columns import ColumnOrName
from dockcast.functions.dates import (
    date_part,
    day_label,
    day_spine,
    sample_day,
    weekday_name,
)
from dockcast.functions.keys import warehouse_code


def with_defaults(plan_runs: DataFrame) -> DataFrame:
    """Default a null ``start_date`` to the run date and a null ``units_per_package`` to 1."""
    return plan_runs.withColumns(
        {
            "start_date": coalesce("start_date", "run_date"),
            "units_per_package": coalesce("units_per_package", lit(1.0)),
        }
    )


def get_latest_runs(plan_runs: DataFrame) -> DataFrame:
    """Return one row per run title with the settings of its latest attempt and the number of ``attempts``."""
    settings = struct(*(name for name in plan_runs.columns if name != "run_title"))
    by_title = with_defaults(plan_runs).groupBy("run_title")
    latest = by_title.agg(
        max_by(settings, "run_id").alias("settings"), count("*").alias("attempts")
    )
    return latest.select("run_title", "settings.*", "attempts")


def get_returned_attempts(
    routing_results: DataFrame, *, baseline: str, scenario: str
) -> DataFrame:
    """Return each ``run_id`` in the routing results, with ``is_complete`` true if both scenarios are present."""
    matches_scenario = col("scenario_id").eqNullSafe
    is_complete = bool_or(matches_scenario(baseline)) & bool_or(
        matches_scenario(scenario)
    )
    return routing_results.groupBy("run_id").agg(is_complete.alias("is_complete"))


def refused_runs(runs: DataFrame) -> DataFrame:
    """Return the runs that cannot be planned because their horizon is negative."""
    return runs.filter(col("horizon_days") < 0)


def explode_demand_days(runs: DataFrame) -> DataFrame:
    """Explode each run into one row per demand day, adding ``day_offset``, ``target_date`` and ``sample_day``."""
    demand_days = day_spine("run_date", col("horizon_days") + 1)
    run_days = runs.select(
        "*", posexplode(demand_days).alias("day_offset", "target_date")
    )
    return run_days.withColumn("sample_day", sample_day("target_date", "run_date"))


def with_mix_scope(run_days: DataFrame) -> DataFrame:
    """Replace ``warehouse_id`` and ``sample_day`` with the items' join keys, ``warehouse`` and ``ship_day``."""
    normalized = run_days.withColumn("warehouse", warehouse_code("warehouse_id")).drop(
        "warehouse_id"
    )
    return normalized.withColumnRenamed("sample_day", "ship_day")


def explode_report_days(runs: DataFrame) -> DataFrame:
    """Explode each row into one row per ``report_day`` of its run."""
    return runs.withColumn(
        "report_day", explode(day_spine("start_date", "horizon_days"))
    )


def is_report_day(day: ColumnOrName) -> Column:
    """Return whether ``day`` falls within the report date range of the row's run."""
    offset = datediff(day, "start_date")
    return (offset >= 0) & (offset < col("horizon_days"))


def build_planning_calendar(plan_runs: DataFrame) -> DataFrame:
    """List every attempt's demand days. The last day has no report label because the report is one day shorter."""
    report_day = date_add("start_date", col("day_offset"))
    return explode_demand_days(with_defaults(plan_runs)).select(
        "run_id",
        "day_offset",
        "target_date",
        date_part("target_date", "d").alias("day_text"),
        date_part("target_date", "m").alias("month_text"),
        date_part("target_date", "y").alias("year_text"),
        "sample_day",
        weekday_name("sample_day").alias("weekday_name"),
        when(is_report_day(report_day), day_label(report_day)).alias("report_label"),
    )
