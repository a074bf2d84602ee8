"""Compute the release status of each run and format all carrier reports as CSV lines in a single job."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    map_from_entries,
    replace,
    row_number,
    struct,
    transform,
    try_element_at,
    when,
)

from dockcast.functions.columns import first_matching_rule
from dockcast.functions.dates import cutoff_day, cutoff_time, day_label, day_spine
from dockcast.functions.quantities import is_valid_forecast, coalesce_zero
from dockcast.operators.joins import lookup_join
from dockcast.operators.runs import (
    is_report_day,
    get_latest_runs,
    get_returned_attempts,
)

RELEASED = "released"
HELD = "held"
WAITING = "waiting"

_RECORD_KEY = ["carrier", "sort_code", "cpt_time"]


def get_latest_complete_attempts(
    plan_runs: DataFrame, routing_results: DataFrame, *, baseline: str, scenario: str
) -> DataFrame:
    """Return the settings of the latest attempt with routing results for both scenarios, per run title."""
    complete_attempts = get_returned_attempts(
        routing_results, baseline=baseline, scenario=scenario
    ).filter("is_complete")
    return get_latest_runs(plan_runs.join(complete_attempts, "run_id", "left_semi"))


def compute_release_statuses(
    plan_runs: DataFrame,
    current_attempts: DataFrame,
    plans: DataFrame,
    routed_rows: DataFrame,
    *,
    tolerance: float,
) -> DataFrame:
    """Return every logged run title with its current attempt, planned and routed package totals, and ``status``.

    The status is ``waiting`` if the title is missing from ``current_attempts``, ``held`` if the totals differ by more
    than ``tolerance`` times the planned total, and ``released`` otherwise. Negative or implausibly large plan lines
    are excluded from the planned total because they are not expected in the routing results.
    """
    if tolerance < 0:
        raise ValueError(f"tolerance must not be negative, got {tolerance}")
    planned_totals = (
        plans.filter(is_valid_forecast("nb_packages"))
        .groupBy("run_title")
        .agg(F.sum("nb_packages").alias("planned"))
    )
    routed_totals = routed_rows.groupBy("run_id").agg(
        F.sum("nb_packages").alias("routed")
    )
    attempt_totals = current_attempts.join(planned_totals, "run_title", "left").join(
        routed_totals, "run_id", "left"
    )
    total_cols = {
        f"{name}_packages": coalesce_zero(name) for name in ("planned", "routed")
    }
    title_totals = (
        plan_runs.select("run_title")
        .distinct()
        .join(attempt_totals.withColumns(total_cols), "run_title", "left")
    )
    # Use decimals so that a difference exactly at the tolerance is handled consistently for any plan size.
    expected, actual = (col(name).cast("decimal(20)") for name in total_cols)
    exceeds_tolerance = (
        F.abs(actual - expected) > lit(Decimal(str(tolerance))) * expected
    )
    status = first_matching_rule(
        {WAITING: col("run_id").isNull(), HELD: exceeds_tolerance}, RELEASED
    )
    return title_totals.select(
        "run_title",
        status.alias("status"),
        *total_cols,
        "run_id",
        "start_date",
        "horizon_days",
    )


def _format_csv_field(name: str) -> Column:
    text = coalesce(name, lit(""))
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'[,"\r\n]'), quoted).otherwise(text)


def build_report_records(runs: DataFrame, routed_rows: DataFrame) -> DataFrame:
    """Build each run's carrier report as rows of ``run_title``, ``row_index``, ``record_text`` and ``packages``.

    Date columns vary between runs, so records are formatted as strings instead of using Spark's CSV writer. The
    header has a null ``row_index``. Routed rows are aggregated first, so the task that handles a run processes
    only its report records rather than its raw rows.
    """
    cutoff_cols = [
        cutoff_time("cutoff_ts").alias("cpt_time"),
        cutoff_day("cutoff_ts").alias("day"),
    ]
    daily_totals = routed_rows.groupBy(
        "run_id", "carrier", "sort_code", *cutoff_cols
    ).agg(F.sum("nb_packages").alias("packages"))
    setting_cols = ["run_title", "start_date", "horizon_days"]
    report_day_entry = when(is_report_day("day"), struct("day", "packages"))
    report_rows = (
        lookup_join(daily_totals, runs.select("run_id", *setting_cols), ["run_id"])
        .groupBy(*setting_cols, *_RECORD_KEY)
        .agg(
            map_from_entries(collect_list(report_day_entry)).alias("cells"),
            F.sum(report_day_entry["packages"]).alias("packages"),
        )
    )
    days = day_spine("start_date", "horizon_days")
    daily_values = transform(
        days, lambda day: coalesce(try_element_at("cells", day).cast("string"), lit(""))
    )
    records = report_rows.select(
        "run_title",
        (
            row_number().over(Window.partitionBy("run_title").orderBy(*_RECORD_KEY)) - 1
        ).alias("row_index"),
        concat_ws(",", *map(_format_csv_field, _RECORD_KEY), daily_values).alias(
            "record_text"
        ),
        coalesce_zero("packages").alias("packages"),
    )
    header = concat_ws(",", *map(lit, _RECORD_KEY), transform(days, day_label))
    return records.union(runs.select("run_title", lit(None), header, lit(0)))
