"""Carrier reports across logged runs. ``runs`` has one row per title, as returned by ``runs.get_latest_runs``.

Routed rows are aggregated per day before being joined to their run, and the lookup join handles
the skew from a network-wide run with many lanes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    date_add,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from dockcast.functions.columns import first_matching_rule
from dockcast.functions.dates import cutoff_day, cutoff_time, day_label
from dockcast.functions.quantities import coalesce_zero, sum_where
from dockcast.operators.carriers import LANE_KEY, with_run_settings
from dockcast.operators.joins import lookup_join
from dockcast.operators.numbering import with_row_index
from dockcast.operators.runs import is_report_day, explode_report_days

ORG_DAY_KEY = ["org", "cutoff_day"]
RUN_ORDER_COLUMNS = ["run_date", "run_id"]


def _sum_by_lane_day(routed: DataFrame, *extra_group_cols: Column) -> DataFrame:
    by_lane_day = routed.groupBy(
        *LANE_KEY, *extra_group_cols, cutoff_day("cutoff_ts").alias("cutoff_day")
    )
    return by_lane_day.agg(F.sum("nb_packages").alias("packages"))


def build_long_format_reports(runs: DataFrame, routed: DataFrame) -> DataFrame:
    """Build every run's carrier report with one row per key and report day; ``packages`` is null for missing values."""
    daily_totals = with_run_settings(
        _sum_by_lane_day(routed, cutoff_time("cutoff_ts").alias("cpt_time")), runs
    )
    # At most one entry per report day. Keys that only occur outside the report days get an empty map.
    report_entries = collect_list(
        when(is_report_day("cutoff_day"), struct("cutoff_day", "packages"))
    )
    by_report_key = daily_totals.groupBy(
        *LANE_KEY, "cpt_time", "run_date", "start_date", "horizon_days"
    )
    return explode_report_days(
        by_report_key.agg(map_from_entries(report_entries).alias("by_day"))
    ).select(
        *LANE_KEY,
        "run_date",
        "cpt_time",
        day_label("report_day").alias("day_label"),
        try_element_at("by_day", "report_day").alias("packages"),
    )


def compute_report_coverage(
    runs: DataFrame, routed: DataFrame, *, baseline: str, scenario: str
) -> DataFrame:
    """Return, per run title, whether both scenarios have routing results and how much volume the report excludes."""
    is_scenario = col("scenario_id").eqNullSafe(scenario)
    routed_with_title = routed.filter(col("run_title").isNotNull())
    daily_totals = routed_with_title.groupBy(
        "run_title", cutoff_day("cutoff_ts").alias("cutoff_day")
    ).agg(
        sum_where(is_scenario, "nb_packages").alias("packages"),
        bool_or(is_scenario).alias("has_scenario"),
        bool_or(col("scenario_id").eqNullSafe(baseline)).alias("has_baseline"),
    )
    status_rules = {
        "unlogged": F.max("attempts").isNull(),
        "not_routed": bool_or("has_scenario").isNull(),
        "no_scenario": ~bool_or("has_scenario"),
        "no_baseline": ~bool_or("has_baseline"),
    }
    is_undated = col("cutoff_day").isNull()
    is_reported = is_report_day("cutoff_day").eqNullSafe(True)
    by_title = daily_totals.join(runs, "run_title", "full").groupBy("run_title")
    return by_title.agg(
        coalesce_zero(F.max("attempts")).alias("attempts"),
        first_matching_rule(status_rules, "complete").alias("status"),
        coalesce_zero(sum_where(is_reported, "packages")).alias("reported_packages"),
        coalesce_zero(sum_where(~is_reported & ~is_undated, "packages")).alias(
            "outside_packages"
        ),
        coalesce_zero(sum_where(is_undated, "packages")).alias("undated_packages"),
    )


def _pair_consecutive_runs(runs: DataFrame) -> DataFrame:
    """Pair each run with its org's ``previous_title`` and the date range that both reports cover.

    Self-joins on a global row index so that an org with many runs is range-partitioned. A window
    partitioned by org would put all of its runs in one task.
    """
    last_day = date_add("start_date", greatest("horizon_days", lit(0)) - 1)
    sorted_runs = runs.orderBy("org", *RUN_ORDER_COLUMNS)
    indexed_runs = with_row_index(
        sorted_runs.select("org", "run_title", "start_date", last_day.alias("last_day"))
    )
    previous_struct = struct("run_title", "start_date", "last_day").alias("before")
    previous_runs = indexed_runs.select(
        (col("row_index") + 1).alias("row_index"), "org", previous_struct
    )
    return indexed_runs.join(previous_runs, ["row_index", "org"]).select(
        col("run_title").alias("later_title"),
        col("before.run_title").alias("previous_title"),
        greatest("start_date", "before.start_date").alias("first_day"),
        least("last_day", "before.last_day").alias("last_day"),
    )


def compute_run_changes(runs: DataFrame, routed: DataFrame) -> DataFrame:
    """Return the lanes and days on which a run's package count differs from its org's previous routed run."""
    run_pairs = _pair_consecutive_runs(
        runs.join(routed.select("run_title").distinct(), "run_title")
    )
    exploded_pairs = run_pairs.withColumn(
        "run_title", explode(array("later_title", "previous_title"))
    )
    overlap_totals = with_run_settings(_sum_by_lane_day(routed), exploded_pairs).filter(
        col("cutoff_day").between(col("first_day"), col("last_day"))
    )
    is_later = col("run_title") == col("later_title")
    comparison = overlap_totals.groupBy(
        "later_title", "carrier", "sort_code", "cutoff_day", "previous_title"
    ).agg(
        coalesce_zero(sum_where(~is_later, "packages")).alias("previous_packages"),
        coalesce_zero(sum_where(is_later, "packages")).alias("packages"),
    )
    return comparison.filter(
        col("packages") != col("previous_packages")
    ).withColumnRenamed("later_title", "run_title")


def sum_reported_lanes(runs: DataFrame, routed: DataFrame) -> DataFrame:
    """Sum each run's packages per carrier, sort code and report day, keeping the run's org, date and ID."""
    lanes = with_run_settings(_sum_by_lane_day(routed), runs).filter(
        is_report_day("cutoff_day")
    )
    packages = coalesce_zero("packages").alias("packages")
    return lanes.select(
        *ORG_DAY_KEY, "carrier", "sort_code", "run_title", packages, *RUN_ORDER_COLUMNS
    )


def get_latest_outlook(
    lanes: DataFrame, existing_outlook: DataFrame | None = None
) -> DataFrame:
    """Return the latest run's ``sum_reported_lanes`` rows for each org and day.

    Days for which ``existing_outlook`` already has a newer run are omitted.
    """
    candidates = (
        lanes
        if existing_outlook is None
        else lanes.unionByName(existing_outlook, allowMissingColumns=True)
    )
    latest_run_ids = candidates.groupBy(*ORG_DAY_KEY).agg(
        F.max(struct(*RUN_ORDER_COLUMNS))["run_id"].alias("run_id")
    )
    latest_lanes = lookup_join(
        lanes,
        latest_run_ids,
        [*ORG_DAY_KEY, "run_id"],
        "left_semi",
        spread_by=["carrier", "sort_code"],
    )
    return latest_lanes.select(*lanes.columns)
