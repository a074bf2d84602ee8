"""Track changes to each lane's cut-off times across run dates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    datediff,
    lag,
    lead,
    ltrim,
    row_number,
    sort_array,
)

from dockcast.functions.dates import cutoff_day, cutoff_time
from dockcast.operators.carriers import with_run_settings

_ORG_LANE_KEY = ["org", "carrier", "sort_code"]


def build_timetable_history(runs: DataFrame, routed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of ``cutoff_times`` per org, carrier and sort code.

    A run date's timetable is the set of cut-off times on its demand days, which has at most 1,440 entries.
    Run dates without rows do not end a validity interval.
    """
    routed_with_lane = routed.filter(
        col("carrier").isNotNull() & (col("sort_code") != "")
    )
    day = cutoff_day("cutoff_ts").alias("day")
    time = ltrim(cutoff_time("cutoff_ts")).alias("time")
    departures = routed_with_lane.select(
        "run_title", "carrier", "sort_code", day, time
    ).distinct()
    timetables = (
        with_run_settings(
            departures, runs.select("run_title", "org", "run_date", "horizon_days")
        )
        .filter(datediff("day", "run_date").between(0, col("horizon_days")))
        .groupBy(*_ORG_LANE_KEY, "run_date")
        .agg(sort_array(collect_set("time")).alias("cutoff_times"))
    )
    lane_window = Window.partitionBy(*_ORG_LANE_KEY)
    date_window = lane_window.orderBy("run_date")
    changes = timetables.withColumns(
        {
            "is_new": ~lag("cutoff_times")
            .over(date_window)
            .eqNullSafe(col("cutoff_times")),
            "dates_left": count("*").over(lane_window)
            - row_number().over(date_window)
            + 1,
        }
    ).filter("is_new")
    return changes.select(
        *_ORG_LANE_KEY,
        col("run_date").alias("valid_from"),
        lead("run_date").over(date_window).alias("replaced_on"),
        "cutoff_times",
        (col("dates_left") - lead("dates_left", default=0).over(date_window)).alias(
            "run_dates"
        ),
    )
