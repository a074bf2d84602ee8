"""Compute dock and vehicle load per departure, defined as a run, carrier and sort code at one cut-off minute.

Rows are pre-aggregated per minute before running totals are computed, and no running total spans more than
a week, so window size is bounded regardless of how many rows a run or lane has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    date_add,
    desc,
    explode,
    greatest,
    least,
    lit,
    percentile_approx,
    row_number,
    sequence,
    struct,
    weekday,
)

from dockcast.functions.dates import (
    cutoff_day,
    cutoff_minute,
    minute_of_day,
    week_start,
)
from dockcast.functions.quantities import coalesce_zero, ratio, sum_where
from dockcast.operators.carriers import LANE_KEY, pivot_scenarios

_MINUTES_PER_DAY = 24 * 60
_ROLLING_WINDOW_MINUTES = 120


def compute_departure_loads(routed: DataFrame) -> DataFrame:
    """Sum ``packages`` per departure. Only the sort code may be null."""
    valid_rows = routed.dropna(
        subset=["run_title", "carrier", "cutoff_ts", "nb_packages"]
    )
    by_departure = valid_rows.groupBy(
        *LANE_KEY, cutoff_minute("cutoff_ts").alias("cutoff_minute")
    )
    return by_departure.agg(F.sum("nb_packages").alias("packages"))


def get_top_departures(loads: DataFrame, *, places: int = 3) -> DataFrame:
    """Return the top departures by load for each run and carrier, with their share of the carrier's packages.

    The total is a separate aggregate so that Spark can keep only the top ``places`` rows in each task
    before shuffling; a window sum would need all of a carrier's departures in one task.
    """
    carrier_key = ["run_title", "carrier"]
    rank_window = Window.partitionBy(*carrier_key).orderBy(
        desc("packages"), "cutoff_minute", asc_nulls_last("sort_code")
    )
    top_departures = loads.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= places
    )
    totals = loads.groupBy(*carrier_key).agg(F.sum("packages").alias("total"))
    return top_departures.join(totals, carrier_key).select(
        *carrier_key,
        "place",
        "sort_code",
        "cutoff_minute",
        "packages",
        ratio("packages", "total").alias("carrier_share"),
    )


def estimate_load_quantiles(
    loads: DataFrame, *, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile load per carrier and weekday, in bounded memory."""
    quantiles = percentile_approx("packages", [0.5, 0.9, 0.99], round(1 / rank_error))
    return loads.groupBy("carrier", weekday("cutoff_minute").alias("weekday_no")).agg(
        count("*").alias("departures"),
        F.max("packages").alias("max_load"),
        *(quantiles[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])),
    )


def compute_load_curve(routed: DataFrame) -> DataFrame:
    """Compute the packages due per run and cut-off minute, with a daily running total and a rolling two-hour sum.

    Windows are partitioned by run and day. The last two hours of each day are also copied into the next day's
    partition, where they have negative minute offsets and contribute only to the rolling sum.
    """
    valid_rows = routed.filter(
        col("run_title").isNotNull() & col("cutoff_ts").isNotNull()
    )
    minute_totals = valid_rows.groupBy(
        "run_title", cutoff_minute("cutoff_ts").alias("cutoff_minute")
    ).agg(coalesce_zero(F.sum("nb_packages")).alias("packages"))
    overlaps_next_day = (
        minute_of_day("cutoff_minute") > _MINUTES_PER_DAY - _ROLLING_WINDOW_MINUTES
    )
    with_overlap = minute_totals.withColumn(
        "lent", explode(sequence(lit(0), overlaps_next_day.cast("int")))
    ).withColumns(
        {
            "day": date_add(cutoff_day("cutoff_minute"), col("lent")),
            "minute": minute_of_day("cutoff_minute") - col("lent") * _MINUTES_PER_DAY,
        }
    )
    day_window = Window.partitionBy("run_title", "day").orderBy("minute")
    full_day_window = day_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_same_day = col("lent") == 0
    same_day_packages = sum_where(is_same_day, "packages")
    with_totals = with_overlap.withColumns(
        {
            "due_so_far": same_day_packages.over(day_window),
            "day_total": same_day_packages.over(full_day_window),
            "two_hour_packages": F.sum("packages").over(
                day_window.rangeBetween(1 - _ROLLING_WINDOW_MINUTES, 0)
            ),
        }
    )
    due_share = ratio("due_so_far", "day_total").alias("due_share")
    return with_totals.filter(is_same_day).select(
        "run_title",
        "cutoff_minute",
        "packages",
        "due_so_far",
        due_share,
        "two_hour_packages",
    )


def _compute_opening_backlogs(departures: DataFrame) -> DataFrame:
    """Compute each lane-week's opening backlog from weekly aggregates, omitting weeks that have none."""
    weekly = departures.groupBy("lane_week").agg(
        F.sum(col("demand") - col("booked")).alias("net"),
        F.min("excess").alias("lowest"),
    )
    preceding_weeks = (
        Window.partitionBy("lane")
        .orderBy("week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_carryover = weekly.select("*", "lane_week.*").withColumn(
        "carried", coalesce_zero(F.sum("net").over(preceding_weeks))
    )
    opening_backlog = col("carried") - least(
        F.min(col("carried") + col("lowest")).over(preceding_weeks), lit(0)
    )
    return with_carryover.select("lane_week", opening_backlog.alias("opening")).filter(
        col("opening") > 0
    )


def backlog(routed: DataFrame, *, baseline: str, scenario: str) -> DataFrame:
    """Compute each lane's backlog per departure, using the baseline as booked capacity and the scenario as demand.

    The recurrence ``backlog = max(0, previous + demand - booked)`` has a closed form: the cumulative excess
    of demand over bookings, minus its running minimum (capped at 0). The computation is partitioned by
    week, so even the longest lane is spread over many tasks.
    """
    minute = cutoff_minute("cutoff_ts").alias("cutoff_minute")
    departures = pivot_scenarios(
        routed, minute, baseline=baseline, scenario=scenario
    ).select(
        struct(
            struct(*LANE_KEY).alias("lane"), week_start("cutoff_minute").alias("week")
        ).alias("lane_week"),
        "cutoff_minute",
        greatest("baseline_packages", lit(0)).alias("booked"),
        greatest("scenario_packages", lit(0)).alias("demand"),
    )
    week_window = Window.partitionBy("lane_week").orderBy("cutoff_minute")
    cumulative_window, preceding_rows = (
        week_window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    with_excess = departures.withColumn(
        "excess", F.sum(col("demand") - col("booked")).over(cumulative_window)
    )
    with_opening = with_excess.withColumn(
        "lowest", F.min("excess").over(preceding_rows)
    ).join(_compute_opening_backlogs(with_excess), "lane_week", "left")
    # A positive balance is backlog; a negative balance is unused booked capacity.
    balance = col("excess") - least("lowest", -coalesce_zero("opening"))
    return with_opening.select(
        "lane_week.lane.*",
        "cutoff_minute",
        "booked",
        "demand",
        (col("booked") + least(balance, lit(0))).alias("loaded"),
        greatest(balance, lit(0)).alias("backlog"),
    )
