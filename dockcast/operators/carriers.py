"""Report on the routing system's output per carrier, sort code and day."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from dockcast.functions.dates import cutoff_day, cutoff_time, day_column_name
from dockcast.functions.quantities import coalesce_zero, ratio, sum_where
from dockcast.operators.joins import lookup_join
from dockcast.operators.lookups import with_carrier
from dockcast.operators.mix import count_packages

LANE_KEY = ["run_title", "carrier", "sort_code"]


def filter_by_scenario(routed: DataFrame, scenario: str) -> DataFrame:
    """Return the rows for one scenario across all runs."""
    return routed.filter(col("scenario_id") == scenario)


def filter_by_run(routed: DataFrame, *, title: str, scenario: str) -> DataFrame:
    """Return the rows for one scenario of one run."""
    return filter_by_scenario(routed, scenario).filter(col("run_title") == title)


def with_run_settings(routed: DataFrame, runs: DataFrame) -> DataFrame:
    """Join raw or aggregated routed rows to ``runs`` on run title. A large run is spread over many tasks to avoid skew."""
    return lookup_join(routed, runs, ["run_title"])


def compute_run_totals(routed: DataFrame) -> DataFrame:
    """Compute control totals per run and scenario, for reconciling an extract with its source."""
    return routed.groupBy("run_title", "scenario_id").agg(
        count("*").alias("row_count"),
        count_distinct("sort_code").alias("sort_codes"),
        F.sum("nb_packages").alias("packages"),
        F.min("cutoff_ts").alias("first_cutoff"),
        F.max("cutoff_ts").alias("last_cutoff"),
    )


def pivot_packages_by_day(
    routed: DataFrame, days: Sequence[date], also_by: Sequence[str] = ()
) -> DataFrame:
    """Sum packages per carrier, sort code and cut-off time, with one column for each of ``days``.

    A cell without rows is null, not 0. Keys that appear only on other days are kept with all cells null,
    so the input must not be filtered by date. Conditional sums need one shuffle; ``pivot`` needs two.
    """
    keys = [
        *also_by,
        "carrier",
        "sort_code",
        cutoff_time("cutoff_ts").alias("cpt_time"),
    ]
    if not days:
        return routed.select(*keys).distinct()
    daily_sums = [
        sum_where(cutoff_day("cutoff_ts") == day, "nb_packages").alias(
            day_column_name(day)
        )
        for day in days
    ]
    return routed.groupBy(*keys).agg(*daily_sums)


def pivot_scenarios(
    routed: DataFrame, period: Column, *, baseline: str, scenario: str
) -> DataFrame:
    """Return ``baseline_packages`` and ``scenario_packages`` per lane and period. Each is null if it has no values."""
    valid_rows = routed.filter(
        col("run_title").isNotNull() & col("cutoff_ts").isNotNull()
    )
    scenario_rows = valid_rows.filter(col("scenario_id").isin(baseline, scenario))
    return scenario_rows.groupBy(*LANE_KEY, period).agg(
        sum_where(col("scenario_id") == baseline, "nb_packages").alias(
            "baseline_packages"
        ),
        sum_where(col("scenario_id") == scenario, "nb_packages").alias(
            "scenario_packages"
        ),
    )


def compute_scenario_differences(
    routed: DataFrame, *, baseline: str, scenario: str
) -> DataFrame:
    """Compute the difference between each run's scenario and its baseline, per carrier, sort code and day."""
    pivoted = pivot_scenarios(
        routed,
        cutoff_day("cutoff_ts").alias("cutoff_day"),
        baseline=baseline,
        scenario=scenario,
    )
    differences = pivoted.withColumn(
        "difference",
        coalesce_zero("scenario_packages") - coalesce_zero("baseline_packages"),
    )
    return differences.withColumn(
        "relative_change", ratio("difference", "baseline_packages")
    )


def compare_routed_to_shipped(
    routed: DataFrame, items: DataFrame, method_groups: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Compare one run's routed packages with the packages actually shipped, per carrier and day."""
    expected = (
        routed.withColumn("report_day", cutoff_day("cutoff_ts"))
        .filter(col("report_day").isin(list(days)))
        .select("carrier", "report_day", "nb_packages")
    )
    items_with_carrier = with_carrier(
        items.filter(col("ship_day").isin(list(days))), method_groups
    )
    shipped = count_packages(
        items_with_carrier, ["carrier", col("ship_day").alias("report_day")]
    )
    by_carrier_day = expected.unionByName(shipped, allowMissingColumns=True).groupBy(
        "carrier", "report_day"
    )
    totals = by_carrier_day.agg(
        coalesce_zero(F.sum("nb_packages")).alias("routed_packages"),
        coalesce_zero(F.sum("sub_total")).alias("shipped_packages"),
    )
    return totals.withColumn(
        "difference", col("routed_packages") - col("shipped_packages")
    )
