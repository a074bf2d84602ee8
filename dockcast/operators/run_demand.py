"""Plan demand for many logged runs in one job, each with its own date, horizon, mix and units factor.

The shipment history is scanned once regardless of the number of runs, and runs that sample the same
warehouse, entity and day share one count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, posexplode_outer

from dockcast.functions.quantities import (
    allocate_packages,
    is_valid_forecast,
    packages_to_units,
    ratio,
    sum_where,
    whole,
)
from dockcast.operators.forecast import drop_exact_duplicates
from dockcast.operators.joins import semi_join_keys, lookup_join
from dockcast.operators.lookups import PACKAGE_ID_COLUMNS
from dockcast.operators.mix import ENTITY_DAY_KEY, count_packages, pack_mixes
from dockcast.operators.network_demand import allocate_by_mix
from dockcast.operators.runs import explode_demand_days, with_mix_scope
from dockcast.session import materialize


def filter_sampled_items(runs: DataFrame, items: DataFrame) -> DataFrame:
    """Return the items sampled by at least one run, without duplicating those sampled by several."""
    sample_keys = materialize(
        with_mix_scope(explode_demand_days(runs)).select(*ENTITY_DAY_KEY).distinct()
    )
    first_day, last_day = sample_keys.agg(F.min("ship_day"), F.max("ship_day")).first()
    return semi_join_keys(
        items.filter(col("ship_day").between(first_day, last_day)),
        sample_keys,
        spread_by=PACKAGE_ID_COLUMNS,
    )


def _with_sampled_mix(run_days: DataFrame, grouped_items: DataFrame) -> DataFrame:
    sampled_items = semi_join_keys(
        grouped_items, run_days.select(*ENTITY_DAY_KEY), spread_by=PACKAGE_ID_COLUMNS
    )
    mixes = pack_mixes(
        count_packages(sampled_items, [*ENTITY_DAY_KEY, "option_group"]), ENTITY_DAY_KEY
    )
    return lookup_join(
        run_days, mixes, ENTITY_DAY_KEY, "left", spread_by=["run_title"]
    ).drop(*ENTITY_DAY_KEY)


def build_run_forecasts(
    runs: DataFrame, forecast: DataFrame, grouped_items: DataFrame
) -> DataFrame:
    """Join each run to the deduplicated forecast rows it plans, adding the sample day's packed mix.

    A run plans every forecast vintage of its org that existed on its run date. ``mix`` is null where
    the sample day has no history.
    """
    settings_cols = ["run_title", "run_date", "org", "units_per_package"]
    run_days = with_mix_scope(explode_demand_days(runs)).select(
        *settings_cols, "target_date", *ENTITY_DAY_KEY
    )
    # Collect the date bounds as literals so both scans can skip files that no run needs.
    first_target, last_target, first_sample, last_sample = run_days.agg(
        F.min("target_date"), F.max("target_date"), F.min("ship_day"), F.max("ship_day")
    ).first()
    run_mixes = _with_sampled_mix(
        run_days,
        grouped_items.filter(col("ship_day").between(first_sample, last_sample)),
    )
    forecasts = drop_exact_duplicates(
        forecast.filter(col("target_date").between(first_target, last_target))
    )
    joined = lookup_join(forecasts, run_mixes, ["org", "target_date"], fans_out=True)
    return joined.filter(col("forecast_date") <= col("run_date"))


def build_run_plans(forecasts: DataFrame) -> DataFrame:
    """Allocate the output of ``build_run_forecasts`` into demand lines."""
    return allocate_by_mix(forecasts).select(
        "run_title",
        "run_date",
        col("warehouse_id").alias("warehouse"),
        "sog",
        "forecast_date",
        "target_date",
        "nb_packages",
        packages_to_units("nb_packages", "units_per_package").alias("units"),
    )


def compute_demand_losses(runs: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Break down each plannable run's forecast into planned packages, packages dropped without a mix, and rounding drift."""
    exploded = forecasts.select("*", posexplode_outer("mix").alias("position", "entry"))
    # The explode repeats each forecast row per group, so count row-level values on the first entry only.
    is_first_entry = col("position").isNull() | (col("position") == 0)
    is_valid = is_valid_forecast("metric_value").eqNullSafe(True)
    has_no_mix = col("day_total").isNull() | (col("day_total") == 0)
    packages = allocate_packages("metric_value", ratio("entry.sub_total", "day_total"))
    run_totals = exploded.groupBy("run_title").agg(
        count_if(is_first_entry).alias("forecast_rows"),
        count_if(is_first_entry & ~is_valid).alias("bad_rows"),
        sum_where(is_first_entry & is_valid, whole("metric_value")).alias(
            "forecast_packages"
        ),
        sum_where(is_first_entry & is_valid & has_no_mix, whole("metric_value")).alias(
            "dropped_packages"
        ),
        sum_where(is_valid, packages).alias("planned_packages"),
        sum_where(is_valid & col("entry.sog").isNull(), packages).alias(
            "ungrouped_packages"
        ),
    )
    plannable_runs = runs.filter(col("horizon_days") >= 0).select("run_title")
    drift = col("planned_packages") + col("dropped_packages") - col("forecast_packages")
    return (
        plannable_runs.join(run_totals, "run_title", "left")
        .fillna(0)
        .withColumn("rounding_drift", drift)
    )
