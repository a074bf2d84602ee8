"""Build network-wide demand plans, allocating each warehouse's forecast by its own mix.

``forecasts`` is the output of ``forecast.get_latest_vintages``: one row per run date, series and target date.
The mix table grows with the network and many orgs forecast the same hub, so the join uses the skew-aware
``lookup_join``.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    datediff,
    desc,
    explode,
    expr,
    grouping,
    inline,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    weekday,
)

from dockcast.functions.columns import first_matching_rule
from dockcast.functions.dates import sample_day
from dockcast.functions.quantities import allocate_packages, ratio, sum_where
from dockcast.horizon import demand_days, sample_days, sample_week
from dockcast.operators.forecast import get_latest_vintages, sum_by_warehouse
from dockcast.operators.joins import lookup_join
from dockcast.operators.mix import pack_mixes, share_within
from dockcast.operators.shipments import WAREHOUSE_DAY_KEY
from dockcast.session import materialize

PLAN_KEY = ["warehouse", "target_date", "sog"]

_WAREHOUSE_SLICE_COLUMNS = ["region", "org", "flow"]


def allocate_by_mix(df: DataFrame) -> DataFrame:
    """Explode the ``mix`` array into one row per group, with its ``sog`` and allocated ``nb_packages``."""
    packages = allocate_packages("metric_value", ratio("sub_total", "day_total"))
    return df.select("*", inline("mix")).drop("mix").withColumn("nb_packages", packages)


def _pack_nonempty_mixes(counts: DataFrame, key_cols: list[str]) -> DataFrame:
    return pack_mixes(counts, key_cols).filter(col("day_total") > 0)


def allocate_by_own_mix(forecasts: DataFrame, history: DataFrame) -> DataFrame:
    """Allocate each forecast by its warehouse's mix on the sample day, dropping it if that day has no packages."""
    keyed_forecasts = forecasts.withColumn(
        "ship_day", sample_day("target_date", "run_date")
    )
    mixes = _pack_nonempty_mixes(history, WAREHOUSE_DAY_KEY)
    return allocate_by_mix(
        lookup_join(
            keyed_forecasts,
            mixes,
            WAREHOUSE_DAY_KEY,
            spread_by=_WAREHOUSE_SLICE_COLUMNS,
        )
    )


def build_own_mix_plan(forecasts: DataFrame, history: DataFrame) -> DataFrame:
    """Sum the rounded allocations per warehouse, target date and group."""
    return (
        allocate_by_own_mix(forecasts, history)
        .groupBy(*PLAN_KEY)
        .agg(F.sum("nb_packages").alias("nb_packages"))
    )


def build_fallback_plan(
    forecasts: DataFrame, history: DataFrame, *, run_date: date, horizon_days: int
) -> DataFrame:
    """Build the own-mix plan, falling back to the warehouse's latest earlier week and then to the network mix."""
    sample_dates = sample_days(run_date, horizon_days)
    is_sample_weekday = weekday("ship_day").isin(
        [day.weekday() for day in sample_dates]
    )
    candidates = history.filter(
        is_sample_weekday & (col("ship_day") <= sample_week(run_date)[-1])
    )
    counts = materialize(
        candidates.select(*WAREHOUSE_DAY_KEY, "option_group", "sub_total")
    )

    mix_struct = struct(col("ship_day").alias("mix_day"), "mix", "day_total")
    latest_own_mixes = (
        _pack_nonempty_mixes(counts, WAREHOUSE_DAY_KEY)
        .groupBy("warehouse", sample_day("ship_day", lit(run_date)).alias("sample_day"))
        .agg(max_by(mix_struct, "ship_day").alias("own"))
    )
    network_counts = counts.filter(col("ship_day").isin(sample_dates)).groupBy(
        "ship_day", "option_group"
    )
    network_mixes = _pack_nonempty_mixes(
        network_counts.agg(F.sum("sub_total").alias("sub_total")), ["ship_day"]
    )
    network_lookup = network_mixes.select(
        col("ship_day").alias("sample_day"), mix_struct.alias("network")
    )

    keyed_forecasts = forecasts.withColumn(
        "sample_day", sample_day("target_date", "run_date")
    )
    joined_df = lookup_join(
        keyed_forecasts,
        latest_own_mixes,
        ["warehouse", "sample_day"],
        "left",
        spread_by=_WAREHOUSE_SLICE_COLUMNS,
    )
    joined_df = joined_df.join(
        broadcast(network_lookup), "sample_day", "left"
    )  # At most seven rows.
    source_rules = {
        "network": col("own").isNull(),
        "own": col("own.mix_day") == col("sample_day"),
    }
    resolved_df = joined_df.withColumns(
        {
            "mix_source": first_matching_rule(source_rules, "earlier"),
            "chosen": coalesce("own", "network"),
        }
    ).select("warehouse", "target_date", "metric_value", "mix_source", "chosen.*")
    total = F.sum("nb_packages").alias("nb_packages")
    return (
        allocate_by_mix(resolved_df)
        .groupBy(*PLAN_KEY, "mix_source", "mix_day")
        .agg(total)
    )


def build_exact_total_plan(
    forecasts: DataFrame, history: DataFrame, *, run_date: date
) -> DataFrame:
    """Allocate whole packages by the largest remainder method, so groups sum to each warehouse-day's forecast.

    Quotas are exact fractions computed with 38-digit integers. Ties on the remainder go to the larger group,
    then to the label that sorts first, with the null group last.
    """
    demand = sum_by_warehouse(forecasts).withColumn(
        "ship_day", sample_day("target_date", lit(run_date))
    )
    quotas = (
        demand.join(history.filter(col("day_total") > 0), WAREHOUSE_DAY_KEY)
        .withColumn(
            "numerator",
            col("forecast_packages").cast("decimal(19,0)") * col("sub_total"),
        )
        .withColumns(
            {
                "floor": expr("numerator div day_total"),
                "remainder": pmod("numerator", "day_total"),
            }
        )
    )
    day_window = Window.partitionBy(*WAREHOUSE_DAY_KEY, "target_date")
    remainder_window = day_window.orderBy(
        desc("remainder"), desc("sub_total"), asc_nulls_last("option_group")
    )
    unallocated = col("forecast_packages") - F.sum("floor").over(day_window)
    return quotas.select(
        "warehouse",
        "target_date",
        col("option_group").alias("sog"),
        "forecast_packages",
        (
            col("floor")
            + (row_number().over(remainder_window) <= unallocated).cast("long")
        ).alias("nb_packages"),
    )


def roll_up_allocations(allocations: DataFrame) -> DataFrame:
    """Roll up packages and shares per target date and group to the warehouse, org, region and network levels."""
    hierarchy_cols = ["region", "org", "warehouse"]
    key_cols = ["target_date", "sog"]
    grouping_sets = [
        [*hierarchy_cols[:depth], *key_cols] for depth in range(len(hierarchy_cols) + 1)
    ]
    rollup_col_by_tier = {"network": "region", "region": "org", "org": "warehouse"}
    tier = first_matching_rule(
        {name: grouping(column) == 1 for name, column in rollup_col_by_tier.items()},
        "warehouse",
    )
    totals = allocations.groupingSets(grouping_sets, *hierarchy_cols, *key_cols).agg(
        tier.alias("tier"), F.sum("nb_packages").alias("nb_packages")
    )
    share = share_within("nb_packages", ["tier", *hierarchy_cols, "target_date"])
    return totals.select(
        "tier", *hierarchy_cols, *key_cols, "nb_packages", share.alias("share")
    )


def compute_plan_changes(
    forecast: DataFrame,
    history: DataFrame,
    *,
    old_run_date: date,
    new_run_date: date,
    horizon_days: int
) -> DataFrame:
    """Return the rows that differ between the own-mix plans of two run dates, computing both in one pass."""
    run_dates = sorted({old_run_date, new_run_date})
    target_dates = sorted(
        {day for run_date in run_dates for day in demand_days(run_date, horizon_days)}
    )
    sample_dates = sorted(
        {day for run_date in run_dates for day in sample_days(run_date, horizon_days)}
    )
    forecast_by_run = (
        forecast.filter(col("target_date").isin(target_dates))
        .withColumn("run_date", explode(lit(run_dates)))
        .filter(datediff("target_date", "run_date").between(0, horizon_days))
    )
    allocations = allocate_by_own_mix(
        get_latest_vintages(forecast_by_run),
        history.filter(col("ship_day").isin(sample_dates)),
    )
    comparison_df = allocations.groupBy(*PLAN_KEY).agg(
        sum_where(col("run_date") == old_run_date, "nb_packages").alias("old_packages"),
        sum_where(col("run_date") == new_run_date, "nb_packages").alias("new_packages"),
    )
    old = col("old_packages")
    new = col("new_packages")
    change_kind = first_matching_rule(
        {"added": old.isNull(), "removed": new.isNull()}, "changed"
    )
    return comparison_df.filter(~old.eqNullSafe(new)).select(
        *PLAN_KEY, change_kind.alias("change_kind"), old, new
    )
