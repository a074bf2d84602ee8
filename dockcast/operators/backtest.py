"""Backtest the own-mix plan for every past Monday, using only the data available that morning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    weekday,
)

from dockcast.functions.dates import week_start
from dockcast.functions.quantities import coalesce_zero, sum_where
from dockcast.horizon import validate_horizon
from dockcast.operators.forecast import get_latest_vintages
from dockcast.operators.network_demand import PLAN_KEY, allocate_by_own_mix
from dockcast.operators.shipments import WAREHOUSE_DAY_KEY, filter_with_warehouse_day
from dockcast.session import materialize


def _count_known_and_final_packages(grouped_items: DataFrame) -> DataFrame:
    """Count packages per warehouse-day and group: ``final``, and ``known`` as of the Monday that samples the day.

    Each day is sampled only by the following Monday, so one pass over the items covers every backtest run.
    ``known`` is null if none of the group's items had been loaded by then.
    """
    is_loaded_in_time = col("loaded_at").cast("date") < date_add(
        week_start("ship_day"), 7
    )
    packages = grouped_items.groupBy(
        *WAREHOUSE_DAY_KEY, "option_group", "package_key"
    ).agg(bool_or(is_loaded_in_time).alias("in_time"))
    return packages.groupBy(*WAREHOUSE_DAY_KEY, "option_group").agg(
        count("package_key").alias("final"),
        sum_where(col("in_time"), col("package_key").isNotNull().cast("long")).alias(
            "known"
        ),
    )


def _explode_planning_mondays(df: DataFrame, horizon_days: int) -> DataFrame:
    """Explode each row into one row per Monday (``run_date``) whose horizon includes its ``target_date``."""
    mondays = [
        date_sub(week_start("target_date"), offset_days)
        for offset_days in range(0, horizon_days + 1, 7)
    ]
    exploded = df.withColumn("run_date", explode(array(*mondays)))
    return exploded.filter(datediff("target_date", "run_date") <= horizon_days)


def backtest_monday_plans(
    forecast: DataFrame,
    items: DataFrame,
    grouped_items: DataFrame,
    *,
    horizon_days: int
) -> DataFrame:
    """Compare planned and shipped packages per Monday, warehouse and group, for the days that have a plan.

    ``items`` determines the last day of history; ``grouped_items`` contains the same items with their groups.
    """
    validate_horizon(horizon_days)
    counts = materialize(
        _count_known_and_final_packages(
            filter_with_warehouse_day(grouped_items).filter(
                weekday("ship_day") <= horizon_days
            )
        )
    )
    known_history = counts.filter(col("known").isNotNull()).withColumnRenamed(
        "known", "sub_total"
    )
    last_day = items.agg(F.max("ship_day")).scalar()
    forecasts = get_latest_vintages(
        _explode_planning_mondays(forecast, horizon_days).filter(
            col("run_date") <= last_day
        )
    )

    planned = allocate_by_own_mix(forecasts, known_history).select(
        "run_date", *PLAN_KEY, "nb_packages"
    )
    shipped = counts.withColumnsRenamed(
        {"ship_day": "target_date", "option_group": "sog"}
    ).drop("known")
    daily_comparison = (
        planned.unionByName(
            _explode_planning_mondays(shipped, horizon_days), allowMissingColumns=True
        )
        .groupBy("run_date", *PLAN_KEY)
        .agg(F.sum("nb_packages").alias("planned"), F.sum("final").alias("actual"))
        .withColumn(
            "plan_rows",
            count("planned").over(
                Window.partitionBy("run_date", "warehouse", "target_date")
            ),
        )
        .filter(col("plan_rows") > 0)
    )
    return daily_comparison.groupBy("run_date", "warehouse", "sog").agg(
        F.sum(coalesce_zero("planned")).alias("planned_packages"),
        F.sum(coalesce_zero("actual")).alias("actual_packages"),
        F.sum(F.abs(coalesce_zero("planned") - coalesce_zero("actual"))).alias(
            "abs_error"
        ),
    )
