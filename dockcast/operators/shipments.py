"""Count shipped packages per warehouse and day.

Distinct counts shuffle on the package key as well as the grouping key, which spreads a hot warehouse
across all tasks. Windows run only after aggregation, over at most one row per warehouse and calendar day.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    greatest,
    lead,
    lit,
    median,
    unix_date,
    weekday,
    when,
)

from dockcast.functions.columns import first_matching_rule
from dockcast.functions.keys import package_key, warehouse_code
from dockcast.session import materialize
from dockcast.sources.schemas import STATUS_OK

WAREHOUSE_DAY_KEY = ["warehouse", "ship_day"]


def with_keys(shipment_items: DataFrame, key_separator: str = "") -> DataFrame:
    """Add the ``warehouse`` and ``package_key`` columns that operators on ``items`` expect."""
    key = package_key("shipment_id", "package_id", key_separator)
    return shipment_items.withColumns(
        {"warehouse": warehouse_code("warehouse_id"), "package_key": key}
    )


def with_status(shipment_items: DataFrame) -> DataFrame:
    """Add a ``status`` with the first validation rule each row fails. ``warehouse_id`` is trimmed only on ``ok`` rows."""
    warehouse = warehouse_code("warehouse_id")
    is_option_missing = col("ship_option").isNull() | (col("ship_option") == "")
    rules = {
        "no_day": col("ship_day").isNull(),
        "no_warehouse": warehouse.isNull() | (warehouse == ""),
        "no_package": col("shipment_id").isNull() | col("package_id").isNull(),
        "no_option_key": is_option_missing
        | col("region_id").isNull()
        | col("entity_id").isNull(),
    }
    validated = shipment_items.withColumn(
        "status", first_matching_rule(rules, STATUS_OK)
    )
    return validated.withColumn(
        "warehouse_id",
        when(col("status") == STATUS_OK, warehouse).otherwise(col("warehouse_id")),
    )


def accepted(shipment_items: DataFrame) -> DataFrame:
    """Return the rows whose validation status is ``ok``."""
    return with_status(shipment_items).filter(col("status") == STATUS_OK).drop("status")


def filter_with_warehouse_day(items: DataFrame) -> DataFrame:
    """Keep the items with a non-null warehouse and ship day."""
    return items.filter(col("warehouse_id").isNotNull() & col("ship_day").isNotNull())


def filter_with_package_key(items: DataFrame) -> DataFrame:
    """Keep the items that have a package key."""
    return items.filter(col("shipment_id").isNotNull() & col("package_id").isNotNull())


def filter_to_scope(
    items: DataFrame, *, warehouse: str, entity: int, days: Sequence[date]
) -> DataFrame:
    """Filter items to one warehouse and entity on the given days, ignoring trailing spaces in both warehouse codes."""
    trimmed_code = warehouse.rstrip(" ")
    # Equality on the trimmed codes is the actual filter; startswith is included for predicate pushdown.
    matches_warehouse = col("warehouse_id").startswith(trimmed_code) & (
        warehouse_code("warehouse_id") == trimmed_code
    )
    return items.filter(
        matches_warehouse
        & (col("entity_id") == entity)
        & col("ship_day").isin(list(days))
    )


def daily_packages(items: DataFrame) -> DataFrame:
    """Count item rows and distinct packages per warehouse-day."""
    count_aggs = [
        count("*").alias("item_rows"),
        count_distinct("package_key").alias("packages"),
    ]
    return filter_with_warehouse_day(items).groupBy(*WAREHOUSE_DAY_KEY).agg(*count_aggs)


def compute_control_totals(
    shipment_items: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count item rows and distinct packages per raw warehouse code and ship day, to reconcile a copy with its source."""
    count_aggs = [
        count("*").alias("item_rows"),
        count_distinct("package_key").alias("packages"),
    ]
    return (
        with_keys(shipment_items)
        .groupBy(*group_cols, "warehouse_id", "ship_day")
        .agg(*count_aggs, *extra_aggs)
    )


def compute_sync_totals(copied_items: DataFrame) -> DataFrame:
    """Compute the control totals of each sync, with the latest load timestamp."""
    return compute_control_totals(
        copied_items, ["sync_no"], F.max("loaded_at").alias("last_loaded_at")
    )


def with_weekly_context(daily_counts: DataFrame) -> DataFrame:
    """Add the package count from exactly one week earlier and the rolling total over seven calendar days."""
    date_window = Window.partitionBy("warehouse").orderBy(unix_date("ship_day"))
    return daily_counts.select(
        "*",
        F.sum("packages")
        .over(date_window.rangeBetween(-7, -7))
        .alias("week_ago_packages"),
        F.sum("packages")
        .over(date_window.rangeBetween(-6, 0))
        .alias("seven_day_packages"),
    )


def find_outlier_days(
    daily_counts: DataFrame, *, min_days: int = 6, mad_threshold: float = 5.0
) -> DataFrame:
    """Return warehouse-days more than ``mad_threshold`` median absolute deviations (MAD) from their weekday's median.

    The MAD has a floor of one package, so noise on a low-variance weekday is not flagged.
    """
    weekday_window = Window.partitionBy("warehouse", "weekday_no")
    deviation = col("packages") - col("median_packages")
    scored = (
        daily_counts.withColumn("weekday_no", weekday("ship_day"))
        .withColumns(
            {
                "days": count("*").over(weekday_window),
                "median_packages": median("packages").over(weekday_window),
            }
        )
        .withColumn("median_deviation", median(F.abs(deviation)).over(weekday_window))
    )
    is_outlier = F.abs(deviation) > mad_threshold * greatest(
        "median_deviation", lit(1.0)
    )
    return scored.filter((col("days") >= min_days) & is_outlier).select(
        *WAREHOUSE_DAY_KEY,
        "packages",
        "median_packages",
        "median_deviation",
        when(deviation > 0, "high").otherwise("low").alias("direction"),
    )


def find_history_gaps(items: DataFrame) -> DataFrame:
    """Return the date ranges after a warehouse's first ship day in which it has no items with a package key."""
    active_days = materialize(
        filter_with_package_key(filter_with_warehouse_day(items))
        .select(*WAREHOUSE_DAY_KEY)
        .distinct()
    )
    last_day = active_days.agg(F.max("ship_day")).scalar()
    next_day = lead("ship_day").over(
        Window.partitionBy("warehouse").orderBy("ship_day")
    )
    intervals = active_days.withColumn("next_day", next_day).withColumn(
        "gap_end", coalesce(date_sub("next_day", 1), last_day)
    )
    return intervals.filter(col("gap_end") > col("ship_day")).select(
        "warehouse",
        date_add("ship_day", 1).alias("gap_start"),
        "gap_end",
        datediff("gap_end", "ship_day").alias("gap_days"),
        col("next_day").isNull().alias("still_open"),
    )


def compute_arrival_lags(items: DataFrame) -> DataFrame:
    """Count packages per warehouse and lag in days from shipping to first load, with the cumulative share loaded."""
    by_package = filter_with_package_key(filter_with_warehouse_day(items)).groupBy(
        *WAREHOUSE_DAY_KEY, "package_key"
    )
    package_lags = by_package.agg(
        F.min(datediff(col("loaded_at").cast("date"), "ship_day")).alias("lag_days")
    )
    lag_counts = package_lags.groupBy("warehouse", "lag_days").agg(
        count("*").alias("packages")
    )
    warehouse_window = Window.partitionBy("warehouse")
    cumulative_share = F.sum("packages").over(
        warehouse_window.orderBy("lag_days")
    ) / F.sum("packages").over(warehouse_window)
    return lag_counts.withColumn("known_share", cumulative_share)
