"""Estimate distinct package counts with HyperLogLog sketches, shuffling a few kilobytes per sketch instead of every key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from dockcast.functions.dates import week_start
from dockcast.operators.mix import share_within
from dockcast.operators.shipments import (
    WAREHOUSE_DAY_KEY,
    filter_with_package_key,
    filter_with_warehouse_day,
)

# 2 ** 13 registers: at most 8 KB per sketch, with a standard error of about 1.2%.
PRECISION = 13


def estimate_region_mix(
    grouped_items: DataFrame, *, precision: int = PRECISION
) -> DataFrame:
    """Estimate the package count and share per region, ship day and option group."""
    region_day_key = ["region_id", "ship_day"]
    estimate = hll_sketch_estimate(hll_sketch_agg("package_key", precision)).alias(
        "approx_packages"
    )
    counts = (
        grouped_items.filter(col("ship_day").isNotNull())
        .groupBy(*region_day_key, "option_group")
        .agg(estimate)
    )
    return counts.withColumn(
        "approx_share", share_within("approx_packages", region_day_key)
    )


def build_daily_sketches(items: DataFrame, *, precision: int = PRECISION) -> DataFrame:
    """Build one mergeable ``sketch`` of package keys per warehouse-day."""
    sketch = hll_sketch_agg("package_key", precision).alias("sketch")
    return (
        filter_with_package_key(filter_with_warehouse_day(items))
        .groupBy(*WAREHOUSE_DAY_KEY)
        .agg(sketch)
    )


def estimate_counts_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct packages per warehouse and week, per warehouse, per week and overall."""
    weekly_sketches = sketches.groupBy(
        "warehouse", week_start("ship_day").alias("week_start")
    ).agg(count("*").alias("days"), hll_union_agg("sketch").alias("sketch"))
    tier_labels = lit(["warehouse_week", "warehouse", "week", "all"])
    counts = weekly_sketches.cube("warehouse", "week_start").agg(
        tier_labels[grouping_id().cast("int")].alias("tier"),
        F.sum("days").alias("warehouse_days"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_packages"),
    )
    return counts.select(
        "tier", "warehouse", "week_start", "warehouse_days", "approx_packages"
    )
