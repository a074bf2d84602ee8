"""Compute the *mix*: each delivery-speed group's share of a day's packages.

``grouped_items`` holds items with ``warehouse``, ``package_key`` and ``option_group`` columns, and
``history`` is the output of ``mix_history``. A mix has one row per label plus the null group, which
bounds the size of every window and array here regardless of a warehouse's package volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    desc,
    lag,
    rank,
    struct,
    when,
)

from dockcast.functions.columns import ColumnOrName
from dockcast.functions.dates import week_start
from dockcast.functions.quantities import coalesce_zero, ratio, sum_where
from dockcast.operators.lookups import with_carrier
from dockcast.operators.shipments import (
    WAREHOUSE_DAY_KEY,
    filter_with_package_key,
    filter_with_warehouse_day,
)
from dockcast.settings import Groups

# The grain at which a single-warehouse mix is measured.
ENTITY_DAY_KEY = ["warehouse", "entity_id", "ship_day"]


def count_packages(
    items: DataFrame, group_cols: Sequence[ColumnOrName], output_col: str = "sub_total"
) -> DataFrame:
    """Compute the exact distinct count of package keys per group; 0 if all of a group's keys are null."""
    return items.groupBy(*group_cols).agg(
        count_distinct("package_key").alias(output_col)
    )


def compute_day_totals(counts: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Sum the group counts of each mix. A package in two groups counts twice, so shares sum to 1."""
    return counts.groupBy(*key_cols).agg(F.sum("sub_total").alias("day_total"))


def share_within(value_col: str, partition_cols: Sequence[str]) -> Column:
    """Return each row's share of its partition's ``value_col`` total; null unless the total is positive."""
    return ratio(value_col, F.sum(value_col).over(Window.partitionBy(*partition_cols)))


def compute_daily_mix(
    grouped_items: DataFrame, key_cols: Sequence[str] = ("ship_day",)
) -> DataFrame:
    """Compute ``sub_total``, ``day_total`` and ``share`` for each option group present for each key."""
    return with_shares(
        count_packages(grouped_items, [*key_cols, "option_group"]), key_cols
    )


def with_shares(counts: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add the ``day_total`` per key and each ``sub_total``'s ``share`` of it."""
    counts_with_totals = counts.withColumn(
        "day_total", F.sum("sub_total").over(Window.partitionBy(*key_cols))
    )
    return counts_with_totals.withColumn("share", ratio("sub_total", "day_total"))


def mix_history(grouped_items: DataFrame) -> DataFrame:
    """Compute the mix for every warehouse-day."""
    return compute_daily_mix(
        filter_with_warehouse_day(grouped_items), WAREHOUSE_DAY_KEY
    )


def pack_mixes(counts: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Aggregate to one row per key, with its ``day_total`` and a ``mix`` array of (sog, sub_total) structs."""
    return counts.groupBy(*key_cols).agg(
        collect_list(struct(col("option_group").alias("sog"), "sub_total")).alias(
            "mix"
        ),
        F.sum("sub_total").alias("day_total"),
    )


def build_mix_vectors(
    history: DataFrame, key_cols: Sequence[ColumnOrName], groups: Groups
) -> DataFrame:
    """Return one row per key that has packages, with its ``total`` and a ``counts`` array in ``groups`` order."""
    counts = [
        coalesce_zero(sum_where(col("option_group").eqNullSafe(group), "sub_total"))
        for group in groups
    ]
    vectors = history.groupBy(*key_cols).agg(
        array(*counts).alias("counts"), F.sum("sub_total").alias("total")
    )
    return vectors.filter(col("total") > 0)


def rank_options_by_week(grouped_items: DataFrame) -> DataFrame:
    """Rank ship options by package count within each warehouse, week and group, and add the previous week's count."""
    weekly_counts = count_packages(
        filter_with_warehouse_day(grouped_items),
        [
            "warehouse",
            week_start("ship_day").alias("week_start"),
            "option_group",
            "ship_option",
        ],
    )
    rank_window = Window.partitionBy("warehouse", "week_start", "option_group").orderBy(
        desc("sub_total")
    )
    week_window = Window.partitionBy(
        "warehouse", "option_group", "ship_option"
    ).orderBy("week_start")
    is_consecutive_week = (
        datediff("week_start", lag("week_start").over(week_window)) == 7
    )
    return weekly_counts.select(
        "*",
        rank().over(rank_window).alias("option_rank"),
        when(is_consecutive_week, lag("sub_total").over(week_window)).alias(
            "previous_sub_total"
        ),
    )


def compute_package_sizes(grouped_items: DataFrame) -> DataFrame:
    """Compute units (item rows) per package for each warehouse and group, across all days."""
    packages = (
        filter_with_package_key(filter_with_warehouse_day(grouped_items))
        .groupBy("warehouse", "option_group", "package_key")
        .count()
    )
    return packages.groupBy("warehouse", "option_group").agg(
        F.sum("count").alias("units"),
        count("*").alias("packages"),
        (F.sum("count") / count("*")).alias("units_per_package"),
        F.max("count").alias("largest_package"),
    )


def compute_carrier_shares(
    grouped_items: DataFrame, method_groups: DataFrame
) -> DataFrame:
    """Compute each carrier's package count and share within a warehouse and group, across all days."""
    key_cols = ["warehouse", "option_group"]
    counts = count_packages(
        with_carrier(filter_with_warehouse_day(grouped_items), method_groups),
        [*key_cols, "carrier"],
        "packages",
    )
    return counts.withColumn("share", share_within("packages", key_cols))
