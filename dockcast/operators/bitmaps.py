"""Represent sets of package keys as bitmaps, so that exact distinct counts can be merged without recounting.

A bitmap is a table of 64-bit words, keyed by ``stem`` and ``word``, in which each package key sets one bit of ``bits``.
Spark's built-in bitmap functions allocate 4 KB per bucket of ids. A warehouse's ids are so sparse that this
would cost 4 KB per package, whereas this representation never needs more rows than there are keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    grouping,
    length,
    lit,
    ltrim,
    nullif,
    regexp_extract,
    shiftright,
    substring,
    when,
    xxhash64,
)

from dockcast.functions.dates import week_start
from dockcast.functions.quantities import coalesce_zero

WORD_KEY = ["stem", "word"]

# A key's last digit is usually the package number, so the three digits before it are the sequential part.
_KEY_PARTS_PATTERN = r"(?s)\A(.*?)([0-9]{0,3})([^0-9]*[0-9])\z"
_WORDS_PER_STEM = 32


def _with_key_parts(items: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Split each key into its ``stem``, its sequential ``digits`` and the length of the ``tail`` that follows them.

    The regex retries at every character, so keys that end in four digits take a substring fast path instead.
    """
    suffix = substring("package_key", -4, 4)
    has_numeric_suffix = (length(suffix) == 4) & (
        ltrim(suffix, lit("0123456789")) == ""
    )
    # Passing the key through a generator makes Spark evaluate it once instead of inlining it at every use.
    keys = items.select(
        *group_cols, explode(array("package_key")).alias("package_key")
    ).withColumn("is_plain", has_numeric_suffix)
    head, digits, tail = (
        regexp_extract("package_key", _KEY_PARTS_PATTERN, group_index)
        for group_index in (1, 2, 3)
    )
    fast_path_stem = concat(
        substring("package_key", 1, length("package_key") - 4), substring(suffix, 4, 1)
    )
    return keys.select(
        *group_cols,
        when(col("is_plain"), fast_path_stem)
        .otherwise(concat(head, tail))
        .alias("stem"),
        when(col("is_plain"), substring(suffix, 1, 3))
        .otherwise(digits)
        .alias("digits"),
        when(col("is_plain"), 1).otherwise(length(tail)).alias("tail"),
    )


def package_bitmaps(items: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Build a bitmap of package keys per group. A group with only null keys gets a single null word.

    The encoding is reversible, so different keys never share a bit. Packages whose keys collide are counted
    once, as they are in a distinct count.
    """
    # Prefix a 1 to preserve leading zeros, so that 07 and 7 stay distinct.
    bit_index = concat(lit("1"), "digits").cast("int")
    word_index = col("tail") * _WORDS_PER_STEM + shiftright(bit_index, 6)
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index.bitwiseAND(63))
    return (
        _with_key_parts(items, group_cols)
        .groupBy(*group_cols, "stem", word_index.alias("word"))
        .agg(bit_or(mask).alias("bits"))
    )


def union_bitmaps(bitmaps: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Union the bitmaps in each group. Shuffling by word avoids skew from high-volume warehouses."""
    return bitmaps.groupBy(*group_cols, *WORD_KEY).agg(bit_or("bits").alias("bits"))


def count_bitmap_keys(
    bitmaps: DataFrame, group_cols: Sequence[str], output_col: str = "sub_total"
) -> DataFrame:
    """Count the keys per group. The bitmaps must already be merged by ``group_cols``, as ``union_bitmaps`` does."""
    return bitmaps.groupBy(*group_cols).agg(
        coalesce_zero(F.sum(bit_count("bits"))).alias(output_col)
    )


def _count_new_keys(partition_cols: Sequence[str], order_cols: Sequence[str]) -> Column:
    """Count the keys in a word that do not appear in any earlier row of its window partition."""
    preceding_rows = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return bit_count(
        col("bits").bitwiseAND(
            bitwise_not(coalesce_zero(bit_or("bits").over(preceding_rows)))
        )
    )


def count_packages_from_bitmaps(daily_bitmaps: DataFrame) -> DataFrame:
    """Compute exact distinct package counts per warehouse-week, per warehouse, per week and overall.

    Each key is counted at its first occurrence, so the weekly counts and totals share one shuffle. Network-wide weekly
    bitmaps are included under a null warehouse. Each window partition covers one word, so it has at most one row per day.
    """
    group_cols = ["warehouse", "week_start"]
    with_week = daily_bitmaps.withColumn("week_start", week_start("ship_day"))
    bitmaps = with_week.unionByName(
        union_bitmaps(with_week, ["week_start"]), allowMissingColumns=True
    )
    # Most stems share a prefix, so sorting by a hash first avoids expensive string comparisons.
    partition_cols = ["hash", "warehouse", *WORD_KEY]
    new_key_counts = bitmaps.withColumn("hash", xxhash64(*partition_cols[1:])).select(
        *group_cols,
        _count_new_keys(partition_cols, ["week_start", "ship_day"]).alias("ever"),
        _count_new_keys([*partition_cols, "week_start"], ["ship_day"]).alias("in_week"),
    )
    weekly = new_key_counts.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in ("ever", "in_week"))
    )
    packages = when(grouping("week_start") == 1, F.sum("ever")).otherwise(
        F.sum("in_week")
    )
    counts = weekly.groupingSets([group_cols, group_cols[:1]], *group_cols).agg(
        coalesce_zero(packages).alias("packages")
    )
    tier_parts = (
        when(col(column).isNotNull(), name)
        for column, name in zip(group_cols, ("warehouse", "week"))
    )
    tier = coalesce(nullif(concat_ws("_", *tier_parts), lit("")), lit("all"))
    return counts.select(tier.alias("tier"), "*")
