"""Week-over-week trends in a warehouse's mix: pooling, smoothing and the prediction error of lagged mixes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    date_add,
    dense_rank,
    explode,
    expr,
    first,
    inline,
    least,
    lit,
    sequence,
    struct,
    unix_date,
    weekday,
    when,
)

from dockcast.operators.mix import build_mix_vectors, share_within
from dockcast.operators.shipments import WAREHOUSE_DAY_KEY
from dockcast.settings import Groups


def pool_trailing_weeks(history: DataFrame, *, weeks: int = 4) -> DataFrame:
    """Pool each warehouse-day's mix with the same weekday of the previous ``weeks - 1`` weeks.

    Each row is exploded to every day whose trailing window includes it. A bitmask with one bit per age in
    weeks records which days contributed; the lowest bit is set if the window's end day has rows of its own.
    """
    if not 1 <= weeks <= 31:
        raise ValueError(f"weeks must lie from 1 to 31, got {weeks}")
    exploded_df = history.withColumn("age", explode(sequence(lit(0), lit(weeks - 1))))
    window_end_day = date_add("ship_day", col("age") * 7).alias("ship_day")
    pooled_counts = exploded_df.groupBy(
        "warehouse", window_end_day, "option_group"
    ).agg(
        F.sum("sub_total").alias("pooled_packages"),
        bit_or(expr("shiftleft(1, age)")).alias("ages"),
    )
    pooled_shares = pooled_counts.withColumns(
        {
            "ages": bit_or("ages").over(Window.partitionBy(*WAREHOUSE_DAY_KEY)),
            "share": share_within("pooled_packages", WAREHOUSE_DAY_KEY),
        }
    )
    days_used = bit_count("ages").cast("long").alias("days_used")
    shipped_days = pooled_shares.filter(col("ages").bitwiseAND(1) == 1)
    return shipped_days.select(
        *WAREHOUSE_DAY_KEY, "option_group", "pooled_packages", days_used, "share"
    )


def compute_smoothed_mix(history: DataFrame, *, weight: float = 0.3) -> DataFrame:
    """Compute the exponentially smoothed mix per warehouse and weekday, as of its last observed day.

    The recurrence is unrolled into a weighted sum: a day with k later observations is weighted by
    ``weight * (1 - weight) ** k``, except that the first day has an initial weight of 1.
    """
    weekday_window = Window.partitionBy("warehouse", "weekday_no")
    ranked_days = (
        history.filter(col("day_total") > 0)
        .withColumn("weekday_no", weekday("ship_day"))
        .withColumn(
            "position",
            dense_rank().over(weekday_window.orderBy("ship_day")).cast("long"),
        )
        .withColumns(
            {
                "days_used": F.max("position").over(weekday_window),
                "last_day": F.max("ship_day").over(weekday_window),
            }
        )
    )
    initial_weight = when(col("position") == 1, 1.0).otherwise(weight)
    decayed_weight = initial_weight * F.pow(
        lit(1.0 - weight), col("days_used") - col("position")
    )
    return ranked_days.groupBy("warehouse", "weekday_no", "option_group").agg(
        F.sum(decayed_weight * col("share")).alias("smoothed_share"),
        F.max("days_used").alias("days_used"),
        F.max("last_day").alias("last_day"),
    )


def compute_lagged_mix_errors(
    history: DataFrame, groups: Groups, *, lags: Sequence[int] = (7, 14)
) -> DataFrame:
    """Compute the share of packages that a lagged mix would misallocate, per warehouse and lag in days."""
    shares = array(*(col("counts")[i] / col("total") for i in range(len(groups))))
    daily_shares = build_mix_vectors(history, WAREHOUSE_DAY_KEY, groups).select(
        "warehouse",
        unix_date("ship_day").alias("day_no"),
        "total",
        shares.alias("shares"),
    )
    day_window = Window.partitionBy("warehouse").orderBy("day_no")
    lagged_mixes = [
        struct(
            lit(lag).alias("lag_days"),
            first("shares").over(day_window.rangeBetween(-lag, -lag)).alias("then"),
        )
        for lag in lags
    ]
    mix_pairs = daily_shares.withColumn("earlier", array(*lagged_mixes)).select(
        "warehouse", "total", "shares", inline("earlier")
    )
    distance = (
        sum(F.abs(col("shares")[i] - col("then")[i]) for i in range(len(groups))) / 2
    )
    daily_errors = mix_pairs.filter(col("then").isNotNull()).withColumn(
        "distance", least(distance, lit(1.0))
    )
    return daily_errors.groupBy("warehouse", "lag_days").agg(
        count("*").alias("compared_days"),
        F.sum("total").alias("packages"),
        (F.sum(col("distance") * col("total")) / F.sum("total")).alias(
            "misplaced_share"
        ),
        F.max("distance").alias("worst_share"),
    )
