"""Predict each warehouse's daily package volume from shipment history alone.

Daily volume is modelled as ``level x network index x weekday factor``. The network index measures activity
across all warehouses on that day, so network-wide peaks and holidays do not bias a warehouse's level.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    median,
    struct,
    try_element_at,
    when,
)

from dockcast.functions.columns import array_literal
from dockcast.functions.dates import day_spine
from dockcast.functions.quantities import (
    decay_weight,
    coalesce_zero,
    ratio,
    deterministic_sum,
    sum_where,
)
from dockcast.horizon import validate_horizon, sample_week
from dockcast.models.noise import count_stddev
from dockcast.operators.joins import lookup_join
from dockcast.session import materialize


def _forecast_weekday_index(
    network_index: DataFrame, recent_start: date
) -> list[float]:
    """Forecast the network index for Monday to Sunday as each weekday's median, scaled by recent drift."""
    with_medians = network_index.withColumn(
        "usual", median("index").over(Window.partitionBy(F.weekday("ship_day")))
    )
    weekday_medians, drift = with_medians.agg(
        collect_set(struct(F.weekday("ship_day"), "usual")),
        median(when(col("ship_day") >= recent_start, col("index") / col("usual"))),
    ).first()
    return [
        dict(weekday_medians).get(weekday, 1.0) * (drift or 1.0) for weekday in range(7)
    ]


def _clip_outliers(daily: DataFrame, outlier_spreads: float) -> DataFrame:
    """Add ``steady``: the package count clipped to the range expected from the warehouse's size and the day's index."""
    expected = median(col("packages") / col("index")).over(
        Window.partitionBy("warehouse")
    ) * col("index")
    tolerance = outlier_spreads * count_stddev("expected")
    clipped = greatest(
        least("packages", col("expected") + tolerance), col("expected") - tolerance
    )
    return daily.withColumn("expected", expected).withColumn("steady", clipped)


def _estimate_warehouse_levels(
    daily: DataFrame, run_date: date, half_life_days: int
) -> DataFrame:
    """Estimate each warehouse's level (packages per unit of index): overall, recency-weighted and per weekday."""
    weight = decay_weight(
        "ship_day",
        F.max("ship_day").over(Window.partitionBy("warehouse")),
        half_life_days,
    )
    weekday_totals = (
        daily.withColumn("weight", weight)
        .groupBy("warehouse", F.weekday("ship_day").alias("weekday"))
        .agg(
            count("*").alias("days"),
            count("index").alias("counted_days"),
            sum_where(col("ship_day").isin(sample_week(run_date)), "packages").alias(
                "sampled"
            ),
            deterministic_sum("steady").alias("steady"),
            deterministic_sum("index").alias("index"),
            deterministic_sum(col("weight") * col("steady")).alias("recent_steady"),
            deterministic_sum(col("weight") * col("index")).alias("recent_index"),
        )
    )
    weekday_stats = struct(
        "sampled", "counted_days", ratio("steady", "index").alias("level")
    )
    return weekday_totals.groupBy("warehouse").agg(
        F.sum("days").alias("history_days"),
        ratio(deterministic_sum("steady"), deterministic_sum("index")).alias(
            "overall_level"
        ),
        ratio(
            deterministic_sum("recent_steady"), deterministic_sum("recent_index")
        ).alias("recent_level"),
        map_from_entries(collect_list(struct("weekday", weekday_stats))).alias(
            "weekdays"
        ),
    )


def predict_volume(
    daily: DataFrame,
    *,
    run_date: date,
    horizon_days: int,
    half_life_days: int = 14,
    prior_weeks: float = 3.0,
    outlier_spreads: float = 2.5,
) -> DataFrame:
    """Return ``predicted_packages`` per warehouse and demand day, with the sample day's ``naive_packages`` as a baseline.

    Only days before the run date are used. The level is exponentially weighted with ``half_life_days``, and
    weekday factors are shrunk towards 1 with a prior worth ``prior_weeks`` weeks. Days with no countable
    packages are treated as missing data rather than zero demand. Values more than ``outlier_spreads``
    standard deviations from the expected volume are clipped; pass infinity to disable clipping.
    """
    validate_horizon(horizon_days)
    has_packages = col("packages") > 0
    median_volume = median(when(has_packages, col("packages"))).over(
        Window.partitionBy("warehouse")
    )
    history = materialize(
        daily.filter(col("ship_day") < run_date).withColumn("size", median_volume)
    )
    network_index = (
        history.filter(has_packages)
        .groupBy("ship_day")
        .agg((F.sum("packages") / F.sum("size")).alias("index"))
    )
    index_forecast = array_literal(
        _forecast_weekday_index(
            network_index, run_date - timedelta(days=half_life_days)
        ),
        "double",
    )

    with_index = lookup_join(
        history, network_index, ["ship_day"], "left", spread_by=["warehouse"]
    )
    clipped = _clip_outliers(
        with_index.withColumn("index", when(has_packages, col("index"))),
        outlier_spreads,
    )
    levels = _estimate_warehouse_levels(clipped, run_date, half_life_days)

    targets = levels.withColumn(
        "target_date", explode(day_spine(lit(run_date), lit(horizon_days + 1)))
    )
    weekday_stats = try_element_at("weekdays", F.weekday("target_date"))
    weekday_weight = weekday_stats["counted_days"] / (
        weekday_stats["counted_days"] + prior_weeks
    )
    weekday_factor = 1 + coalesce_zero(
        weekday_weight * (ratio(weekday_stats["level"], "overall_level") - 1)
    )
    return targets.select(
        "warehouse",
        "target_date",
        "history_days",
        coalesce_zero(weekday_stats["sampled"]).alias("naive_packages"),
        (
            coalesce_zero("recent_level")
            * index_forecast[F.weekday("target_date")]
            * weekday_factor
        ).alias("predicted_packages"),
    )
