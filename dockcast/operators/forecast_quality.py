"""Quality metrics for the input forecast. ``daily_df`` is the output of ``shipments.daily_packages``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lag,
    max_by,
    min_by,
    when,
)

from dockcast.functions.quantities import coalesce_zero, ratio, whole
from dockcast.operators.forecast import (
    SERIES_DAY_KEY,
    drop_exact_duplicates,
    filter_valid_forecasts,
    sum_by_vintage,
    deduplicate_vintages,
)
from dockcast.session import materialize


def with_actuals(
    forecasts: DataFrame, daily_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join shipped package counts, as ``actual``, to warehouse-level forecasts."""
    actuals = daily_df.select(
        "warehouse",
        col("ship_day").alias("target_date"),
        col("packages").alias("actual"),
    )
    return forecasts.join(actuals, ["warehouse", "target_date"], how)


def measure_double_counting(forecast: DataFrame) -> DataFrame:
    """Compare demand summed over all distinct rows with demand from each series' latest vintage, per warehouse-day."""
    valid_df = filter_valid_forecasts(drop_exact_duplicates(forecast)).withColumn(
        "packages", whole("metric_value")
    )
    vintage_stats = valid_df.groupBy(*SERIES_DAY_KEY, "forecast_date").agg(
        count("*").alias("rows"),
        F.sum("packages").alias("all"),
        F.max("packages").alias("greatest"),
    )
    series_stats = vintage_stats.groupBy(*SERIES_DAY_KEY).agg(
        F.sum("rows").alias("rows"),
        count_if(col("rows") > 1).alias("conflicts"),
        F.sum("all").alias("all"),
        max_by("greatest", "forecast_date").alias("newest"),
    )
    return series_stats.groupBy("warehouse", "target_date").agg(
        F.sum("rows").alias("forecast_rows"),
        count("*").alias("series_count"),
        F.sum("conflicts").alias("conflicts"),
        F.sum("all").alias("all_packages"),
        F.sum("newest").alias("newest_packages"),
    )


def compute_revisions(forecast: DataFrame) -> DataFrame:
    """Summarize revisions between consecutive vintages for each series and target date with multiple vintages."""
    vintage_window = Window.partitionBy(*SERIES_DAY_KEY).orderBy("forecast_date")
    deltas = deduplicate_vintages(forecast).withColumn(
        "step", col("metric_value") - lag("metric_value").over(vintage_window)
    )
    revision_stats = deltas.groupBy(*SERIES_DAY_KEY).agg(
        count("*").alias("vintages"),
        min_by("metric_value", "forecast_date").alias("first_forecast"),
        max_by("metric_value", "forecast_date").alias("last_forecast"),
        count_if(col("step") > 0).alias("raises"),
        count_if(col("step") < 0).alias("cuts"),
        F.max(F.abs("step")).alias("largest_step"),
    )
    return revision_stats.filter(col("vintages") > 1)


def compute_accuracy_by_lead(forecast: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Compute the absolute forecast error across all vintages, per warehouse and lead time."""
    joined_df = with_actuals(sum_by_vintage(forecast), daily_df)
    error_stats = joined_df.groupBy("warehouse", "lead_days").agg(
        count("*").alias("compared_days"),
        F.sum("forecast_packages").alias("forecast_packages"),
        F.sum("actual").alias("actual_packages"),
        F.sum(F.abs(col("forecast_packages") - col("actual"))).alias("abs_error"),
    )
    return error_stats.withColumn("error_ratio", ratio("abs_error", "actual_packages"))


def find_coverage_gaps(forecast: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Find warehouse-days in the shipment history's date range that have shipments or a forecast, but not both."""
    shipped_days = materialize(
        daily_df.select("warehouse", col("ship_day").alias("gap_day"), "item_rows")
    )
    first_day, last_day = shipped_days.agg(F.min("gap_day"), F.max("gap_day")).first()
    forecast_days = (
        filter_valid_forecasts(forecast)
        .filter(
            (col("metric_value") > 0) & col("target_date").between(first_day, last_day)
        )
        .groupBy("warehouse", col("target_date").alias("gap_day"))
        .agg(count_distinct("forecast_date").alias("vintages"))
    )
    joined_df = shipped_days.join(forecast_days, ["warehouse", "gap_day"], "full")
    return joined_df.filter(
        col("item_rows").isNull() | col("vintages").isNull()
    ).select(
        "warehouse",
        "gap_day",
        when(col("vintages").isNull(), "no_forecast")
        .otherwise("no_shipments")
        .alias("gap"),
        coalesce_zero("item_rows").alias("item_rows"),
        coalesce_zero("vintages").alias("vintages"),
    )
