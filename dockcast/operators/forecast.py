"""Select and aggregate the forecast rows used to build a plan.

A *series* is identified by region, org, warehouse, flow and metric. A *vintage* is the version of a series
issued on one ``forecast_date``.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, datediff, lit, struct

from dockcast.functions.keys import warehouse_code
from dockcast.functions.quantities import is_valid_forecast, whole
from dockcast.horizon import demand_days
from dockcast.sources.schemas import SCHEMAS

FORECAST_COLUMNS = SCHEMAS["forecast"].names
SERIES_KEY = ["region", "org", "warehouse", "flow", "metric_name"]
SERIES_DAY_KEY = [*SERIES_KEY, "target_date"]


def filter_to_horizon(
    forecast: DataFrame, *, run_date: date, horizon_days: int, metric: str
) -> DataFrame:
    """Filter to one metric and to target dates from the run date through ``horizon_days`` later, inclusive."""
    target_dates = demand_days(run_date, horizon_days)
    return forecast.filter(
        (col("metric_name") == metric)
        & col("target_date").between(target_dates[0], target_dates[-1])
    )


def drop_exact_duplicates(forecast: DataFrame) -> DataFrame:
    """Drop exact duplicate rows, keeping other vintages and conflicting values."""
    return forecast.select(*FORECAST_COLUMNS).distinct()


def forecast_slice(
    forecast: DataFrame, *, run_date: date, horizon_days: int, metric: str
) -> DataFrame:
    """Return the distinct rows for one metric within the horizon."""
    return drop_exact_duplicates(
        filter_to_horizon(
            forecast, run_date=run_date, horizon_days=horizon_days, metric=metric
        )
    )


def filter_valid_forecasts(forecast: DataFrame) -> DataFrame:
    """Keep rows with no nulls and a valid metric value, and add the unpadded ``warehouse`` code."""
    has_no_nulls = reduce(and_, (col(name).isNotNull() for name in FORECAST_COLUMNS))
    valid_df = forecast.filter(has_no_nulls & is_valid_forecast("metric_value"))
    return valid_df.withColumn("warehouse", warehouse_code("warehouse_id"))


def deduplicate_vintages(forecast: DataFrame) -> DataFrame:
    """Return one valid value per series, target date and vintage, taking the maximum when rows conflict."""
    return (
        filter_valid_forecasts(forecast)
        .groupBy(*SERIES_DAY_KEY, "forecast_date")
        .agg(F.max("metric_value").alias("metric_value"))
    )


def get_latest_vintages(forecast: DataFrame) -> DataFrame:
    """Return the latest valid vintage per series and target date as of each ``run_date`` in the input.

    Invalid rows are dropped first, so they never mask an older valid vintage.
    """
    as_of_df = filter_valid_forecasts(forecast).filter(
        col("forecast_date") <= col("run_date")
    )
    latest_df = as_of_df.groupBy("run_date", *SERIES_DAY_KEY).agg(
        F.max(struct("forecast_date", "metric_value")).alias("newest"),
        count_distinct("forecast_date").alias("vintages"),
    )
    return latest_df.select("run_date", *SERIES_DAY_KEY, "newest.*", "vintages")


def get_current_forecast(forecast: DataFrame, *, run_date: date) -> DataFrame:
    """Return one row per series and target date, as of the run date."""
    return get_latest_vintages(forecast.withColumn("run_date", lit(run_date)))


def sum_by_warehouse(forecast: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Sum ``forecast_packages`` per warehouse and target date, rounding each series to whole packages first."""
    total = F.sum(whole("metric_value")).alias("forecast_packages")
    return forecast.groupBy("warehouse", "target_date", *also_by).agg(total)


def sum_by_vintage(forecast: DataFrame) -> DataFrame:
    """Sum the forecast per warehouse, target date and vintage, and add the lead time as ``lead_days``."""
    totals = sum_by_warehouse(deduplicate_vintages(forecast), also_by=["forecast_date"])
    return totals.withColumn("lead_days", datediff("target_date", "forecast_date"))
