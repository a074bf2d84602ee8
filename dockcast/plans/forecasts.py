"""Jobs that report the current values and historical accuracy of the input forecast."""

from pyspark.sql import DataFrame, SparkSession

from dockcast.models import calibration
from dockcast.operators import forecast, forecast_quality
from dockcast.plans.inputs import Inputs
from dockcast.settings import DEFAULT_RUN, RunSettings
from dockcast.sources.tables import Source


def forecast_current(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Return the latest valid vintage as of the run date, with one row per series and target date."""
    forecast_df = Inputs(spark, source, run).table("forecast")
    return forecast.get_current_forecast(forecast_df, run_date=run.run_date).drop(
        "run_date"
    )


def forecast_revisions(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Summarize forecast revisions between vintages for each series and target date."""
    return forecast_quality.compute_revisions(
        Inputs(spark, source, run).table("forecast")
    )


def forecast_double_counting(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Measure the demand that is double-counted when a plan includes old vintages and conflicting values."""
    return forecast_quality.measure_double_counting(
        Inputs(spark, source, run).package_forecast()
    )


def forecast_coverage_gaps(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Find warehouse-days with shipments but no forecast, or a forecast but no shipments."""
    inputs = Inputs(spark, source, run)
    return forecast_quality.find_coverage_gaps(
        inputs.package_forecast(), inputs.daily_packages()
    )


def forecast_accuracy_by_lead(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Score every vintage against shipped packages, by warehouse and lead time in days."""
    inputs = Inputs(spark, source, run)
    return forecast_quality.compute_accuracy_by_lead(
        inputs.package_forecast(), inputs.daily_packages()
    )


def forecast_bias_correction(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Correct the forecast over the horizon for each warehouse's historical bias."""
    inputs = Inputs(spark, source, run)
    return calibration.correct_bias(
        inputs.package_forecast(), inputs.daily_packages(), **run.horizon
    )


def forecast_upper_bounds(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Estimate the capacity needed to cover 90% of warehouse-days."""
    inputs = Inputs(spark, source, run)
    return calibration.compute_upper_bounds(
        inputs.package_forecast(), inputs.daily_packages(), run_date=run.run_date
    )
