"""Jobs that measure shipped volume and identify unreliable sample days."""

from pyspark.sql import DataFrame, SparkSession

from dockcast.operators import bitmaps, shipments, sketches
from dockcast.plans.inputs import Inputs
from dockcast.session import resolve_output_dir
from dockcast.settings import DEFAULT_RUN, RunSettings
from dockcast.sources.tables import Source
from dockcast.stores.bitmaps import BitmapTable
from dockcast.stores.keyed import KeyedTable


def daily_package_volume(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Count shipped packages per warehouse and day, with the count a week earlier and a rolling seven-day total."""
    return shipments.with_weekly_context(Inputs(spark, source, run).daily_packages())


def unusual_sample_days(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Find warehouse-days whose volume is an outlier for their weekday, such as holidays and spikes."""
    return shipments.find_outlier_days(Inputs(spark, source, run).daily_packages())


def history_gaps(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Find each warehouse's date ranges in which a sampled mix would be missing or undefined."""
    return shipments.find_history_gaps(Inputs(spark, source, run).items())


def late_arrival_profile(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Compute each warehouse's distribution of load lag in days, used to judge whether a sample day is complete."""
    return shipments.compute_arrival_lags(Inputs(spark, source, run).items())


def package_count_summaries(
    spark: SparkSession,
    source: Source,
    run: RunSettings = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a sketch per warehouse-day to ``package_sketches`` and estimate package counts from the sketches alone."""
    table = KeyedTable(
        spark,
        resolve_output_dir(spark, output_dir, "package_sketches"),
        shipments.WAREHOUSE_DAY_KEY,
    )
    table.replace(sketches.build_daily_sketches(Inputs(spark, source, run).items()))
    return sketches.estimate_counts_from_sketches(table.read())


def exact_package_counts(
    spark: SparkSession,
    source: Source,
    run: RunSettings = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the warehouse-day bitmaps in ``package_bitmaps`` and return exact package counts by week and warehouse.

    A package that spans days or warehouses counts once in each total. Later calls read only newly loaded items.
    """
    table = BitmapTable(spark, resolve_output_dir(spark, output_dir, "package_bitmaps"))
    table.add(
        *table.arrivals(
            shipments.filter_with_package_key(Inputs(spark, source, run).items())
        )
    )
    return bitmaps.count_packages_from_bitmaps(table.read())
