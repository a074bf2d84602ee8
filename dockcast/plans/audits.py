"""Data quality checks to run on the inputs before relying on a plan."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from dockcast.operators import audits
from dockcast.operators.deliveries import build_delivery_report
from dockcast.operators.forecast import filter_valid_forecasts
from dockcast.operators.profile import profile_columns
from dockcast.plans.inputs import Inputs
from dockcast.settings import DEFAULT_RUN, RunSettings
from dockcast.sources.tables import Source

SOURCE_TABLES = [
    "forecast",
    "shipment_items",
    "method_groups",
    "option_groups",
    "routed_volume",
]


def input_profile(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Profile every column of the five source tables: null, distinct and padded value counts, and maximum length."""
    inputs = Inputs(spark, source, run)
    return reduce(
        DataFrame.unionByName,
        (profile_columns(inputs.table(name), name) for name in SOURCE_TABLES),
    )


def dimension_key_audit(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Find duplicate keys in the two dimension tables and count the item rows each would fan out in a join."""
    inputs = Inputs(spark, source, run)
    return audits.find_duplicate_dimension_keys(
        inputs.items(),
        inputs.table("option_groups"),
        inputs.table("method_groups"),
        group_types=run.group_types,
    )


def unmapped_option_audit(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Find ship options silently dropped from the mix or mapped to its null group, with the reason and volume."""
    inputs = Inputs(spark, source, run)
    option_groups = inputs.table("option_groups")
    return audits.find_unmapped_options(
        inputs.items(), option_groups, group_types=run.group_types, labels=run.labels
    )


def package_key_collisions(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Find distinct packages whose keys collide without a separator, and flag collisions that lower a daily count."""
    return audits.find_package_key_collisions(Inputs(spark, source, run).items())


def multi_group_packages(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Measure how much packages in multiple delivery-speed groups inflate each warehouse-day's mix total."""
    return audits.find_multi_group_days(
        Inputs(spark, source, run).grouped(), run.groups
    )


def forecast_feed_deliveries(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Report which export files were duplicated, late, malformed or resent under a new name, to raise with the sender."""
    return build_delivery_report(Inputs(spark, source, run).table("forecast_feed"))


def warehouse_register_audit(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Find mismatches between the warehouse-to-org register and the forecast and shipment data."""
    inputs = Inputs(spark, source, run)
    forecasts = filter_valid_forecasts(inputs.package_forecast())
    return audits.find_register_mismatches(
        inputs.table("warehouse_orgs"), forecasts, inputs.items()
    )
