"""Jobs that compute each warehouse's delivery-speed mix over the full shipment history."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession

from dockcast.operators import mix, mix_choice, mix_trends, sketches
from dockcast.plans.inputs import Inputs
from dockcast.session import resolve_output_dir
from dockcast.settings import DEFAULT_RUN, RunSettings
from dockcast.sources.tables import Source
from dockcast.stores.mix import MixTable


def option_mix_history(
    spark: SparkSession,
    source: Source,
    run: RunSettings = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the ``mix_history`` table of daily mixes per warehouse, partitioned by ship day."""
    table = MixTable(spark, resolve_output_dir(spark, output_dir, "mix_history"))
    table.write(Inputs(spark, source, run).mix_history())
    return table.read()


def option_mix_late_refresh(
    spark: SparkSession,
    source: Source,
    run: RunSettings = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh ``mix_history`` with new and late-arriving items and return the warehouse-days that changed.

    If the table does not exist, it is initialized from the items loaded before the run date.
    """
    grouped_items_df = Inputs(spark, source, run).grouped()
    table = MixTable(spark, resolve_output_dir(spark, output_dir, "mix_history"))
    if not table.exists():
        table.build(
            grouped_items_df, loaded_before=datetime.combine(run.run_date, time.min)
        )
    return table.refresh(grouped_items_df).drop("day_total")


def option_mix_trailing_weeks(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Smooth each warehouse-day's mix by pooling the same weekday over a trailing four-week window."""
    return mix_trends.pool_trailing_weeks(Inputs(spark, source, run).mix_history())


def option_mix_smoothed(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Compute an exponentially smoothed mix per warehouse and weekday, which is less noisy than one sample day."""
    return mix_trends.compute_smoothed_mix(Inputs(spark, source, run).mix_history())


def mix_backtest(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Backtest the one-week and two-week lagged mixes as predictors of each warehouse's mix."""
    return mix_trends.compute_lagged_mix_errors(
        Inputs(spark, source, run).mix_history(), run.groups
    )


def mix_warehouse_choice(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Choose each org's reference warehouse by how much past volume each candidate's mix would have misallocated."""
    inputs = Inputs(spark, source, run)
    return mix_choice.compute_candidate_errors(
        inputs.table("warehouse_orgs"), inputs.mix_history()
    )


def option_breakdown_weekly(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Rank ship options within their stored group per warehouse and week, and include the previous week's count."""
    return mix.rank_options_by_week(Inputs(spark, source, run).grouped(recode=False))


def units_per_package(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Compute historical units per package by warehouse and group, as an alternative to a constant factor."""
    return mix.compute_package_sizes(Inputs(spark, source, run).grouped())


def carrier_share_by_group(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Compute each carrier's share of packages per warehouse and delivery-speed group."""
    inputs = Inputs(spark, source, run)
    return mix.compute_carrier_shares(inputs.grouped(), inputs.table("method_groups"))


def approx_network_mix(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Estimate each region's daily mix using approximate distinct counts, which avoids shuffling package keys."""
    return sketches.estimate_region_mix(Inputs(spark, source, run).grouped())
