"""Network-wide demand plan jobs, built from each warehouse's latest forecast and its own mix."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from dockcast.models import balancing
from dockcast.operators import backtest, network_demand
from dockcast.plans.inputs import Inputs
from dockcast.settings import DEFAULT_RUN, RunSettings
from dockcast.sources.tables import Source


def demand_plan_own_mix(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Allocate packages per warehouse, demand day and group using each warehouse's own sample-day mix."""
    inputs = Inputs(spark, source, run)
    return network_demand.build_own_mix_plan(
        inputs.current_demand(), inputs.sampled_history()
    )


def demand_plan_fallback_mix(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Build the own-mix plan with a fallback mix for empty sample days, recording each day's mix source."""
    inputs = Inputs(spark, source, run)
    return network_demand.build_fallback_plan(
        inputs.current_demand(), inputs.mix_history(), **run.horizon
    )


def demand_plan_exact_totals(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Build an own-mix plan whose integer allocations sum exactly to each warehouse-day's forecast."""
    inputs = Inputs(spark, source, run)
    return network_demand.build_exact_total_plan(
        inputs.current_demand(), inputs.sampled_history(), run_date=run.run_date
    )


def demand_plan_balanced(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Build a plan that matches both each warehouse's forecast and the network's delivery-speed mix."""
    inputs = Inputs(spark, source, run)
    return balancing.build_balanced_plan(
        inputs.current_demand(), inputs.mix_history(), run.groups, **run.horizon
    )


def demand_rollup(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Roll up the own-mix plan to the warehouse, org, region and network levels."""
    inputs = Inputs(spark, source, run)
    return network_demand.roll_up_allocations(
        network_demand.allocate_by_own_mix(
            inputs.current_demand(), inputs.sampled_history()
        )
    )


def demand_plan_changes(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Diff yesterday's own-mix plan against today's, so that only changed rows need to be sent downstream."""
    inputs = Inputs(spark, source, run)
    return network_demand.compute_plan_changes(
        inputs.package_forecast(),
        inputs.mix_history(),
        old_run_date=run.run_date - timedelta(days=1),
        new_run_date=run.run_date,
        horizon_days=run.horizon_days,
    )


def demand_plan_backtest(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Backtest each past Monday's own-mix plan, built from point-in-time data, against actual shipments."""
    inputs = Inputs(spark, source, run)
    forecast_df = inputs.package_forecast()
    return backtest.backtest_monday_plans(
        forecast_df, inputs.items(), inputs.grouped(), horizon_days=run.horizon_days
    )
