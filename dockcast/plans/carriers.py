"""Jobs that analyze routed volume for vehicle booking and dock staffing."""

from pyspark.sql import DataFrame, SparkSession

from dockcast.operators import carriers, departures
from dockcast.plans.inputs import Inputs
from dockcast.settings import DEFAULT_RUN, RunSettings
from dockcast.sources.tables import Source


def scenario_vs_baseline(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Compare every run's scenario with its baseline per carrier, sort code and day."""
    routed = Inputs(spark, source, run).table("routed_volume")
    return carriers.compute_scenario_differences(
        routed, baseline=run.baseline, scenario=run.scenario
    )


def routed_vs_shipped(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Compare a network-wide run's routed packages with actual shipments per carrier and report day."""
    inputs = Inputs(spark, source, run)
    method_groups = inputs.table("method_groups")
    return carriers.compare_routed_to_shipped(
        inputs.routed_run(), inputs.items(), method_groups, run.report_days
    )


def cutoff_load_curve(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Compute each run's packages due by time of day and in a rolling two-hour window, for dock staffing."""
    return departures.compute_load_curve(Inputs(spark, source, run).routed_scenarios())


def peak_departures(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Return each carrier's top three departures by package count in every run."""
    return departures.get_top_departures(
        departures.compute_departure_loads(
            Inputs(spark, source, run).routed_scenarios()
        )
    )


def departure_load_quantiles(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Estimate typical and peak packages per departure for each carrier and weekday, for sizing vehicles."""
    return departures.estimate_load_quantiles(
        departures.compute_departure_loads(
            Inputs(spark, source, run).routed_scenarios()
        )
    )


def departure_backlog(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Compute how many scenario packages roll over from each cut-off if carriers are booked for the baseline volume."""
    routed = Inputs(spark, source, run).table("routed_volume")
    return departures.backlog(routed, baseline=run.baseline, scenario=run.scenario)
