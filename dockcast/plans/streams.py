"""Entry points that run the streaming jobs with their lookup tables.

Each job processes the data available in its ``inbox`` and returns its output table. Rerunning it with the same
``output_dir`` processes only new data. ``inbox`` is a landing directory for Parquet files or any
streaming DataFrame. See ``StreamJob`` for ``state_partitions``.
"""

from pyspark.sql import DataFrame, SparkSession

from dockcast.operators.forecast import get_current_forecast, sum_by_warehouse
from dockcast.plans.inputs import Inputs
from dockcast.session import resolve_output_dir
from dockcast.settings import DEFAULT_RUN, RunSettings
from dockcast.sources.tables import Inbox, Source, read_table_stream
from dockcast.streaming.forecast import DemandPlanStream, ForecastFeedStream
from dockcast.streaming.job import await_termination
from dockcast.streaming.routing import CarrierVolumeStream
from dockcast.streaming.shipments import ForecastOverrunStream, OptionMixStream


def stream_option_mix(
    spark: SparkSession,
    source: Source,
    run: RunSettings = DEFAULT_RUN,
    *,
    inbox: Inbox,
    output_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Incrementally update each warehouse's daily package counts and shares per group from shipment items."""
    job = OptionMixStream(
        spark,
        resolve_output_dir(spark, output_dir, "live_mix"),
        state_partitions=state_partitions,
    )
    option_groups_df = Inputs(spark, source, run).table("option_groups")
    await_termination(
        job.start(
            read_table_stream(spark, inbox, "shipment_items"), option_groups_df, run
        )
    )
    return job.mix().drop("day_total")


def stream_forecast_overrun(
    spark: SparkSession,
    source: Source,
    run: RunSettings = DEFAULT_RUN,
    *,
    inbox: Inbox,
    output_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Emit one alert as soon as a warehouse's package count exceeds its daily forecast by more than 20%."""
    job = ForecastOverrunStream(
        spark,
        resolve_output_dir(spark, output_dir, "overruns"),
        state_partitions=state_partitions,
    )
    totals_df = sum_by_warehouse(
        get_current_forecast(
            Inputs(spark, source, run).package_forecast(), run_date=run.run_date
        )
    )
    await_termination(
        job.start(read_table_stream(spark, inbox, "shipment_items"), totals_df, run)
    )
    return job.alerts().select(
        "warehouse", "ship_day", "forecast_packages", "shipped_packages"
    )


def stream_demand_plan(
    spark: SparkSession,
    source: Source,
    run: RunSettings = DEFAULT_RUN,
    *,
    inbox: Inbox,
    output_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Allocate incoming forecast rows by last week's mix and append the resulting demand rows exactly once."""
    job_dir = resolve_output_dir(spark, output_dir, f"live_demand/{run.run_date}")
    job = DemandPlanStream(spark, job_dir, state_partitions=state_partitions)
    mix_df = Inputs(spark, source, run).warehouse_mix(run.sample_days)
    await_termination(
        job.start(read_table_stream(spark, inbox, "forecast"), mix_df, run)
    )
    return job.demand()


def stream_forecast_feed(
    spark: SparkSession,
    *,
    inbox: Inbox,
    output_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Upsert the latest forecast from feed lines, ignoring stale vintages and quarantining invalid lines."""
    job = ForecastFeedStream(
        spark,
        resolve_output_dir(spark, output_dir, "live_feed"),
        state_partitions=state_partitions,
    )
    await_termination(job.start(read_table_stream(spark, inbox, "forecast_feed")))
    return job.newest()


def stream_carrier_volume(
    spark: SparkSession,
    *,
    inbox: Inbox,
    output_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Incrementally aggregate routed volume into hourly package totals per run, scenario and carrier."""
    job = CarrierVolumeStream(
        spark,
        resolve_output_dir(spark, output_dir, "live_volume"),
        state_partitions=state_partitions,
    )
    await_termination(job.start(read_table_stream(spark, inbox, "routed_volume")))
    return job.totals()
