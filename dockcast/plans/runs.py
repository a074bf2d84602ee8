"""Jobs over the full planning run log. When attempts share a run title, the latest one is used.

Jobs that read the log more than once materialize it first, so concurrently logged runs are never partially included.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from dockcast.functions.quantities import coalesce_zero
from dockcast.operators import (
    carriers,
    releases,
    run_checks,
    run_demand,
    run_reports,
    runs,
    timetables,
)
from dockcast.operators.joins import lookup_join
from dockcast.plans.inputs import Inputs
from dockcast.session import materialize, resolve_output_dir
from dockcast.settings import DEFAULT_RUN, RunSettings
from dockcast.sources.tables import Source
from dockcast.stores.keyed import KeyedTable
from dockcast.stores.outbox import Outbox
from dockcast.stores.outlook import OutlookTable
from dockcast.stores.routing import RoutingResults
from dockcast.stores.runs import PlannedAttempts, RunTable


def planning_calendar(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Return each attempt's demand days with their date parts, sample day, weekday and report column label."""
    return runs.build_planning_calendar(Inputs(spark, source, run).table("plan_runs"))


def demand_plan_all_runs(
    spark: SparkSession,
    source: Source,
    run: RunSettings = DEFAULT_RUN,
    output_dir: str | None = None,
    new_only: bool = False,
) -> DataFrame:
    """Build or backfill the demand plan for every logged run, using each run's own settings.

    Plans are written to the ``demand_plans`` table, and runs with a negative horizon to ``refused_runs``.
    A rerun overwrites its own rows, even if its new plan is empty. Runs absent from the log are preserved.

    With ``new_only``, the job is incremental: attempts planned by an earlier ``new_only`` call are skipped unless
    their settings have changed, so a daily call plans and writes only that day's runs. For each earlier run it
    reads one row from the log and the index, and reads none of its plans until the table's next compaction.
    Corrections to the forecast or history are applied to existing plans on the next call without ``new_only``.
    """
    inputs = Inputs(spark, source, run)
    planned_attempts = PlannedAttempts(
        spark, resolve_output_dir(spark, output_dir, "planned_attempts")
    )
    runs_df = materialize(
        planned_attempts.lacking(inputs.runs()) if new_only else inputs.runs()
    )
    plans_df = run_demand.build_run_plans(
        run_demand.build_run_forecasts(
            runs_df, inputs.package_forecast(), inputs.grouped()
        )
    )
    refused_table = KeyedTable(
        spark, resolve_output_dir(spark, output_dir, "refused_runs"), ["run_title"]
    )
    refused_table.replace(runs.refused_runs(runs_df), keys=runs_df)
    plans_table = RunTable(spark, resolve_output_dir(spark, output_dir, "demand_plans"))
    plans_table.replace(plans_df, keys=runs_df)
    # Record progress last, so that the same runs are reprocessed if the job fails before this point.
    if new_only or planned_attempts.exists():
        planned_attempts.record(runs_df)
    return plans_table.read().drop("run_date")


def carrier_report_all_runs(
    spark: SparkSession,
    source: Source,
    run: RunSettings = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Write every logged run's carrier report to the ``carrier_reports`` table in long format."""
    inputs = Inputs(spark, source, run)
    runs_df = materialize(inputs.runs())
    table = RunTable(spark, resolve_output_dir(spark, output_dir, "carrier_reports"))
    table.replace(
        run_reports.build_long_format_reports(runs_df, inputs.routed_scenarios()),
        keys=runs_df,
    )
    return table.read().drop("run_date")


def run_demand_losses(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Reconcile each run's plan with its forecast, reporting dropped demand, ungrouped demand and rounding drift."""
    inputs = Inputs(spark, source, run)
    runs_df = materialize(inputs.runs())
    forecasts_df = run_demand.build_run_forecasts(
        runs_df, inputs.package_forecast(), inputs.grouped()
    )
    return run_demand.compute_demand_losses(runs_df, forecasts_df)


def run_report_coverage(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Report whether each run's routing output is complete and how much volume falls outside its report days."""
    inputs = Inputs(spark, source, run)
    routed_df = inputs.table("routed_volume")
    return run_reports.compute_report_coverage(
        inputs.runs(), routed_df, baseline=run.baseline, scenario=run.scenario
    )


def run_shipment_scope(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Return the items sampled by any logged run, which is all the history needed to replan those runs."""
    inputs = Inputs(spark, source, run)
    return run_demand.filter_sampled_items(inputs.runs(), inputs.items()).select(
        *inputs.table("shipment_items").columns
    )


def run_sample_completeness(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Report which runs sampled a day with late-arriving items, and how much that biased their mix."""
    inputs = Inputs(spark, source, run)
    return run_checks.compute_sample_completeness(
        materialize(inputs.runs()), inputs.grouped()
    )


def routed_vs_planned(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Compare each run's planned and routed packages per day to detect demand lost between planning and routing."""
    inputs = Inputs(spark, source, run)
    runs_df = materialize(inputs.runs())
    plans_df = run_demand.build_run_plans(
        run_demand.build_run_forecasts(
            runs_df, inputs.package_forecast(), inputs.grouped()
        )
    )
    return run_checks.compare_routed_to_planned(
        runs_df, plans_df, inputs.routed_scenarios()
    )


def routing_shortfalls(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Find each run's warehouses and demand days with partial or missing routing results."""
    inputs = Inputs(spark, source, run)
    runs_df = materialize(inputs.runs())
    plans_df = run_demand.build_run_plans(
        run_demand.build_run_forecasts(
            runs_df, inputs.package_forecast(), inputs.grouped()
        )
    )
    results_df = carriers.filter_by_scenario(
        inputs.table("routing_results"), run.scenario
    )
    return run_checks.find_routing_shortfalls(runs_df, plans_df, results_df)


def carrier_run_changes(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Return the volume changes to send to carriers since each org's previous run, for days both reports cover."""
    inputs = Inputs(spark, source, run)
    return run_reports.compute_run_changes(inputs.runs(), inputs.routed_scenarios())


def carrier_outlook_merge(
    spark: SparkSession,
    source: Source,
    run: RunSettings = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge runs into the ``carrier_outlook`` table, where newer runs overwrite older ones for the days they cover.

    A new table is bootstrapped from the runs before the run date, so the outlook as of that morning is published
    even if merging the newer runs fails. Each subsequent call is a single commit.
    """
    inputs = Inputs(spark, source, run)
    runs_df = materialize(inputs.runs())
    lanes_df = materialize(
        run_reports.sum_reported_lanes(runs_df, inputs.routed_scenarios())
    )
    outlook_table = OutlookTable(
        spark, resolve_output_dir(spark, output_dir, "carrier_outlook")
    )
    if not outlook_table.exists():
        is_before_run_date = col("run_date") < run.run_date
        outlook_table.merge(lanes_df.filter(is_before_run_date), runs_df)
        lanes_df = lanes_df.filter(~is_before_run_date)
    outlook_table.merge(lanes_df, runs_df)
    return outlook_table.read().drop(*run_reports.RUN_ORDER_COLUMNS)


def routing_results_load(
    spark: SparkSession,
    source: Source,
    run: RunSettings = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Load routing output into ``routing_results`` and return row and package counts per attempt and scenario.

    Reports read only each title's latest attempt that has both scenarios, so reruns are never double-counted.
    All other rows are stored with a status that explains their exclusion.
    """
    inputs = Inputs(spark, source, run)
    table = RoutingResults(
        spark, resolve_output_dir(spark, output_dir, "routing_results")
    )
    table.load(
        inputs.table("routing_results"),
        inputs.table("plan_runs"),
        baseline=run.baseline,
        scenario=run.scenario,
    )
    grouped_results = table.read().groupBy(
        "run_id", "scenario_id", "run_title", "status"
    )
    return grouped_results.agg(
        count("*").alias("row_count"),
        coalesce_zero(F.sum("nb_packages")).alias("packages"),
    )


def carrier_report_release(
    spark: SparkSession,
    source: Source,
    run: RunSettings = DEFAULT_RUN,
    output_dir: str | None = None,
    outbox_dir: str | None = None,
    tolerance: float = 0.05,
) -> DataFrame:
    """Release reports for runs whose routed packages reconcile with their plan, and return the records read back.

    Each title's latest complete attempt is used. Its report is written to the outbox with control totals, or is
    withdrawn and the run held if routed volume deviates from the plan by more than ``tolerance``. Held runs and
    runs still waiting for routing are written to ``unreleased_runs`` and each return one row with a null record.
    """
    inputs = Inputs(spark, source, run)
    run_log_df = materialize(inputs.table("plan_runs"))
    results_df = inputs.table("routing_results")
    latest_df = materialize(
        releases.get_latest_complete_attempts(
            run_log_df, results_df, baseline=run.baseline, scenario=run.scenario
        )
    )
    plans_df = run_demand.build_run_plans(
        run_demand.build_run_forecasts(
            latest_df, inputs.package_forecast(), inputs.grouped()
        )
    )
    routed_df = carriers.filter_by_scenario(results_df, run.scenario)
    statuses_df = materialize(
        releases.compute_release_statuses(
            run_log_df, latest_df, plans_df, routed_df, tolerance=tolerance
        )
    )
    is_released = col("status") == releases.RELEASED
    released_df = statuses_df.filter(is_released)
    unreleased_df = statuses_df.filter(~is_released)

    output_dir = output_dir or resolve_output_dir(spark, None, "run")
    outbox = Outbox(
        spark, outbox_dir or resolve_output_dir(spark, output_dir, "outbox")
    )
    outbox.release(
        statuses_df.dropna(subset="run_id"),
        releases.build_report_records(released_df, routed_df),
    )
    KeyedTable(
        spark, resolve_output_dir(spark, output_dir, "unreleased_runs"), ["run_title"]
    ).replace(unreleased_df, statuses_df)
    records_df = lookup_join(outbox.read(), released_df, ["run_title"]).unionByName(
        unreleased_df, allowMissingColumns=True
    )
    return records_df.select(
        "run_title", "status", "planned_packages", "routed_packages", "record_text"
    )


def cutoff_timetable_history(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Build the effective-dated (SCD Type 2) history of cut-off times per carrier and sort code."""
    inputs = Inputs(spark, source, run)
    return timetables.build_timetable_history(
        inputs.runs(), inputs.table("routed_volume")
    )
