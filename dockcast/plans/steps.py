"""Each step of the daily run as a standalone job, for tracing the lineage of a value in a plan or report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, date_sub, get, lit, split

from dockcast.functions import dates, keys, quantities
from dockcast.operators import carriers, demand, forecast, lookups, mix, runs, shipments
from dockcast.plans.inputs import Inputs
from dockcast.session import resolve_output_dir
from dockcast.settings import DEFAULT_RUN, RunSettings
from dockcast.sources import delimited
from dockcast.sources.tables import Source

_ITEM_OPTION = [*lookups.PACKAGE_ID_COLUMNS, *lookups.OPTION_KEY]
_FORECAST_DAY = ["warehouse_id", "forecast_date", "target_date"]
_DEPARTURE = [*carriers.LANE_KEY, "cutoff_ts"]


def forecast_horizon(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Return the package forecasts within the horizon, before deduplication."""
    return Inputs(spark, source, run).horizon_forecast()


def forecast_distinct(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Return the full forecast with exact duplicates removed."""
    return forecast.drop_exact_duplicates(Inputs(spark, source, run).table("forecast"))


def iso_day(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Return the raw target date field of each export line and its parsed date."""
    date_text_col = get(
        split("line_text", ","), forecast.FORECAST_COLUMNS.index("target_date")
    )
    raw_dates_df = (
        Inputs(spark, source, run)
        .table("forecast_feed")
        .select("file_name", "line_no", date_text_col.alias("date_text"))
    )
    return raw_dates_df.withColumn("target_date", dates.parse_iso_date("date_text"))


def date_offset(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Return each logged attempt's last demand day and the date one week before its run date."""
    last_demand_day = date_add("run_date", col("horizon_days")).alias("last_demand_day")
    week_before = date_sub("run_date", 7).alias("week_before")
    return (
        Inputs(spark, source, run)
        .table("plan_runs")
        .select("run_id", "run_date", last_demand_day, week_before)
    )


def sample_day(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Return each forecast row's sample day: the day in the previous week whose mix is used to allocate it."""
    sample_day_col = dates.sample_day("target_date", lit(run.run_date))
    return (
        Inputs(spark, source, run)
        .table("forecast")
        .select(*_FORECAST_DAY, sample_day_col.alias("sample_day"))
    )


def weekday_name(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Return each forecast row's sample day with its weekday name."""
    return sample_day(spark, source, run).withColumn(
        "weekday_name", dates.weekday_name("sample_day")
    )


def date_parts(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Split each forecast row's target date into the demand file's day, month and year text fields."""
    selectors = {"day_text": "d", "month_text": "m", "year_text": "y"}
    part_cols = [
        dates.date_part("target_date", selector).alias(name)
        for name, selector in selectors.items()
    ]
    return (
        Inputs(spark, source, run).table("forecast").select(*_FORECAST_DAY, *part_cols)
    )


def shipment_scope(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Return the items shipped by the run's warehouse and entity in the sample week."""
    inputs = Inputs(spark, source, run)
    return inputs.at_mix_warehouse(inputs.table("shipment_items"), run.sample_week)


def package_key(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Return each item's two ID columns and the derived key used to count distinct packages."""
    return (
        Inputs(spark, source, run)
        .items()
        .select(*lookups.PACKAGE_ID_COLUMNS, "package_key")
    )


def method_lookup(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Left join items to the ship-method lookup table, keeping items with an unknown method."""
    inputs = Inputs(spark, source, run)
    methods_df = inputs.table("method_groups")
    lookup_size = inputs.size_of("method_groups")
    joined_df = lookups.join_methods(
        inputs.table("shipment_items"), methods_df, lookup_size
    )
    return joined_df.select(
        *lookups.PACKAGE_ID_COLUMNS, *lookups.METHOD_KEY, "matched", "carrier"
    )


def option_lookup(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Left join items to the ship-option lookup table for all group types, keeping items with an unknown option."""
    inputs = Inputs(spark, source, run)
    options_df = inputs.table("option_groups")
    lookup_size = inputs.size_of("option_groups")
    joined_df = lookups.join_options(
        inputs.table("shipment_items"), options_df, size=lookup_size
    )
    return joined_df.select(*_ITEM_OPTION, "group_type", "group_name")


def group_type_filter(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Filter ``option_lookup`` to the run's group types, which also drops items with an unknown option."""
    return lookups.filter_by_group_types(
        option_lookup(spark, source, run), run.group_types
    )


def option_recode(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Return each matched item's raw group name and the delivery-speed label it maps to."""
    return group_type_filter(spark, source, run).withColumn(
        "option_group", keys.group_label("group_name", run.labels)
    )


def packages_by_group(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Count distinct packages per warehouse, entity, ship day and delivery-speed group, the basis of every mix."""
    items_df = shipments.filter_with_warehouse_day(Inputs(spark, source, run).grouped())
    return mix.count_packages(items_df, [*mix.ENTITY_DAY_KEY, "option_group"])


def packages_by_group_option(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Count distinct packages per raw group name and ship option over the full history."""
    return mix.count_packages(
        Inputs(spark, source, run).grouped(recode=False),
        ["option_group", "ship_option"],
    )


def mix_total(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Return the package total per warehouse, entity and ship day, used as the denominator of mix shares."""
    return mix.compute_day_totals(
        packages_by_group(spark, source, run), mix.ENTITY_DAY_KEY
    )


def share_of_total(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Return each ``packages_by_group`` count with its share of the daily total."""
    return packages_by_group(spark, source, run).withColumn(
        "share", mix.share_within("sub_total", mix.ENTITY_DAY_KEY)
    )


def weekday_mix_join(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Join each row of the forecast slice to the groups and shares of its sample day, before any rounding."""
    inputs = Inputs(spark, source, run)
    joined_df = demand.pair_with_mix(
        inputs.forecast_slice(),
        inputs.warehouse_mix(run.sample_days),
        run_date=run.run_date,
    )
    return joined_df.select(
        *forecast.FORECAST_COLUMNS, "ship_day", "option_group", "share"
    )


def allocate_packages(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Allocate an integer package count to each ``weekday_mix_join`` row."""
    return demand.with_packages(weekday_mix_join(spark, source, run))


def packages_to_units(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Convert each logged run's routed packages to units using that run's ``units_per_package``."""
    inputs = Inputs(spark, source, run)
    routed_df = carriers.with_run_settings(inputs.table("routed_volume"), inputs.runs())
    units = quantities.packages_to_units("nb_packages", "units_per_package")
    return routed_df.select(
        *_DEPARTURE, "nb_packages", "units_per_package", units.alias("units")
    )


def demand_layout(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Project the output of ``allocate_packages`` to the demand file's seven-column schema."""
    return demand.demand_layout(
        allocate_packages(spark, source, run), units_per_package=run.units_per_package
    )


def demand_tsv_sink(
    spark: SparkSession,
    source: Source,
    run: RunSettings = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the demand file and read it back as typed rows, as a downstream consumer would see it."""
    output_path = resolve_output_dir(spark, output_dir, "demand")
    delimited.write_demand_file(demand_layout(spark, source, run), output_path)
    return delimited.read_demand_file(spark, output_path)


def run_scenario_filter(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Return the routed rows used to build the run's report."""
    return Inputs(spark, source, run).routed_run()


def cutoff_time(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Return each routed row with the cut-off time it is reported under."""
    routed_df = Inputs(spark, source, run).table("routed_volume")
    return routed_df.select(
        *_DEPARTURE, dates.cutoff_time("cutoff_ts").alias("cpt_time")
    )


def cutoff_day(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Return each routed row with the cut-off date it is reported under."""
    routed_df = Inputs(spark, source, run).table("routed_volume")
    return routed_df.select(
        *_DEPARTURE, dates.cutoff_day("cutoff_ts").alias("cutoff_day")
    )


def date_label(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Return each routed row with the name of the report column it would be aggregated into."""
    return cutoff_day(spark, source, run).withColumn(
        "day_label", dates.day_label("cutoff_day")
    )


def date_spine(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Return one row per logged attempt and report day."""
    attempts_df = runs.with_defaults(Inputs(spark, source, run).table("plan_runs"))
    return runs.explode_report_days(attempts_df).select("run_id", "report_day")


def daily_pivot(
    spark: SparkSession, source: Source, run: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Pivot routed packages over this run's report days, giving the carrier report for every title and scenario."""
    routed_df = Inputs(spark, source, run).table("routed_volume")
    return carriers.pivot_packages_by_day(
        routed_df, run.report_days, also_by=["run_title", "scenario_id"]
    )


def report_csv_sink(
    spark: SparkSession,
    source: Source,
    run: RunSettings = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the report file without a row index and read it back as typed rows."""
    output_path = resolve_output_dir(spark, output_dir, "plain_report")
    report_df = carriers.pivot_packages_by_day(
        run_scenario_filter(spark, source, run), run.report_days
    )
    delimited.write_report_file(report_df, output_path, row_index=False)
    return delimited.read_report_file(
        spark, output_path, report_df.schema, row_index=False
    )
