"""Access to a job's input tables and the derived views that many jobs share."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dockcast.operators import carriers, forecast, lookups, mix, runs, shipments
from dockcast.operators.joins import Size
from dockcast.settings import RunSettings
from dockcast.sources.statistics import get_table_size
from dockcast.sources.tables import Source, read_table


class Inputs:
    """Binds a source to a run's settings. Tables are read and validated lazily, on first access."""

    def __init__(self, spark: SparkSession, source: Source, run: RunSettings) -> None:
        self._spark = spark
        self._source = source
        self._run = run
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Return the named input table as stored."""
        if name not in self._tables:
            self._tables[name] = read_table(self._spark, self._source, name)
        return self._tables[name]

    def size_of(self, table_name: str) -> Size | None:
        """Return the recorded size of a table in a source directory, or None for caller-supplied DataFrames."""
        return (
            None
            if isinstance(self._source, Mapping)
            else get_table_size(self.table(table_name))
        )

    def package_forecast(self) -> DataFrame:
        """Return the forecast rows for the package count metric."""
        return self.table("forecast").filter(col("metric_name") == self._run.metric)

    def horizon_forecast(self) -> DataFrame:
        """Return the package forecast for the demand days, including all vintages and duplicates."""
        return forecast.filter_to_horizon(
            self.table("forecast"), metric=self._run.metric, **self._run.horizon
        )

    def forecast_slice(self) -> DataFrame:
        """Return the distinct rows of ``horizon_forecast``."""
        return forecast.forecast_slice(
            self.table("forecast"), metric=self._run.metric, **self._run.horizon
        )

    def current_demand(self) -> DataFrame:
        """Return the latest package forecast as of the run date, with one row per series and demand day."""
        return forecast.get_current_forecast(
            self.horizon_forecast(), run_date=self._run.run_date
        )

    def items(self) -> DataFrame:
        """Return the shipment items with ``warehouse`` and ``package_key`` columns added."""
        return shipments.with_keys(
            self.table("shipment_items"), self._run.key_separator
        )

    def grouped(self, *, recode: bool = True) -> DataFrame:
        """Return the items with ``option_group`` set to the group's label, or its stored name if not ``recode``."""
        labels = self._run.labels if recode else None
        lookup_df = lookups.build_option_group_lookup(
            self.table("option_groups"),
            group_types=self._run.group_types,
            labels=labels,
        )
        # Estimate the lookup's size from the dimension table: it is a subset of its rows and columns, plus a label.
        size = self.size_of("option_groups")
        max_label_bytes = max(len(str(group).encode()) for group in self._run.groups)
        return lookups.with_option_group(
            self.items(), lookup_df, size and size.widened(max_label_bytes)
        )

    def at_mix_warehouse(self, items_df: DataFrame, days: Sequence[date]) -> DataFrame:
        """Filter ``items_df`` to the run's warehouse and entity and the given ship days."""
        return shipments.filter_to_scope(
            items_df, warehouse=self._run.warehouse, entity=self._run.entity, days=days
        )

    def warehouse_mix(self, days: Sequence[date]) -> DataFrame:
        """Return the daily mix of the run's warehouse and entity on the given days."""
        return mix.compute_daily_mix(self.at_mix_warehouse(self.grouped(), days))

    def mix_history(self) -> DataFrame:
        """Return the mix per warehouse-day, from the source's ``mix_history`` if present, otherwise from the items.

        In both cases, ship day filters are pushed down to the scan.
        """
        if isinstance(self._source, Mapping) and "mix_history" in self._source:
            return self._source["mix_history"]
        return mix.mix_history(self.grouped())

    def sampled_history(self) -> DataFrame:
        """Return every warehouse's mix on the sample days required by the horizon."""
        return self.mix_history().filter(col("ship_day").isin(self._run.sample_days))

    def daily_packages(self) -> DataFrame:
        """Return shipped package counts per warehouse-day."""
        return shipments.daily_packages(self.items())

    def runs(self) -> DataFrame:
        """Return the latest attempt of each logged run."""
        return runs.get_latest_runs(self.table("plan_runs"))

    def routed_scenarios(self) -> DataFrame:
        """Return the routed volume for the configured scenario across all runs."""
        return carriers.filter_by_scenario(
            self.table("routed_volume"), self._run.scenario
        )

    def routed_run(self) -> DataFrame:
        """Return the routed volume for the configured scenario in this run."""
        return carriers.filter_by_run(
            self.table("routed_volume"),
            title=self._run.title,
            scenario=self._run.scenario,
        )
