"""Streaming jobs that consume shipment items.

Both jobs deduplicate by package key before counting. The mix job stores seen keys in Spark's state store, partitioned
by package; the alert job stores them as sets in ``SeenPackages``. Both approaches avoid skew from a hot warehouse.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct
from pyspark.sql.streaming import StreamingQuery

from dockcast.functions.quantities import ratio, sum_where
from dockcast.operators.lookups import build_option_group_lookup, with_option_group
from dockcast.operators.shipments import (
    WAREHOUSE_DAY_KEY,
    filter_with_package_key,
    filter_with_warehouse_day,
    with_keys,
)
from dockcast.settings import RunSettings
from dockcast.stores.packages import SeenPackages
from dockcast.streaming.job import StreamJob


class OptionMixStream(StreamJob):
    """Maintains the exact ship option mix for each warehouse-day."""

    def start(
        self, shipment_items: DataFrame, option_groups: DataFrame, run: RunSettings
    ) -> list[StreamingQuery]:
        """Start consuming ``shipment_items``, grouping options by the first-start snapshot of ``option_groups``."""
        group_settings = {"group_types": run.group_types, "labels": run.labels}
        current_lookup_df = build_option_group_lookup(option_groups, **group_settings)
        lookup_df = self._pinned(
            "scheme",
            current_lookup_df,
            **group_settings,
            key_separator=run.key_separator,
        )
        items_df = with_option_group(
            filter_with_warehouse_day(with_keys(shipment_items, run.key_separator)),
            lookup_df,
        )
        # One row with a null key is retained: it adds nothing to the count, but its group appears in the output.
        deduplicated_df = items_df.select(
            *WAREHOUSE_DAY_KEY, "option_group", "package_key"
        ).dropDuplicates()
        package_count = col("package_key").isNotNull().cast("long")
        group_totals = [
            struct(
                lit(group).cast("string").alias("option_group"),
                sum_where(col("option_group").eqNullSafe(group), package_count).alias(
                    "sub_total"
                ),
            )
            for group in run.groups
        ]
        # Keep one state row per warehouse-day, because a new package changes the share of every group.
        daily_df = deduplicated_df.groupBy(*WAREHOUSE_DAY_KEY).agg(
            array(*group_totals).alias("mix"), F.sum(package_count).alias("day_total")
        )
        mix_df = daily_df.select(*WAREHOUSE_DAY_KEY, inline("mix"), "day_total").dropna(
            subset="sub_total"
        )
        return [
            self._upsert(
                "mix",
                WAREHOUSE_DAY_KEY,
                mix_df.withColumn("share", ratio("sub_total", "day_total")),
            )
        ]

    def mix(self) -> DataFrame:
        """Return the ``mix_history`` rows for all items processed so far."""
        return self._table("mix", WAREHOUSE_DAY_KEY).read()


class ForecastOverrunStream(StreamJob):
    """Raises one alert per warehouse-day that exceeds its forecast, and keeps the alert's package count up to date."""

    def start(
        self,
        shipment_items: DataFrame,
        totals: DataFrame,
        run: RunSettings,
        *,
        tolerance_percent: int = 20,
    ) -> list[StreamingQuery]:
        """Compare the ``shipment_items`` stream with ``totals``, the output of ``forecast.sum_by_warehouse``."""
        daily_totals_df = totals.withColumnRenamed("target_date", "ship_day")
        forecast_df = self._pinned(
            "expected",
            daily_totals_df,
            run_date=run.run_date,
            key_separator=run.key_separator,
        )
        package_ids_df = filter_with_package_key(
            filter_with_warehouse_day(shipment_items)
        ).select("warehouse_id", "ship_day", "shipment_id", "package_id")
        scaled_threshold = col("forecast_packages").cast("decimal(19,0)") * (
            100 + tolerance_percent
        )
        table = self._table("alerts", WAREHOUSE_DAY_KEY)
        seen_packages = SeenPackages(self._spark, f"{self._folder}/packages")
        if table.exists() and not seen_packages.exists():
            raise ValueError(
                f"{self._folder} has alerts but not the packages behind them; use a new folder"
            )

        def build_alerts(batch_df: DataFrame, batch_id: int) -> DataFrame:
            counts_df = seen_packages.add(
                with_keys(batch_df, run.key_separator), batch_id
            )
            joined_df = counts_df.withColumnRenamed(
                "packages", "shipped_packages"
            ).join(forecast_df, WAREHOUSE_DAY_KEY)
            overruns_df = joined_df.filter(
                col("shipped_packages") * 100 > scaled_threshold
            )
            raised_in_batch = lit(batch_id).cast("long")
            if table.exists():
                overruns_df = overruns_df.join(
                    table.read().select(*WAREHOUSE_DAY_KEY, "raised_in_batch"),
                    WAREHOUSE_DAY_KEY,
                    "left",
                )
                raised_in_batch = coalesce("raised_in_batch", raised_in_batch)
            return overruns_df.withColumn("raised_in_batch", raised_in_batch)

        return [self._upsert("alerts", WAREHOUSE_DAY_KEY, package_ids_df, build_alerts)]

    def alerts(self) -> DataFrame:
        """Return one row per alert. ``raised_in_batch`` is the batch in which the threshold was first exceeded."""
        return self._table("alerts", WAREHOUSE_DAY_KEY).read()
