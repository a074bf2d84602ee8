"""Streaming jobs that consume forecasts as typed rows or raw export lines."""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nanvl, struct
from pyspark.sql.streaming import StreamingQuery

from dockcast.functions.keys import warehouse_code
from dockcast.operators.demand import demand_plan
from dockcast.operators.forecast import (
    FORECAST_COLUMNS,
    SERIES_DAY_KEY,
    filter_to_horizon,
)
from dockcast.settings import RunSettings
from dockcast.sources.lines import deduplicate_lines, parse_forecast_lines
from dockcast.sources.schemas import DEMAND_FILE_SCHEMA, STATUS_OK, SCHEMAS
from dockcast.streaming.job import StreamJob


class ForecastFeedStream(StreamJob):
    """Upserts the latest forecast per series and day from export lines, and quarantines invalid lines."""

    def start(self, lines: DataFrame) -> list[StreamingQuery]:
        """Start consuming ``lines``. The latest record is a ``max``, so arrival order and duplicates do not matter."""
        parsed_df = parse_forecast_lines(lines)
        valid_df = parsed_df.filter(col("status") == STATUS_OK).withColumn(
            "warehouse", warehouse_code("warehouse_id")
        )
        line_struct = struct(
            "forecast_date", "received_at", "file_name", "line_no", "metric_value"
        )
        max_line_df = valid_df.groupBy(*SERIES_DAY_KEY).agg(
            F.max(line_struct).alias("line")
        )
        source_file = col("line.file_name").alias("source_file")
        latest_df = max_line_df.select(
            *SERIES_DAY_KEY, "line.forecast_date", "line.metric_value", source_file
        )
        invalid_df = parsed_df.filter(col("status") != STATUS_OK).select(
            *lines.columns, "status"
        )
        return [
            self._upsert("newest", SERIES_DAY_KEY, latest_df),
            self._append("quarantine", deduplicate_lines(invalid_df)),
        ]

    def newest(self) -> DataFrame:
        """Return the latest forecast date, with its value and source file, per series and target day."""
        return self._table("newest", SERIES_DAY_KEY).read()

    def quarantined(self) -> DataFrame:
        """Return the deduplicated invalid lines, with their raw text and the rejection reason in ``status``."""
        return self._appended(
            "quarantine", f"{SCHEMAS['forecast_feed'].toDDL()}, status STRING"
        )


class DemandPlanStream(StreamJob):
    """Appends each distinct forecast row's demand lines exactly once."""

    def start(
        self, forecast: DataFrame, mix: DataFrame, run: RunSettings
    ) -> list[StreamingQuery]:
        """Split the ``forecast`` stream by the first-start snapshot of ``mix``. State covers only the horizon."""
        horizon_df = filter_to_horizon(
            forecast,
            run_date=run.run_date,
            horizon_days=run.horizon_days,
            metric=run.metric,
        )
        # State keys are compared bitwise, so normalise NaNs and signed zeros before deduplicating.
        normalised_value = nanvl(col("metric_value") + 0.0, lit(float("nan")))
        deduplicated_df = horizon_df.withColumn(
            "metric_value", normalised_value
        ).dropDuplicates(FORECAST_COLUMNS)
        mix = self._pinned("mix", mix, **asdict(run))
        plan_df = demand_plan(
            deduplicated_df,
            mix,
            run_date=run.run_date,
            units_per_package=run.units_per_package,
        )
        return [self._append("demand", plan_df)]

    def demand(self) -> DataFrame:
        """Return all demand lines appended so far."""
        return self._appended("demand", DEMAND_FILE_SCHEMA.toDDL())
