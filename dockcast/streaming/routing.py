"""Streaming aggregation of routed volume as it arrives from the routing system."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from dockcast.functions.dates import cutoff_hour
from dockcast.sources.schemas import SCHEMAS
from dockcast.streaming.job import StreamJob

_CARRIER_HOUR_KEY = ["run_title", "scenario_id", "carrier", "hour_start"]


class CarrierVolumeStream(StreamJob):
    """Maintains hourly totals per run, scenario and carrier, and quarantines rows with a null cut-off."""

    def start(self, routed: DataFrame) -> list[StreamingQuery]:
        """Start consuming ``routed``. Duplicate rows are all counted, but batch replays are idempotent."""
        has_cutoff = col("cutoff_ts").isNotNull()
        by_hour = (
            routed.filter(has_cutoff)
            .withColumn("hour_start", cutoff_hour("cutoff_ts"))
            .groupBy(*_CARRIER_HOUR_KEY)
        )
        totals_df = by_hour.agg(
            count("*").alias("row_count"), F.sum("nb_packages").alias("packages")
        )
        return [
            self._upsert("totals", _CARRIER_HOUR_KEY, totals_df),
            self._append("undated", routed.filter(~has_cutoff)),
        ]

    def totals(self) -> DataFrame:
        """Return row and package counts per run, scenario, carrier and hour."""
        return self._table("totals", _CARRIER_HOUR_KEY).read()

    def undated(self) -> DataFrame:
        """Return the rows quarantined for having a null ``cutoff_ts``."""
        return self._appended("undated", SCHEMAS["routed_volume"].toDDL())
