"""The persistent forecast table, with one value per series, vintage and target date."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from dockcast.functions.keys import warehouse_code
from dockcast.operators.forecast import deduplicate_vintages
from dockcast.operators.joins import (
    Size,
    fits_broadcast,
    semi_join_keys,
    lookup_join,
    measure_size,
)
from dockcast.session import materialize
from dockcast.stores.keyed import KeyedTable, TableState

FORECAST_KEY = [
    "region",
    "org",
    "forecast_date",
    "target_date",
    "warehouse",
    "flow",
    "metric_name",
]

# Identifies the feed line a value came from. Field order sets the precedence between lines with the same key.
_LINEAGE_TYPE = "struct<received_at:timestamp_ntz,file_name:string,line_no:int>"


def _vintage() -> Column:
    """Wrap ``forecast_date`` in a struct to make it a null-safe join key."""
    return struct("forecast_date").alias("_vintage")


class ForecastTable(KeyedTable):
    """Forecast values stored with their source line, which makes merges idempotent and order-independent."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, FORECAST_KEY)

    def start_from(self, forecast_df: DataFrame) -> None:
        """Initialize the table from a forecast's valid, deduplicated rows, with ``outcome`` set to ``kept``."""
        null_lineage = lit(None).cast(_LINEAGE_TYPE).alias("line")
        initial_df = deduplicate_vintages(forecast_df).select(
            *FORECAST_KEY, "metric_value", lit("kept").alias("outcome"), null_lineage
        )
        self.write(initial_df, unique=True)

    def merge(self, lines_df: DataFrame) -> None:
        """Upsert parsed ``ok`` feed lines. Only new keys and keys with a newer source line are written."""
        candidate = struct(
            struct("received_at", "file_name", "line_no").alias("line"), "metric_value"
        )
        keyed_df = lines_df.withColumn("warehouse", warehouse_code("warehouse_id"))
        incoming_df = materialize(
            keyed_df.groupBy(*FORECAST_KEY).agg(F.max(candidate).alias("offer"))
        )
        # A feed affects few vintages, so filter out the rest to avoid shuffling them.
        existing_df = semi_join_keys(self.read(), incoming_df.select("forecast_date"))
        joined_df = incoming_df.join(existing_df, FORECAST_KEY, "left")
        upserts_df = joined_df.filter(
            col("line").isNull() | (col("offer.line") > col("line"))
        )
        outcome = when(col("outcome").isin("kept", "updated"), "updated").otherwise(
            "inserted"
        )
        self.replace(
            upserts_df.select(*FORECAST_KEY, "offer.*", outcome.alias("outcome")),
            unique=True,
        )

    def _live_counts(self, state: TableState) -> dict[int, int]:
        """Count live rows per version. Only changed vintages can contain superseded rows, so only they are compared."""
        affected_df = semi_join_keys(
            self._entries(state).select("*", _vintage()), self._vintages(state.changes)
        )
        latest_version = F.max("version").over(Window.partitionBy(*FORECAST_KEY))
        superseded_df = affected_df.withColumn("newest", latest_version).filter(
            col("version") < col("newest")
        )
        superseded_counts = dict(
            superseded_df.groupBy("version").sum("row_count").collect()
        )
        return {
            size.version: size.stored - superseded_counts.get(size.version, 0)
            for size in state.sizes
        }

    def _unreplaced(
        self, df: DataFrame, changes: TableState, at_most: Size | None = None
    ) -> DataFrame:
        """Drop rows superseded by ``changes``.

        Changes too large to broadcast are sort-merge joined against only the affected vintages. There is one row
        per key, so the join is not skewed.
        """
        changed_keys_df = self._entries(changes)
        size = at_most or measure_size(changed_keys_df)
        if fits_broadcast(changed_keys_df, size):
            return super()._unreplaced(df, changes, size)
        df = df.select("*", _vintage())
        vintages_df = self._vintages(changes)
        unaffected_df = lookup_join(df, vintages_df, ["_vintage"], "left_anti")
        affected_df = semi_join_keys(df, vintages_df)
        key_conditions = [
            affected_df[name].eqNullSafe(changed_keys_df[name]) for name in FORECAST_KEY
        ]
        live_df = affected_df.join(
            changed_keys_df.hint("merge"),
            [*key_conditions, affected_df["version"] < changed_keys_df["version"]],
            "left_anti",
        )
        return unaffected_df.unionByName(live_df)

    def _vintages(self, state: TableState) -> DataFrame:
        """Return the distinct vintages affected by the versions in ``state`` (at most one row per calendar day)."""
        return materialize(self._entries(state).select(_vintage()).distinct())
