"""Persistent bitmaps of package keys. Adding items is idempotent and order-independent."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from dockcast.operators.bitmaps import WORD_KEY, package_bitmaps, union_bitmaps
from dockcast.operators.joins import semi_join_keys
from dockcast.operators.shipments import WAREHOUSE_DAY_KEY, filter_with_warehouse_day
from dockcast.session import store
from dockcast.stores.keyed import KeyedTable, Metadata

_WATERMARK_KEY = "complete_before"


def loaded_before(moment: datetime) -> Column:
    """Return a predicate matching items loaded before the wall-clock time ``moment``."""
    return col("loaded_at") < lit(moment.isoformat()).cast("timestamp_ntz")


class DailyTable(KeyedTable):
    """Aggregates per warehouse-day, partitioned by ship day, with a watermark for incremental loads."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, WAREHOUSE_DAY_KEY, partition_by=["ship_day"])

    def complete_before(self) -> datetime | None:
        """Return the watermark, if any. All items with an earlier ``loaded_at`` have been counted."""
        watermark = self.state().notes.get(_WATERMARK_KEY) if self.exists() else None
        return watermark and datetime.fromisoformat(watermark)

    def arrivals(self, items_df: DataFrame) -> tuple[DataFrame, Metadata]:
        """Return the items that may not have been counted yet, and the metadata to commit after processing them.

        Items loaded exactly at the new watermark are reprocessed next run, in case more arrive with that timestamp.
        """
        if watermark := self.complete_before():
            items_df = items_df.filter(~loaded_before(watermark))
        return items_df, self.notes_for(
            items_df.agg(F.max("loaded_at")).first()[0] or watermark
        )

    @staticmethod
    def notes_for(watermark: datetime | None) -> Metadata:
        """Build the table metadata that records ``watermark``."""
        return {_WATERMARK_KEY: watermark and watermark.isoformat()}


class BitmapTable(DailyTable):
    """Package key bitmaps, grouped by warehouse-day and the ``by`` columns."""

    def __init__(self, spark: SparkSession, root: str, by: Sequence[str] = ()) -> None:
        super().__init__(spark, root)
        self._groups = [*WAREHOUSE_DAY_KEY, *by]

    def add(
        self,
        items_df: DataFrame,
        metadata: Metadata | None = None,
        *,
        afresh: bool = False,
    ) -> DataFrame:
        """Merge the items' package keys and return the full bitmaps of the affected warehouse-days.

        If ``afresh`` is set, overwrite the table instead. Previously added items are not needed, and only the
        affected ship day partitions are read.
        """
        bitmaps_df = package_bitmaps(filter_with_warehouse_day(items_df), self._groups)
        if afresh or not self.exists():
            self.write(bitmaps_df, metadata)
            return self.read()
        bitmaps_df = store(bitmaps_df)
        ship_days = [
            row.ship_day for row in bitmaps_df.select("ship_day").distinct().collect()
        ]
        existing_df = semi_join_keys(
            self.read().filter(col("ship_day").isin(ship_days)),
            bitmaps_df.select(*WAREHOUSE_DAY_KEY),
            spread_by=WORD_KEY,
        )
        bitmaps_df = store(
            union_bitmaps(bitmaps_df.unionByName(existing_df), self._groups)
        )
        self.replace(bitmaps_df, notes=metadata)
        return bitmaps_df
