"""The daily mix table for all warehouses, updated incrementally with late-arriving items."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col

from dockcast.operators.bitmaps import count_bitmap_keys
from dockcast.operators.mix import with_shares
from dockcast.operators.shipments import WAREHOUSE_DAY_KEY
from dockcast.session import materialize
from dockcast.stores import bitmaps


def _filter_changed_days(new_mix: DataFrame, stored_mix: DataFrame) -> DataFrame:
    """Return all ``new_mix`` rows, with their ``old_sub_total``, for warehouse-days in which any count changed."""
    key_cols = [*WAREHOUSE_DAY_KEY, "option_group"]
    old_totals = stored_mix.select(*key_cols, col("sub_total").alias("old_sub_total"))
    aggs = [
        F.max(name).alias(name)
        for name in ("old_sub_total", "sub_total", "day_total", "share")
    ]
    combined = (
        new_mix.unionByName(old_totals, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(*aggs)
    )
    is_changed = ~col("sub_total").eqNullSafe(col("old_sub_total"))
    flagged = combined.dropna(subset="sub_total").withColumn(
        "changed", bool_or(is_changed).over(Window.partitionBy(*WAREHOUSE_DAY_KEY))
    )
    return flagged.filter("changed").drop("changed")


class MixTable(bitmaps.DailyTable):
    """Stores the ``mix_history`` rows. Distinct counts are not additive, so the underlying bitmaps are stored too."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._packages = bitmaps.BitmapTable(
            spark, f"{root}/packages", by=["option_group"]
        )

    def build(self, grouped_items: DataFrame, *, loaded_before: datetime) -> None:
        """Build the table from the items loaded before the given timestamp."""
        mix = self._recounted(
            grouped_items.filter(bitmaps.loaded_before(loaded_before)), afresh=True
        )
        self.write(mix, self.notes_for(loaded_before))

    def refresh(self, grouped_items: DataFrame) -> DataFrame:
        """Merge the items loaded since the last update, and return the warehouse-days that changed.

        Only new items are read, so ``grouped_items`` may omit older ones. A table populated directly by ``write``
        has no bitmaps yet, so its first refresh builds them from the full history. The bitmaps are published
        first, then the changed rows together with the new high-water mark. Adding a key to a bitmap is
        idempotent, so a refresh that fails between the two steps can safely be retried.
        """
        new_items, metadata = self.arrivals(grouped_items)
        new_mix = materialize(
            self._recounted(new_items, afresh=self.complete_before() is None)
        )
        first_day = new_mix.agg(F.min("ship_day")).first()[0]
        changes = materialize(
            _filter_changed_days(
                new_mix, self.read().filter(col("ship_day") >= first_day)
            )
        )
        self.replace(changes, notes=metadata)
        return changes

    def _recounted(self, grouped_items: DataFrame, *, afresh: bool) -> DataFrame:
        counts = count_bitmap_keys(
            self._packages.add(grouped_items, afresh=afresh),
            [*WAREHOUSE_DAY_KEY, "option_group"],
        )
        return with_shares(counts, WAREHOUSE_DAY_KEY)
