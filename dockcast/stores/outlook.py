"""The current carrier outlook: the latest run's results for each org and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dockcast.operators.joins import lookup_join
from dockcast.operators.run_reports import (
    ORG_DAY_KEY,
    RUN_ORDER_COLUMNS,
    get_latest_outlook,
)
from dockcast.stores.keyed import KeyedTable


class OutlookTable(KeyedTable):
    """Outlook rows keyed by org-day. Each key records its source run, so merges are idempotent and order-independent."""

    _indexed = ("run_title", *RUN_ORDER_COLUMNS)

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, ORG_DAY_KEY)

    def merge(self, lanes: DataFrame, runs: DataFrame) -> None:
        """Upsert ``lanes``, the output of ``sum_reported_lanes``, for the org-days that no newer run covers.

        Org-days from an earlier attempt of one of ``runs`` are deleted in the same commit, so a failure leaves each
        org-day with either its old or its new rows. The index records each key's run, so no stored rows are read.
        """
        if not self.exists():
            self.write(get_latest_outlook(lanes))
            return
        latest_attempts = runs.select("run_title", col("run_id").alias("latest_id"))
        existing = lookup_join(self.index(), latest_attempts, ["run_title"], "left")
        is_stale = (col("run_id") < col("latest_id")).eqNullSafe(True)
        updates = get_latest_outlook(lanes, existing.filter(~is_stale))
        self.replace(
            updates,
            keys=updates.select(*ORG_DAY_KEY).union(
                existing.filter(is_stale).select(*ORG_DAY_KEY)
            ),
        )
