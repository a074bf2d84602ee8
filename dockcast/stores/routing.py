"""Routing results, stored so that reports read one complete attempt per title."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from dockcast.functions.columns import first_matching_rule
from dockcast.operators.joins import lookup_join
from dockcast.operators.runs import get_returned_attempts
from dockcast.session import materialize
from dockcast.stores.keyed import KeyedTable

STATUS_CURRENT = "current"


def _add_attempt_key(df: DataFrame) -> DataFrame:
    """Add ``attempt``, a null-safe join key that treats all rows with a null ``run_id`` as one attempt."""
    return df.withColumn("attempt", struct("run_id"))


class RoutingResults(KeyedTable):
    """Routed rows keyed by attempt, each with its ``run_title`` and ``status``.

    Current and excluded rows are in separate partitions but are published atomically, so a failure
    leaves every title with either its old or its new attempt intact.
    """

    _indexed = ("run_title", "status", "is_complete")

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(
            spark, root, ["run_id"], partition_by=["status"], sort_by=["run_title"]
        )

    def load(
        self, results: DataFrame, plan_runs: DataFrame, *, baseline: str, scenario: str
    ) -> None:
        """Upsert entire attempts. Loads are idempotent and order-independent.

        An attempt is ``unlogged`` if it is missing from the run log, ``incomplete`` if it lacks either scenario,
        ``superseded`` if its title has a later complete attempt, and otherwise ``current``. Stored attempts
        are classified from the index, and only those whose status changes are read and rewritten.
        """
        null_struct = lit(None).cast("struct<run_title: string, status: string>")
        new_attempts = get_returned_attempts(
            results, baseline=baseline, scenario=scenario
        )
        candidates = new_attempts.withColumns(
            {"is_new": lit(True), "stored": null_struct}
        )
        if self.exists():
            stored_attempts = self.index().select(
                "run_id", "is_complete", lit(False), struct("run_title", "status")
            )
            candidates = candidates.union(stored_attempts)
        attempts = candidates.groupBy("run_id").agg(
            F.max("is_new").alias("is_new"),
            max_by("is_complete", "is_new").alias("is_complete"),
            F.max("stored").alias("stored"),
        )
        changed_attempts = materialize(_find_changed_attempts(attempts, plan_runs))
        if self.exists():
            results = results.union(
                self.read_keys(changed_attempts.filter(~col("is_new"))).select(
                    *results.columns
                )
            )
        changed_rows = lookup_join(
            _add_attempt_key(results), changed_attempts.drop("run_id"), ["attempt"]
        )
        self.replace(changed_rows.select(*results.columns, *self._indexed))

    def current(self, title: str | None = None) -> DataFrame:
        """Return the current rows that reports read, optionally filtered to one title."""
        df = (
            self.read()
            .filter(col("status") == STATUS_CURRENT)
            .drop("status", "is_complete")
        )
        return df if title is None else df.filter(col("run_title") == title)

    def set_aside(self) -> DataFrame:
        """Return the rows excluded from reports, each with its ``status``."""
        return self.read().filter(col("status") != STATUS_CURRENT).drop("is_complete")


def _find_changed_attempts(attempts: DataFrame, plan_runs: DataFrame) -> DataFrame:
    """Return the title and status of each attempt that is new or differs from its ``stored`` title and status."""
    with_titles = attempts.join(
        plan_runs.select("run_id", "run_title"), "run_id", "left"
    ).withColumn("run_title", coalesce("run_title", "stored.run_title"))
    is_unlogged = col("run_title").isNull()
    title_window = Window.partitionBy("run_title", when(is_unlogged, col("run_id")))
    latest_complete_id = F.max(when(col("is_complete"), col("run_id"))).over(
        title_window
    )
    status_rules = {
        "unlogged": is_unlogged,
        "incomplete": ~col("is_complete"),
        "superseded": col("run_id") < latest_complete_id,
    }
    classified = with_titles.withColumn(
        "status", first_matching_rule(status_rules, STATUS_CURRENT)
    )
    is_changed = col("is_new") | (struct("run_title", "status") != col("stored"))
    return _add_attempt_key(
        classified.filter(is_changed).select(
            "run_id", "is_new", "run_title", "status", "is_complete"
        )
    )
