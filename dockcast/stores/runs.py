"""Tables of results keyed by planning run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from dockcast.stores.keyed import KeyedTable


class RunTable(KeyedTable):
    """A table keyed by ``run_title``, partitioned by ``run_date`` and sorted by title.

    Partitioning by title would create millions of small files, so runs are located through the index instead.
    """

    _indexed = ("run_date",)

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, ["run_title"], partition_by=["run_date"])

    def read_run(self, title: str) -> DataFrame:
        """Return one run's rows, scanning only its version and run date partition."""
        schema = self.state().schema
        matches_title = col("run_title") == title
        entry = self.index().filter(matches_title).first()
        df = self._scan(self._rows.root, schema, [entry.version] if entry else [])
        return df.filter(
            matches_title & (col("run_date") == (entry and entry.run_date))
        ).select(*schema.names)


class PlannedAttempts(KeyedTable):
    """Tracks the attempt and settings that produced each title's stored plan."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, ["run_title"])

    def record(self, runs: DataFrame) -> None:
        """Record that the plans for ``runs`` have been stored."""
        self.replace(runs.drop("attempts"))

    def lacking(self, runs: DataFrame) -> DataFrame:
        """Return the runs that have not been recorded with identical settings."""
        if not self.exists():
            return runs
        recorded = self.read()
        # Wrap the columns in a struct to make the join null-safe.
        settings = struct(*recorded.columns).alias("_settings")
        return (
            runs.select("*", settings)
            .join(recorded.select(settings), "_settings", "left_anti")
            .drop("_settings")
        )
