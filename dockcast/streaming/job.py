"""Base class for streaming jobs: one folder for outputs and checkpoints, and restartable append and upsert sinks.

No job sets a watermark, because late rows must never be dropped. State therefore grows with the
number of distinct keys, and is stored in RocksDB on executor disks rather than on the heap.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dockcast.session import session_settings
from dockcast.stores.keyed import KeyedTable

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would add a key lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob:
    """A streaming job that resumes from its checkpoints when restarted with the same ``folder``.

    Args:
        folder: A shared folder for the job's tables and checkpoints.
        interval: Trigger interval, such as ``"1 minute"``. If omitted, the job processes all
            available data and stops.
        state_partitions: Number of state store partitions. It cannot be changed after the first start, so
            size it for the expected state. Defaults to the session's shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        self._settings = dict(_ROCKSDB_STATE_STORE_CONF)
        if state_partitions:
            self._settings["spark.sql.shuffle.partitions"] = str(state_partitions)

    def _table(self, name: str, key_columns: Sequence[str]) -> KeyedTable:
        return KeyedTable(self._spark, f"{self._folder}/{name}", key_columns)

    def _pinned(self, name: str, lookup: DataFrame, **settings: object) -> DataFrame:
        """Return the first-start snapshot of ``lookup``, so all micro-batches share it without recomputing it.

        The job's state is valid only for the ``settings`` of the first start, so a change raises ``ValueError``.
        """
        table = self._table(name, lookup.columns)
        metadata = json.loads(json.dumps(settings, default=str))
        if not table.exists():
            table.write(lookup, metadata)
        if changed_keys := [
            key
            for key, value in table.state().notes.items()
            if metadata.get(key) != value
        ]:
            raise ValueError(
                f"{self._folder} was started with another {', '.join(changed_keys)}; use a new folder"
            )
        return table.read()

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        writer = writer.option(
            "checkpointLocation", f"{self._folder}/checkpoints/{name}"
        ).trigger(**self._trigger)
        with session_settings(self._spark, self._settings):
            return writer.start()

    def _append(self, name: str, df: DataFrame) -> StreamingQuery:
        """Append ``df`` as Parquet. The file sink's metadata log makes batch replays idempotent."""
        return self._start(
            name,
            df.writeStream.format("parquet").option("path", f"{self._folder}/{name}"),
        )

    def _appended(self, name: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(f"{self._folder}/{name}")

    def _upsert(
        self,
        name: str,
        key_columns: Sequence[str],
        updates_df: DataFrame,
        transform_batch: Callable[
            [DataFrame, int], DataFrame
        ] = lambda batch_df, batch_id: batch_df,
    ) -> StreamingQuery:
        """Upsert a streaming aggregate into a table, writing only the keys updated in each micro-batch.

        A batch contains totals rather than deltas, so replaying it after a restart is idempotent.
        ``transform_batch`` converts a micro-batch of ``updates_df`` into table rows.
        """
        table = self._table(name, key_columns)
        if not table.exists():
            table.create(
                transform_batch(
                    self._spark.createDataFrame([], updates_df.schema), 0
                ).schema
            )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.replace(transform_batch(batch_df, batch_id))

        return self._start(
            name, updates_df.writeStream.outputMode("update").foreachBatch(write_batch)
        )


def await_termination(queries: Sequence[StreamingQuery]) -> None:
    """Block until all queries have terminated. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
