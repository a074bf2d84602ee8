"""Shipment history, split into a live table of the recent days that runs still sample and an archive of the rest."""

from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    map_from_arrays,
    max_by,
    pmod,
    struct,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import StructType

from dockcast.controls import ControlTotalError, check_totals
from dockcast.files import FileSystem
from dockcast.horizon import sample_week
from dockcast.operators.shipments import compute_control_totals
from dockcast.session import session_settings
from dockcast.stores.versions import VersionedFolder, get_version_dir

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Only the V2 Parquet source supports aggregate pushdown, which reads counts from file footers without scanning rows.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class PartitionFiles(NamedTuple):
    """File statistics for one ship day partition of one version."""

    version: int
    day: str
    rows: int
    files: int
    size: int
    is_merged: bool = False


def _count_rows_by_day(partitions: Sequence[PartitionFiles]) -> defaultdict[str, int]:
    row_counts = defaultdict(int)
    for part in partitions:
        row_counts[f"rows of {part.day}"] += part.rows
    return row_counts


def _get_target_file_count(
    partitions: Sequence[PartitionFiles], file_bytes: int
) -> int:
    return -(-sum(part.size for part in partitions) // file_bytes)


def _find_compaction_candidates(
    partitions: Sequence[PartitionFiles], file_bytes: int
) -> dict[str, list[PartitionFiles]]:
    """Return each day's partitions with files under half the target size, if compaction would reduce the file count."""
    undersized_by_day = defaultdict(list)
    for part in partitions:
        if 2 * part.size < part.files * file_bytes:
            undersized_by_day[part.day].append(part)
    return {
        day: day_parts
        for day, day_parts in undersized_by_day.items()
        if not all(part.is_merged for part in day_parts)
        and _get_target_file_count(day_parts, file_bytes)
        < sum(part.files for part in day_parts)
    }


class ShipmentHistory:
    """Live and archive tables, partitioned by ship day. They share one manifest, so rows move between them atomically.

    Files that maintenance archives or compacts are deleted immediately if this instance wrote them. Files from earlier
    jobs are only listed by ``expired``, since a reader may still have them open. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, live_dir: str, archive_dir: str) -> None:
        self._spark = spark
        self._versions = VersionedFolder(spark, live_dir)
        self._archive_dir = archive_dir.rstrip("/")
        self._own_folders: set[str] = set()

    def load(self, items: DataFrame) -> None:
        """Append the items whose ``loaded_at`` is after the stored high-water mark, so reloading is idempotent.

        Items must arrive in complete loads. Additional items exactly at the high-water mark raise an error.
        """
        initial_state = {
            "schema": items.schema.jsonValue(),
            "parts": [],
            "archived_in": [],
            "mark": None,
            "rows_at_mark": 0,
        }
        state = self._state() if self._versions.exists() else initial_state
        with self._versions.publish(state) as version:
            if state["mark"]:
                self._append_after_mark(items, state, version)
            else:
                self._append(items, state, version)

    def maintain(self, run_date: date, *, file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Archive the days before the run date's sample week, and compact the small files of the remaining days.

        Late-arriving rows for an archived day are appended to the archive. Days that need neither step are not
        read, and nothing is published unless the per-day row counts of the new and old files match.
        """
        if file_bytes < 1:
            raise ValueError(f"file_bytes must be positive, got {file_bytes}")
        state = self._state()
        first_day = sample_week(run_date)[0].isoformat()
        to_archive = [part for part in state["parts"] if part.day < first_day]
        to_compact = _find_compaction_candidates(
            [part for part in state["parts"] if part.day >= first_day], file_bytes
        )
        obsolete = {
            *to_archive,
            *(part for day_parts in to_compact.values() for part in day_parts),
        }
        if not obsolete:
            return
        with self._versions.publish(state) as version:
            if to_archive:
                self._archive(to_archive, run_date, version)
                state["archived_in"].append(version)
            compacted = (
                self._merge(to_compact, file_bytes, version) if to_compact else []
            )
            state["parts"] = [
                part for part in state["parts"] if part not in obsolete
            ] + compacted
        for path in self._own_folders & set(map(self._folder, obsolete)):
            FileSystem(self._spark, path).discard(path)

    def live(self) -> DataFrame:
        """Return the rows that have not been archived."""
        return self._read(self._state()["parts"])

    def archive(self) -> DataFrame:
        """Return the archived rows, with ``archived_on`` set to the run date that archived them."""
        paths = [
            get_version_dir(self._archive_dir, version)
            for version in self._state()["archived_in"]
        ]
        return self._scan(
            self._archive_dir, self._schema().add("archived_on", "date"), paths
        )

    def totals(self) -> DataFrame:
        """Return item row and package counts per ``store``, ``archived_on``, warehouse and ship day."""
        live_df = self.live().withColumn("store", lit("live"))
        archive_df = self.archive()
        combined = live_df.unionByName(
            archive_df.withColumn("store", lit("archive")), allowMissingColumns=True
        )
        return compute_control_totals(combined, ["store", "archived_on"])

    def expired(self) -> list[str]:
        """List the live table's partition directories that are no longer referenced and can be deleted."""
        fs = FileSystem(self._spark, self._versions.root)
        root = self._versions.root
        version_dirs = [
            f"{root}/{name}" for name in fs.names(root) if name.startswith("version=")
        ]
        day_dirs = {
            f"{path}/{name}"
            for path in version_dirs
            for name in fs.names(path)
            if name.startswith("ship_day=")
        }
        return sorted(day_dirs - set(map(self._folder, self._state()["parts"])))

    def _append(self, items: DataFrame, state: dict[str, Any], version: int) -> None:
        """Write items and record their partitions and high-water mark in ``state``. Rereads only the last load's days."""
        observation = Observation()
        observed_df = items.hint("rebalance", "ship_day").observe(
            observation,
            F.max("loaded_at").alias("mark"),
            max_by("ship_day", struct("loaded_at", -unix_date("ship_day"))).alias(
                "first_day"
            ),
            max_by("ship_day", struct("loaded_at", "ship_day")).alias("last_day"),
        )
        new_parts = self._write(observed_df, self._versions.root, version)
        if not new_parts:
            return
        watermark, first_day, last_day = (
            value.isoformat() for value in observation.get.values()
        )
        paths = [
            self._folder(part)
            for part in new_parts
            if first_day <= part.day <= last_day
        ]
        written = self._scan(self._versions.root, items.schema, paths)
        at_watermark = written.filter(
            col("loaded_at") == lit(watermark).cast("timestamp_ntz")
        )
        state.update(
            parts=state["parts"] + new_parts,
            mark=watermark,
            rows_at_mark=at_watermark.count(),
        )

    def _append_after_mark(
        self, items: DataFrame, state: dict[str, Any], version: int
    ) -> None:
        """Append the items loaded after the high-water mark, and count those exactly at it in the same pass."""
        watermark_iso = state["mark"]
        stored_count = state["rows_at_mark"]
        observation = Observation()
        loaded_at = col("loaded_at")
        watermark = lit(watermark_iso).cast("timestamp_ntz")
        recent = items.filter(loaded_at >= watermark).observe(
            observation, count_if(loaded_at == watermark).alias("rows")
        )
        self._append(recent.filter(loaded_at > watermark), state, version)
        # Spark may drop the observation when nothing is written, and double-counts retried tasks.
        needs_recount = (
            state["mark"] == watermark_iso or observation.get["rows"] > stored_count
        )
        if (
            needs_recount
            and items.filter(loaded_at == watermark).count() > stored_count
        ):
            raise ControlTotalError(
                f"more items were loaded at {watermark_iso} than the history has taken"
            )

    def _archive(
        self, partitions: Sequence[PartitionFiles], run_date: date, version: int
    ) -> None:
        df = (
            self._read(partitions)
            .withColumn("archived_on", lit(run_date))
            .hint("rebalance", "ship_day")
        )
        check_totals(
            "the archive",
            _count_rows_by_day(partitions),
            _count_rows_by_day(self._write(df, self._archive_dir, version)),
        )

    def _merge(
        self,
        parts_by_day: dict[str, list[PartitionFiles]],
        file_bytes: int,
        version: int,
    ) -> list[PartitionFiles]:
        partitions = [part for day_parts in parts_by_day.values() for part in day_parts]
        file_counts = {
            date.fromisoformat(day): _get_target_file_count(day_parts, file_bytes)
            for day, day_parts in parts_by_day.items()
        }
        *offsets, total_files = accumulate(file_counts.values(), initial=0)
        day_file_count = map_from_arrays(
            lit(list(file_counts)), lit(list(file_counts.values()))
        )[col("ship_day")]
        day_offset = map_from_arrays(lit(list(file_counts)), lit(offsets))[
            col("ship_day")
        ]
        df = self._read(partitions)
        partition_id = day_offset + pmod(xxhash64(*df.columns), day_file_count)
        repartitioned = df.repartitionById(total_files, partition_id.cast("int"))
        compacted = self._write(repartitioned, self._versions.root, version)
        check_totals(
            "the merged history",
            _count_rows_by_day(partitions),
            _count_rows_by_day(compacted),
        )
        return [part._replace(is_merged=True) for part in compacted]

    def _write(self, df: DataFrame, root: str, version: int) -> list[PartitionFiles]:
        """Write rows partitioned by day and sorted by warehouse for data skipping; return the stats as read back."""
        version_dir = get_version_dir(root, version)
        writer = df.sortWithinPartitions("ship_day", "warehouse_id").write.partitionBy(
            "ship_day"
        )
        writer.parquet(version_dir, mode="append")
        with session_settings(self._spark, _AGGREGATE_PUSHDOWN_CONF):
            counts = dict(
                self._scan(version_dir, df.schema, [version_dir])
                .groupBy("ship_day")
                .count()
                .collect()
            )
        fs = FileSystem(self._spark, version_dir)
        day_dirs = {day: f"{version_dir}/ship_day={day}" for day in counts}
        self._own_folders.update(day_dirs.values())
        return sorted(
            PartitionFiles(
                version, day.isoformat(), counts[day], *fs.usage(day_dirs[day])
            )
            for day in counts
        )

    def _state(self) -> dict[str, Any]:
        state = self._versions.manifest(self._versions.latest())
        return state | {"parts": [PartitionFiles(*part) for part in state["parts"]]}

    def _schema(self) -> StructType:
        return StructType.fromJson(self._state()["schema"])

    def _folder(self, part: PartitionFiles) -> str:
        return f"{self._versions.path(part.version)}/ship_day={part.day}"

    def _read(self, partitions: Sequence[PartitionFiles]) -> DataFrame:
        return self._scan(
            self._versions.root, self._schema(), list(map(self._folder, partitions))
        )

    def _scan(self, root: str, schema: StructType, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self._spark.createDataFrame([], schema).limit(0)
        return (
            self._spark.read.schema(schema)
            .option("basePath", root)
            .parquet(*paths)
            .select(*schema.names)
        )
