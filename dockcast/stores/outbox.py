"""The report outbox: one file per released run, plus a manifest of each file's control totals."""

from concurrent.futures import ThreadPoolExecutor
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_xor,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    format_string,
    left,
    lit,
    regexp_extract,
    regexp_replace,
    sha2,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from dockcast.controls import ControlTotalError
from dockcast.files import FileSystem
from dockcast.functions.quantities import coalesce_zero
from dockcast.operators.joins import lookup_join
from dockcast.session import materialize, session_settings, store
from dockcast.sources.delimited import read_records, spans_lines
from dockcast.stores.keyed import KeyedTable
from dockcast.stores.versions import VersionedFolder

_CONTROL_TOTAL_COLUMNS = ["records", "packages", "checksum"]
# Write time depends on file count rather than data size, so AQE would coalesce all reports into one task.
_FILES_PER_TASK = 1000
# Spark's default open cost of 4 MB per file would create a separate task for every few small reports.
_SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": "128k"}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MAX_CONCURRENT_RENAMES = 8


def _build_file_name() -> Column:
    """Build the report file name. Titles can have any characters and length, so a hash suffix keeps names unique."""
    slug = regexp_replace(left("run_title", lit(60)), "[^A-Za-z0-9]+", "-")
    return format_string(
        "report-%s-%s.csv", slug, left(sha2("run_title", 256), lit(20))
    ).alias("file_name")


def _compute_control_totals(
    records: DataFrame, group_col: str, **extra_aggs: Column
) -> DataFrame:
    checksum = bit_xor(xxhash64(col("row_index").cast("long"), "record_text"))
    totals = records.groupBy(group_col).agg(
        count("row_index"), F.sum("packages"), checksum, *extra_aggs.values()
    )
    return totals.toDF(group_col, *_CONTROL_TOTAL_COLUMNS, *extra_aggs)


def _has_multiline_records(entries: DataFrame) -> bool | None:
    """Return whether any listed file has a multiline record, or None for an older manifest without that column."""
    return (
        not entries.filter("multiline").isEmpty()
        if "multiline" in entries.columns
        else None
    )


def _sum_record_packages(record_col: str) -> Column:
    """Sum the per-date package counts of a CSV record, which follow its three text fields."""
    fields = split(regexp_replace(record_col, '"[^"]*"', ""), ",")
    counts = transform(
        fields, lambda field, i: coalesce_zero(when(i >= 3, field.try_cast("long")))
    )
    return aggregate(counts, lit(0).cast("long"), lambda acc, x: acc + x)


class Outbox:
    """Publishes reports to fixed paths in ``folder``. Staged and replaced files are kept in ``folder.archive``.

    A title is removed from the manifest before its file is modified and added back once the file is in place.
    Every listed file is therefore complete and matches its control totals, and an interrupted release is
    completed by the next one. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._entries = KeyedTable(spark, f"{self._folder}/_manifest", ["run_title"])

    def manifest(self) -> DataFrame:
        """Return each file's ``run_title``, ``run_id``, ``file_name``, ``records``, ``packages`` and ``checksum``."""
        return self._entries.read().filter("in_place").drop("in_place", "multiline")

    def read(self) -> DataFrame:
        """Read all listed files as ``run_title``, ``row_index`` and ``record_text``. Headers have a null index."""
        with session_settings(self._spark, _SMALL_FILES_CONF):
            records = read_records(
                self._spark,
                self._folder,
                multiline=_has_multiline_records(self._entries.read()),
            )
            file_records = records.withColumn(
                "file_name", substring_index("path", "/", -1)
            )
            listed_records = lookup_join(
                file_records,
                self.manifest().select("file_name", "run_title"),
                ["file_name"],
            )
            # Spark assigns files to partitions lazily, so materialize while the config override is active.
            return materialize(
                listed_records.select("run_title", "row_index", "record_text")
            )

    def release(self, attempts: DataFrame, records: DataFrame) -> None:
        """Publish a file for each of ``attempts`` (``run_title``, ``run_id``), or withdraw it if it has no ``records``.

        Other titles are left unchanged, as are files that are already up to date or were written by a newer attempt.
        """
        records = store(records)
        totals = _compute_control_totals(
            records, "run_title", multiline=bool_or(spans_lines("record_text"))
        )
        target_entries = attempts.select("run_title", "run_id", _build_file_name())
        target_entries = target_entries.join(totals, "run_title", "left").withColumn(
            "in_place", lit(True)
        )
        if not self._entries.exists():
            self._entries.create(target_entries.schema.toNullable())
        changes = materialize(self._differing(target_entries))
        if changes.isEmpty():
            return
        archive = VersionedFolder(self._spark, f"{self._folder}.archive")
        with archive.publish({}) as version:
            staged_files = self._draft(
                changes, records, f"{archive.path(version)}/draft"
            )
            self._entries.replace(changes.withColumn("in_place", lit(False)))
            self._swap_files(staged_files, f"{archive.path(version)}/previous")
            self._entries.replace(changes.dropna(subset="records"), keys=changes)

    def _differing(self, target_entries: DataFrame) -> DataFrame:
        state = struct("run_id", *_CONTROL_TOTAL_COLUMNS, "in_place")
        joined = target_entries.join(
            self._entries.read().select("run_title", state.alias("old")),
            "run_title",
            "left",
        )
        supersedes = (col("run_id") >= col("old.run_id")) & (state != col("old"))
        return joined.filter(coalesce(supersedes, col("records").isNotNull())).drop(
            "old"
        )

    def _draft(
        self, changes: DataFrame, records: DataFrame, staging_dir: str
    ) -> DataFrame:
        """Stage the changed files and verify their control totals; return each ``file_name`` and its ``draft`` path."""
        file_records = lookup_join(
            records, changes.select("run_title", "file_name"), ["run_title"]
        )
        line = concat(
            coalesce(col("row_index").cast("string"), lit("")), lit(","), "record_text"
        )
        num_files = changes.count()
        num_cores = self._spark.sparkContext.defaultParallelism
        num_tasks = max(min(num_files, num_cores), num_files // _FILES_PER_TASK)
        sorted_records = file_records.repartition(
            num_tasks, "file_name"
        ).sortWithinPartitions("file_name", "row_index")
        lines = sorted_records.select("file_name", line)
        lines.write.option("maxRecordsPerFile", 0).partitionBy("file_name").text(
            staging_dir, lineSep="\n"
        )

        with session_settings(self._spark, {_LISTING_PARALLELISM_KEY: str(num_tasks)}):
            written = read_records(
                self._spark, staging_dir, multiline=_has_multiline_records(changes)
            )
        actual_totals = _compute_control_totals(
            written.withColumn("packages", _sum_record_packages("record_text")), "path"
        ).select(
            regexp_extract("path", "file_name=([^/]+)/[^/]+$", 1).alias("file_name"),
            concat(lit(f"{staging_dir}/"), substring_index("path", "/", -2)).alias(
                "draft"
            ),
            struct(*_CONTROL_TOTAL_COLUMNS).alias("found"),
        )
        with session_settings(self._spark, _SMALL_FILES_CONF):
            staged_files = materialize(changes.join(actual_totals, "file_name", "left"))
        is_mismatch = col("records").isNotNull() & ~struct(
            *_CONTROL_TOTAL_COLUMNS
        ).eqNullSafe(col("found"))
        if mismatch := staged_files.filter(is_mismatch).first():
            raise ControlTotalError(
                f"the report of {mismatch.run_title!r} was read back as {mismatch.found}"
            )
        return staged_files.select("file_name", "draft")

    def _swap_files(self, staged_files: DataFrame, backup_dir: str) -> None:
        """Commit with one rename per old or new file, as Spark does. Names are fetched one partition at a time."""
        fs = FileSystem(self._spark, self._folder)
        fs.make_folder(backup_dir)

        def swap_file(file_name: str, staged_path: str | None) -> None:
            if fs.exists(f"{self._folder}/{file_name}"):
                fs.move(f"{self._folder}/{file_name}", f"{backup_dir}/{file_name}")
            if staged_path:
                fs.move(staged_path, f"{self._folder}/{file_name}")

        with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
            for batch in batched(staged_files.toLocalIterator(), _FILES_PER_TASK):
                list(pool.map(swap_file, *zip(*batch)))
