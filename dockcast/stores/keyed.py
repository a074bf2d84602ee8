"""Versioned Parquet tables that jobs update incrementally by key."""

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, when
from pyspark.sql.types import StructType

from dockcast.controls import write_with_totals
from dockcast.operators.joins import Size, semi_join_keys, lookup_join
from dockcast.session import materialize
from dockcast.sources.schemas import STATUS_OK, conform_to_schema
from dockcast.stores.versions import VersionedFolder, get_version_dir

Metadata = Mapping[str, Any]

_MOST_VERSIONS = 50
# Live rows are recounted on every write up to this many index entries; above that, once 1/16 of the entries are new.
_SMALL_INDEX = 1_000_000
_REVIEWS_PER_INDEX = 16


class VersionSize(NamedTuple):
    """A version's counts of index entries, stored rows, and live rows as of the last recount."""

    version: int
    entries: int
    stored: int
    live: int


class TableState(NamedTuple):
    """The contents of a manifest. ``unreviewed`` counts the index entries written since the last live-row recount."""

    schema: StructType
    notes: Metadata
    sizes: Sequence[VersionSize] = ()
    unreviewed: int = 0

    @property
    def versions(self) -> list[int]:
        """The versions required to read the table; all others can be expired."""
        return [size.version for size in self.sizes]

    @property
    def changes(self) -> "TableState":
        """The state without its oldest version, since only later versions can have replaced rows."""
        return self._replace(sizes=self.sizes[1:])

    def as_manifest(self) -> dict[str, Any]:
        """Return the state as a JSON-serializable dict."""
        return self._asdict() | {
            "schema": self.schema.jsonValue(),
            "sizes": [size._asdict() for size in self.sizes],
        }


class KeyedTable:
    """A merge-on-read table that upserts rows by key, such as a run, a ship day or a warehouse-day.

    An upsert writes only the new rows and an index of the keys they replace, as one version of a
    ``VersionedFolder``. It is atomic and idempotent.
    Unlike a partition overwrite, it can delete all rows of a key and needs no directory per key.
    Concurrent writers are not supported.

    The index stores each key's row count, so the live rows of every version can be counted without opening
    a data file. Fully superseded versions are skipped on read. Existing rows are rewritten only by compaction:
    a full one when a third of them are obsolete, or one of the newest versions when there are too many versions.
    """

    # Low-cardinality partition columns, written without a shuffle.
    _areas: Sequence[str] = ()
    # Columns that are constant within a key and are copied into the index.
    _indexed: Sequence[str] = ()

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._key = list(key)
        self._partition_by = list(partition_by)
        self._sort_by = list(sort_by)
        self._rows = VersionedFolder(spark, f"{root}/rows")
        self._index_root = f"{root}/index"

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self._rows.exists()

    def state(self) -> TableState:
        """Return the table's schema, metadata and live versions as of the latest write."""
        manifest = self._rows.manifest(self._rows.latest())
        sizes = [VersionSize(**size) for size in manifest["sizes"]]
        return TableState(
            StructType.fromJson(manifest["schema"]),
            manifest["notes"],
            sizes,
            manifest["unreviewed"],
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table so that it can be read before the first write."""
        with self._rows.publish(TableState(schema, {}).as_manifest()):
            pass

    def write(
        self, rows: DataFrame, notes: Metadata | None = None, *, unique: bool = False
    ) -> None:
        """Overwrite the table with ``rows``. Set ``unique`` if each key has one row, to avoid an index shuffle."""
        self._publish(TableState(rows.schema, notes or {}), rows, unique=unique)

    def replace(
        self,
        rows: DataFrame,
        keys: DataFrame | None = None,
        notes: Metadata | None = None,
        *,
        unique: bool = False,
    ) -> None:
        """Upsert ``rows``, replacing all stored rows with the same keys. Creates the table if it does not exist.

        ``keys`` lists additional keys to replace; those absent from ``rows`` are deleted. See ``write`` for ``unique``.
        """
        if not self.exists():
            self.write(rows, notes, unique=unique)
            return
        previous = self.state()
        rows = conform_to_schema(rows, previous.schema, self._rows.root)
        state = self._publish(
            previous._replace(notes=notes or previous.notes), rows, keys, unique=unique
        )
        if 2 * sum(size.stored for size in state.sizes) > 3 * sum(
            size.live for size in state.sizes
        ):
            self.compact()
        elif len(state.sizes) > _MOST_VERSIONS:
            self._fold_newest(state)

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes."""
        return self._live_rows(self.state())

    def index(self) -> DataFrame:
        """Return one row per live key, with the indexed columns, its ``row_count`` and the ``version`` storing it."""
        return self._newest_entries(self.state()).filter(col("row_count") > 0)

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Return the current rows for ``keys``, scanning only the versions that contain them."""
        schema = self.state().schema
        requested_keys = self._conform_keys(keys, schema).select(self._whole_key())
        key_versions = materialize(
            semi_join_keys(
                self.index().select(self._whole_key(), "version"), requested_keys
            )
        )
        versions = [
            row.version for row in key_versions.select("version").distinct().collect()
        ]
        rows = self._scan(self._rows.root, schema, versions)
        return semi_join_keys(rows.select("*", self._whole_key()), key_versions).select(
            *schema.names
        )

    def compact(self) -> None:
        """Rewrite the table as a single version, so that reads are plain scans again."""
        self.write(self.read(), self.state().notes)

    def _whole_key(self) -> Column:
        """Return the key columns as a struct, which makes a null-safe join key."""
        return struct(*self._key).alias("_key")

    def _conform_keys(self, keys: DataFrame, schema: StructType) -> DataFrame:
        return conform_to_schema(
            keys, StructType([schema[name] for name in self._key]), self._index_root
        )

    def _publish(
        self,
        base: TableState,
        rows: DataFrame,
        keys: DataFrame | None = None,
        *,
        unique: bool = False,
    ) -> TableState:
        """Publish a new version on top of those in ``base``."""
        manifest = {}
        with self._rows.publish(manifest) as version:
            self._write_rows(rows, version)
            new_size = self._write_index(base.schema, version, keys, unique)
            state = base._replace(sizes=[*base.sizes, new_size])
            if base.sizes:
                state = self._reviewed_if_due(
                    state._replace(unreviewed=base.unreviewed + new_size.entries)
                )
            manifest.update(state.as_manifest())
        return state

    def _write_rows(self, rows: DataFrame, version: int) -> None:
        partition_cols = [*self._areas, *self._partition_by]
        if self._partition_by:
            # Rebalancing writes a small partition as one file and splits a skewed one across tasks.
            sort_cols = dict.fromkeys([*partition_cols, *self._sort_by, *self._key])
            rows = rows.hint("rebalance", *self._partition_by).sortWithinPartitions(
                *sort_cols
            )
        rows.write.partitionBy(*partition_cols).mode("append").parquet(
            self._rows.path(version)
        )

    def _write_index(
        self, schema: StructType, version: int, keys: DataFrame | None, unique: bool
    ) -> VersionSize:
        written = self._scan(self._rows.root, schema, [version]).select(
            *self._key, *self._indexed
        )
        if unique and keys is None:
            entries = written.withColumn("row_count", lit(1).cast("long"))
        else:
            key_rows = written.withColumn("_is_row", lit(True))
            if keys is not None:
                key_rows = key_rows.unionByName(
                    self._conform_keys(keys, schema), allowMissingColumns=True
                )
            indexed_aggs = (F.max(name).alias(name) for name in self._indexed)
            entries = key_rows.groupBy(*self._key).agg(
                *indexed_aggs, count("_is_row").alias("row_count")
            )
        totals = write_with_totals(
            entries,
            lambda df: df.write.parquet(get_version_dir(self._index_root, version)),
            entries=count("*"),
            stored=F.sum("row_count"),
        )
        return VersionSize(version, live=totals["stored"], **totals)

    def _entries(self, state: TableState) -> DataFrame:
        """Read the index entries of the versions in ``state``. Keys are unique within each version."""
        schema = StructType(
            [state.schema[name] for name in (*self._key, *self._indexed)]
        ).add("row_count", "long")
        return self._scan(
            self._index_root,
            schema,
            [size.version for size in state.sizes if size.entries],
        )

    def _newest_entries(self, state: TableState) -> DataFrame:
        """Return the latest index entry for each key, including tombstones (entries with no rows)."""
        entries = self._entries(state)
        if len(state.sizes) == 1:
            return entries
        latest_aggs = (
            max_by(name, "version").alias(name)
            for name in (*self._indexed, "row_count", "version")
        )
        return entries.groupBy(*self._key).agg(*latest_aggs)

    def _live_counts(self, state: TableState) -> dict[int, int]:
        """Count the rows of each version that no later version has replaced."""
        return dict(
            self._newest_entries(state).groupBy("version").sum("row_count").collect()
        )

    def _reviewed_if_due(self, state: TableState) -> TableState:
        """If due, recount each version's live rows from the index and prune the versions that reads no longer need."""
        total_entries = sum(size.entries for size in state.sizes)
        if total_entries > max(_SMALL_INDEX, _REVIEWS_PER_INDEX * state.unreviewed):
            return state
        live_counts = self._live_counts(state)
        retained: list[VersionSize] = []
        for size in state.sizes:
            # A version with no live rows may still be needed if its index masks obsolete rows in an older one.
            if live_counts.get(size.version) or (
                size.entries and any(older.live < older.stored for older in retained)
            ):
                retained.append(size._replace(live=live_counts.get(size.version, 0)))
        return state._replace(sizes=retained, unreviewed=0)

    def _live_rows(self, state: TableState) -> DataFrame:
        live_sizes = [size for size in state.sizes if size.live]
        rows = self._scan(
            self._rows.root, state.schema, [size.version for size in live_sizes]
        )
        if state.unreviewed or any(size.live < size.stored for size in live_sizes):
            rows = self._unreplaced(rows, state.changes)
        return rows.select(*state.schema.names)

    def _unreplaced(
        self, rows: DataFrame, changes: TableState, at_most: Size | None = None
    ) -> DataFrame:
        """Drop rows whose key is in a later version. ``at_most`` is the size of the ``changes`` indexes, if known."""
        replaced_keys = self._newest_entries(changes).select(
            self._whole_key(), col("version").alias("_replaced_in")
        )
        joined = lookup_join(
            rows.select("*", self._whole_key()),
            replaced_keys,
            ["_key"],
            "left",
            at_most=at_most,
        )
        return joined.filter(coalesce(col("_replaced_in") <= col("version"), lit(True)))

    def _fold_newest(self, state: TableState) -> None:
        """Compact the newer half of the versions, plus each preceding one no larger than all later ones combined."""
        split_index = len(state.sizes) // 2
        while split_index and state.sizes[split_index - 1].live <= sum(
            size.live for size in state.sizes[split_index:]
        ):
            split_index -= 1
        if not split_index:
            self.compact()
            return
        older = state._replace(sizes=state.sizes[:split_index])
        newer = state._replace(sizes=state.sizes[split_index:])
        self._publish(older, self._live_rows(newer), self._newest_entries(newer))

    def _scan(
        self, root: str, schema: StructType, versions: Sequence[int]
    ) -> DataFrame:
        schema = StructType(list(schema)).add("version", "long")
        if not versions:
            return self._spark.createDataFrame([], schema).limit(0)
        reader = self._spark.read.schema(schema).option("basePath", root)
        return reader.parquet(*(get_version_dir(root, version) for version in versions))


class ValidatedTable(KeyedTable):
    """A table of accepted and quarantined rows, written in one pass and published atomically.

    Each row has a ``status``: either ``ok`` or its rejection reason.
    """

    _areas = ("area",)

    def load(self, rows: DataFrame) -> None:
        """Upsert ``rows``, replacing both accepted and quarantined rows with the same keys."""
        area = when(col("status") == STATUS_OK, "accepted").otherwise("quarantine")
        self.replace(rows.withColumn("area", area))

    def accepted(self) -> DataFrame:
        """Return the rows that passed validation."""
        return self.read().filter(col("area") == "accepted").drop("area", "status")

    def quarantined(self) -> DataFrame:
        """Return the rejected rows with their rejection reasons."""
        return self.read().filter(col("area") == "quarantine").drop("area")
