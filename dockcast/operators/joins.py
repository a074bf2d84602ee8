"""Skew-aware joins between a large table and a lookup table."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lit,
    map_filter,
    map_from_entries,
    octet_length,
    pmod,
    sequence,
    struct,
    transform_values,
    try_element_at,
    xxhash64,
)

from dockcast.files import FileSystem
from dockcast.operators.bloom import build_bloom_filter_condition
from dockcast.session import materialize

BROADCAST_LIMIT = "spark.dockcast.broadcastLimitBytes"

_DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
# Maximum replicated lookup bytes per shuffle partition, and the minimum worthwhile replication factor.
_COPIED_BYTES_PER_TASK = 64 * 1024 * 1024
_FEWEST_COPIES = 16
_FAN_OUT_BYTES_PER_TASK = 1024 * 1024
# A lookup read from files this small is cheaper to recompute than to materialize.
_CHEAP_LOOKUP_BYTES = 1024 * 1024
# Per-row overhead in a broadcast hash table, excluding the values.
_ROW_OVERHEAD_BYTES = 64
# Total broadcast size of a row with a few fixed-width columns, and how many such lookups share the broadcast limit.
_NARROW_ROW_BYTES = 128
_NARROW_LOOKUPS = 4

# Any key outside the top 256 holds under 0.4% of the rows and is left to adaptive query execution (AQE).
_SALTED_KEYS = 256


class Size(NamedTuple):
    """A table's row count and estimated in-memory size in bytes."""

    rows: int
    memory: int

    def widened(self, bytes_per_row: int) -> "Size":
        """Return an upper bound on the size after adding ``bytes_per_row`` to each row."""
        return Size(self.rows, self.memory + self.rows * bytes_per_row)


def _get_broadcast_limit(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(BROADCAST_LIMIT, str(_DEFAULT_BROADCAST_LIMIT))
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate, based on compressed file sizes. Useful for sizing tasks, but not as a bound."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _estimate_filled_partitions(rows: DataFrame) -> int:
    """Conservatively estimate how many shuffle partitions the rows fill.

    Spark estimates a join's size as the product of its inputs, and a checkpoint retains that estimate,
    so it is capped at the total size of the input files.
    """
    input_bytes = sum(
        FileSystem(rows.sparkSession, uri).stamp(uri)[0] for uri in rows.inputFiles()
    )
    return min(_estimate_size_bytes(rows), input_bytes) // _COPIED_BYTES_PER_TASK


def _is_cheap_to_compute(lookup: DataFrame) -> bool:
    return _estimate_size_bytes(lookup) <= _CHEAP_LOOKUP_BYTES


def deduplicate_lookup(lookup: DataFrame) -> DataFrame:
    """Return a lookup's distinct rows. Very small inputs are coalesced to one partition to avoid a shuffle."""
    return (lookup.coalesce(1) if _is_cheap_to_compute(lookup) else lookup).distinct()


def measure_size(table: DataFrame) -> Size:
    """Measure a table's row count and size in bytes in a single job."""
    row_string = struct(*table.columns).cast("string")
    input_df = table.coalesce(1) if _is_cheap_to_compute(table) else table
    row_count, size_bytes = input_df.agg(
        F.count("*"), F.sum(octet_length(row_string) + _ROW_OVERHEAD_BYTES)
    ).first()
    return Size(row_count, size_bytes or 0)


def fits_broadcast(table: DataFrame, size: Size) -> bool:
    """Return whether a table's measured size is within its session's broadcast limit."""
    return size.memory <= _get_broadcast_limit(table)


def _materialize_and_measure(lookup: DataFrame) -> tuple[DataFrame, Size]:
    """Return the lookup and its size, materializing it first if it is expensive to compute."""
    lookup = lookup if _is_cheap_to_compute(lookup) else materialize(lookup)
    return lookup, measure_size(lookup)


def compute_key_weights(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Count the rows per join key as ``weight``."""
    return rows.groupBy(*on).agg(F.count("*").alias("weight"))


def _compute_salt_bucket_count(
    rows: DataFrame, on: Sequence[str], weights: DataFrame
) -> Column:
    """Return the salt bucket count for each row's key: proportional to weight for hot keys, otherwise 1.

    In total, the hot keys get about two buckets per shuffle partition, regardless of the lookup's size.
    """
    # Cast before hashing: hashes depend on the data type, and the lookup's key types may be wider or narrower.
    dtypes = dict(rows.dtypes)
    key_hash = xxhash64(*(col(name).try_cast(dtypes[name]) for name in on))
    hot_keys = (
        weights.select(key_hash.alias("key"), "weight")
        .orderBy(desc("weight"), "key")
        .limit(_SALTED_KEYS)
    )
    hash_weights = hot_keys.groupBy("key").agg(F.sum("weight").alias("weight"))
    weight_map_df = hash_weights.agg(
        map_from_entries(collect_list(struct("key", "weight"))).alias("weights"),
        (F.sum("weight") / (2 * _get_shuffle_partitions(rows))).alias("bucket_size"),
    )
    bucket_counts = transform_values(
        "weights", lambda _, weight: ceil(weight / col("bucket_size"))
    )
    bucket_map_df = weight_map_df.select(
        map_filter(bucket_counts, lambda _, count: count > 1)
    )
    return coalesce(try_element_at(bucket_map_df.scalar(), key_hash), lit(1))


def _join_with_salt(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: Sequence[str],
    buckets: Column,
) -> DataFrame:
    """Join on key and salt, replicating each lookup row per bucket and salting ``rows`` by a hash of ``spread_by``.

    The hash is deterministic, so a retried task assigns its rows to the same buckets. The salt also
    forces a new shuffle on both sides, which lets AQE split any bucket that is still skewed, such
    as one full of identical rows.
    """
    buckets = buckets.cast("long")
    salted_df = rows.withColumn(
        "_salt", pmod(xxhash64(*(spread_by or rows.columns)), buckets)
    )
    replicated_lookup = lookup.withColumn("_salt", buckets - 1).withColumn(
        "_salt", explode(sequence(lit(0), "_salt"))
    )
    # Force a sort-merge join: the lookup may not fit in memory even if its compressed shuffle size looks small.
    return salted_df.join(replicated_lookup.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] = (),
    weights: DataFrame | None = None,
) -> DataFrame:
    """Join two large tables, salting only the hot keys of ``rows``.

    ``weights`` provides a precomputed ``weight`` per key. If it is omitted, ``rows`` is scanned a second
    time to count the keys and should therefore be materialized.
    """
    weights = compute_key_weights(rows, on) if weights is None else weights
    return _join_with_salt(
        rows, lookup, on, how, spread_by, _compute_salt_bucket_count(rows, on, weights)
    )


def _fits_broadcast_by_row_count(lookup: DataFrame) -> bool:
    return lookup.count() * _NARROW_ROW_BYTES * _NARROW_LOOKUPS <= _get_broadcast_limit(
        lookup
    )


def hint_narrow_lookup(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup's row count is small enough, otherwise a sort-merge hint.

    The lookup should be materialized and have only a few fixed-width columns.
    """
    return lookup.hint("broadcast" if _fits_broadcast_by_row_count(lookup) else "merge")


def join_narrow_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] = (),
    weights: DataFrame | None = None,
) -> DataFrame:
    """Use a broadcast join if the lookup's row count is small enough, otherwise ``salted_join``.

    The lookup should be materialized and have only a few fixed-width columns.
    """
    if _fits_broadcast_by_row_count(lookup):
        return rows.join(broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, how, spread_by=spread_by, weights=weights)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] = (),
    fans_out: bool = False,
    at_most: Size | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join without shuffling all rows of a hot key to one task.

    The lookup is measured unless ``at_most``, an upper bound from an earlier measurement, is within the
    broadcast limit. A lookup within the limit is broadcast, which avoids shuffling ``rows``. A larger one is
    replicated across a fixed number of salt buckets per key, if that costs no more than shuffling ``rows``.
    Only when the lookup is too large to replicate is ``rows`` scanned a second time to find the hot keys.
    A semi join that needs a shuffle first drops most unmatched rows with a Bloom filter.

    Each row's salt is a hash of the ``spread_by`` columns (default: all). They should vary within a hot key
    and must be deterministic across task retries, which rules out summed floats and collected lists.

    Set ``fans_out`` when the output is much larger than either input. AQE sizes tasks by their input, so
    ``rows`` is then repartitioned before a broadcast join to avoid concentrating the work in a few tasks.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a lookup join cannot keep unmatched lookup rows, got {how!r}"
        )
    is_known_to_fit = at_most is not None and at_most.memory <= _get_broadcast_limit(
        rows
    )
    lookup, (lookup_count, lookup_bytes) = (
        (lookup, at_most) if is_known_to_fit else _materialize_and_measure(lookup)
    )
    shuffle_partitions = _get_shuffle_partitions(rows)
    if lookup_bytes <= _get_broadcast_limit(rows):
        if fans_out:
            parallelism = rows.sparkSession.sparkContext.defaultParallelism
            num_tasks = min(
                max(parallelism, _estimate_size_bytes(rows) // _FAN_OUT_BYTES_PER_TASK),
                shuffle_partitions,
            )
            rows = rows.repartition(num_tasks, *(spread_by or rows.columns))
        return rows.join(broadcast(lookup), list(on), how)
    if how == "left_semi" and not rows.isStreaming:
        rows = rows.filter(
            build_bloom_filter_condition(rows, lookup.select(*on), lookup_count)
        )
    num_tasks = (
        shuffle_partitions
        if rows.isStreaming
        else max(_estimate_filled_partitions(rows), _FEWEST_COPIES)
    )
    num_copies = min(
        min(num_tasks, shuffle_partitions)
        * _COPIED_BYTES_PER_TASK
        // max(lookup_bytes, 1),
        shuffle_partitions,
    )
    if rows.isStreaming or num_copies >= min(_FEWEST_COPIES, shuffle_partitions):
        return _join_with_salt(
            rows, lookup, on, how, spread_by, lit(max(num_copies, 2))
        )
    return salted_join(rows, lookup, on, how, spread_by=spread_by)


def semi_join_keys(
    rows: DataFrame, keys: DataFrame, *, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Semi join a large table to ``keys``, using all columns of ``keys`` as the join key."""
    return lookup_join(
        rows, deduplicate_lookup(keys), keys.columns, "left_semi", spread_by=spread_by
    )
