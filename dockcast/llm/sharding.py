"""Split a corpus into contiguous shards of balanced byte size, using built-in Spark functions.

Rows are sorted with a single range shuffle and materialised. Prefix sums over the per-partition totals
give every row its global byte offset, and shard boundaries are placed where the offsets cross evenly spaced
targets. The sums use only row sizes, so the texts are shuffled once and never joined.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from dockcast.functions.columns import array_literal
from dockcast.llm.corpus import doc_id, text_bytes
from dockcast.session import store
from dockcast.stores.versions import VersionedFolder

# One boundary per shard is collected to the driver and sent to every task.
MAX_SHARDS = 1_000_000

# monotonically_increasing_id() stores the row index within the partition in its low 33 bits.
_ROW_INDEX_BITS = 33
# A group of duplicates that fills at most this fraction of a shard is not worth splitting.
_NEGLIGIBLE_FRACTION = Fraction(1, 1000)


class OrderedRows(NamedTuple):
    """Materialised ``rows`` with a 0-based ``position`` column, plus their ``total`` and ``largest`` size.

    ``offset`` is the total size of all preceding rows. It is a window expression, so select it only with narrow columns.
    """

    rows: DataFrame
    offset: Column
    total: int
    largest: int


def assign_global_order(df: DataFrame, sort_columns: Sequence[str]) -> OrderedRows:
    """Globally sort rows that have a ``size`` column. Only one row of totals per partition is collected."""
    # The input partition id breaks ties, so that heavily duplicated keys are spread across tasks.
    partitioned = df.withColumn("origin", spark_partition_id()).repartitionByRange(
        *sort_columns, "origin"
    )
    stored = store(
        partitioned.sortWithinPartitions(*sort_columns).withColumn(
            "place", monotonically_increasing_id()
        )
    )
    partition_id = shiftright("place", _ROW_INDEX_BITS).cast("int")
    stats_rows = (
        stored.groupBy(partition_id)
        .agg(count("*"), F.sum("size"), F.max("size"))
        .collect()
    )
    stats = {index: values for index, *values in stats_rows}
    counts, sizes, max_sizes = zip(
        *(stats.get(index, (0, 0, 0)) for index in range(max(stats, default=0) + 1))
    )

    def partition_offset(totals: Sequence[int]) -> Column:
        return array_literal(list(accumulate(totals, initial=0)), "long")[partition_id]

    position = partition_offset(counts) + col("place").bitwiseAND(
        2**_ROW_INDEX_BITS - 1
    )
    running_window = (
        Window.partitionBy(partition_id)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = partition_offset(sizes) + F.sum("size").over(running_window) - col("size")
    return OrderedRows(
        stored.withColumn("position", position),
        offset.alias("offset"),
        sum(sizes),
        max(max_sizes),
    )


def record_size() -> Column:
    """Return a document's size in a shard: its UTF-8 byte length plus one terminator byte."""
    return (octet_length(text_bytes()).cast("long") + 1).alias("size")


def _find_shard_boundaries(
    ordered: OrderedRows, num_shards: int, group_copies: bool
) -> list[int]:
    """Return each shard's start position: the boundary of a row or small duplicate group nearest its target offset."""
    if not ordered.total:
        return [0]
    groups = ordered.rows.select(
        "position", ordered.offset, "size", lit(1).alias("copies"), "text_hash"
    )
    if group_copies:
        min_aggs = (F.min(name).alias(name) for name in ("position", "offset"))
        groups = groups.groupBy("text_hash", "size").agg(
            *min_aggs, count("*").alias("copies")
        )

    def targets_before(offset: Column) -> Column:
        return call_function(
            "div",
            offset.cast("decimal(20)") * num_shards + (ordered.total - 1),
            lit(ordered.total),
        )

    start = col("offset")
    end = col("offset") + col("size") * col("copies")
    boundary_groups = groups.filter(targets_before(start) < targets_before(end)).select(
        "position", "offset", "size", "copies"
    )
    target_size = Fraction(ordered.total, num_shards)
    boundaries = []
    for position, offset, size, copies in sorted(boundary_groups.collect()):
        step = (
            copies
            if size * copies <= max(ordered.largest, target_size * _NEGLIGIBLE_FRACTION)
            else 1
        )
        while (
            offset_in_group := len(boundaries) * target_size - offset
        ) < size * copies:
            boundaries.append(
                position
                + step * math.floor(offset_in_group / (step * size) + Fraction(1, 2))
            )
    return boundaries


def _floor_index(sorted_values: list[int], value: Column) -> Column:
    """Return the index of the last element that does not exceed ``value``, using binary search."""
    array = array_literal(sorted_values, "long")
    strides = lit(
        [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]
    )
    return aggregate(
        strides,
        lit(0),
        lambda idx, stride: when(
            get(array, idx + stride) <= value, idx + stride
        ).otherwise(idx),
    )


def assign_shards(
    docs: DataFrame, num_shards: int, *, group_copies: bool = False
) -> DataFrame:
    """Add a 0-based ``shard`` and a consecutive 0-based ``slot`` within that shard to every row.

    Shards are contiguous in id order, nulls first, with ties broken by text hash. Each shard's byte size differs
    from the mean by at most the size of the largest document, so a very long text can leave shards empty.

    With ``group_copies``, rows are ordered by text hash and then by id, so that duplicate texts are adjacent. They
    are split across shards only if their combined size exceeds both the largest document and 0.1% of the mean shard.

    Null text is treated as empty, and each duplicate row gets its own slot. Input columns named
    ``shard`` or ``slot`` are replaced. Empty input produces an empty result.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"shards must be from 1 to {MAX_SHARDS}, got {num_shards}")
    keyed = docs.drop("shard", "slot").select(
        struct("*").alias("row"),
        doc_id(),
        record_size(),
        xxhash64(text_bytes()).alias("text_hash"),
    )
    ordered = assign_global_order(
        keyed,
        ["text_hash", "size", "doc_id"] if group_copies else ["doc_id", "text_hash"],
    )
    boundaries = _find_shard_boundaries(ordered, num_shards, group_copies)
    sharded = ordered.rows.withColumn(
        "shard", _floor_index(boundaries, col("position"))
    )
    slot = col("position") - array_literal(boundaries, "long")[col("shard")]
    return sharded.select("row.*", slot.alias("slot"), "shard")


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Atomically publish the output of ``assign_shards`` to ``output_dir/version=N/shard=K``.

    No shuffle is needed. A large shard is written as multiple Parquet files, each sorted by slot.
    """
    versions = VersionedFolder(sharded.sparkSession, output_dir)
    with versions.publish({"schema": sharded.schema.jsonValue()}) as version:
        writer = sharded.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        )
        writer.parquet(versions.path(version), mode="append", compression="zstd")


def read_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the latest version of the shards in ``input_dir``. Filtering on ``shard`` enables partition pruning."""
    versions = VersionedFolder(spark, input_dir)
    version = versions.latest()
    return spark.read.schema(
        StructType.fromJson(versions.manifest(version)["schema"])
    ).parquet(versions.path(version))
