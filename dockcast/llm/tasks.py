"""Helpers for running row-level Python functions in Spark tasks, using Arrow batches of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator
from operator import length_hint

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROWS_PER_BATCH = 512
# Limit on the total number of characters, bytes and array elements across all values in a batch.
_ELEMENTS_PER_BATCH = 1 << 21


def iter_batches(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Yield rows in order, in batches of a few hundred. Large values flush a batch early to bound memory usage."""
    batch, num_elements = [], 0
    for row in rows:
        batch.append(row)
        num_elements += sum(map(length_hint, row))
        if len(batch) >= _ROWS_PER_BATCH or num_elements >= _ELEMENTS_PER_BATCH:
            yield batch
            batch, num_elements = [], 0
    if batch:
        yield batch


def _limit_arrow_batch_size(df: DataFrame) -> None:
    """Cap the Arrow batch size unless it is already configured.

    Both the JVM and Python hold several copies of a batch, so Spark's default is too large for small executors.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, "4m")


def _iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows as tuples through ``func``, which must yield tuples matching ``schema``."""
    _limit_arrow_batch_size(df)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in iter_batches(func(_iter_tuples(batches))):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*results), arrow_schema)
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map rows with ``func``, which takes a row's values and yields zero or more tuples matching ``schema``."""
    return map_partitions(
        df, lambda rows: (result for row in rows for result in func(*row)), schema
    )


def filter_rows(
    df: DataFrame, column: Column, predicate: Callable[..., bool]
) -> DataFrame:
    """Return the rows whose ``column`` satisfies ``predicate``. Only that column is sent from the JVM to Python."""

    @arrow_udf("boolean")
    def predicate_udf(values: pa.Array) -> pa.Array:
        return pa.array(map(predicate, values.to_pylist()), pa.bool_())

    _limit_arrow_batch_size(df)
    return df.where(predicate_udf(column))
