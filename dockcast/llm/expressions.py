"""Column expression helpers built on Spark's native array functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    element_at,
    flatten,
    greatest,
    lit,
    sequence,
    size,
    transform,
)

_CHUNK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it at every use."""
    return transform(array(value), body)[0]


def prefix_sums(numbers: Column) -> Column:
    """Return the cumulative sums of an integer array, with a leading 0.

    Each append copies the array, so the sums are computed in chunks to stay fast on long arrays.
    """

    def scan_chunk(initial: Column, chunk: Column) -> Column:
        totals = aggregate(
            chunk,
            array(initial),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )
        return F.slice(totals, 2, _CHUNK_SIZE)

    def scan_array(values: Column) -> Column:
        def append_chunk(chunks: Column, start: Column) -> Column:
            running_total = element_at(element_at(chunks, -1), -1)
            return array_append(
                chunks, scan_chunk(running_total, F.slice(values, start, _CHUNK_SIZE))
            )

        chunk_starts = sequence(
            lit(1), greatest(size(values), lit(1)), lit(_CHUNK_SIZE)
        )
        return flatten(aggregate(chunk_starts, array(array(lit(0))), append_chunk))

    return let(numbers, scan_array)
