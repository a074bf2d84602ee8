"""Assign consecutive row indices without shuffling all rows to a single partition."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, shiftright

from dockcast.functions.columns import array_literal
from dockcast.session import materialize

# monotonically_increasing_id() stores the position within the partition in its lower 33 bits.
_POSITION_BITS = 33


def with_row_index(df: DataFrame, index_col: str = "row_index") -> DataFrame:
    """Prepend a unique index column running from 0 to n - 1, in sort order if ``df`` is sorted.

    Each index is the row's position within its partition plus the row count of all preceding partitions.
    The rows are materialized before counting, so executor loss cannot change the indices, and only one
    count per partition is collected to the driver.
    """
    materialized_df = materialize(
        df.withColumn(index_col, monotonically_increasing_id())
    )
    partition_id = shiftright(index_col, _POSITION_BITS).cast("int")
    position = col(index_col).bitwiseAND(2**_POSITION_BITS - 1)
    partition_sizes = dict(materialized_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
            initial=0,
        )
    )
    return materialized_df.select(
        (array_literal(offsets, "long")[partition_id] + position).alias(index_col),
        *df.columns
    )
