"""Compute exact per-column statistics for a table in a single scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    grouping,
    inline,
    length,
    lit,
    struct,
)
from pyspark.sql.types import StringType

from dockcast.functions.quantities import coalesce_zero, sum_where


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row per column with null and distinct counts, plus padded-row count and maximum length for strings.

    Grouping sets count the values of all columns at once. Duplicates are partially aggregated before the
    shuffle, which partitions by value, so neither a frequent value nor a high-cardinality column causes skew.
    After grouping, a column is null outside its own grouping set, so its non-null rows are its distinct values.
    """
    value_counts = df.groupingSets([[name] for name in df.columns], *df.columns).agg(
        count("*").alias("_copies"), grouping(df.columns[0]).alias("_other_set")
    )
    row_count = coalesce_zero(sum_where(col("_other_set") == 0, "_copies"))
    profiles = []
    for field in df.schema:
        column = col(field.name)
        padded_count = lit(None).cast("long")
        max_length = lit(None).cast("int")
        if isinstance(field.dataType, StringType):
            padded_count = coalesce_zero(
                sum_where(column.startswith(" ") | column.endswith(" "), "_copies")
            )
            max_length = F.max(length(column))
        profiles.append(
            struct(
                lit(field.name).alias("column_name"),
                row_count.alias("row_count"),
                (
                    row_count - coalesce_zero(sum_where(column.isNotNull(), "_copies"))
                ).alias("null_count"),
                count(column).alias("distinct_values"),
                padded_count.alias("padded_count"),
                max_length.alias("max_length"),
            )
        )
    profile_df = value_counts.agg(array(*profiles).alias("profiles"))
    return profile_df.select(lit(table_name).alias("table_name"), inline("profiles"))
