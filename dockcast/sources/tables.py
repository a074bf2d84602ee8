"""Batch and streaming readers for the input tables."""

from collections import ChainMap
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from dockcast.sources.schemas import SCHEMAS, conform_to_schema

# A directory containing NAME.parquet for each table, or a mapping from table name to DataFrame.
Source = str | Mapping[str, DataFrame]
# A landing directory for Parquet files, or a streaming DataFrame.
Inbox = str | DataFrame


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read an input table and conform it to its expected schema."""
    df = (
        source[name]
        if isinstance(source, Mapping)
        else spark.read.parquet(f"{source}/{name}.parquet")
    )
    return conform_to_schema(df, SCHEMAS[name], name)


class _LazyTableMapping(Mapping[str, DataFrame]):
    """Mapping from table name to DataFrame that reads each table from the source on access."""

    def __init__(self, spark: SparkSession, source: Source) -> None:
        self._spark, self._source = spark, source

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(name)
        return read_table(self._spark, self._source, name)

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)


def override_tables(spark: SparkSession, source: Source, **tables: DataFrame) -> Source:
    """Return a source in which ``tables`` extend or override the tables in ``source``."""
    return ChainMap(tables, _LazyTableMapping(spark, source))


def read_table_stream(
    spark: SparkSession, inbox: Inbox, name: str, *, files_per_batch: int = 1000
) -> DataFrame:
    """Read ``inbox`` as a stream with the named table's schema."""
    if isinstance(inbox, DataFrame):
        return conform_to_schema(inbox, SCHEMAS[name], name)
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(inbox)
    )
