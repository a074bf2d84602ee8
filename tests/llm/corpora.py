"""Small test corpora. All texts, ratings and credentials in them are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "doc key row size weight count kept digest node component bucket spans start end data target taken score "
    "name turn grade offset licenses pieces whole item_id keep_id n_tokens _salt a.b shard slot position place "
    "origin tree index parent rank query"
).split()


def words(count: int, seed: int) -> list[str]:
    """Generate random words. Different seeds produce almost no overlap."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(4, 8)))
        for _ in range(count)
    ]


def generate_text(word_count: int, seed: int) -> str:
    return " ".join(words(word_count, seed))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).repartition(3)


def make_numbered_docs(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return documents(spark, enumerate(texts))


def benchmark(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return documents(spark, rows).select(col("doc_id").alias("item_id"), "text")


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS))


def stored_rows(folder: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


REPEATED = generate_text(90, 1)
LONG = generate_text(100_000, 2)
NAMELESS = generate_text(80, 3)
SHARED_ID = generate_text(70, 4)

EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", None, "web"),
    (3, " \t\n", "en", None),
    (4, REPEATED, "en", "web"),
    (4, REPEATED, "en", "web"),
    (4, SHARED_ID, "de", "books"),
    (5, LONG, "de", "books"),
    (None, NAMELESS, None, None),
    (None, None, None, None),
]
