"""Exact deduplication against a persistent index of SHA-256 digests."""

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sha2, struct, unhex

from dockcast.files import FileSystem
from dockcast.llm.corpus import doc_key, only, text_bytes, exclude_by_keys
from dockcast.operators.joins import compute_key_weights, salted_join
from dockcast.session import store

_BUCKETS_PREFIX = "buckets-"


class DigestIndex:
    """Persistent index mapping the ``digest`` of each text seen so far to its canonical document's id, ``keep_id``.

    The table at ``path`` is bucketed and sorted by digest, so new data can be joined to it without
    shuffling the index. It persists across sessions. ``buckets`` only applies when the index is created,
    and defaults to the number of shuffle partitions. Concurrent appends are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, *, buckets: int | None = None
    ) -> None:
        fs = FileSystem(spark, path)
        existing_buckets = [
            name.removeprefix(_BUCKETS_PREFIX)
            for name in fs.names(path)
            if name.startswith(_BUCKETS_PREFIX)
        ]
        self.buckets = int(
            existing_buckets[0]
            if existing_buckets
            else buckets or spark.conf.get("spark.sql.shuffle.partitions")
        )
        location = f"{path.rstrip('/')}/{_BUCKETS_PREFIX}{self.buckets}"
        fs.make_folder(location)
        self._spark = spark
        self._table = (
            f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:24]}"
        )
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{escaped_location}'"
        )

    def entries(self) -> DataFrame:
        """Refresh the index table and return its current contents."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def merge_join(self, df: DataFrame, how: str) -> DataFrame:
        """Join ``df`` to the index with a bucketed sort-merge join. The digests in ``df`` must be distinct."""
        return df.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest", how
        )

    def append(self, digests: DataFrame) -> None:
        """Insert digests that are not yet indexed, each with its largest ``doc_id``. This is idempotent."""
        # Materialize the aggregate, or Spark runs it after the anti-join, sending all duplicates of a text to one task.
        canonical_ids = store(
            digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
        )
        self.merge_join(canonical_ids, "left_anti").write.insertInto(self._table)

    def compacted(self, path: str, *, buckets: int | None = None) -> "DigestIndex":
        """Return a compacted copy at a new ``path``, with one sorted file per bucket. Useful after many appends."""
        new_index = DigestIndex(self._spark, path, buckets=buckets or self.buckets)
        new_index.append(self.entries().withColumnRenamed("keep_id", "doc_id"))
        return new_index


def _split_by_descending_id(digests: DataFrame, steps: int) -> Iterator[DataFrame]:
    """Split the rows into ``steps`` batches by descending id range. Rows with a null id go in the last batch."""
    min_id, max_id = digests.agg(F.min("doc_id"), F.max("doc_id")).first()
    remaining = digests
    for step in range(1, steps if min_id is not None else 1):
        above_cutoff = coalesce(
            col("doc_id") > max_id - (max_id - min_id) * step // steps, lit(False)
        )
        yield remaining.filter(above_cutoff)
        remaining = digests.filter(~above_cutoff)
    yield remaining


def find_exact_duplicates(
    docs: DataFrame, index: DigestIndex, *, steps: int = 1
) -> DataFrame:
    """Add new texts to the index and identify the canonical document for each row.

    Returns one row per input row: ``doc`` (the document key), ``doc_id``, ``keep_id``, ``group_size`` (the number
    of rows in ``docs`` with that text), ``kept`` and ``digest``. An already indexed text retains its canonical
    document; among new duplicates, the largest id is kept. A large load can be committed in several ``steps``,
    largest ids first, without affecting the result. Rerunning the same load is idempotent.

    Texts are compared byte by byte, with null treated as empty. A null id ranks below all others. Rows with
    the same id and text get the same result.
    Texts are never truncated, extra columns are ignored, and empty input produces an empty result.
    """
    hashed = docs.select(doc_key(), unhex(sha2(text_bytes(), 256)).alias("digest"))
    digests = store(hashed).withColumn("doc_id", col("doc.doc_id"))
    for batch in _split_by_descending_id(digests, steps):
        index.append(batch)
    group_sizes = compute_key_weights(digests, ["digest"])
    joined = salted_join(
        digests,
        index.merge_join(group_sizes, "inner"),
        ["digest"],
        spread_by=["doc_id"],
        weights=group_sizes,
    )
    is_canonical = col("doc_id").eqNullSafe(col("keep_id"))
    return joined.select(
        "doc",
        "doc_id",
        "keep_id",
        col("weight").alias("group_size"),
        is_canonical.alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with all columns and one row per distinct id and text."""
    key_counts = find_exact_duplicates(docs, index).groupBy("doc", "kept").count()
    duplicate_keys = store(key_counts.filter(~col("kept") | (col("count") > 1)))
    repeated_rows = only(docs, duplicate_keys.filter("kept").select("doc")).select(
        doc_key(), struct("*").alias("row")
    )
    return exclude_by_keys(docs, duplicate_keys.select("doc")).union(
        repeated_rows.dropDuplicates(["doc"]).select("row.*")
    )
