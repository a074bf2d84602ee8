"""Helpers shared by all operators for reading document text, building document keys and filtering by key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from dockcast.session import store_coalesced

KEY_TYPE = "struct<doc_id: long, text_hash: long>"

# Maximum number of keys to broadcast. Keys are fixed-width, so the broadcast stays under 50 MB.
_BROADCAST_KEYS = 500_000


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return coalesce("text", lit("")).cast("binary")


def valid_text() -> Column:
    """Return the text with invalid UTF-8 replaced by U+FFFD, treating null as empty."""
    return make_valid_utf8(coalesce("text", lit("")))


def doc_id() -> Column:
    """Return the document id as a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def doc_key() -> Column:
    """Build the non-null join key ``doc``, which distinguishes different texts with duplicate or null ids."""
    return struct(doc_id(), xxhash64(text_bytes()).alias("text_hash")).alias("doc")


def _join_on_keys(docs: DataFrame, key: Column, keys: DataFrame, how: str) -> DataFrame:
    distinct_keys = store_coalesced(keys.toDF("key").distinct())
    hinted_keys = distinct_keys.hint(
        "broadcast" if distinct_keys.count() <= _BROADCAST_KEYS else "merge"
    )
    return docs.join(hinted_keys, key == hinted_keys["key"], how)


def only(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the documents whose ``doc_key`` is in the single-column DataFrame ``keys``, preserving all columns."""
    return _join_on_keys(docs, doc_key(), keys, "left_semi")


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep the documents whose id is in the single-column DataFrame ``ids``, preserving all columns."""
    return _join_on_keys(docs, doc_id(), ids, "left_semi")


def exclude_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the documents whose ``doc_key`` is in ``keys``. Texts are shuffled only if ``keys`` is not broadcast."""
    return _join_on_keys(docs, doc_key(), keys, "left_anti")
