"""Streaming deduplication state that counts each package key once, even if it is duplicated or arrives late.

Keys are stored, shuffled and compared as sets, which is much cheaper than per-key lookups. A skewed warehouse-day
is split into hash buckets by package key, which bounds the set size and spreads the work across tasks.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    date_from_unix_date,
    explode,
    flatten,
    get,
    lit,
    pmod,
    size,
    transform,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from dockcast.operators.bloom import build_bloom_filter_condition
from dockcast.operators.joins import lookup_join, measure_size
from dockcast.operators.shipments import WAREHOUSE_DAY_KEY
from dockcast.session import materialize
from dockcast.stores.keyed import KeyedTable

_KEY_SETS_SCHEMA = (
    "batch_id long, warehouse string, ship_day date, keys array<string>, packages long"
)


def _hash_bucket(key: Column) -> Column:
    return pmod(xxhash64(key), "parts").alias("part")


def _find_unseen_keys(
    items: DataFrame, seen_sets: DataFrame, skewed_days: DataFrame
) -> DataFrame:
    """Return the items' ``keys`` that are not in ``seen_sets``: one set per warehouse-day, or per bucket if skewed."""
    join_bucket_counts = partial(
        lookup_join,
        lookup=skewed_days,
        on=WAREHOUSE_DAY_KEY,
        how="left",
        at_most=measure_size(skewed_days),
    )
    incoming = join_bucket_counts(items).select(
        *WAREHOUSE_DAY_KEY, "package_key", _hash_bucket(col("package_key"))
    )
    # A day's bucket count changes as it grows, so its stored keys must be rebucketed.
    key_chunks = when(col("parts").isNull(), array("keys")).otherwise(
        transform("keys", lambda key: array(key))
    )
    exploded = join_bucket_counts(seen_sets).withColumn("keys", explode(key_chunks))
    combined = incoming.unionByName(
        exploded.select(*WAREHOUSE_DAY_KEY, "keys", _hash_bucket(get("keys", 0))),
        allowMissingColumns=True,
    )
    # Most warehouse codes share a prefix, so a leading hash avoids string comparisons in the sort.
    grouped = combined.groupBy(
        xxhash64(*WAREHOUSE_DAY_KEY, "part"), *WAREHOUSE_DAY_KEY, "part"
    )
    unseen_sets = grouped.agg(
        array_except(collect_set("package_key"), flatten(collect_list("keys"))).alias(
            "keys"
        )
    )
    return unseen_sets.select(*WAREHOUSE_DAY_KEY, "keys").filter(size("keys") > 0)


class SeenPackages(KeyedTable):
    """The distinct package keys of each warehouse-day, stored under the batch in which they first appeared.

    ``keys_per_set`` is the approximate maximum number of keys compared at once. It does not affect the counts.
    """

    def __init__(
        self, spark: SparkSession, root: str, *, keys_per_set: int = 1024
    ) -> None:
        super().__init__(spark, root, ["batch_id"])
        self._keys_per_set = keys_per_set

    def add(self, items: DataFrame, batch_id: int) -> DataFrame:
        """Add a batch of located, countable items; return cumulative ``packages`` for each warehouse-day with new keys.

        Batches must arrive in id order, and replaying the last batch is idempotent.
        Only the stored sets for the batch's ship days are read.
        """
        if not self.exists():
            self.create(StructType.fromDDL(_KEY_SETS_SCHEMA))
        batch_counts = materialize(
            items.groupBy(*WAREHOUSE_DAY_KEY).agg(count("*").alias("packages"))
        )
        warehouses_by_day = dict(
            batch_counts.groupBy(unix_date("ship_day")).count().collect()
        )
        is_batch_day = col("ship_day").isin(
            [date_from_unix_date(lit(day)) for day in warehouses_by_day]
        )
        if warehouses_by_day:
            prior_sets = self.read().filter(is_batch_day & (col("batch_id") < batch_id))
            grouped_counts = batch_counts.union(
                prior_sets.select(*batch_counts.columns)
            ).groupBy(*WAREHOUSE_DAY_KEY)
            bucket_counts = grouped_counts.agg(
                ceil(F.sum("packages") / self._keys_per_set).alias("parts")
            )
            seen_sets = prior_sets.filter(
                build_bloom_filter_condition(
                    prior_sets,
                    batch_counts.select(*WAREHOUSE_DAY_KEY),
                    sum(warehouses_by_day.values()),
                )
            )
            unseen_sets = _find_unseen_keys(
                items, seen_sets, materialize(bucket_counts.filter(col("parts") > 1))
            )
            self.replace(
                unseen_sets.withColumns(
                    {"batch_id": lit(batch_id), "packages": size("keys")}
                )
            )
        grouped_sets = self.read().filter(is_batch_day).groupBy(*WAREHOUSE_DAY_KEY)
        totals = grouped_sets.agg(
            F.sum("packages").alias("packages"), F.max("batch_id").alias("grew_in")
        )
        return totals.filter(col("grew_in") == batch_id).drop("grew_in")
