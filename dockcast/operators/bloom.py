"""A fixed-size Bloom filter built from native Spark functions, for key sets that are too large to broadcast.

The filter is blocked: all of a key's bits are in one 64-bit word, so building it takes a single aggregation
and a membership test takes a single array lookup.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_list,
    flatten,
    lit,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

# Cap the filter at 16 MB because it is sent to every task.
_MOST_WORDS = 1 << 21
_BITS_PER_KEY = 16
_MOST_PROBES = 5
_PAGE_BITS = 12


def _get_word_and_mask(
    key_hash: Column, num_words: int, num_probes: int
) -> tuple[Column, Column]:
    mask = lit(0)
    for probe in range(num_probes):
        bit_index = shiftright(key_hash, 6 * probe).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    return (shiftrightunsigned(key_hash, 32) % num_words).cast("int"), mask


def _collect_ordered(order_col: str, value_col: str) -> Column:
    return sort_array(collect_list(struct(order_col, value_col)))[value_col]


def build_bloom_filter_condition(
    rows: DataFrame, keys: DataFrame, key_count: int
) -> Column:
    """Build a predicate that is true for all ``rows`` that match a row of ``keys`` on all of its columns.

    The false positive rate is about 0.5% for up to 8 million keys. Above 60 million keys it would be so high
    that no filter is built and every row passes.
    """
    num_words = min(key_count * _BITS_PER_KEY // 64 + 1, _MOST_WORDS)
    num_probes = min(32 * num_words // max(key_count, 1), _MOST_PROBES)
    if not num_probes:
        return lit(True)
    # Cast both sides to the same types, because the hash of a value depends on its type.
    dtypes = dict(rows.dtypes)
    key_hash = xxhash64(*(col(name).try_cast(dtypes[name]) for name in keys.columns))
    word_index, mask = _get_word_and_mask(key_hash, num_words, num_probes)
    empty_words = keys.sparkSession.range(num_words).select(
        col("id").alias("word"), lit(0).alias("bits")
    )
    words = (
        empty_words.union(keys.select(word_index, mask))
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
    )
    pages = words.groupBy(shiftright("word", _PAGE_BITS).alias("page")).agg(
        _collect_ordered("word", "bits").alias("bits")
    )
    bloom_filter = pages.agg(flatten(_collect_ordered("page", "bits"))).scalar()
    return bloom_filter[word_index].bitwiseAND(mask) == mask
