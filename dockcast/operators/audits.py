"""Data quality checks for input issues that silently distort a mix."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from dockcast.functions.columns import first_matching_rule
from dockcast.functions.keys import group_label, warehouse_code
from dockcast.operators.joins import semi_join_keys, lookup_join
from dockcast.operators.lookups import (
    OPTION_KEY,
    PACKAGE_ID_COLUMNS,
    join_options,
    has_group_type,
    filter_by_group_types,
)
from dockcast.operators.shipments import (
    WAREHOUSE_DAY_KEY,
    filter_with_package_key,
    filter_with_warehouse_day,
)
from dockcast.settings import Groups


def find_duplicate_dimension_keys(
    items: DataFrame,
    option_groups: DataFrame,
    method_groups: DataFrame,
    *,
    group_types: str | Sequence[str]
) -> DataFrame:
    """Find duplicate lookup keys, with their distinct value count and the number of items that a join would fan out."""
    scope_cols = ["region_id", "entity_id"]
    key_cols = ["dimension", "code", *scope_cols]

    def normalize_dimension(
        df: DataFrame, dimension: str, code_col: str, value_col: str
    ) -> DataFrame:
        return (
            df.select(lit(dimension), code_col, *scope_cols, value_col)
            .toDF(*key_cols, "value")
            .dropna(subset=key_cols)
        )

    options = normalize_dimension(
        filter_by_group_types(option_groups, group_types),
        "option",
        "ship_option",
        "group_name",
    )
    methods = normalize_dimension(method_groups, "method", "ship_method", "carrier")
    value_counts = options.unionByName(methods).groupBy(*key_cols, "value").count()
    key_counts = value_counts.groupBy(*key_cols).agg(
        F.sum("count").alias("stored_rows"), count("*").alias("distinct_values")
    )
    code_cols = [col("ship_option").alias("option"), col("ship_method").alias("method")]
    item_counts = (
        items.unpivot(scope_cols, code_cols, "dimension", "code")
        .groupBy(*key_cols)
        .agg(count("*").alias("item_rows"))
    )
    return (
        key_counts.filter(col("stored_rows") > 1)
        .join(item_counts, key_cols, "left")
        .fillna({"item_rows": 0})
    )


def find_unmapped_options(
    items: DataFrame,
    option_groups: DataFrame,
    *,
    group_types: str | Sequence[str],
    labels: Mapping[str, str]
) -> DataFrame:
    """Find the lookup keys whose items are excluded from the mix or assigned to its null group, with the reason.

    Nearly all items map correctly, and those are filtered out before packages are counted.
    """
    matches_group_type = has_group_type(group_types).eqNullSafe(True)
    issue_rules = {
        "no_outbound": ~bool_or(matches_group_type),
        "unlisted_group": bool_or(
            matches_group_type & group_label("group_name", labels).isNull()
        ),
    }
    mapping_status = option_groups.groupBy(*OPTION_KEY).agg(
        first_matching_rule(issue_rules, "mapped").alias("verdict")
    )
    unmapped_items = join_options(items, mapping_status).filter(
        ~col("verdict").eqNullSafe("mapped")
    )
    volumes = unmapped_items.groupBy(*OPTION_KEY, "verdict").agg(
        count("*").alias("item_rows"),
        count_distinct("package_key").alias("packages"),
        F.min("ship_day").alias("first_day"),
        F.max("ship_day").alias("last_day"),
    )
    known_options = option_groups.select(
        "ship_option", lit(True).alias("known")
    ).distinct()
    reason_rules = {
        "null_key": col("ship_option").isNull()
        | col("region_id").isNull()
        | col("entity_id").isNull(),
        "unknown_option": col("known").isNull(),
        "other_scope": col("verdict").isNull(),
    }
    reason = first_matching_rule(reason_rules, col("verdict")).alias("reason")
    joined = lookup_join(volumes, known_options, ["ship_option"], "left")
    return joined.select(
        *OPTION_KEY, reason, "item_rows", "packages", "first_day", "last_day"
    )


def find_package_key_collisions(items: DataFrame) -> DataFrame:
    """Find distinct (shipment id, package id) pairs that produce the same package key.

    Colliding pairs split the same string at different positions, so one of them has a multi-character
    package id. Only the keys of those items need to be checked. A 32-bit id has at most 11 characters,
    so a key has at most 11 pairs, which also bounds the size of every window partition here.
    """
    items = filter_with_package_key(items)
    candidate_keys = items.filter(~col("package_id").between(0, 9)).select(
        "package_key"
    )
    candidates = semi_join_keys(items, candidate_keys, spread_by=WAREHOUSE_DAY_KEY)
    occurrences = candidates.groupBy(
        "package_key", *PACKAGE_ID_COLUMNS, *WAREHOUSE_DAY_KEY
    ).agg(count("*").alias("item_rows"))
    has_warehouse_day = col("warehouse").isNotNull() & col("ship_day").isNotNull()
    has_collision = (
        count("*").over(Window.partitionBy("package_key", *WAREHOUSE_DAY_KEY)) > 1
    )
    pairs = (
        occurrences.withColumn("same_day", has_warehouse_day & has_collision)
        .groupBy("package_key", *PACKAGE_ID_COLUMNS)
        .agg(
            F.sum("item_rows").alias("item_rows"), bool_or("same_day").alias("same_day")
        )
        .withColumn("pairs", count("*").over(Window.partitionBy("package_key")))
    )
    return pairs.filter(col("pairs") > 1).select(
        *PACKAGE_ID_COLUMNS, "package_key", "pairs", "item_rows", "same_day"
    )


def find_multi_group_days(grouped_items: DataFrame, groups: Groups) -> DataFrame:
    """Find warehouse-days whose mix total is inflated by packages that belong to multiple groups.

    Each package's groups are aggregated into a bitmask, so the packages are shuffled only once.
    """
    group_bits = [
        when(col("option_group").eqNullSafe(group), 1 << i)
        for i, group in enumerate(groups)
    ]
    by_package = filter_with_package_key(
        filter_with_warehouse_day(grouped_items)
    ).groupBy(*WAREHOUSE_DAY_KEY, "package_key")
    group_counts = by_package.agg(
        bit_count(bit_or(coalesce(*group_bits))).cast("long").alias("groups")
    )
    daily_stats = group_counts.groupBy(*WAREHOUSE_DAY_KEY).agg(
        count("*").alias("packages"),
        count_if(col("groups") > 1).alias("multi_group_packages"),
        F.max("groups").alias("max_groups"),
        F.sum("groups").alias("mix_total"),
    )
    return daily_stats.filter(col("multi_group_packages") > 0)


def find_register_mismatches(
    register: DataFrame, forecasts: DataFrame, items: DataFrame
) -> DataFrame:
    """Find the warehouses and orgs that are inconsistent across the register, usable ``forecasts`` and shipments.

    ``finding`` is the first matching rule: ``unplanned`` (ships, but no org registers or forecasts it),
    ``unregistered`` (forecast but not registered), ``not_forecast`` (registered but not forecast), ``never_shipped``.
    """

    def select_warehouse_orgs(df: DataFrame, *, registered: bool) -> DataFrame:
        return df.select(
            warehouse_code("warehouse_id").alias("warehouse"),
            "org",
            lit(registered).alias("listed"),
        )

    by_warehouse_org = (
        select_warehouse_orgs(register, registered=True)
        .union(select_warehouse_orgs(forecasts, registered=False))
        .groupBy("warehouse", "org")
    )
    planned = by_warehouse_org.agg(
        bool_or("listed").alias("registered"), bool_or(~col("listed")).alias("forecast")
    )
    shipped = (
        filter_with_warehouse_day(items)
        .groupBy("warehouse")
        .agg(F.max("ship_day").alias("last_ship_day"))
    )
    finding_rules = {
        "unplanned": col("registered").isNull(),
        "unregistered": ~col("registered"),
        "not_forecast": ~col("forecast"),
        "never_shipped": col("last_ship_day").isNull(),
    }
    classified = planned.join(shipped, "warehouse", "full").withColumn(
        "finding", first_matching_rule(finding_rules, None)
    )
    return classified.dropna(subset="finding").select(
        "warehouse", "org", "finding", "last_ship_day"
    )
