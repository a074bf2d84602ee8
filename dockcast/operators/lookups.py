"""Join the ship-option and ship-method dimensions to shipped items.

``size`` is a known upper bound on the dimension's size. If it is omitted, the dimension is measured first.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from dockcast.functions.keys import group_label
from dockcast.operators.joins import Size, deduplicate_lookup, lookup_join

OPTION_KEY = ["ship_option", "region_id", "entity_id"]
METHOD_KEY = ["ship_method", "region_id", "entity_id"]
PACKAGE_ID_COLUMNS = ["shipment_id", "package_id"]


def join_options(
    items: DataFrame, options: DataFrame, how: str = "left", size: Size | None = None
) -> DataFrame:
    """Join each item to all matching ``options`` rows on ship option, region and entity."""
    return lookup_join(
        items, options, OPTION_KEY, how, spread_by=PACKAGE_ID_COLUMNS, at_most=size
    )


def join_methods(
    items: DataFrame, methods: DataFrame, size: Size | None = None
) -> DataFrame:
    """Left join items to ``methods`` on ship method, region and entity; ``matched`` is false for unmatched items."""
    flagged_methods = methods.withColumn("matched", lit(True))
    max_size = size and size.widened(len(", true"))
    joined_df = lookup_join(
        items,
        flagged_methods,
        METHOD_KEY,
        "left",
        spread_by=PACKAGE_ID_COLUMNS,
        at_most=max_size,
    )
    return joined_df.withColumn("matched", col("matched").isNotNull())


def has_group_type(group_types: str | Sequence[str]) -> Column:
    """Return a condition that is true when ``group_type`` is one of the given types."""
    return col("group_type").isin(
        [group_types] if isinstance(group_types, str) else list(group_types)
    )


def filter_by_group_types(df: DataFrame, group_types: str | Sequence[str]) -> DataFrame:
    """Filter to rows with one of the given group types."""
    return df.filter(has_group_type(group_types))


def build_option_group_lookup(
    option_groups: DataFrame,
    *,
    group_types: str | Sequence[str],
    labels: Mapping[str, str] | None
) -> DataFrame:
    """Build a lookup of distinct ``option_group`` values per join key, so duplicate rows cannot fan out the join.

    Group names are mapped through ``labels``, or left unchanged if it is None.
    """
    group_col = (
        col("group_name") if labels is None else group_label("group_name", labels)
    )
    return deduplicate_lookup(
        filter_by_group_types(option_groups, group_types).select(
            *OPTION_KEY, group_col.alias("option_group")
        )
    )


def with_option_group(
    items: DataFrame, group_lookup: DataFrame, size: Size | None = None
) -> DataFrame:
    """Return one row per item and matching ``option_group``, dropping items that have no group."""
    return join_options(items, group_lookup, "inner", size)


def with_carrier(items: DataFrame, method_groups: DataFrame) -> DataFrame:
    """Return one row per item and ``carrier`` of its ship method; unknown methods get a null carrier."""
    return join_methods(
        items, deduplicate_lookup(method_groups.select(*METHOD_KEY, "carrier"))
    ).drop("matched")
