"""Key expressions for packages, warehouses and delivery-speed groups."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, rtrim, when

from dockcast.functions.columns import ColumnOrName, as_column


def package_key(
    shipment_id: ColumnOrName, package_id: ColumnOrName, separator: str = ""
) -> Column:
    """Concatenate both ids into a composite key. If either is null, the key is null and excluded from counts."""
    return concat(
        as_column(shipment_id).cast("string"),
        lit(separator),
        as_column(package_id).cast("string"),
    )


def warehouse_code(warehouse_id: ColumnOrName) -> Column:
    """Trim the trailing spaces that fixed-width sources add to a warehouse code."""
    return rtrim(warehouse_id)


def group_label(group_name: ColumnOrName, labels: Mapping[str, str]) -> Column:
    """Map a stored group name to its delivery-speed label, or null if it is unmapped."""
    matches = [
        when(as_column(group_name) == name, label) for name, label in labels.items()
    ]
    return coalesce(*matches, lit(None).cast("string"))
