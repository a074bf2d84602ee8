"""Helpers for building column expressions."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def first_matching_rule(
    rules: dict[str, Column], otherwise: Column | str | None = None
) -> Column:
    """Return the name of the first rule whose condition is true, or ``otherwise`` if none matches."""
    (name, condition), *remaining_rules = rules.items()
    case_expr = when(condition, name)
    for name, condition in remaining_rules:
        case_expr = case_expr.when(condition, name)
    return case_expr.otherwise(otherwise)


def array_literal(values: list, element_type: str) -> Column:
    """Encode a long or nested list as a single literal instead of one expression per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
