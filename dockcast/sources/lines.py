"""Parse raw text lines into typed rows. Invalid lines keep their text, get an error status and never fail the job."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat_ws,
    explode,
    get,
    regexp_replace,
    size,
    split,
    when,
)

from dockcast.functions.columns import first_matching_rule
from dockcast.functions.dates import parse_iso_date
from dockcast.functions.keys import warehouse_code
from dockcast.sources.schemas import DEMAND_FILE_SCHEMA, STATUS_OK, SCHEMAS

LINE_KEY = ["file_name", "line_no"]

_FORECAST_VALUE_PATTERN = r"\A[0-9]{1,12}(\.[0-9]+)?\z"
_INTEGER_PATTERN = r"\A[0-9]{1,12}\z"
_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# Values that represent the null group in demand files.
_NULL_GROUP_VALUES = ["", "None"]


def deduplicate_lines(lines_df: DataFrame) -> DataFrame:
    """Drop duplicate lines caused by redelivery of a file."""
    return lines_df.dropDuplicates(LINE_KEY)


def _build_structure_rules(line_text: Column, field_count: int) -> dict[str, Column]:
    return {
        "blank": line_text.isNull() | (line_text == ""),
        "field_count": size("_fields") != field_count,
    }


def _evaluate_once_per_row(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so that predicate pushdown cannot inline it at every reference."""
    return explode(array(expr))


def _classify_lines(
    lines_df: DataFrame,
    fields: Column,
    rules: dict[str, Column],
    output_cols: dict[str, Column],
) -> DataFrame:
    split_df = lines_df.withColumn("_fields", _evaluate_once_per_row(fields))
    validated_df = split_df.withColumn(
        "status", _evaluate_once_per_row(first_matching_rule(rules, STATUS_OK))
    )
    is_valid = col("status") == STATUS_OK
    typed_df = validated_df.withColumns(
        {name: when(is_valid, expr) for name, expr in output_cols.items()}
    )
    return typed_df.withColumn("line_text", when(~is_valid, col("line_text"))).drop(
        "_fields"
    )


def parse_forecast_lines(lines_df: DataFrame) -> DataFrame:
    """Parse comma-separated forecast lines, adding a ``status`` and, for ``ok`` lines, the eight forecast columns.

    Fields are not unquoted or trimmed. Dates are parsed from their first ten characters.
    """
    column_names = SCHEMAS["forecast"].names
    raw_cols = {name: get("_fields", index) for index, name in enumerate(column_names)}
    typed_cols = {
        "forecast_date": parse_iso_date(raw_cols["forecast_date"]),
        "target_date": parse_iso_date(raw_cols["target_date"]),
        "metric_value": raw_cols["metric_value"].try_cast("double"),
    }
    rules = {
        **_build_structure_rules(col("line_text"), len(column_names)),
        "header": raw_cols["region"] == "region",
        "missing": array_contains("_fields", ""),
        "bad_date": typed_cols["forecast_date"].isNull()
        | typed_cols["target_date"].isNull(),
        "bad_value": ~raw_cols["metric_value"].rlike(_FORECAST_VALUE_PATTERN),
    }
    return _classify_lines(
        lines_df, split("line_text", ","), rules, raw_cols | typed_cols
    )


def parse_demand_lines(lines_df: DataFrame, labels: Iterable[str]) -> DataFrame:
    """Parse tab-separated manual demand lines, adding a ``status`` and, for ``ok`` lines, the typed columns."""
    line_text = regexp_replace("line_text", r"\r\z", "")
    raw_warehouse, sog, day, month, year, packages, units = (
        get("_fields", index) for index in range(len(DEMAND_FILE_SCHEMA))
    )
    warehouse = warehouse_code(raw_warehouse)
    date_text = concat_ws("-", year, month, day)
    target_date = when(date_text.rlike(_DATE_PATTERN), parse_iso_date(date_text))
    rules = {
        **_build_structure_rules(line_text, len(DEMAND_FILE_SCHEMA)),
        "header": warehouse == "warehouse",
        "no_warehouse": warehouse == "",
        "bad_sog": ~sog.isin(*labels, *_NULL_GROUP_VALUES),
        "bad_date": target_date.isNull(),
        "bad_number": ~(
            packages.rlike(_INTEGER_PATTERN) & units.rlike(_INTEGER_PATTERN)
        ),
    }
    output_cols = {
        "warehouse": warehouse,
        "sog": when(~sog.isin(_NULL_GROUP_VALUES), sog),
        "target_date": target_date,
        "nb_packages": packages.try_cast("long"),
        "units": units.try_cast("long"),
    }
    return _classify_lines(lines_df, split(line_text, "\t"), rules, output_cols)
