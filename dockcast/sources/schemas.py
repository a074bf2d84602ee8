"""Expected schemas of the input tables. All columns are nullable."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ByteType,
    CharType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

# The ``status`` of a row that passed validation.
STATUS_OK = "ok"

_TEXT = StringType()
_DATE = DateType()
_TIME = TimestampNTZType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()

# Compatible source types for each expected type; these are upcast on read.
_SAFE_UPCASTS = {
    "int": (ByteType, ShortType),
    "bigint": (IntegralType,),
    "double": (NumericType,),
    "string": (CharType, VarcharType),
}


def _schema(*, optional: tuple[str, ...] = (), **columns: DataType) -> StructType:
    """Build a schema from column types. ``optional`` lists the columns that the daily run does not require."""
    field_metadata = {name: {"optional": True} for name in optional}
    return StructType(
        [
            StructField(name, dtype, metadata=field_metadata.get(name))
            for name, dtype in columns.items()
        ]
    )


SCHEMAS = {
    "forecast": _schema(
        region=_TEXT,
        org=_TEXT,
        forecast_date=_DATE,
        target_date=_DATE,
        warehouse_id=_TEXT,
        flow=_TEXT,
        metric_name=_TEXT,
        metric_value=_DOUBLE,
    ),
    "shipment_items": _schema(
        shipment_id=_LONG,
        package_id=_INT,
        warehouse_id=_TEXT,
        ship_day=_DATE,
        ship_method=_TEXT,
        ship_option=_TEXT,
        region_id=_INT,
        entity_id=_INT,
        loaded_at=_TIME,
        optional=("loaded_at",),
    ),
    "option_groups": _schema(
        ship_option=_TEXT,
        region_id=_INT,
        entity_id=_INT,
        group_type=_TEXT,
        group_name=_TEXT,
    ),
    "method_groups": _schema(
        ship_method=_TEXT,
        region_id=_INT,
        entity_id=_INT,
        carrier=_TEXT,
        optional=("carrier",),
    ),
    "routed_volume": _schema(
        run_title=_TEXT,
        scenario_id=_TEXT,
        carrier=_TEXT,
        sort_code=_TEXT,
        cutoff_ts=_TIME,
        nb_packages=_LONG,
    ),
    "plan_runs": _schema(
        run_id=_LONG,
        run_title=_TEXT,
        org=_TEXT,
        warehouse_id=_TEXT,
        entity_id=_INT,
        run_date=_DATE,
        start_date=_DATE,
        horizon_days=_INT,
        units_per_package=_DOUBLE,
    ),
    "routing_results": _schema(
        run_id=_LONG,
        scenario_id=_TEXT,
        warehouse_id=_TEXT,
        demand_day=_DATE,
        carrier=_TEXT,
        sort_code=_TEXT,
        cutoff_ts=_TIME,
        nb_packages=_LONG,
    ),
    "warehouse_orgs": _schema(warehouse_id=_TEXT, org=_TEXT, region=_TEXT),
    "forecast_feed": _schema(
        file_name=_TEXT, line_no=_INT, received_at=_TIME, line_text=_TEXT
    ),
    "manual_demand": _schema(file_name=_TEXT, line_no=_INT, line_text=_TEXT),
}

# Demand file schema. Column names and order must match what the routing system expects.
DEMAND_FILE_SCHEMA = _schema(
    warehouse=_TEXT,
    sog=_TEXT,
    order_or_slam_day=_TEXT,
    order_or_slam_month=_TEXT,
    order_or_slam_year=_TEXT,
    nb_packages=_LONG,
    units=_LONG,
)


class SchemaError(ValueError):
    """Raised when an input is missing a required column or has a type that would change the results."""


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select and cast columns to match ``schema``. Raise a single ``SchemaError`` listing all mismatches."""
    actual_fields = {field.name.lower(): field for field in df.schema}
    cast_exprs, errors = [], []
    for field in schema:
        actual_field = actual_fields.get(field.name.lower())
        expected_type = field.dataType.simpleString()
        if actual_field is None:
            if not field.metadata.get("optional"):
                errors.append(f"{field.name} is missing")
        elif actual_field.dataType.simpleString() == expected_type or isinstance(
            actual_field.dataType, _SAFE_UPCASTS.get(expected_type, ())
        ):
            cast_exprs.append(
                f"CAST(`{actual_field.name}` AS {expected_type}) AS `{field.name}`"
            )
        else:
            errors.append(
                f"{field.name} is {actual_field.dataType.simpleString()}, expected {expected_type}"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df.selectExpr(*cast_exprs)
