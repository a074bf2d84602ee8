"""DuckDB SQL equivalents of the jobs in ``audits``."""

from pyspark.sql.types import StringType, StructField

from dockcast.plans.audits import SOURCE_TABLES
from dockcast.plans.inputs_sql import (
    GROUPED_ITEMS,
    ITEMS,
    GROUP_LABEL_EXPR,
    ITEMS_WITH_WAREHOUSE_DAY,
    VALID_FORECAST,
)
from dockcast.plans.loads_sql import PARSED_FORECAST_LINES
from dockcast.sources.schemas import SCHEMAS


def _build_column_profile_sql(table: str, column: StructField) -> str:
    string_col = column.name if isinstance(column.dataType, StringType) else None
    padded_count_expr = (
        f"count(*) FILTER ({string_col} <> trim({string_col}, ' '))"
        if string_col
        else "NULL::BIGINT"
    )
    return f"""
    SELECT '{table}' AS table_name, '{column.name}' AS column_name, count(*) AS row_count,
           count(*) - count({column.name}) AS null_count, count(DISTINCT {column.name}) AS distinct_values,
           {padded_count_expr} AS padded_count, max(length({string_col or "NULL::VARCHAR"}))::INT AS max_length
    FROM {table}
    """


INPUT_PROFILE = "UNION ALL".join(
    _build_column_profile_sql(table, column)
    for table in SOURCE_TABLES
    for column in SCHEMAS[table]
)

DIMENSION_KEY_AUDIT = """
WITH entries AS (
    SELECT 'option' AS dimension, ship_option AS code, region_id, entity_id, group_name AS stored_value
    FROM option_groups WHERE group_type = 'outbound'
    UNION ALL SELECT 'method', ship_method, region_id, entity_id, carrier FROM method_groups
), uses AS (
    SELECT 'option' AS dimension, ship_option AS code, region_id, entity_id, count(*) AS items
    FROM shipment_items GROUP BY ALL
    UNION ALL SELECT 'method', ship_method, region_id, entity_id, count(*) FROM shipment_items GROUP BY ALL
)
SELECT dimension, code, region_id, entity_id, count(*) AS stored_rows,
       count(DISTINCT [stored_value]) AS distinct_values, coalesce(max(items), 0) AS item_rows
FROM entries LEFT JOIN uses USING (dimension, code, region_id, entity_id)
WHERE code IS NOT NULL AND region_id IS NOT NULL AND entity_id IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

UNMAPPED_OPTION_AUDIT = f"""
WITH volumes AS (
    SELECT ship_option, region_id, entity_id, count(*) AS item_rows, count(DISTINCT package_key) AS packages,
           min(ship_day) AS first_day, max(ship_day) AS last_day
    FROM ({ITEMS}) GROUP BY ALL
), scopes AS (
    SELECT ship_option, region_id, entity_id, count(*) FILTER (group_type = 'outbound') AS outbound,
           count({GROUP_LABEL_EXPR}) FILTER (group_type = 'outbound') AS labelled
    FROM option_groups GROUP BY ALL
)
SELECT * FROM (
    SELECT ship_option, region_id, entity_id,
           CASE WHEN ship_option IS NULL OR region_id IS NULL OR entity_id IS NULL THEN 'null_key'
                WHEN NOT EXISTS (FROM option_groups o WHERE o.ship_option = volumes.ship_option) THEN 'unknown_option'
                WHEN outbound IS NULL THEN 'other_scope'
                WHEN outbound = 0 THEN 'no_outbound'
                WHEN labelled < outbound THEN 'unlisted_group' END AS reason,
           item_rows, packages, first_day, last_day
    FROM volumes LEFT JOIN scopes USING (ship_option, region_id, entity_id)
) WHERE reason IS NOT NULL
"""

PACKAGE_KEY_COLLISIONS = f"""
SELECT shipment_id, package_id, package_key, pairs, count(*) AS item_rows,
       bool_or(pairs_there > 1 AND warehouse IS NOT NULL AND ship_day IS NOT NULL) AS same_day
FROM (
    SELECT *, count(DISTINCT package_id) OVER (PARTITION BY package_key) AS pairs,
           count(DISTINCT package_id) OVER (PARTITION BY package_key, warehouse, ship_day) AS pairs_there
    FROM ({ITEMS}) WHERE package_key IS NOT NULL
) WHERE pairs > 1 GROUP BY ALL
"""

MULTI_GROUP_PACKAGES = f"""
SELECT warehouse, ship_day, count(DISTINCT package_key) AS packages,
       count(DISTINCT package_key) FILTER (spans > 1) AS multi_group_packages, max(spans) AS max_groups,
       count(*) AS mix_total
FROM (
    SELECT *, count(*) OVER (PARTITION BY warehouse, ship_day, package_key) AS spans
    FROM (SELECT DISTINCT warehouse, ship_day, package_key, option_group FROM ({GROUPED_ITEMS}))
    WHERE package_key IS NOT NULL
) GROUP BY ALL HAVING max(spans) > 1
"""

FORECAST_FEED_DELIVERIES = f"""
SELECT * EXCLUDE (content),
       nullif(first(file_name) OVER (PARTITION BY content ORDER BY received_at, file_name), file_name) AS reissue_of
FROM (
    SELECT file_name, min(received_at) AS received_at, max(copies) AS deliveries, count(*) AS line_count,
           count(*) FILTER (status NOT IN ('ok', 'header', 'blank')) AS bad_lines,
           (min(received_at)::DATE - max(forecast_date))::INT AS days_late,
           list((line_no, line_text) ORDER BY line_no) AS content
    FROM ({PARSED_FORECAST_LINES})
    JOIN (SELECT file_name, line_no, line_text, count(*) AS copies FROM forecast_feed GROUP BY ALL)
    USING (file_name, line_no)
    GROUP BY file_name
)
"""

WAREHOUSE_REGISTER_AUDIT = f"""
WITH registered AS (SELECT DISTINCT rtrim(warehouse_id, ' ') AS warehouse, org FROM warehouse_orgs),
forecasting AS (SELECT DISTINCT warehouse, org FROM ({VALID_FORECAST}) WHERE metric_name = 'shipments'),
shipped AS (SELECT warehouse, max(ship_day) AS last_ship_day FROM ({ITEMS_WITH_WAREHOUSE_DAY}) GROUP BY ALL)
SELECT * FROM (
    SELECT *, 'unregistered' AS finding FROM (FROM forecasting EXCEPT FROM registered)
    UNION ALL SELECT *, 'not_forecast' FROM (FROM registered EXCEPT FROM forecasting)
    UNION ALL SELECT *, 'never_shipped' FROM (FROM registered INTERSECT FROM forecasting)
        WHERE warehouse NOT IN (SELECT warehouse FROM shipped)
    UNION ALL SELECT warehouse, NULL, 'unplanned' FROM shipped
        WHERE warehouse NOT IN (SELECT warehouse FROM registered UNION SELECT warehouse FROM forecasting)
) LEFT JOIN shipped USING (warehouse)
"""
