"""Shared SQL fragments for the ``*_sql`` modules, which define each job's expected output in DuckDB SQL.

The queries assume ``DEFAULT_RUN`` and that the input tables are registered as views. They favor readability
over performance and share no logic with the jobs, so tests can use them as an independent reference.
"""

from dockcast.settings import GROUP_LABELS

RUN_DATE = "DATE '2024-01-19'"
IN_DEMAND_DAYS = "BETWEEN DATE '2024-01-19' AND DATE '2024-01-22'"
IN_SAMPLE_WEEK = "BETWEEN DATE '2024-01-08' AND DATE '2024-01-14'"
SAMPLE_DAY_EXPR = "(DATE '2024-01-07' + isodow(target_date)::INT)"

CUTOFF_TIME_EXPR = "strftime(cutoff_ts, ' %H:%M')"

GROUP_LABEL_EXPR = f"MAP {GROUP_LABELS}[group_name]"

ITEMS = """
SELECT *, rtrim(warehouse_id, ' ') AS warehouse, shipment_id::VARCHAR || package_id::VARCHAR AS package_key
FROM shipment_items
"""

ITEMS_WITH_WAREHOUSE_DAY = (
    f"SELECT * FROM ({ITEMS}) WHERE warehouse IS NOT NULL AND ship_day IS NOT NULL"
)

OUTBOUND_ITEMS = f"""
SELECT *, {GROUP_LABEL_EXPR} AS option_group
FROM ({ITEMS}) JOIN option_groups USING (ship_option, region_id, entity_id)
WHERE group_type = 'outbound'
"""

GROUPED_ITEMS = f"SELECT * FROM ({OUTBOUND_ITEMS}) WHERE warehouse IS NOT NULL AND ship_day IS NOT NULL"

# isfinite is required: Parquet statistics exclude NaN, and DuckDB skips range checks that the statistics satisfy.
IS_VALID_METRIC_VALUE = "isfinite(metric_value) AND metric_value BETWEEN 0 AND 1e12"

VALID_FORECAST = f"""
SELECT *, rtrim(warehouse_id, ' ') AS warehouse FROM forecast WHERE COLUMNS(*) IS NOT NULL AND {IS_VALID_METRIC_VALUE}
"""

LATEST_RUNS = """
SELECT *, coalesce(start_date, run_date) AS first_day, first_day + horizon_days - 1 AS last_day
FROM plan_runs QUALIFY run_id = max(run_id) OVER (PARTITION BY run_title)
"""

SCENARIO_ROWS = """
SELECT *, cutoff_ts::DATE AS cutoff_day, date_trunc('minute', cutoff_ts) AS cutoff_minute
FROM routed_volume WHERE scenario_id = 'scenario'
"""
