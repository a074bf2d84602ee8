"""DuckDB SQL reference queries for the jobs in ``daily``."""

from dockcast.plans.inputs_sql import (
    IN_DEMAND_DAYS,
    GROUPED_ITEMS,
    SAMPLE_DAY_EXPR,
    IN_SAMPLE_WEEK,
    SCENARIO_ROWS,
    CUTOFF_TIME_EXPR,
)

FORECAST_SLICE = f"SELECT DISTINCT * FROM forecast WHERE metric_name = 'shipments' AND target_date {IN_DEMAND_DAYS}"

OPTION_MIX = f"""
SELECT *, sub_total / nullif(sum(sub_total) OVER (PARTITION BY ship_day), 0) AS share
FROM (
    SELECT ship_day, option_group, count(DISTINCT package_key) AS sub_total FROM ({GROUPED_ITEMS})
    WHERE warehouse = 'WH0' AND entity_id = 1 AND ship_day {IN_SAMPLE_WEEK} GROUP BY ALL
)
"""

DEMAND_PLAN = f"""
SELECT warehouse_id AS warehouse, option_group AS sog, strftime(target_date, '%d') AS order_or_slam_day,
       strftime(target_date, '%m') AS order_or_slam_month, strftime(target_date, '%Y') AS order_or_slam_year,
       try_cast(round_even(metric_value * share, 0) AS BIGINT) AS nb_packages, nb_packages AS units
FROM ({FORECAST_SLICE}) JOIN ({OPTION_MIX}) ON ship_day = {SAMPLE_DAY_EXPR}
"""

OPTION_BREAKDOWN = f"""
SELECT group_name AS option_group, ship_option, count(DISTINCT package_key) AS sub_total FROM ({GROUPED_ITEMS})
WHERE warehouse = 'WH0' AND entity_id = 1 AND ship_day = DATE '2024-01-12' GROUP BY group_name, ship_option
"""

REPORT_CELLS = """
    (sum(nb_packages) FILTER (cutoff_ts::DATE = DATE '2024-01-19'))::BIGINT AS date_2024_01_19,
    (sum(nb_packages) FILTER (cutoff_ts::DATE = DATE '2024-01-20'))::BIGINT AS date_2024_01_20,
    (sum(nb_packages) FILTER (cutoff_ts::DATE = DATE '2024-01-21'))::BIGINT AS date_2024_01_21
"""

CARRIER_REPORT = f"""
SELECT carrier, sort_code, {CUTOFF_TIME_EXPR} AS cpt_time, {REPORT_CELLS}
FROM ({SCENARIO_ROWS}) WHERE run_title = 'run-a' GROUP BY ALL
"""

WRITABLE_DEMAND = rf"SELECT * FROM ({DEMAND_PLAN}) WHERE NOT regexp_matches(coalesce(warehouse, ''), '[\t\r\n]')"

DEMAND_FILE_EXPORT = f"""
SELECT concat_ws(chr(9), *COLUMNS(*)) AS line_text, count(*) AS copies
FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM ({WRITABLE_DEMAND})) GROUP BY line_text
"""

# Row index assignment is unspecified, so this query returns only the text after the index.
CARRIER_REPORT_RECORDS = rf"""
SELECT array_to_string(list_transform(list_value(*COLUMNS(*)),
    lambda field: if(regexp_matches(field, '[,"\r\n]'), '"' || replace(field, '"', '""') || '"', field)
), ',') AS record_text
FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM ({CARRIER_REPORT}))
"""

DAILY_PLANNING_RUN = f"""
SELECT unnest(['demand', 'staged_demand']) AS output_name, count(*) AS data_rows,
       coalesce(sum(nb_packages), 0)::BIGINT AS packages
FROM ({WRITABLE_DEMAND})
UNION ALL
SELECT 'report', count(*), coalesce(sum(list_sum([date_2024_01_19, date_2024_01_20, date_2024_01_21])), 0)::BIGINT
FROM ({CARRIER_REPORT})
"""

DEMAND_HANDOVER = f"SELECT 'run-a' AS run_title, * FROM ({DEMAND_FILE_EXPORT})"

DATABASE_PLANNING_RUN = f"""
SELECT 'demand' AS output_name, line_text AS record_text, copies FROM ({DEMAND_FILE_EXPORT})
UNION ALL
SELECT 'report', record_text, count(*) FROM ({CARRIER_REPORT_RECORDS}) GROUP BY record_text
"""
