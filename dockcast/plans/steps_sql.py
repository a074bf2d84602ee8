"""DuckDB SQL equivalents of the jobs in ``steps``."""

from dockcast.plans.daily_sql import (
    CARRIER_REPORT,
    DEMAND_PLAN,
    FORECAST_SLICE,
    OPTION_MIX,
    REPORT_CELLS,
    WRITABLE_DEMAND,
)
from dockcast.plans.inputs_sql import (
    IN_DEMAND_DAYS,
    GROUPED_ITEMS,
    ITEMS,
    GROUP_LABEL_EXPR,
    LATEST_RUNS,
    OUTBOUND_ITEMS,
    SAMPLE_DAY_EXPR,
    IN_SAMPLE_WEEK,
    CUTOFF_TIME_EXPR,
)

FORECAST_HORIZON = f"SELECT * FROM forecast WHERE metric_name = 'shipments' AND target_date {IN_DEMAND_DAYS}"

FORECAST_DISTINCT = "SELECT DISTINCT * FROM forecast"

ISO_DAY = r"""
SELECT file_name, line_no, string_split(line_text, ',')[4] AS date_text,
       CASE WHEN regexp_full_match(date_text[:10], '\d{4}-\d\d?-\d\d?') AND date_text[:4] <> '0000'
            THEN try_cast(date_text[:10] AS DATE) END AS target_date
FROM forecast_feed
"""

DATE_OFFSET = """
SELECT run_id, run_date, run_date + horizon_days AS last_demand_day, run_date - 7 AS week_before FROM plan_runs
"""

SAMPLE_DAY = f"SELECT warehouse_id, forecast_date, target_date, {SAMPLE_DAY_EXPR} AS sample_day FROM forecast"

WEEKDAY_NAME = f"SELECT *, dayname(target_date) AS weekday_name FROM ({SAMPLE_DAY})"

DATE_PARTS = """
SELECT warehouse_id, forecast_date, target_date, strftime(target_date, '%d') AS day_text,
       strftime(target_date, '%m') AS month_text, strftime(target_date, '%Y') AS year_text
FROM forecast
"""

SHIPMENT_SCOPE = f"""
SELECT * FROM shipment_items WHERE rtrim(warehouse_id, ' ') = 'WH0' AND entity_id = 1 AND ship_day {IN_SAMPLE_WEEK}
"""

PACKAGE_KEY = f"SELECT shipment_id, package_id, package_key FROM ({ITEMS})"

METHOD_LOOKUP = """
SELECT shipment_id, package_id, ship_method, region_id, entity_id, m.ship_method IS NOT NULL AS matched, carrier
FROM shipment_items LEFT JOIN method_groups m USING (ship_method, region_id, entity_id)
"""

OPTION_LOOKUP = """
SELECT shipment_id, package_id, ship_option, region_id, entity_id, group_type, group_name
FROM shipment_items LEFT JOIN option_groups USING (ship_option, region_id, entity_id)
"""

GROUP_TYPE_FILTER = f"SELECT * FROM ({OPTION_LOOKUP}) WHERE group_type = 'outbound'"

OPTION_RECODE = (
    f"SELECT *, {GROUP_LABEL_EXPR} AS option_group FROM ({GROUP_TYPE_FILTER})"
)

PACKAGES_BY_GROUP = f"""
SELECT warehouse, entity_id, ship_day, option_group, count(DISTINCT package_key) AS sub_total
FROM ({GROUPED_ITEMS}) GROUP BY ALL
"""

PACKAGES_BY_GROUP_OPTION = f"""
SELECT group_name AS option_group, ship_option, count(DISTINCT package_key) AS sub_total
FROM ({OUTBOUND_ITEMS}) GROUP BY group_name, ship_option
"""

MIX_TOTAL = f"""
SELECT warehouse, entity_id, ship_day, sum(sub_total)::BIGINT AS day_total FROM ({PACKAGES_BY_GROUP}) GROUP BY ALL
"""

SHARE_OF_TOTAL = f"""
SELECT * EXCLUDE (day_total), sub_total / nullif(day_total, 0) AS share
FROM ({PACKAGES_BY_GROUP}) JOIN ({MIX_TOTAL}) USING (warehouse, entity_id, ship_day)
"""

WEEKDAY_MIX_JOIN = f"""
SELECT * EXCLUDE (sub_total) FROM ({FORECAST_SLICE}) JOIN ({OPTION_MIX}) ON isodow(ship_day) = isodow(target_date)
"""

ALLOCATE_PACKAGES = f"""
SELECT *, try_cast(round_even(metric_value * share, 0) AS BIGINT) AS nb_packages FROM ({WEEKDAY_MIX_JOIN})
"""

PACKAGES_TO_UNITS = f"""
SELECT run_title, carrier, sort_code, cutoff_ts, nb_packages, coalesce(units_per_package, 1) AS units_per_package,
       try_cast(round_even(nb_packages * coalesce(units_per_package, 1), 0) AS BIGINT) AS units
FROM routed_volume JOIN ({LATEST_RUNS}) USING (run_title)
"""

DEMAND_LAYOUT = DEMAND_PLAN

DEMAND_TSV_SINK = (
    f"SELECT * REPLACE (nullif(warehouse, '') AS warehouse) FROM ({WRITABLE_DEMAND})"
)

RUN_SCENARIO_FILTER = (
    "SELECT * FROM routed_volume WHERE run_title = 'run-a' AND scenario_id = 'scenario'"
)

CUTOFF_TIME = f"SELECT run_title, carrier, sort_code, cutoff_ts, {CUTOFF_TIME_EXPR} AS cpt_time FROM routed_volume"

CUTOFF_DAY = "SELECT run_title, carrier, sort_code, cutoff_ts, cutoff_ts::DATE AS cutoff_day FROM routed_volume"

DATE_LABEL = (
    f"SELECT *, strftime(cutoff_ts, 'date_%Y_%m_%d') AS day_label FROM ({CUTOFF_DAY})"
)

DATE_SPINE = """
SELECT run_id, coalesce(start_date, run_date) + unnest(range(horizon_days))::INT AS report_day FROM plan_runs
"""

DAILY_PIVOT = f"""
SELECT run_title, scenario_id, carrier, sort_code, {CUTOFF_TIME_EXPR} AS cpt_time, {REPORT_CELLS}
FROM routed_volume GROUP BY ALL
"""

REPORT_CSV_SINK = f"""
SELECT * REPLACE (nullif(carrier, '') AS carrier, nullif(sort_code, '') AS sort_code) FROM ({CARRIER_REPORT})
"""
