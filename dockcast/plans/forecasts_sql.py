"""DuckDB SQL reference queries for the jobs in ``forecasts``."""

from dockcast.plans.inputs_sql import IN_DEMAND_DAYS, RUN_DATE, VALID_FORECAST
from dockcast.plans.shipments_sql import DAILY_PACKAGES

SERIES_DAY_KEY = "region, org, warehouse, flow, metric_name, target_date"

VINTAGE_VALUES = f"""
SELECT {SERIES_DAY_KEY}, forecast_date, max(metric_value) AS metric_value FROM ({VALID_FORECAST}) GROUP BY ALL
"""

FORECAST_CURRENT = f"""
SELECT *, count(*) OVER series_day AS vintages FROM ({VINTAGE_VALUES}) WHERE forecast_date <= {RUN_DATE}
WINDOW series_day AS (PARTITION BY {SERIES_DAY_KEY}) QUALIFY forecast_date = max(forecast_date) OVER series_day
"""

WAREHOUSE_FORECASTS = f"""
SELECT warehouse, target_date, sum(round_even(metric_value, 0)::BIGINT)::BIGINT AS forecast_packages
FROM ({FORECAST_CURRENT}) WHERE metric_name = 'shipments' GROUP BY ALL
"""

FORECAST_REVISIONS = f"""
SELECT {SERIES_DAY_KEY}, len(trail) AS vintages, trail[1] AS first_forecast, trail[-1] AS last_forecast,
       len([s FOR s IN steps IF s > 0]) AS raises, len([s FOR s IN steps IF s < 0]) AS cuts,
       list_max([abs(s) FOR s IN steps]) AS largest_step
FROM (
    SELECT *, [trail[i + 1] - trail[i] FOR i IN range(1, len(trail))] AS steps
    FROM (SELECT {SERIES_DAY_KEY}, list(metric_value ORDER BY forecast_date) AS trail FROM ({VINTAGE_VALUES}) GROUP BY ALL)
) WHERE len(trail) > 1
"""

FORECAST_DOUBLE_COUNTING = f"""
WITH ranked AS (
    SELECT *, round_even(metric_value, 0)::BIGINT AS packages,
           count(*) OVER (PARTITION BY {SERIES_DAY_KEY}, forecast_date) AS rivals,
           row_number() OVER (PARTITION BY {SERIES_DAY_KEY} ORDER BY forecast_date DESC, metric_value DESC) AS place
    FROM (SELECT DISTINCT * FROM ({VALID_FORECAST}) WHERE metric_name = 'shipments')
)
SELECT warehouse, target_date, count(*) AS forecast_rows, count(DISTINCT (region, org, flow)) AS series_count,
       count(DISTINCT (region, org, flow, forecast_date)) FILTER (rivals > 1) AS conflicts,
       sum(packages)::BIGINT AS all_packages, (sum(packages) FILTER (place = 1))::BIGINT AS newest_packages
FROM ranked GROUP BY ALL
"""

FORECAST_COVERAGE_GAPS = f"""
WITH shipped AS (SELECT warehouse, ship_day AS gap_day, item_rows FROM ({DAILY_PACKAGES})),
expected AS (
    SELECT warehouse, target_date AS gap_day, count(DISTINCT forecast_date) AS vintages FROM ({VALID_FORECAST})
    WHERE metric_name = 'shipments' AND metric_value > 0
      AND target_date BETWEEN (SELECT min(gap_day) FROM shipped) AND (SELECT max(gap_day) FROM shipped)
    GROUP BY ALL
)
SELECT warehouse, gap_day, 'no_forecast' AS gap, item_rows, 0::BIGINT AS vintages
FROM shipped ANTI JOIN expected USING (warehouse, gap_day)
UNION ALL
SELECT warehouse, gap_day, 'no_shipments', 0, vintages FROM expected ANTI JOIN shipped USING (warehouse, gap_day)
"""

FORECAST_ACCURACY_BY_LEAD = f"""
SELECT f.warehouse, (target_date - forecast_date)::INT AS lead_days, count(*) AS compared_days,
       sum(expected)::BIGINT AS forecast_packages, sum(packages)::BIGINT AS actual_packages,
       sum(abs(expected - packages))::BIGINT AS abs_error,
       sum(abs(expected - packages)) / nullif(sum(packages), 0) AS error_ratio
FROM (
    SELECT warehouse, forecast_date, target_date, sum(round_even(metric_value, 0)::BIGINT) AS expected
    FROM ({VINTAGE_VALUES}) WHERE metric_name = 'shipments' GROUP BY ALL
) f JOIN ({DAILY_PACKAGES}) d ON d.warehouse = f.warehouse AND ship_day = target_date
GROUP BY ALL
"""

FORECAST_BIAS_CORRECTION = f"""
WITH totals AS ({WAREHOUSE_FORECASTS}),
fits AS (
    SELECT t.warehouse, count(*) AS days,
           sum(forecast_packages::HUGEINT * packages) / nullif(sum(forecast_packages::HUGEINT * forecast_packages), 0)
               AS slope
    FROM totals t JOIN ({DAILY_PACKAGES}) d ON d.warehouse = t.warehouse AND ship_day = target_date
    WHERE target_date < {RUN_DATE} GROUP BY ALL
)
SELECT totals.*, coalesce(days, 0) AS training_days, coalesce(slope, 1) AS factor,
       factor * forecast_packages AS corrected_packages
FROM totals LEFT JOIN fits USING (warehouse) WHERE target_date {IN_DEMAND_DAYS}
"""
