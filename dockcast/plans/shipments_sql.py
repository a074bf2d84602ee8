"""DuckDB reference queries for the jobs in ``shipments``."""

from dockcast.plans.inputs_sql import ITEMS_WITH_WAREHOUSE_DAY

DAILY_PACKAGES = f"""
SELECT warehouse, ship_day, count(*) AS item_rows, count(DISTINCT package_key) AS packages
FROM ({ITEMS_WITH_WAREHOUSE_DAY}) GROUP BY ALL
"""

DAILY_PACKAGE_VOLUME = f"""
WITH daily AS ({DAILY_PACKAGES})
SELECT d.*, max(e.packages) FILTER (e.ship_day = d.ship_day - 7) AS week_ago_packages,
       (sum(e.packages) FILTER (e.ship_day > d.ship_day - 7))::BIGINT AS seven_day_packages
FROM daily d JOIN daily e ON e.warehouse = d.warehouse AND e.ship_day BETWEEN d.ship_day - 7 AND d.ship_day
GROUP BY ALL
"""

UNUSUAL_SAMPLE_DAYS = f"""
SELECT warehouse, ship_day, packages, median_packages,
       median(abs(packages - median_packages)) OVER peers AS median_deviation,
       if(packages > median_packages, 'high', 'low') AS direction
FROM (
    SELECT *, median(packages::DOUBLE) OVER (PARTITION BY warehouse, isodow(ship_day)) AS median_packages
    FROM ({DAILY_PACKAGES})
)
WINDOW peers AS (PARTITION BY warehouse, isodow(ship_day))
QUALIFY count(*) OVER peers >= 6 AND abs(packages - median_packages) > 5 * greatest(median_deviation, 1)
"""

HISTORY_GAPS = f"""
WITH active AS (SELECT warehouse, ship_day FROM ({DAILY_PACKAGES}) WHERE packages > 0),
spans AS (
    SELECT warehouse, min(ship_day) AS opened, (SELECT max(ship_day) FROM active) AS last_day
    FROM active GROUP BY warehouse
), idle AS (
    SELECT *, ship_day - (row_number() OVER (PARTITION BY warehouse ORDER BY ship_day))::INT AS stretch
    FROM (SELECT warehouse, last_day, opened + unnest(range(last_day - opened + 1))::INT AS ship_day FROM spans)
    ANTI JOIN active USING (warehouse, ship_day)
)
SELECT warehouse, min(ship_day) AS gap_start, max(ship_day) AS gap_end, count(*)::INT AS gap_days,
       bool_or(ship_day = last_day) AS still_open
FROM idle GROUP BY warehouse, stretch
"""

LATE_ARRIVAL_PROFILE = f"""
SELECT warehouse, lag_days, count(*) AS packages, max(known) AS known_share
FROM (
    SELECT *, cume_dist() OVER (PARTITION BY warehouse ORDER BY lag_days) AS known
    FROM (
        SELECT warehouse, (min(loaded_at)::DATE - ship_day)::INT AS lag_days
        FROM ({ITEMS_WITH_WAREHOUSE_DAY}) WHERE package_key IS NOT NULL GROUP BY warehouse, ship_day, package_key
    )
) GROUP BY ALL
"""

# Exact values of the counts that package_count_summaries estimates.
SUMMARISED_PACKAGE_COUNTS = f"""
SELECT CASE WHEN warehouse IS NULL THEN if(week_start IS NULL, 'all', 'week')
            ELSE if(week_start IS NULL, 'warehouse', 'warehouse_week') END AS tier,
       warehouse, week_start, count(DISTINCT (warehouse, ship_day)) AS warehouse_days,
       count(DISTINCT package_key) AS packages
FROM (SELECT *, date_trunc('week', ship_day)::DATE AS week_start FROM ({ITEMS_WITH_WAREHOUSE_DAY}) WHERE package_key IS NOT NULL)
GROUP BY CUBE (warehouse, week_start) HAVING count(*) > 0
"""

EXACT_PACKAGE_COUNTS = f"""
SELECT ['warehouse_week', 'warehouse', 'week', 'all'][1 + grouping(warehouse, week_start)] AS tier,
       warehouse, week_start, count(DISTINCT package_key) AS packages
FROM (SELECT *, date_trunc('week', ship_day)::DATE AS week_start FROM ({ITEMS_WITH_WAREHOUSE_DAY}))
GROUP BY CUBE (warehouse, week_start) HAVING packages > 0
"""
