"""DuckDB SQL reference queries for the jobs in ``mixes``."""

from dockcast.plans.inputs_sql import (
    GROUPED_ITEMS,
    GROUP_LABEL_EXPR,
    ITEMS_WITH_WAREHOUSE_DAY,
    OUTBOUND_ITEMS,
    RUN_DATE,
)

OPTION_MIX_HISTORY = f"""
SELECT *, (sum(sub_total) OVER (PARTITION BY warehouse, ship_day))::BIGINT AS day_total,
       sub_total / nullif(day_total, 0) AS share
FROM (
    SELECT warehouse, ship_day, option_group, count(DISTINCT package_key) AS sub_total
    FROM ({GROUPED_ITEMS}) GROUP BY ALL
)
"""

OPTION_MIX_LATE_REFRESH = f"""
SELECT n.warehouse, n.ship_day, n.option_group, old_sub_total, sub_total, share
FROM ({OPTION_MIX_HISTORY}) n LEFT JOIN (
    SELECT warehouse, ship_day, option_group, count(DISTINCT package_key) AS old_sub_total
    FROM ({GROUPED_ITEMS}) WHERE loaded_at < {RUN_DATE} GROUP BY ALL
) o ON o.warehouse = n.warehouse AND o.ship_day = n.ship_day AND o.option_group IS NOT DISTINCT FROM n.option_group
QUALIFY bool_or(old_sub_total IS DISTINCT FROM sub_total) OVER (PARTITION BY n.warehouse, n.ship_day)
"""

OPTION_MIX_TRAILING_WEEKS = f"""
WITH history AS ({OPTION_MIX_HISTORY}),
pooled AS (
    SELECT d.warehouse, d.ship_day, option_group, sub_total,
           count(DISTINCT h.ship_day) OVER pool AS days_used, sum(sub_total) OVER pool AS total
    FROM (SELECT DISTINCT warehouse, ship_day FROM history) d
    JOIN history h ON h.warehouse = d.warehouse AND d.ship_day - h.ship_day IN (0, 7, 14, 21)
    WINDOW pool AS (PARTITION BY d.warehouse, d.ship_day)
)
SELECT warehouse, ship_day, option_group, sum(sub_total)::BIGINT AS pooled_packages, days_used,
       sum(sub_total) / nullif(max(total), 0) AS share
FROM pooled GROUP BY ALL
"""

OPTION_MIX_SMOOTHED = f"""
WITH history AS (SELECT *, (isodow(ship_day) - 1)::INT AS weekday_no FROM ({OPTION_MIX_HISTORY}) WHERE day_total > 0),
grid AS (
    FROM (SELECT DISTINCT warehouse, weekday_no, ship_day FROM history)
    JOIN (SELECT DISTINCT warehouse, weekday_no, option_group FROM history) USING (warehouse, weekday_no)
)
SELECT g.warehouse, g.weekday_no, g.option_group,
       list_reduce(list(coalesce(share, 0) ORDER BY g.ship_day), lambda smooth, next: 0.3 * next + 0.7 * smooth)
           AS smoothed_share,
       count(*) AS days_used, max(g.ship_day) AS last_day
FROM grid g LEFT JOIN history h
  ON h.warehouse = g.warehouse AND h.ship_day = g.ship_day AND h.option_group IS NOT DISTINCT FROM g.option_group
GROUP BY g.warehouse, g.weekday_no, g.option_group
"""

# The total variation distance between two mixes (half their L1 distance) equals 1 minus their overlap.
MIX_BACKTEST = f"""
WITH history AS (SELECT * FROM ({OPTION_MIX_HISTORY}) WHERE day_total > 0),
compared AS (
    SELECT a.warehouse, a.ship_day, a.day_total, (a.ship_day - b.ship_day)::INT AS lag_days,
           1 - sum(if(a.option_group IS NOT DISTINCT FROM b.option_group, least(a.share, b.share), 0)) AS distance
    FROM history a JOIN history b ON a.warehouse = b.warehouse AND a.ship_day - b.ship_day IN (7, 14)
    GROUP BY ALL
)
SELECT warehouse, lag_days, count(*) AS compared_days, sum(day_total)::BIGINT AS packages,
       sum(distance * day_total) / sum(day_total) AS misplaced_share, max(distance) AS worst_share
FROM compared GROUP BY ALL
"""

OPTION_BREAKDOWN_WEEKLY = f"""
WITH weekly AS (
    SELECT warehouse, date_trunc('week', ship_day)::DATE AS week_start, group_name AS option_group, ship_option,
           count(DISTINCT package_key) AS sub_total
    FROM ({GROUPED_ITEMS}) GROUP BY warehouse, week_start, group_name, ship_option
)
SELECT w.*,
       (rank() OVER (PARTITION BY w.warehouse, w.week_start, w.option_group ORDER BY w.sub_total DESC))::INT
           AS option_rank,
       p.sub_total AS previous_sub_total
FROM weekly w LEFT JOIN weekly p
  ON p.warehouse = w.warehouse AND p.week_start = w.week_start - 7 AND p.ship_option = w.ship_option
 AND p.option_group IS NOT DISTINCT FROM w.option_group
"""

UNITS_PER_PACKAGE = f"""
WITH scheme AS (
    SELECT DISTINCT ship_option, region_id, entity_id, {GROUP_LABEL_EXPR} AS option_group
    FROM option_groups WHERE group_type = 'outbound'
), sizes AS (
    SELECT warehouse, option_group, package_key, count(*) AS items
    FROM ({ITEMS_WITH_WAREHOUSE_DAY}) JOIN scheme USING (ship_option, region_id, entity_id)
    WHERE package_key IS NOT NULL GROUP BY ALL
)
SELECT warehouse, option_group, sum(items)::BIGINT AS units, count(*) AS packages, avg(items) AS units_per_package,
       max(items) AS largest_package
FROM sizes GROUP BY ALL
"""

CARRIER_SHARE_BY_GROUP = f"""
SELECT *, packages / nullif(sum(packages) OVER (PARTITION BY warehouse, option_group), 0) AS share
FROM (
    SELECT warehouse, option_group, carrier, count(DISTINCT package_key) AS packages
    FROM ({GROUPED_ITEMS}) LEFT JOIN method_groups USING (ship_method, region_id, entity_id) GROUP BY ALL
)
"""

# Exact values of the counts that approx_network_mix estimates.
EXACT_REGION_PACKAGES = f"""
SELECT region_id, ship_day, option_group, count(DISTINCT package_key) AS packages
FROM ({OUTBOUND_ITEMS}) WHERE ship_day IS NOT NULL GROUP BY ALL
"""

MIX_WAREHOUSE_CHOICE = f"""
WITH members AS (SELECT DISTINCT org, rtrim(warehouse_id, ' ') AS warehouse FROM warehouse_orgs),
mixes AS (
    SELECT warehouse, ship_day, day_total, map(list(coalesce(option_group, '')), list(share)) AS shares
    FROM ({OPTION_MIX_HISTORY}) WHERE day_total > 0 GROUP BY ALL
), days AS (
    SELECT *, day_total / (SELECT count(*) FROM members m WHERE m.warehouse = mixes.warehouse) AS weight
    FROM mixes JOIN members USING (warehouse)
), tests AS (FROM days WHERE (org, ship_day - 7) IN (SELECT org, ship_day FROM days)),
pairs AS (
    SELECT c.org, c.warehouse AS candidate, weight, s.shares IS NULL AS dropped,
           list_sum([abs(coalesce(t.shares[name], 0) - coalesce(s.shares[name], 0))
                     FOR name IN list_distinct(map_keys(t.shares) || map_keys(s.shares))]) / 2 AS distance
    FROM members c LEFT JOIN tests t USING (org)
    LEFT JOIN mixes s ON s.warehouse = c.warehouse AND s.ship_day = t.ship_day - 7
), scored AS (
    SELECT org, candidate, count(weight) AS test_days, count(weight) FILTER (dropped) AS dropped_days,
           sum(weight * if(dropped, 1, distance)) / sum(weight) AS misplaced_share
    FROM pairs GROUP BY ALL
)
SELECT * EXCLUDE (best), candidate IS NOT DISTINCT FROM min(candidate) FILTER (best) OVER (PARTITION BY org) AS chosen
FROM (SELECT *, misplaced_share <= min(misplaced_share) OVER (PARTITION BY org) + 1e-9 AS best FROM scored)
"""
