"""DuckDB reference queries for the jobs in ``network``."""

from dockcast.plans.forecasts_sql import (
    FORECAST_CURRENT,
    SERIES_DAY_KEY,
    VINTAGE_VALUES,
    WAREHOUSE_FORECASTS,
)
from dockcast.plans.inputs_sql import IN_DEMAND_DAYS, GROUPED_ITEMS, SAMPLE_DAY_EXPR
from dockcast.plans.mixes_sql import OPTION_MIX_HISTORY

CURRENT_DEMAND = f"""
SELECT *, {SAMPLE_DAY_EXPR} AS ship_day FROM ({FORECAST_CURRENT})
WHERE metric_name = 'shipments' AND target_date {IN_DEMAND_DAYS}
"""

NONEMPTY_MIXES = (
    f"SELECT *, option_group AS sog FROM ({OPTION_MIX_HISTORY}) WHERE day_total > 0"
)

ALLOCATED_PACKAGES_EXPR = "sum(round_even(metric_value * share, 0)::BIGINT)::BIGINT"

DEMAND_PLAN_OWN_MIX = f"""
SELECT warehouse, target_date, sog, {ALLOCATED_PACKAGES_EXPR} AS nb_packages
FROM ({CURRENT_DEMAND}) JOIN ({NONEMPTY_MIXES}) USING (warehouse, ship_day) GROUP BY ALL
"""

DEMAND_PLAN_FALLBACK_MIX = f"""
WITH mixes AS ({NONEMPTY_MIXES}),
demand AS (
    SELECT *, (SELECT max(m.ship_day) FROM mixes m WHERE m.warehouse = f.warehouse AND m.ship_day <= f.ship_day
               AND isodow(m.ship_day) = isodow(f.ship_day)) AS own_day
    FROM ({CURRENT_DEMAND}) f
), network AS (
    SELECT ship_day, option_group AS sog,
           sum(sub_total) / nullif(sum(sum(sub_total)) OVER (PARTITION BY ship_day), 0) AS share
    FROM ({OPTION_MIX_HISTORY}) GROUP BY ship_day, option_group
)
SELECT d.warehouse, target_date, sog, if(own_day = d.ship_day, 'own', 'earlier') AS mix_source, own_day AS mix_day,
       {ALLOCATED_PACKAGES_EXPR} AS nb_packages
FROM demand d JOIN mixes m ON m.warehouse = d.warehouse AND m.ship_day = own_day GROUP BY ALL
UNION ALL
SELECT warehouse, target_date, sog, 'network', ship_day, {ALLOCATED_PACKAGES_EXPR}
FROM demand JOIN network USING (ship_day) WHERE own_day IS NULL AND share IS NOT NULL GROUP BY ALL
"""

DEMAND_PLAN_EXACT_TOTALS = f"""
WITH quotas AS (
    SELECT f.*, sog, sub_total, day_total, forecast_packages::HUGEINT * sub_total AS numerator
    FROM ({WAREHOUSE_FORECASTS}) f JOIN ({NONEMPTY_MIXES}) m
      ON m.warehouse = f.warehouse AND ship_day = {SAMPLE_DAY_EXPR}
    WHERE target_date {IN_DEMAND_DAYS}
)
SELECT warehouse, target_date, sog, forecast_packages,
       (numerator // day_total + (
           day_total * row_number() OVER (one_day ORDER BY numerator % day_total DESC, sub_total DESC, sog NULLS LAST)
           <= sum(numerator % day_total) OVER one_day
       )::INT)::BIGINT AS nb_packages
FROM quotas WINDOW one_day AS (PARTITION BY warehouse, target_date)
"""

DEMAND_ROLLUP = f"""
WITH cells AS (
    SELECT region, org, warehouse, target_date, sog, {ALLOCATED_PACKAGES_EXPR} AS packages
    FROM ({CURRENT_DEMAND}) JOIN ({NONEMPTY_MIXES}) USING (warehouse, ship_day) GROUP BY ALL
), tiers AS (
    SELECT 'warehouse' AS tier, * FROM cells
    UNION ALL SELECT 'org', * REPLACE (NULL AS warehouse) FROM cells
    UNION ALL SELECT 'region', * REPLACE (NULL AS org, NULL AS warehouse) FROM cells
    UNION ALL SELECT 'network', * REPLACE (NULL AS region, NULL AS org, NULL AS warehouse) FROM cells
)
SELECT *, nb_packages / nullif(sum(nb_packages) OVER (PARTITION BY tier, region, org, warehouse, target_date), 0)
              AS share
FROM (SELECT * EXCLUDE (packages), sum(packages)::BIGINT AS nb_packages FROM tiers GROUP BY ALL)
"""

DEMAND_PLAN_CHANGES = f"""
WITH old_demand AS (
    SELECT *, {SAMPLE_DAY_EXPR} AS ship_day FROM ({VINTAGE_VALUES})
    WHERE metric_name = 'shipments' AND forecast_date <= DATE '2024-01-18' AND target_date + 1 {IN_DEMAND_DAYS}
    QUALIFY forecast_date = max(forecast_date) OVER (PARTITION BY {SERIES_DAY_KEY})
), old_plan AS (
    SELECT warehouse, target_date, sog, {ALLOCATED_PACKAGES_EXPR} AS nb_packages
    FROM old_demand JOIN ({NONEMPTY_MIXES}) USING (warehouse, ship_day) GROUP BY ALL
)
SELECT coalesce(o.warehouse, n.warehouse) AS warehouse, coalesce(o.target_date, n.target_date) AS target_date,
       coalesce(o.sog, n.sog) AS sog,
       CASE WHEN o.warehouse IS NULL THEN 'added' WHEN n.warehouse IS NULL THEN 'removed' ELSE 'changed' END
           AS change_kind,
       o.nb_packages AS old_packages, n.nb_packages AS new_packages
FROM old_plan o FULL JOIN ({DEMAND_PLAN_OWN_MIX}) n
  ON n.warehouse = o.warehouse AND n.target_date = o.target_date AND n.sog IS NOT DISTINCT FROM o.sog
WHERE o.nb_packages IS DISTINCT FROM n.nb_packages
"""

DEMAND_PLAN_BACKTEST = f"""
WITH mondays AS (
    SELECT run_date FROM (
        SELECT min(ship_day) + unnest(range(max(ship_day) - min(ship_day) + 1))::INT AS run_date FROM shipment_items
    ) WHERE isodow(run_date) = 1
), demand AS (
    SELECT *, target_date - 7 AS ship_day FROM mondays JOIN ({VINTAGE_VALUES})
      ON forecast_date <= run_date AND target_date BETWEEN run_date AND run_date + 3
    WHERE metric_name = 'shipments'
    QUALIFY forecast_date = max(forecast_date) OVER (PARTITION BY run_date, {SERIES_DAY_KEY})
), known AS (
    SELECT *, packages / nullif(sum(packages) OVER (PARTITION BY run_date, warehouse, ship_day), 0) AS share
    FROM (
        SELECT run_date, warehouse, ship_day, option_group AS sog, count(DISTINCT package_key) AS packages
        FROM mondays JOIN ({GROUPED_ITEMS}) ON loaded_at < run_date AND ship_day >= run_date - 7 GROUP BY ALL
    )
), plan AS (
    SELECT run_date, warehouse, target_date, sog, {ALLOCATED_PACKAGES_EXPR} AS planned
    FROM demand JOIN known USING (run_date, warehouse, ship_day) WHERE share IS NOT NULL GROUP BY ALL
), actual AS (
    SELECT p.*, option_group AS sog, sub_total FROM (SELECT DISTINCT run_date, warehouse, target_date FROM plan) p
    JOIN ({OPTION_MIX_HISTORY}) h ON h.warehouse = p.warehouse AND ship_day = target_date
)
SELECT coalesce(p.run_date, a.run_date) AS run_date, coalesce(p.warehouse, a.warehouse) AS warehouse,
       coalesce(p.sog, a.sog) AS sog, coalesce(sum(planned), 0)::BIGINT AS planned_packages,
       coalesce(sum(sub_total), 0)::BIGINT AS actual_packages,
       sum(abs(coalesce(planned, 0) - coalesce(sub_total, 0)))::BIGINT AS abs_error
FROM plan p FULL JOIN actual a ON a.run_date = p.run_date AND a.warehouse = p.warehouse
 AND a.target_date = p.target_date AND a.sog IS NOT DISTINCT FROM p.sog
GROUP BY ALL
"""
