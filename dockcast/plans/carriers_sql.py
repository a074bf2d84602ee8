"""DuckDB SQL reference queries for the jobs in ``carriers``."""

from dockcast.plans.inputs_sql import ITEMS, SCENARIO_ROWS

COMPARED_ROWS = """
SELECT * FROM routed_volume
WHERE run_title IS NOT NULL AND cutoff_ts IS NOT NULL AND scenario_id IN ('baseline', 'scenario')
"""

SCENARIO_VS_BASELINE = f"""
SELECT *, coalesce(scenario_packages, 0) - coalesce(baseline_packages, 0) AS difference,
       CASE WHEN baseline_packages > 0 THEN difference / baseline_packages END AS relative_change
FROM (
    SELECT run_title, carrier, sort_code, cutoff_ts::DATE AS cutoff_day,
           (sum(nb_packages) FILTER (scenario_id = 'baseline'))::BIGINT AS baseline_packages,
           (sum(nb_packages) FILTER (scenario_id = 'scenario'))::BIGINT AS scenario_packages
    FROM ({COMPARED_ROWS}) GROUP BY ALL
)
"""

ROUTED_VS_SHIPPED = f"""
WITH routed AS (
    SELECT carrier, cutoff_day, sum(nb_packages) AS packages FROM ({SCENARIO_ROWS})
    WHERE run_title = 'run-a' GROUP BY ALL
), shipped AS (
    SELECT carrier, ship_day, count(DISTINCT package_key) AS packages
    FROM ({ITEMS}) LEFT JOIN method_groups USING (ship_method, region_id, entity_id) GROUP BY ALL
)
SELECT coalesce(r.carrier, s.carrier) AS carrier, coalesce(cutoff_day, ship_day) AS report_day,
       coalesce(r.packages, 0)::BIGINT AS routed_packages, coalesce(s.packages, 0) AS shipped_packages,
       routed_packages - shipped_packages AS difference
FROM routed r FULL JOIN shipped s ON s.carrier IS NOT DISTINCT FROM r.carrier AND ship_day = cutoff_day
WHERE report_day BETWEEN DATE '2024-01-19' AND DATE '2024-01-21'
"""

CUTOFF_LOAD_CURVE = f"""
SELECT *, (sum(packages) OVER (run_day ORDER BY cutoff_minute))::BIGINT AS due_so_far,
       CASE WHEN sum(packages) OVER run_day > 0 THEN due_so_far / sum(packages) OVER run_day END AS due_share,
       (sum(packages) OVER (PARTITION BY run_title ORDER BY cutoff_minute RANGE INTERVAL 119 MINUTES PRECEDING))::BIGINT
           AS two_hour_packages
FROM (
    SELECT run_title, cutoff_minute, coalesce(sum(nb_packages), 0)::BIGINT AS packages FROM ({SCENARIO_ROWS})
    WHERE run_title IS NOT NULL AND cutoff_ts IS NOT NULL GROUP BY ALL
) WINDOW run_day AS (PARTITION BY run_title, cutoff_minute::DATE)
"""

DEPARTURE_LOADS = f"""
SELECT run_title, carrier, sort_code, cutoff_minute, sum(nb_packages)::BIGINT AS packages FROM ({SCENARIO_ROWS})
WHERE run_title IS NOT NULL AND carrier IS NOT NULL AND cutoff_ts IS NOT NULL AND nb_packages IS NOT NULL
GROUP BY ALL
"""

PEAK_DEPARTURES = f"""
SELECT run_title, carrier,
       (row_number() OVER (one_carrier ORDER BY packages DESC, cutoff_minute, sort_code NULLS LAST))::INT AS place,
       sort_code, cutoff_minute, packages,
       CASE WHEN sum(packages) OVER one_carrier > 0 THEN packages / sum(packages) OVER one_carrier END AS carrier_share
FROM ({DEPARTURE_LOADS}) WINDOW one_carrier AS (PARTITION BY run_title, carrier) QUALIFY place <= 3
"""

DEPARTURE_BACKLOG = f"""
WITH RECURSIVE departures AS (
    SELECT *, dense_rank() OVER (ORDER BY run_title, carrier, sort_code) AS lane,
           row_number() OVER (PARTITION BY run_title, carrier, sort_code ORDER BY cutoff_minute) AS step
    FROM (
        SELECT run_title, carrier, sort_code, date_trunc('minute', cutoff_ts) AS cutoff_minute,
               greatest(coalesce(sum(nb_packages) FILTER (scenario_id = 'baseline'), 0), 0)::BIGINT AS booked,
               greatest(coalesce(sum(nb_packages) FILTER (scenario_id = 'scenario'), 0), 0)::BIGINT AS demand
        FROM ({COMPARED_ROWS}) GROUP BY ALL
    )
), queue AS (
    SELECT DISTINCT lane, 0::BIGINT AS step, 0::BIGINT AS loaded, 0::BIGINT AS backlog FROM departures
    UNION ALL
    SELECT d.lane, d.step, least(demand + backlog, booked), demand + backlog - least(demand + backlog, booked)
    FROM queue q JOIN departures d ON d.lane = q.lane AND d.step = q.step + 1
)
SELECT * EXCLUDE (lane, step) FROM departures JOIN queue USING (lane, step)
"""
