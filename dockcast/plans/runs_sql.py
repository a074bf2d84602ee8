"""DuckDB reference queries for the jobs in ``runs``."""

from dockcast.plans.inputs_sql import (
    GROUPED_ITEMS,
    LATEST_RUNS,
    IS_VALID_METRIC_VALUE,
    SCENARIO_ROWS,
    CUTOFF_TIME_EXPR,
)

PLANNING_CALENDAR = """
SELECT run_id, day_offset, run_date + day_offset AS target_date, strftime(target_date, '%d') AS day_text,
       strftime(target_date, '%m') AS month_text, strftime(target_date, '%Y') AS year_text,
       date_trunc('week', run_date)::DATE - 8 + isodow(target_date)::INT AS sample_day,
       dayname(target_date) AS weekday_name,
       CASE WHEN day_offset < horizon_days
            THEN strftime(coalesce(start_date, run_date) + day_offset, 'date_%Y_%m_%d') END AS report_label
FROM (SELECT *, unnest(range(horizon_days + 1))::INT AS day_offset FROM plan_runs)
"""

RUN_FORECASTS = f"""
SELECT run_title, coalesce(units_per_package, 1) AS factor, isodow(target_date) AS weekday_no, f.*
FROM ({LATEST_RUNS}) r JOIN (SELECT DISTINCT * FROM forecast WHERE metric_name = 'shipments') f
  ON f.org = r.org AND target_date BETWEEN run_date AND run_date + horizon_days AND forecast_date <= run_date
"""

RUN_MIXES = f"""
SELECT *, sub_total / nullif(sum(sub_total) OVER (PARTITION BY run_title, weekday_no), 0) AS share
FROM (
    SELECT run_title, isodow(ship_day) AS weekday_no, option_group, count(DISTINCT package_key) AS sub_total
    FROM ({LATEST_RUNS}) r JOIN ({GROUPED_ITEMS}) i
      ON i.warehouse = rtrim(r.warehouse_id, ' ') AND i.entity_id = r.entity_id
     AND date_trunc('week', ship_day) = date_trunc('week', run_date - 7)
    GROUP BY ALL
)
"""

RUN_ALLOCATIONS = f"""
SELECT *, try_cast(round_even(metric_value * share, 0) AS BIGINT) AS nb_packages
FROM ({RUN_FORECASTS}) JOIN ({RUN_MIXES}) USING (run_title, weekday_no)
"""

DEMAND_PLAN_ALL_RUNS = f"""
SELECT run_title, warehouse_id AS warehouse, option_group AS sog, forecast_date, target_date, nb_packages,
       try_cast(round_even(nb_packages * factor, 0) AS BIGINT) AS units
FROM ({RUN_ALLOCATIONS})
"""

RUN_DEMAND_LOSSES = f"""
WITH checked AS (
    SELECT run_title, CASE WHEN {IS_VALID_METRIC_VALUE} THEN round_even(metric_value, 0)::BIGINT END AS good,
           EXISTS (FROM ({RUN_MIXES}) m
                   WHERE m.run_title = f.run_title AND m.weekday_no = f.weekday_no AND share IS NOT NULL) AS has_mix
    FROM ({RUN_FORECASTS}) f
), asked AS (
    SELECT run_title, count(*) AS all_rows, count(*) - count(good) AS bad, sum(good) AS total,
           sum(good) FILTER (NOT has_mix) AS dropped
    FROM checked GROUP BY ALL
), given AS (
    SELECT run_title, sum(nb_packages) AS planned, sum(nb_packages) FILTER (option_group IS NULL) AS ungrouped
    FROM ({RUN_ALLOCATIONS}) WHERE {IS_VALID_METRIC_VALUE} GROUP BY ALL
)
SELECT run_title, coalesce(all_rows, 0) AS forecast_rows, coalesce(bad, 0) AS bad_rows,
       coalesce(total, 0)::BIGINT AS forecast_packages, coalesce(dropped, 0)::BIGINT AS dropped_packages,
       coalesce(planned, 0)::BIGINT AS planned_packages, coalesce(ungrouped, 0)::BIGINT AS ungrouped_packages,
       planned_packages + dropped_packages - forecast_packages AS rounding_drift
FROM ({LATEST_RUNS}) LEFT JOIN asked USING (run_title) LEFT JOIN given USING (run_title)
WHERE horizon_days >= 0
"""

CARRIER_REPORT_ALL_RUNS = f"""
SELECT run_title, carrier, sort_code, {CUTOFF_TIME_EXPR} AS cpt_time, strftime(report_day, 'date_%Y_%m_%d') AS day_label,
       (sum(nb_packages) FILTER (cutoff_day = report_day))::BIGINT AS packages
FROM (SELECT run_title, first_day + unnest(range(horizon_days))::INT AS report_day FROM ({LATEST_RUNS}))
JOIN ({SCENARIO_ROWS}) USING (run_title)
GROUP BY ALL
"""

RUN_REPORT_COVERAGE = f"""
WITH titles AS (SELECT run_title FROM plan_runs UNION SELECT run_title FROM routed_volume WHERE run_title IS NOT NULL),
volumes AS (
    SELECT run_title, sum(nb_packages) AS total, sum(nb_packages) FILTER (cutoff_ts IS NULL) AS undated,
           sum(nb_packages) FILTER (cutoff_day BETWEEN first_day AND last_day) AS reported
    FROM ({SCENARIO_ROWS}) LEFT JOIN ({LATEST_RUNS}) USING (run_title) GROUP BY ALL
)
SELECT run_title, (SELECT count(*) FROM plan_runs p WHERE p.run_title = titles.run_title) AS attempts,
       CASE WHEN run_title NOT IN (SELECT run_title FROM plan_runs) THEN 'unlogged'
            WHEN NOT EXISTS (FROM routed_volume v WHERE v.run_title = titles.run_title) THEN 'not_routed'
            WHEN volumes.run_title IS NULL THEN 'no_scenario'
            WHEN NOT EXISTS (FROM routed_volume v WHERE v.run_title = titles.run_title AND scenario_id = 'baseline')
            THEN 'no_baseline' ELSE 'complete' END AS status,
       coalesce(reported, 0)::BIGINT AS reported_packages,
       (coalesce(total, 0) - coalesce(reported, 0) - coalesce(undated, 0))::BIGINT AS outside_packages,
       coalesce(undated, 0)::BIGINT AS undated_packages
FROM titles LEFT JOIN volumes USING (run_title)
"""

RUN_SAMPLE_COMPLETENESS = f"""
WITH counts AS (
    SELECT run_title, sample_day, option_group, count(DISTINCT package_key) AS final,
           count(DISTINCT package_key) FILTER (loaded_at < run_date) AS known
    FROM ({LATEST_RUNS}) r JOIN ({PLANNING_CALENDAR}) USING (run_id) JOIN ({GROUPED_ITEMS}) i
      ON i.warehouse = rtrim(r.warehouse_id, ' ') AND i.entity_id = r.entity_id AND ship_day = sample_day
    GROUP BY ALL
), totals AS (
    SELECT run_title, sample_day, sum(known)::BIGINT AS known_packages, sum(final)::BIGINT AS final_packages
    FROM counts GROUP BY ALL HAVING final_packages > 0
)
SELECT totals.*, sum(abs(known / nullif(known_packages, 0) - final / final_packages)) / 2 AS misplaced_share
FROM totals JOIN counts USING (run_title, sample_day) GROUP BY ALL
"""

PLANNED_AND_ROUTED = f"""
SELECT run_title, target_date,
       (SELECT coalesce(sum(nb_packages), 0)::BIGINT FROM ({RUN_ALLOCATIONS}) a
        WHERE a.run_title = d.run_title AND a.target_date = d.target_date) AS planned_packages,
       (SELECT coalesce(sum(nb_packages), 0)::BIGINT FROM ({SCENARIO_ROWS}) v
        WHERE v.run_title = d.run_title AND cutoff_day = d.target_date) AS routed_packages
FROM (SELECT run_title, target_date FROM ({LATEST_RUNS}) JOIN ({PLANNING_CALENDAR}) USING (run_id)) d
"""

ROUTED_VS_PLANNED = f"SELECT *, routed_packages - planned_packages AS difference FROM ({PLANNED_AND_ROUTED})"

ROUTING_SHORTFALLS = f"""
WITH planned AS (
    SELECT run_title, rtrim(warehouse, ' ') AS warehouse, target_date AS demand_day,
           sum(nb_packages)::BIGINT AS planned_packages,
           coalesce(sum(nb_packages) FILTER (sog IS NULL), 0)::BIGINT AS ungrouped_packages
    FROM ({DEMAND_PLAN_ALL_RUNS}) WHERE warehouse IS NOT NULL AND nb_packages > 0 GROUP BY 1, 2, 3
), returned AS (
    SELECT run_title, rtrim(r.warehouse_id, ' ') AS warehouse, demand_day, sum(nb_packages)::BIGINT AS packages
    FROM routing_results r JOIN ({LATEST_RUNS}) USING (run_id) WHERE scenario_id = 'scenario' GROUP BY ALL
)
SELECT planned.*, coalesce(packages, 0) AS routed_packages, planned_packages - routed_packages AS shortfall
FROM planned LEFT JOIN returned USING (run_title, warehouse, demand_day) WHERE shortfall > 0
"""

CARRIER_RUN_CHANGES = f"""
WITH pairs AS (
    SELECT run_title, lag(run_title) OVER org_runs AS previous_title,
           greatest(first_day, lag(first_day) OVER org_runs) AS shared_from,
           least(last_day, lag(last_day) OVER org_runs) AS shared_to
    FROM ({LATEST_RUNS}) WHERE run_title IN (SELECT run_title FROM ({SCENARIO_ROWS}))
    WINDOW org_runs AS (PARTITION BY org ORDER BY run_date, run_id)
)
SELECT p.run_title, carrier, sort_code, cutoff_day, previous_title,
       coalesce(sum(nb_packages) FILTER (v.run_title = previous_title), 0)::BIGINT AS previous_packages,
       coalesce(sum(nb_packages) FILTER (v.run_title = p.run_title), 0)::BIGINT AS packages
FROM (SELECT *, unnest([run_title, previous_title]) AS side FROM pairs WHERE previous_title IS NOT NULL) p
JOIN ({SCENARIO_ROWS}) v ON v.run_title = side AND cutoff_day BETWEEN shared_from AND shared_to
GROUP BY ALL HAVING packages <> previous_packages
"""

CARRIER_OUTLOOK_MERGE = f"""
SELECT org, cutoff_day, carrier, sort_code, run_title, coalesce(sum(nb_packages), 0)::BIGINT AS packages
FROM (
    SELECT * FROM ({LATEST_RUNS}) JOIN ({SCENARIO_ROWS}) USING (run_title)
    WHERE cutoff_day BETWEEN first_day AND last_day
    QUALIFY rank() OVER (PARTITION BY org, cutoff_day ORDER BY run_date DESC, run_id DESC) = 1
) GROUP BY ALL
"""

ROUTING_RESULTS_LOAD = """
WITH complete AS (
    SELECT run_id, run_id = max(run_id) OVER (PARTITION BY run_title) AS is_newest FROM plan_runs
    WHERE run_id IN (SELECT run_id FROM routing_results WHERE scenario_id = 'baseline')
      AND run_id IN (SELECT run_id FROM routing_results WHERE scenario_id = 'scenario')
)
SELECT run_id, scenario_id, run_title,
       CASE WHEN run_title IS NULL THEN 'unlogged' WHEN is_newest IS NULL THEN 'incomplete'
            WHEN is_newest THEN 'current' ELSE 'superseded' END AS status,
       count(*) AS row_count, coalesce(sum(nb_packages), 0)::BIGINT AS packages
FROM routing_results LEFT JOIN plan_runs USING (run_id) LEFT JOIN complete USING (run_id) GROUP BY ALL
"""

CUTOFF_TIMETABLE_HISTORY = f"""
WITH timetables AS (
    SELECT org, carrier, sort_code, run_date, list_sort(list(DISTINCT strftime(cutoff_ts, '%H:%M'))) AS cutoff_times
    FROM ({LATEST_RUNS}) JOIN routed_volume USING (run_title)
    WHERE carrier IS NOT NULL AND sort_code <> '' AND cutoff_ts::DATE BETWEEN run_date AND run_date + horizon_days
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY org, carrier, sort_code ORDER BY run_date)
              - row_number() OVER (PARTITION BY org, carrier, sort_code, cutoff_times ORDER BY run_date) AS stretch
    FROM timetables
)
SELECT org, carrier, sort_code, min(run_date) AS valid_from,
       lead(min(run_date)) OVER (PARTITION BY org, carrier, sort_code ORDER BY min(run_date)) AS replaced_on,
       cutoff_times, count(*) AS run_dates
FROM numbered GROUP BY org, carrier, sort_code, cutoff_times, stretch
"""

RUN_SHIPMENT_SCOPE = f"""
FROM shipment_items WHERE (rtrim(warehouse_id, ' '), entity_id, ship_day) IN (
    SELECT rtrim(warehouse_id, ' '), entity_id, sample_day
    FROM ({LATEST_RUNS}) JOIN ({PLANNING_CALENDAR}) USING (run_id)
)
"""

# The plans CTE shadows plan_runs, so the demand plan query sees only the current attempts.
CARRIER_REPORT_RELEASE = rf"""
WITH attempts AS (FROM plan_runs SEMI JOIN (FROM ({ROUTING_RESULTS_LOAD}) WHERE status = 'current') USING (run_id)),
plans AS (WITH plan_runs AS (FROM attempts) FROM ({DEMAND_PLAN_ALL_RUNS}) WHERE nb_packages BETWEEN 0 AND 10 ** 12),
routed AS (FROM routing_results WHERE scenario_id = 'scenario'),
sums AS (
    SELECT run_title, run_id, [coalesce(start_date, run_date) + step::INT FOR step IN range(horizon_days)] AS days,
           (SELECT coalesce(sum(nb_packages), 0)::BIGINT FROM plans WHERE run_title = a.run_title) AS planned_packages,
           (SELECT coalesce(sum(nb_packages), 0)::BIGINT FROM routed WHERE run_id = a.run_id) AS routed_packages
    FROM attempts a
), verdicts AS (
    SELECT *, if(20 * abs(routed_packages - planned_packages) > planned_packages, 'held', 'released') AS status
    FROM sums
), reports AS (
    SELECT run_title, [carrier, sort_code, cpt_time]
           || [list_sum([cell.nb_packages FOR cell IN cells IF cell.day = day])::VARCHAR FOR day IN days] AS fields
    FROM (
        SELECT run_id, carrier, sort_code, {CUTOFF_TIME_EXPR} AS cpt_time,
               list(struct_pack(day := cutoff_ts::DATE, nb_packages)) AS cells
        FROM routed GROUP BY ALL
    ) JOIN verdicts USING (run_id)
    UNION ALL
    SELECT run_title, ['carrier', 'sort_code', 'cpt_time'] || [strftime(day, 'date_%Y_%m_%d') FOR day IN days]
    FROM verdicts
)
SELECT t.run_title, coalesce(status, 'waiting') AS status, planned_packages, routed_packages,
       array_to_string([
           if(regexp_matches(field, '[,"\r\n]'), '"' || replace(field, '"', '""') || '"', coalesce(field, ''))
           FOR field IN fields
       ], ',') AS record_text
FROM (SELECT DISTINCT run_title FROM plan_runs) t LEFT JOIN verdicts USING (run_title)
LEFT JOIN reports r ON r.run_title = t.run_title AND status = 'released'
"""
