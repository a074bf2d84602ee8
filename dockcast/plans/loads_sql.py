"""DuckDB SQL reference queries for the jobs in ``loads``."""

from dockcast.plans.forecasts_sql import VINTAGE_VALUES
from dockcast.plans.network_sql import DEMAND_PLAN_OWN_MIX

PARSED_FORECAST_LINES = r"""
WITH cut AS (
    SELECT *, [if(regexp_full_match(t[:10], '\d{4}-\d\d?-\d\d?') AND t[:4] <> '0000', try_cast(t[:10] AS DATE), NULL)
               FOR t IN [f[3], f[4]]] AS days
    FROM (SELECT DISTINCT *, string_split(line_text, ',') AS f FROM forecast_feed)
), checked AS (
    SELECT *, CASE WHEN coalesce(line_text, '') = '' THEN 'blank'
                   WHEN len(f) <> 8 THEN 'field_count'
                   WHEN f[1] = 'region' THEN 'header'
                   WHEN list_contains(f, '') THEN 'missing'
                   WHEN days[1] IS NULL OR days[2] IS NULL THEN 'bad_date'
                   WHEN NOT regexp_full_match(f[8], '\d{1,12}(\.\d+)?') THEN 'bad_value'
                   ELSE 'ok' END AS status,
           if(status = 'ok', f, NULL) AS good, if(status = 'ok', days, NULL) AS good_days
    FROM cut
)
SELECT file_name, line_no, received_at, status, good[1] AS region, good[2] AS org, good_days[1] AS forecast_date,
       good_days[2] AS target_date, good[5] AS warehouse_id, good[6] AS flow, good[7] AS metric_name,
       good[8]::DOUBLE AS metric_value
FROM checked
"""

FORECAST_FEED_LOAD = f"SELECT * EXCLUDE (received_at) FROM ({PARSED_FORECAST_LINES})"

FORECAST_KEY = "region, org, forecast_date, target_date, warehouse, flow, metric_name"

FORECAST_FEED_UPSERT = f"""
WITH winners AS (
    SELECT *, rtrim(warehouse_id, ' ') AS warehouse FROM ({PARSED_FORECAST_LINES}) WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY {FORECAST_KEY} ORDER BY received_at DESC, file_name DESC, line_no DESC) = 1
)
SELECT {FORECAST_KEY}, coalesce(w.metric_value, s.metric_value) AS metric_value,
       CASE WHEN file_name IS NULL THEN 'kept' WHEN s.metric_value IS NULL THEN 'inserted' ELSE 'updated' END
           AS outcome,
       file_name AS source_file
FROM ({VINTAGE_VALUES}) s FULL JOIN winners w USING ({FORECAST_KEY})
"""

DEMAND_FILE_IMPORT = r"""
WITH cut AS (
    SELECT *, if(suffix(line_text, chr(13)), left(line_text, -1), line_text) AS body, string_split(body, chr(9)) AS f,
           if(regexp_full_match(f[3], '\d\d?') AND regexp_full_match(f[4], '\d\d?')
              AND regexp_full_match(f[5], '\d{4}') AND f[5] <> '0000',
              try_cast(f[5] || '-' || f[4] || '-' || f[3] AS DATE), NULL) AS typed_date
    FROM manual_demand
), checked AS (
    SELECT *, CASE WHEN coalesce(body, '') = '' THEN 'blank'
                   WHEN len(f) <> 7 THEN 'field_count'
                   WHEN rtrim(f[1], ' ') = 'warehouse' THEN 'header'
                   WHEN rtrim(f[1], ' ') = '' THEN 'no_warehouse'
                   WHEN f[2] NOT IN ('SAME', 'PREMIUM', 'STANDARD', 'ECONOMY', 'PREMIUM-TWO', '', 'None') THEN 'bad_sog'
                   WHEN typed_date IS NULL THEN 'bad_date'
                   WHEN NOT regexp_full_match(f[6], '\d{1,12}') OR NOT regexp_full_match(f[7], '\d{1,12}')
                   THEN 'bad_number' ELSE 'ok' END AS status,
           if(status = 'ok', f, NULL) AS good
    FROM cut
)
SELECT file_name, line_no, status, rtrim(good[1], ' ') AS warehouse, nullif(nullif(good[2], ''), 'None') AS sog,
       if(status = 'ok', typed_date, NULL) AS target_date, good[6]::BIGINT AS nb_packages, good[7]::BIGINT AS units
FROM checked
"""

DEMAND_TABLE_UPSERT = f"""
WITH manual AS (
    SELECT warehouse, target_date, sog, nb_packages FROM ({DEMAND_FILE_IMPORT}) WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY warehouse, target_date, sog ORDER BY file_name DESC, line_no DESC) = 1
), plan AS ({DEMAND_PLAN_OWN_MIX})
SELECT p.*, 'plan' AS origin, m.nb_packages AS replaced_packages
FROM plan p LEFT JOIN manual m
  ON m.warehouse = p.warehouse AND m.target_date = p.target_date AND m.sog IS NOT DISTINCT FROM p.sog
UNION ALL
SELECT *, 'manual', NULL FROM manual ANTI JOIN plan USING (warehouse, target_date)
"""

SHIPMENT_HISTORY_LOAD = """
SELECT ship_day, status, count(*) AS item_rows,
       count(DISTINCT if(status = 'ok', rtrim(warehouse_id, ' '), warehouse_id)) AS warehouses,
       max(loaded_at) AS last_loaded_at
FROM (
    SELECT *, CASE WHEN ship_day IS NULL THEN 'no_day'
                   WHEN coalesce(trim(warehouse_id, ' '), '') = '' THEN 'no_warehouse'
                   WHEN shipment_id IS NULL OR package_id IS NULL THEN 'no_package'
                   WHEN coalesce(ship_option, '') = '' OR region_id IS NULL OR entity_id IS NULL THEN 'no_option_key'
                   ELSE 'ok' END AS status
    FROM shipment_items
) GROUP BY ALL
"""
