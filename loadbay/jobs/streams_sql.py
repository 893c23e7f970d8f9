"""DuckDB reference queries that define the expected final results of the streaming jobs."""

from loadbay.jobs.quality_sql import QUALITY_GATE_ALERTS
from loadbay.jobs.tables_sql import (
    LATEST_TRIPS,
    DECLARED_CRASHES,
    DISTINCT_RUNS,
    VALIDATED_FEED,
)

STREAM_FILES_TO_FOLDER = "SELECT * FROM taxi_trips"

STREAM_CSV_TO_DATABASE = DECLARED_CRASHES

STREAM_JSON_WITH_QUARANTINE = f"""
SELECT file_name, count(*) FILTER (reason IS NULL) AS loaded_rows,
       count(*) FILTER (reason = 'not_object') AS broken_rows,
       count(*) FILTER (reason = 'bad_value') AS mistyped_rows,
       coalesce(sum(units) FILTER (reason IS NULL), 0)::BIGINT AS units_sum,
       max(seen_at) FILTER (reason IS NULL) AS last_seen_at
FROM {VALIDATED_FEED} GROUP BY file_name
"""

STREAM_DROP_REPEATS = "SELECT DISTINCT * FROM taxi_trips"

STREAM_UPSERT_CHANGES = """
SELECT emp_id, change_id, changed_at, department, salary, is_active FROM employee_changes
QUALIFY op <> 'delete'
    AND row_number() OVER (PARTITION BY emp_id ORDER BY changed_at DESC, change_id DESC) = 1
"""

STREAM_HOURLY_ZONE_REVENUE = f"""
SELECT date_trunc('hour', pickup_at) AS hour_start, pickup_zone_id, zone_name, count(*) AS trips,
       coalesce(sum(total_amount), 0)::DECIMAL(20,2) AS revenue
FROM {LATEST_TRIPS} LEFT JOIN taxi_zones ON zone_id = pickup_zone_id
WHERE pickup_at IS NOT NULL AND pickup_zone_id IS NOT NULL GROUP BY ALL
"""

STREAM_RUN_FAILURE_ALERTS = f"""
SELECT date_trunc('hour', started_at) - to_hours(back) AS window_start,
       window_start + INTERVAL 3 HOUR AS window_end, count(*) AS runs,
       count(*) FILTER (run_status IN ('failed', 'killed')) AS failed_runs
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM {DISTINCT_RUNS})
GROUP BY 1 HAVING failed_runs >= 3 AND 4 * failed_runs > runs
"""

STREAM_PRICE_JUMP_ALERTS = """
WITH months AS (
    SELECT store_code, sku, date_trunc('month', price_month)::DATE AS price_month,
           arg_max(price, price_id) AS price
    FROM price_history WHERE price > 0 GROUP BY 1, 2, 3
)
SELECT m.store_code, m.sku, m.price_month, p.price AS previous_price, m.price,
       if(m.price > p.price, 'up', 'down') AS direction
FROM months m JOIN months p
  ON p.store_code = m.store_code AND p.sku = m.sku
 AND p.price_month + INTERVAL 1 MONTH = m.price_month
WHERE abs(m.price - p.price) >= 0.15 * p.price
"""

STREAM_RULE_BREACHES = f"""
SELECT batch_month, rule_id, severity, batch_rows AS checked_rows, failed_rows
FROM ({QUALITY_GATE_ALERTS})
"""

STREAM_TO_MONGODB_CSV_JSON = """
SELECT unnest(['csv', 'json']) AS target_kind, * FROM job_runs
UNION ALL
SELECT 'mongodb', * REPLACE (date_trunc('millisecond', started_at) AS started_at,
                             date_trunc('millisecond', finished_at) AS finished_at)
FROM job_runs
"""

STREAM_DROPPED_FILE_ALERTS = """
WITH times AS (
    SELECT DISTINCT sender, min(arrived_at) AS t FROM file_arrivals GROUP BY sender, file_name
), gaps AS (
    SELECT *, epoch_us(t) - epoch_us(lag(t) OVER own) AS gap, lead(t) OVER own AS resumed_at
    FROM times WINDOW own AS (PARTITION BY sender ORDER BY t)
)
SELECT sender, t AS last_arrived_at, quantile_disc(gap, 0.5) OVER seven // 1000000 AS usual_seconds,
       t + to_milliseconds(1500 * usual_seconds) AS due_at, resumed_at
FROM gaps WINDOW seven AS (PARTITION BY sender ORDER BY t ROWS 6 PRECEDING)
QUALIFY count(gap) OVER seven = 7
    AND coalesce(resumed_at, (SELECT max(arrived_at) FROM file_arrivals)) > due_at
"""
