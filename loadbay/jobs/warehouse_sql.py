"""DuckDB queries that define the expected results of the warehouse jobs."""

from loadbay.jobs.tables_sql import LATEST_TRIPS

TOP_TEN_PERFORMERS = f"""
WITH earnings AS (
    SELECT driver_id, count(*) AS trips, coalesce(sum(total_amount), 0)::DECIMAL(20,2) AS revenue
    FROM {LATEST_TRIPS} WHERE driver_id IS NOT NULL AND year(pickup_at) = 2022 GROUP BY driver_id
)
SELECT row_number() OVER (ORDER BY revenue DESC, driver_id)::INTEGER AS place,
       driver_id, full_name, trips, revenue
FROM earnings LEFT JOIN employees ON emp_id = driver_id QUALIFY place <= 10
"""

UPSERT_CHANGES = """
WITH versions AS (
    SELECT emp_id, department, salary, is_active, updated_at, NULL AS change_id, 'load' AS op
    FROM employees
    UNION ALL
    SELECT emp_id, department, salary, is_active, changed_at, change_id, op FROM employee_changes
)
SELECT * EXCLUDE (change_id, op) FROM versions
QUALIFY op <> 'delete' AND row_number() OVER (
    PARTITION BY emp_id ORDER BY updated_at DESC, change_id DESC NULLS LAST
) = 1
"""

CHANGE_HISTORY = """
WITH counted AS (
    SELECT *, (op = 'delete', department, salary, is_active) AS state FROM employee_changes
    QUALIFY row_number() OVER (PARTITION BY emp_id, changed_at ORDER BY change_id DESC) = 1
), turns AS (
    SELECT * FROM counted
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY emp_id ORDER BY changed_at)
), periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY emp_id ORDER BY changed_at) AS valid_to FROM turns
)
SELECT emp_id, row_number() OVER (PARTITION BY emp_id ORDER BY changed_at)::INTEGER AS version_no,
       department, salary, is_active, changed_at AS valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM periods WHERE op <> 'delete'
"""

DOCUMENTS_TO_TABLES = """
SELECT doc_id, item_no::INTEGER AS item_no, store_code, sold_at, guest.loyalty_no AS loyalty_no,
       guest.address.city AS city, line_items[item_no].sku AS sku,
       line_items[item_no].quantity AS quantity, line_items[item_no].unit_price AS unit_price
FROM (
    SELECT *, unnest(if(len(line_items) > 0, generate_series(1, len(line_items)), [0])) AS item_no
    FROM receipt_docs
)
"""

TABLES_TO_DOCUMENTS = f"""
SELECT pickup_zone_id, pickup_at::DATE AS pickup_date, zone_name, count(*)::INTEGER AS trip_count,
       first(trip_id ORDER BY pickup_at, trip_id) AS first_trip_id,
       last(trip_id ORDER BY pickup_at, trip_id) AS last_trip_id,
       coalesce(sum(total_amount), 0)::DECIMAL(20,2) AS amount_sum
FROM {LATEST_TRIPS} LEFT JOIN taxi_zones ON zone_id = pickup_zone_id
WHERE pickup_zone_id IS NOT NULL AND pickup_at IS NOT NULL GROUP BY ALL
"""

STAR_SCHEMA_LOAD = f"""
SELECT coalesce(strftime(pickup_at, '%Y-%m'), 'unknown') AS pickup_month,
       coalesce(district, 'unknown') AS district,
       coalesce(nullif(lower(trim(payment_type, ' ')), ''), 'unknown') AS payment,
       count(*) AS trips, coalesce(sum(total_amount), 0)::DECIMAL(20,2) AS revenue,
       coalesce(sum(tip_amount), 0)::DECIMAL(20,2) AS tips
FROM {LATEST_TRIPS} LEFT JOIN taxi_zones ON zone_id = pickup_zone_id GROUP BY 1, 2, 3
"""

PARENT_FIRST_LOAD = """
WITH RECURSIVE chains AS (
    SELECT emp_id, if(manager_id IS NULL, 'loaded', 'orphan') AS outcome,
           if(manager_id IS NULL, 0, NULL) AS load_level,
           if(manager_id IS NULL, emp_id, NULL) AS top_id
    FROM employees WHERE manager_id IS NULL OR manager_id NOT IN (SELECT emp_id FROM employees)
    UNION ALL
    SELECT e.emp_id, outcome, load_level + 1, top_id
    FROM chains JOIN employees e ON e.manager_id = chains.emp_id
)
SELECT emp_id, coalesce(outcome, 'loop') AS outcome, load_level, top_id
FROM employees LEFT JOIN chains USING (emp_id)
"""

POINT_IN_TIME_FACT_LOAD = f"""
WITH versions AS (
    SELECT * FROM (
        SELECT emp_id, changed_at, change_id, op, department, is_active FROM employee_changes
        UNION ALL SELECT emp_id, updated_at, NULL, 'load', department, is_active FROM employees
    )
    QUALIFY row_number() OVER (PARTITION BY emp_id, changed_at ORDER BY change_id DESC) = 1
)
SELECT trip_id, driver_id, pickup_at, total_amount,
       CASE WHEN op IS NULL THEN 'unknown' WHEN op = 'delete' THEN 'deleted' ELSE 'known'
       END AS driver_state,
       changed_at AS version_at, if(op <> 'delete', department, NULL) AS department,
       if(op <> 'delete', is_active, NULL) AS is_active
FROM {LATEST_TRIPS} ASOF LEFT JOIN versions ON driver_id = emp_id AND pickup_at >= changed_at
"""

EVOLVING_SCHEMA_APPEND = """
SELECT reading_id, delivery_no, cab_code, read_at, odometer, idle_minutes, surcharge, seal_no,
       if(device IS NULL, NULL, {'model': device.model, 'firmware': device.firmware}) AS device,
       fault_codes, read_by_hand
FROM (
    SELECT reading_id, 1 AS delivery_no, delivery_1.* FROM meter_deliveries
    WHERE delivery_1 IS NOT NULL
    UNION ALL BY NAME SELECT reading_id, 2 AS delivery_no, delivery_2.* FROM meter_deliveries
    WHERE delivery_2 IS NOT NULL
    UNION ALL BY NAME SELECT reading_id, 3 AS delivery_no, delivery_3.* FROM meter_deliveries
    WHERE delivery_3 IS NOT NULL
    UNION ALL BY NAME SELECT reading_id, 4 AS delivery_no, delivery_4.* FROM meter_deliveries
    WHERE delivery_4 IS NOT NULL
)
"""
