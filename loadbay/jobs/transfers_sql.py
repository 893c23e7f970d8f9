"""DuckDB queries that define the expected results of the database transfer jobs."""

from loadbay.jobs.tables_sql import INFERRED_CRASHES

POSTGRES_TO_CSV = "SELECT * FROM employees"

MYSQL_TO_CSV = "SELECT * FROM price_history"

PARQUET_TO_POSTGRES_APPEND = (
    "SELECT * FROM taxi_trips UNION ALL SELECT * FROM taxi_trips"
)

PARQUET_TO_CLOUD_POSTGRES_OVERWRITE = "SELECT * FROM taxi_trips"

POSTGRES_TO_MYSQL_APPEND = "SELECT * FROM employees UNION ALL SELECT * FROM employees"

PARALLEL_TABLE_EXTRACT = "SELECT * FROM taxi_trips"

SQL_JOIN_SOURCE = """
SELECT trip_id, revision, pickup_at, district, zone_name, full_name AS driver_name, total_amount
FROM taxi_trips
JOIN taxi_zones ON zone_id = pickup_zone_id
LEFT JOIN employees ON emp_id = driver_id
"""

CSV_TO_MONGODB_APPEND = f"{INFERRED_CRASHES} UNION ALL {INFERRED_CRASHES}"

MONGODB_TO_PARQUET = "SELECT * FROM receipt_docs"

ANY_SOURCE_TO_ANY_TARGET = """
WITH figures AS (
    SELECT count(*) AS row_count, count(DISTINCT emp_id) AS distinct_ids,
           sum(salary)::DECIMAL(22,2) AS salary_sum, count(*) - count(notes) AS null_notes,
           sum(length(notes))::BIGINT AS note_chars, max(hired_on) AS last_hired_on
    FROM employees
), per_target AS (
    SELECT unnest(['filesystem', 'postgresql', 'awspostgresql', 'mysql', 'mongodb']) AS target_kind,
           *
    FROM figures
)
SELECT unnest(['filesystem', 'postgresql', 'mysql', 'mongodb']) AS source_kind, * FROM per_target
"""
