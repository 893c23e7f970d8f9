"""DuckDB reference queries for the expected results of the file conversion jobs."""

from loadbay.jobs.tables_sql import (
    DECLARED_CRASHES,
    FEED_RECORDS,
    INFERRED_CRASHES,
    json_value,
)

PARQUET_TO_CSV = "SELECT * FROM taxi_trips"

EXPORT_JSON_LINES = "SELECT * FROM events"

EXPORT_ORC = "SELECT * FROM job_runs"

CSV_TO_CSV_COPY = INFERRED_CRASHES

CSV_TO_CSV_COLUMN_SUBSET = (
    f"SELECT weather, case_no, damage, narrative FROM ({INFERRED_CRASHES})"
)

CSV_TO_PARQUET = DECLARED_CRASHES

MULTILINE_CSV_TO_PARQUET = "SELECT * FROM documents"

JSON_LINES_TO_PARQUET = f"""
SELECT {json_value("event_id", "VARCHAR")} AS event_id,
       {json_value("store_code", "VARCHAR")} AS store_code,
       {json_value("sku", "VARCHAR")} AS sku,
       {json_value("seen_at", "TIMESTAMP")} AS seen_at,
       {json_value("price", "DECIMAL(8,2)")} AS price,
       {json_value("units", "INTEGER")} AS units,
       {json_value("promo.code", "VARCHAR")} AS promo_code,
       {json_value("promo.percent", "INTEGER")} AS promo_percent
FROM {FEED_RECORDS} WHERE doc IS NOT NULL
"""

JSON_ARRAYS_TO_PARQUET = "SELECT * FROM receipt_docs"

COMPACT_TO_SINGLE_FILE = "SELECT *, 1 AS data_files FROM price_history"

PARTITIONED_FOLDER_WRITE = """
SELECT pickup_zone_id, count(*) AS row_count, count(DISTINCT trip_id) AS trips,
       sum(total_amount)::DECIMAL(20,2) AS amount_sum,
       min(recorded_at) AS first_recorded_at, max(recorded_at) AS last_recorded_at
FROM taxi_trips GROUP BY pickup_zone_id
"""

FILTER_ROWS = "SELECT * FROM taxi_trips WHERE payment_type = 'cash'"

DISTINCT_ROWS = (
    "SELECT DISTINCT pickup_zone_id, dropoff_zone_id, payment_type FROM taxi_trips"
)

CHAINED_STEPS_EXTRACT = """
SELECT DISTINCT trip_id, revision, pickup_at, total_amount
FROM taxi_trips WHERE payment_type = 'card'
ORDER BY total_amount DESC NULLS LAST, trip_id, revision LIMIT 500
"""

SQL_JOIN_OVER_FILES = """
SELECT o_orderkey, o_orderdate, o_totalprice, c_name, c_mktsegment, n_name
FROM orders
JOIN customer ON c_custkey = o_custkey
LEFT JOIN nation ON n_nationkey = c_nationkey
"""
