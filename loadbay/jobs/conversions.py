"""File-to-file jobs: format conversion, partitioning, compaction, filtering and projection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from loadbay.connections import FILE_SYSTEM
from loadbay.jobs.sandbox import Sandbox
from loadbay.jobs.tables import CRASH_HEADER, CRASH_SCHEMA, INFERRED_CRASH_SCHEMA
from loadbay.operators.csv_layouts import cast_to_schema
from loadbay.storage import Location

ORDERS_WITH_NAMES_QUERY = """
SELECT o_orderkey, o_orderdate, o_totalprice, c_name, c_mktsegment, n_name
FROM orders
JOIN customer ON c_custkey = o_custkey
LEFT JOIN nation ON n_nationkey = c_nationkey
"""


def parquet_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the trips to CSV with a header, and read them back with the original schema."""
    sandbox = Sandbox(spark, data_dir)
    return sandbox.copy(
        sandbox.given("taxi_trips"), sandbox.files("trips", "csv", singleFile=False)
    )


def export_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the events as JSON Lines, and read them back."""
    sandbox = Sandbox(spark, data_dir)
    return sandbox.copy(sandbox.given("events"), sandbox.files("events", "json"))


def export_orc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the run log as ORC, a format specified only in the config, and read it back."""
    sandbox = Sandbox(spark, data_dir)
    return sandbox.copy(sandbox.given("job_runs"), sandbox.files("runs", "orc"))


def csv_to_csv_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the crash reports from CSV to CSV, inferring each column's type from all records."""
    return _copy_crashes(spark, data_dir, INFERRED_CRASH_SCHEMA, singleFile=False)


def csv_to_csv_row_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy 100 arbitrary crash reports to a single CSV file."""
    steps = [{"step": "limit", "rows": 100}]
    return _copy_crashes(spark, data_dir, INFERRED_CRASH_SCHEMA, steps=steps)


def csv_to_csv_column_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy four crash report columns in the given order, matching names case-insensitively."""
    steps = [
        {"step": "select", "columns": ["WEATHER", "case_no", "Damage", "narrative"]}
    ]
    schema = "weather string, case_no bigint, damage double, narrative string"
    return _copy_crashes(spark, data_dir, schema, steps=steps, singleFile=False)


def csv_to_csv_rows_and_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy three columns of 50 arbitrary crash reports to a single CSV file."""
    steps = [
        {"step": "limit", "rows": 50},
        {"step": "select", "columns": ["county", "CASE_NO", "crash_date"]},
    ]
    schema = "county string, case_no bigint, crash_date date"
    return _copy_crashes(spark, data_dir, schema, steps=steps)


def csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the crash reports with an explicit schema to keep leading zeros in postal codes."""
    sandbox = Sandbox(spark, data_dir)
    source = sandbox.unpack_csv("crash_lines", CRASH_HEADER, schema=CRASH_SCHEMA)
    return sandbox.copy(source, sandbox.files("crashes"))


def multiline_csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the documents to CSV with multiline records, then load the CSV into Parquet."""
    sandbox = Sandbox(spark, data_dir)
    return sandbox.copy(sandbox.export("documents", "csv"), sandbox.files("loaded"))


def json_lines_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the price feed with an explicit schema, counting non-object lines in the run log."""
    sandbox = Sandbox(spark, data_dir)
    source = sandbox.unpack_json(
        "price_feed",
        schema=(
            "event_id string, store_code string, sku string, seen_at timestamp_ntz, "
            "price decimal(8,2), units int, promo_code string, promo_percent int"
        ),
        jsonPaths={"promo_code": "promo.code", "promo_percent": "promo.percent"},
    )
    return sandbox.copy(source, sandbox.files("prices", runLog=sandbox.run_log))


def json_arrays_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load receipts from files that each contain one multiline JSON array, as in API dumps."""
    sandbox = Sandbox(spark, data_dir)
    return sandbox.copy(
        sandbox.unpack_json_arrays("receipt_docs"), sandbox.files("receipts")
    )


def compact_to_single_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact monthly price partitions into one file, and add the data file count to each row."""
    sandbox = Sandbox(spark, data_dir)
    schema = sandbox.table("price_history").schema
    source = sandbox.files("by_month", partitionBy="price_month", schema=schema.toDDL())
    steps = [{"step": "select", "columns": schema.names}]
    target = sandbox.files("compacted", singleFile=True, steps=steps)
    compacted = sandbox.copy(sandbox.hold("price_history", source), target)
    data_files = Location(spark, target["filePath"]).data_files()
    return compacted.withColumn("data_files", lit(len(data_files)))


def partitioned_folder_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trips partitioned by pickup zone, and return statistics for each partition."""
    sandbox = Sandbox(spark, data_dir)
    trips = sandbox.copy(
        sandbox.given("taxi_trips"),
        sandbox.files("by_zone", partitionBy="pickup_zone_id"),
    )
    return trips.groupBy("pickup_zone_id").agg(
        count("*").alias("row_count"),
        count_distinct("trip_id").alias("trips"),
        F.sum("total_amount").alias("amount_sum"),
        F.min("recorded_at").alias("first_recorded_at"),
        F.max("recorded_at").alias("last_recorded_at"),
    )


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the trips whose payment type is exactly ``cash``."""
    sandbox = Sandbox(spark, data_dir)
    steps = [{"step": "filter", "column": "payment_type", "equals": "cash"}]
    return sandbox.copy(
        sandbox.given("taxi_trips"), sandbox.files("cash_trips", steps=steps)
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct combinations of pickup zone, dropoff zone and payment type."""
    sandbox = Sandbox(spark, data_dir)
    steps = [
        {
            "step": "distinct",
            "columns": ["pickup_zone_id", "dropoff_zone_id", "payment_type"],
        }
    ]
    return sandbox.copy(
        sandbox.given("taxi_trips"), sandbox.files("routes", steps=steps)
    )


def chained_steps_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the 500 largest card payments to a single CSV file using four configured steps."""
    sandbox = Sandbox(spark, data_dir)
    steps = [
        {"step": "filter", "column": "payment_type", "equals": "card"},
        {
            "step": "select",
            "columns": ["trip_id", "revision", "pickup_at", "total_amount"],
        },
        {"step": "distinct"},
        {
            "step": "limit",
            "rows": 500,
            "orderBy": ["total_amount desc", "trip_id", "revision"],
        },
    ]
    return sandbox.copy(
        sandbox.given("taxi_trips"), sandbox.files("dearest", "csv", steps=steps)
    )


def sql_join_over_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a SQL join of orders in Parquet, customers in CSV and nations in JSON Lines."""
    sandbox = Sandbox(spark, data_dir)
    inputs = {
        "orders": sandbox.given("orders"),
        "customer": sandbox.export("customer", "csv"),
        "nation": sandbox.export("nation", "json"),
    }
    source = {
        "connectionType": FILE_SYSTEM,
        "query": ORDERS_WITH_NAMES_QUERY,
        "inputs": inputs,
    }
    return sandbox.copy(source, sandbox.files("named_orders"))


def _copy_crashes(
    spark: SparkSession, data_dir: str, schema: str, **options
) -> DataFrame:
    sandbox = Sandbox(spark, data_dir)
    source = sandbox.unpack_csv("crash_lines", CRASH_HEADER)
    return cast_to_schema(
        sandbox.copy(source, sandbox.files("copy", "csv", **options)), schema
    )
