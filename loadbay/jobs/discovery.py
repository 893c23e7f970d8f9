"""Schema discovery and profiling for new sources: fields, types, headers and distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from loadbay.frames import spread, union_all
from loadbay.functions.periods import format_year_month
from loadbay.jobs.sandbox import Sandbox
from loadbay.jobs.tables import delivery_month, read_table
from loadbay.operators import csv_layouts, json_fields, sketches
from loadbay.operators.profiling import profile_columns

EXPECTED_PERSON_HEADER = (
    "case_no",
    "person_no",
    "person_type",
    "age",
    "sex",
    "injury",
    "seat",
)
PERSON_SCHEMA = (
    "case_no bigint, person_no int, person_type string, age int, sex string, injury string, "
    "seat string, belted boolean, alcohol_level double, treated_at timestamp_ntz, policy_no string"
)


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type of each field in every crash and person file, using all records."""
    line_dfs = [
        spread(read_table(spark, data_dir, table)).withColumn(
            "source_table", lit(table)
        )
        for table in ("crash_lines", "person_lines")
    ]
    return csv_layouts.infer_types_per_file(
        union_all(line_dfs), ["source_table", "file_name"]
    )


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, added and moved fields in each person file against the expected header."""
    lines = read_table(spark, data_dir, "person_lines")
    return csv_layouts.detect_header_drift(lines, EXPECTED_PERSON_HEADER)


def load_drifting_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all person files into one Parquet table, matching each file's fields by name."""
    sandbox = Sandbox(spark, data_dir)
    source = sandbox.given(
        "person_lines",
        recordType="csv",
        schema=PERSON_SCHEMA,
        byHeader=True,
        headerNames={"alcohol_level": "alcohol.level"},
    )
    return sandbox.copy(source, sandbox.files("persons"))


def discover_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field path in the price feed with its document count per JSON type."""
    return json_fields.discover_fields(
        spread(read_table(spark, data_dir, "price_feed"))
    )


def sampled_document_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate top-level key frequencies in the price feed from 2,000 random documents."""
    sample = json_fields.sample_documents(
        read_table(spark, data_dir, "price_feed"), size=2000
    )
    return json_fields.profile_top_level_fields(sample).toDF(
        "field_name", "sample_size", "estimated_share"
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exact profile of every column in the trips and employees tables."""
    profiles = [
        profile_columns(read_table(spark, data_dir, table)).select(
            lit(table).alias("source_table"), "*"
        )
        for table in ("taxi_trips", "employees")
    ]
    return union_all(profiles)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of the trips' key columns, per monthly batch and overall."""
    trips = read_table(spark, data_dir, "taxi_trips")
    key_columns = ["trip_id", "driver_id", "pickup_zone_id", "pickup_at"]
    return sketches.estimate_distinct(
        trips, key_columns, format_year_month(col("recorded_at"))
    )


def approx_quantile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of trip distances and amounts for each monthly batch."""
    return sketches.estimate_quantiles(
        read_table(spark, data_dir, "taxi_trips"),
        names=["trip_distance", "fare_amount", "tip_amount", "total_amount"],
        percentiles=[5, 25, 50, 75, 95, 99],
        batch_month=delivery_month(),
    )


def frequent_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drivers and zones with at least 1% of the trips, which would cause partition skew."""
    trips = read_table(spark, data_dir, "taxi_trips")
    key_columns = ["driver_id", "pickup_zone_id", "dropoff_zone_id"]
    return sketches.find_frequent_values(trips, key_columns, min_share=0.01)


def balanced_extract_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 16 pickup time ranges with roughly equal row counts, for use as ``cutPoints``."""
    return sketches.compute_balanced_ranges(
        read_table(spark, data_dir, "taxi_trips"), "pickup_at", 16
    )
