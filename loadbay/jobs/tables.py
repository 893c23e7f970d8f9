"""Shared schemas, settings and helpers for the jobs' input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from loadbay.functions.periods import month_start
from loadbay.operators.versions import get_latest_per_key

CRASH_HEADER = (
    "case_no,crash_date,county,postal_code,weather,speed_limit,persons,damage,hit_and_run,"
    "closed_on,narrative"
)
# Declared and inferred schemas for crash reports.
CRASH_SCHEMA = (
    "case_no bigint, crash_date date, county string, postal_code string, weather string, "
    "speed_limit int, persons int, damage decimal(12,2), hit_and_run boolean, closed_on date, "
    "narrative string"
)
INFERRED_CRASH_SCHEMA = (
    "case_no bigint, crash_date date, county string, postal_code int, weather string, "
    "speed_limit string, persons int, damage double, hit_and_run boolean, closed_on string, "
    "narrative string"
)

# Parsing settings for jobs that quarantine malformed records. Any number is a valid amount, so
# amounts are read as doubles rather than fixed-precision decimals.
CRASH_VALIDATION_SETTINGS = {
    "recordType": "csv",
    "schema": CRASH_SCHEMA.replace("decimal(12,2)", "double"),
}
PRICE_FEED_VALIDATION_SETTINGS = {
    "recordType": "json",
    "schema": (
        "event_id string, store_code string, sku string, seen_at timestamp_ntz, price double, "
        "units int"
    ),
    "checkedFields": ["seen_at", "price", "units"],
    "fileNameColumn": "file_name",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def get_latest_trips(trips_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return ``trip_id`` and the named columns for the latest revision of each trip."""
    revisions_df = trips_df.select("trip_id", "revision", *names)
    return get_latest_per_key(revisions_df, ["trip_id"], ["revision"]).drop("revision")


def delivery_month() -> Column:
    """Return a trip's batch month: the start of the month in which it was recorded."""
    return month_start(col("recorded_at"))
