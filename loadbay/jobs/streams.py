"""Streaming jobs. Input files arrive in several batches, and the stream stops after each one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, zeroifnull

from loadbay.connections import MONGODB, POSTGRESQL
from loadbay.frames import run_concurrently, union_all
from loadbay.jobs.sandbox import Sandbox
from loadbay.jobs.stand_ins import Endpoint
from loadbay.jobs.tables import (
    PRICE_FEED_VALIDATION_SETTINGS,
    CRASH_HEADER,
    CRASH_SCHEMA,
)
from loadbay.operators.records import BAD_VALUE, NOT_OBJECT, QUARANTINE_SCHEMA
from loadbay.operators.scoring import read_rules
from loadbay.streaming.reports import (
    FailureWindows,
    StreamingReport,
    OverdueFiles,
    PriceJumps,
    RuleViolations,
    ZoneRevenue,
)


def stream_files_to_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each incoming trip file exactly once; restarting without new files adds no rows."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.files("trips", mode="append")
    for landing in sandbox.deliver(sandbox.unpack_parquet("taxi_trips", "recorded_at")):
        sandbox.run_stream(landing, target)
    sandbox.run_stream(landing, target)
    return sandbox.read(target)


def stream_csv_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming crash reports to a database table, using one transaction per micro-batch."""
    sandbox = Sandbox(spark, data_dir)
    source = sandbox.unpack_csv("crash_lines", CRASH_HEADER, schema=CRASH_SCHEMA)
    target = sandbox.databases.table(
        POSTGRESQL, "crashes", partitionColumn="crash_date"
    )
    return _load(sandbox, source, target)


def stream_to_mongodb_csv_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the run log to MongoDB, CSV and JSON Lines targets, writing each row exactly once."""
    sandbox = Sandbox(spark, data_dir)
    targets = {
        MONGODB: sandbox.collection("runs"),
        "csv": sandbox.files("runs_csv", "csv", mode="append"),
        "json": sandbox.files("runs_json", "json", mode="append"),
    }
    for landing in sandbox.deliver(sandbox.unpack_parquet("job_runs", "run_id")):
        run_concurrently(
            spark,
            lambda kind: sandbox.run_stream(landing, targets[kind], kind),
            targets,
        )
    return union_all(
        [
            sandbox.read(target, landing["schema"]).select(
                lit(kind).alias("target_kind"), "*"
            )
            for kind, target in targets.items()
        ]
    )


def stream_json_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the price feed with validation and count loaded and quarantined rows per file."""
    sandbox = Sandbox(spark, data_dir)
    quarantine = sandbox.files("quarantine", mode="append")
    source = sandbox.unpack_parquet(
        "price_feed", "line_no", quarantine=quarantine, **PRICE_FEED_VALIDATION_SETTINGS
    )
    loaded_df = _load(sandbox, source, sandbox.files("prices", mode="append"))
    records_df = loaded_df.unionByName(
        sandbox.read(quarantine, QUARANTINE_SCHEMA), allowMissingColumns=True
    )
    return records_df.groupBy("file_name").agg(
        count_if(col("reason").isNull()).alias("loaded_rows"),
        count_if(col("reason") == NOT_OBJECT).alias("broken_rows"),
        count_if(col("reason") == BAD_VALUE).alias("mistyped_rows"),
        zeroifnull(F.sum("units")).alias("units_sum"),
        F.max("seen_at").alias("last_seen_at"),
    )


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trips deduplicated by trip ID and revision, regardless of how late duplicates arrive."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.files("trips", mode="appendNew", key=["trip_id", "revision"])
    return _load(sandbox, sandbox.unpack_parquet("taxi_trips", "recorded_at"), target)


def stream_upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert employees from a CDC feed containing late, duplicate and delete events."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.files(
        "employees",
        mode="upsert",
        key="emp_id",
        version=["changed_at", "change_id"],
        deletedWhen="op = 'delete'",
    )
    current_df = _load(
        sandbox, sandbox.unpack_parquet("employee_changes", "change_id"), target
    )
    return current_df.select(
        "emp_id", "change_id", "changed_at", "department", "salary", "is_active"
    )


def stream_hourly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly trip counts and revenue per pickup zone from each trip's latest revision."""
    sandbox = Sandbox(spark, data_dir)
    report = ZoneRevenue(
        sandbox.path("state"), sandbox.path("report"), sandbox.table("taxi_zones")
    )
    _refresh_report_per_delivery(
        sandbox, sandbox.unpack_parquet("taxi_trips", "recorded_at"), report
    )
    return report.read(spark)


def stream_run_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on three-hour sliding windows with at least 3 failures and a failure rate over 25%."""
    sandbox = Sandbox(spark, data_dir)
    alerts = FailureWindows(
        sandbox.path("state"),
        sandbox.path("alerts"),
        hours=3,
        min_failures=3,
        max_failed_percent=25,
    )
    _refresh_report_per_delivery(
        sandbox, sandbox.unpack_parquet("job_runs", "run_id"), alerts
    )
    return alerts.read(spark)


def stream_price_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of month-over-month price changes of 15% or more."""
    sandbox = Sandbox(spark, data_dir)
    alerts = PriceJumps(sandbox.path("state"), sandbox.path("alerts"), min_percent=15)
    _refresh_report_per_delivery(
        sandbox, sandbox.unpack_parquet("price_history", "price_id"), alerts
    )
    return alerts.read(spark)


def stream_dropped_file_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when no file arrives within 1.5 times the median of a sender's last seven intervals."""
    sandbox = Sandbox(spark, data_dir)
    alerts = OverdueFiles(
        sandbox.path("state"), sandbox.path("alerts"), gaps=7, patience=1.5
    )
    _refresh_report_per_delivery(
        sandbox, sandbox.unpack_parquet("file_arrivals", "arrival_id"), alerts
    )
    return alerts.read(spark)


def stream_rule_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of monthly quality rule violations as trips arrive."""
    sandbox = Sandbox(spark, data_dir)
    rules = read_rules(sandbox.table("quality_rules"), ["taxi_trips"])
    alerts = RuleViolations(
        sandbox.path("state"), sandbox.path("alerts"), rules, time_column="recorded_at"
    )
    _refresh_report_per_delivery(
        sandbox, sandbox.unpack_parquet("taxi_trips", "recorded_at"), alerts
    )
    return alerts.read(spark)


def _load(sandbox: Sandbox, source: Endpoint, target: Endpoint) -> DataFrame:
    """Run a streaming job after each batch of files arrives, then read its target."""
    for landing in sandbox.deliver(source):
        sandbox.run_stream(landing, target)
    return sandbox.read(target)


def _refresh_report_per_delivery(
    sandbox: Sandbox, source: Endpoint, report: StreamingReport
) -> None:
    """Refresh a report after each batch of files arrives."""
    for landing in sandbox.deliver(source):
        stream_df = sandbox.spark.readStream.schema(landing["schema"]).parquet(
            landing["filePath"]
        )
        report.follow(stream_df).awaitTermination()
