"""Monitoring jobs over loadbay's own metadata: the config catalog and the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.frames import spread
from loadbay.jobs.sandbox import Sandbox
from loadbay.jobs.tables import read_table
from loadbay.operators import alerts, catalog


def read_config_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every source and target in the catalog's configs, excluding passwords."""
    return catalog.list_endpoints(_read_job_configs(spark, data_dir))


def check_job_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each config in the catalog without running it, and report its first error."""
    return catalog.check_configs(_read_job_configs(spark, data_dir))


def job_run_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each job an execution wave so that it runs after its upstream jobs."""
    return catalog.compute_run_waves(_read_job_configs(spark, data_dir))


def dataset_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build transitive dataset lineage, with the hop count for each upstream/downstream pair."""
    return catalog.build_lineage(_read_job_configs(spark, data_dir))


def ingest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated alerts for failed, slow, empty, high-reject and count-mismatch runs."""
    sandbox = Sandbox(spark, data_dir)
    steps = [{"step": "runAlerts", "maxSeconds": 1800, "maxRejectPercent": 5}]
    target = sandbox.files(
        "alerts", mode="appendNew", key=["run_id", "alert"], steps=steps
    )
    return sandbox.copy(sandbox.given("job_runs"), target)


def failure_streak_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report streaks of three or more consecutive failures per job, with their recovery times."""
    return alerts.find_failure_streaks(
        read_table(spark, data_dir, "job_runs"), min_failures=3
    )


def failed_load_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the downstream datasets blocked by each currently failing job, to prioritize fixes."""
    job_edges = catalog.extract_job_edges(_read_job_configs(spark, data_dir))
    return alerts.compute_failure_impact(
        read_table(spark, data_dir, "job_runs"), job_edges
    )


def volume_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag loads with row counts under half or over twice the median of the job's prior seven."""
    return alerts.detect_volume_anomalies(
        read_table(spark, data_dir, "job_runs"), history=7, factor=2
    )


def stale_job_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag configured jobs with no success in the 48 hours before the latest logged start time."""
    jobs = read_table(spark, data_dir, "job_configs").select("job_id", "job_name")
    runs = read_table(spark, data_dir, "job_runs")
    return alerts.find_stale_jobs(
        jobs, runs, now=runs.agg(F.max("started_at")).scalar(), max_hours=48
    )


def _read_job_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "job_configs"))
