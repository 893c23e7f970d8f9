"""Alerts derived from the ingestion run log.

A run has ``run_id``, ``job_id``, ``started_at``, ``finished_at``, ``run_status``, ``rows_read``,
``rows_written`` and ``rows_rejected``, and optionally ``rows_filtered`` and ``rows_skipped``. The
log may contain multiple records for the same run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    get,
    lit,
    make_dt_interval,
    size,
    sort_array,
    stack,
    zeroifnull,
)

from loadbay.frames import prepare_skew_join_lookup
from loadbay.functions.columns import first_matching_label
from loadbay.functions.periods import whole_seconds_between
from loadbay.operators.graphs import compute_reachability
from loadbay.operators.sequences import find_consecutive_runs, with_preceding
from loadbay.operators.versions import get_latest_per_key
from loadbay.storage import materialize

SUCCEEDED = "succeeded"
FAILED = "failed"
KILLED = "killed"

_RUN_ORDER = ("started_at", "run_id")


def run_alerts(runs: DataFrame, max_seconds: int, max_reject_percent: int) -> DataFrame:
    """Return one row per run and breached rule, with the ``observed`` value."""
    rows_read, rows_written, rows_rejected = map(
        _widen_count, ("rows_read", "rows_written", "rows_rejected")
    )
    succeeded = col("run_status") == SUCCEEDED
    duration_seconds = whole_seconds_between(col("started_at"), col("finished_at"))
    optional_cols = [
        name for name in ("rows_filtered", "rows_skipped") if name in runs.columns
    ]
    unaccounted = (
        rows_read
        - rows_written
        - rows_rejected
        - sum(zeroifnull(_widen_count(c)) for c in optional_cols)
    )
    rules = {
        "run_failed": (col("run_status").isin(FAILED, KILLED), lit(None)),
        "slow_run": (duration_seconds > max_seconds, duration_seconds),
        "empty_load": (succeeded & (rows_read == 0), rows_read),
        "many_rejects": (
            succeeded & (rows_rejected * 100 > rows_read * max_reject_percent),
            rows_rejected,
        ),
        "count_mismatch": (succeeded & (unaccounted != 0), unaccounted),
    }
    stack_args = (
        arg
        for name, (breached, observed) in rules.items()
        for arg in (lit(name), breached, observed.try_cast("long"))
    )
    stacked = stack(lit(len(rules)), *stack_args).alias(
        "alert", "_breached", "observed"
    )
    return (
        runs.select("run_id", "job_id", stacked)
        .filter("_breached")
        .select("run_id", "alert", "job_id", "observed")
        .distinct()
    )


def find_failure_streaks(runs: DataFrame, min_failures: int) -> DataFrame:
    """Find each job's streaks of at least ``min_failures`` failed runs, with their recovery times.

    Runs that neither succeeded nor failed are ignored.
    """
    outcomes = (
        runs.filter(col("run_status").isin(SUCCEEDED, FAILED))
        .select("job_id", *_RUN_ORDER, "run_status")
        .distinct()
    )
    return (
        find_consecutive_runs(outcomes, ["job_id"], _RUN_ORDER, ["run_status"])
        .filter((col("run_status") == FAILED) & (col("length") >= min_failures))
        .select(
            col("first.run_id").alias("first_run_id"),
            "job_id",
            col("length").alias("failures"),
            col("first.started_at").alias("first_started_at"),
            col("last.started_at").alias("last_started_at"),
            col("next.started_at").alias("recovered_at"),
        )
    )


def compute_failure_impact(runs: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the downstream impact of jobs whose latest finished run did not succeed.

    ``edges`` holds the ``upstream`` and ``downstream`` dataset of each ``job_id``. Returns the run,
    the job's output ``dataset``, the number of datasets downstream of it (``datasets_behind``),
    and the distance to the farthest one (``farthest_hops``).
    """
    finished_runs = runs.filter(col("run_status").isin(SUCCEEDED, FAILED, KILLED))
    latest_runs = get_latest_per_key(
        finished_runs.select("job_id", *_RUN_ORDER, "run_status"),
        ["job_id"],
        _RUN_ORDER,
    )
    edges = materialize(edges)
    failed_jobs = materialize(
        latest_runs.filter(col("run_status") != SUCCEEDED).join(
            edges.withColumnRenamed("downstream", "dataset"), "job_id"
        )
    )
    reachability = compute_reachability(failed_jobs.select("dataset"), edges)
    impact = reachability.toDF("dataset", "datasets_behind", "farthest_hops")
    return (
        failed_jobs.join(prepare_skew_join_lookup(impact), "dataset", "left")
        .select(
            "job_id",
            "run_id",
            "started_at",
            "dataset",
            "datasets_behind",
            "farthest_hops",
        )
        .fillna(0, ["datasets_behind", "farthest_hops"])
    )


def detect_volume_anomalies(runs: DataFrame, history: int, factor: int) -> DataFrame:
    """Find successful runs whose ``rows_read`` is over ``factor`` times above or below baseline.

    The baseline is the median of the job's previous ``history`` successful runs, using the upper
    median when ``history`` is even.
    """
    successful_runs = (
        runs.filter((col("run_status") == SUCCEEDED) & col("rows_read").isNotNull())
        .select("run_id", "job_id", "started_at", "rows_read")
        .distinct()
    )
    rows_read = _widen_count("rows_read")
    baseline = _widen_count("usual_rows")
    alert = first_matching_label(
        [
            (rows_read * factor < baseline, "drop"),
            (rows_read > baseline * factor, "surge"),
        ]
    )
    return (
        with_preceding(successful_runs, ["job_id"], _RUN_ORDER, "rows_read", history)
        .filter(size("preceding") == history)
        .withColumn("usual_rows", get(sort_array("preceding"), history // 2))
        .select(*successful_runs.columns, "usual_rows", alert.alias("alert"))
        .filter(col("alert").isNotNull())
    )


def find_stale_jobs(
    jobs: DataFrame, runs: DataFrame, now: Column, max_hours: int
) -> DataFrame:
    """Find jobs with no success in ``max_hours``, counting runs since their last success, if any."""
    last_success_at = col("last_success_at")
    last_successes = (
        runs.filter(col("run_status") == SUCCEEDED)
        .groupBy("job_id")
        .agg(F.max("finished_at").alias("last_success_at"))
    )
    is_stale = last_success_at < now - make_dt_interval(hours=lit(max_hours))
    alert = first_matching_label(
        [(last_success_at.isNull(), "never_loaded"), (is_stale, "stale")]
    )
    stale_jobs = materialize(
        jobs.join(last_successes, "job_id", "left")
        .select(*jobs.columns, alert.alias("alert"), last_success_at)
        .filter(col("alert").isNotNull())
    )
    attempts = (
        runs.join(stale_jobs.select("job_id", last_success_at), "job_id")
        .filter(last_success_at.isNull() | (col("started_at") > last_success_at))
        .select("job_id", "run_id")
    )
    run_counts = _count_distinct_runs_per_job(attempts)
    return stale_jobs.join(run_counts, "job_id", "left").fillna(0, ["runs_since"])


def _count_distinct_runs_per_job(attempts: DataFrame) -> DataFrame:
    # Group by run_id first so Spark does not count a skewed job_id in its single join task.
    runs = attempts.groupBy("run_id").agg(any_value("job_id").alias("job_id"))
    return runs.groupBy("job_id").agg(F.count("*").alias("runs_since"))


def _widen_count(count: str) -> Column:
    """Cast a count column to decimal so that addition and multiplication do not overflow."""
    return col(count).cast("decimal(20,0)")
