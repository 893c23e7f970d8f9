"""Sequential batch execution that reruns only unfinished jobs on restart."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from os import PathLike

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from loadbay.errors import ConfigError
from loadbay.operators.alerts import FAILED, SUCCEEDED
from loadbay.plans.job import Job, job_name
from loadbay.plans.report import Report
from loadbay.plans.run_log import RunLog
from loadbay.plans.runner import execute
from loadbay.storage import Location

SKIPPED = "skipped"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobOutcome:
    job_name: str
    outcome: str
    rows_written: int = 0
    error_text: str | None = None


def run_batch(
    spark: SparkSession,
    config_paths: Sequence[str | PathLike],
    log_path: str | PathLike,
) -> list[JobOutcome]:
    """Run each job that has no successful run in the log. A failed job does not stop the others.

    Each log tracks one batch: reuse ``log_path`` to resume it, or pass a new path to start over.
    """
    paths_by_job = {job_name(Location(spark, path)): path for path in config_paths}
    if len(paths_by_job) < len(config_paths):
        raise ConfigError("the config files of a batch must have different names")
    run_log = RunLog(spark, log_path)
    batch_runs_df = run_log.read().filter(col("job_id").isin(list(paths_by_job)))
    succeeded_df = batch_runs_df.filter(col("run_status") == SUCCEEDED)
    completed = {
        row.job_id for row in succeeded_df.select("job_id").distinct().collect()
    }
    return [
        (
            JobOutcome(name, SKIPPED)
            if name in completed
            else _try_run_job(spark, run_log, name, path)
        )
        for name, path in paths_by_job.items()
    ]


def _try_run_job(
    spark: SparkSession, run_log: RunLog, name: str, path: str | PathLike
) -> JobOutcome:
    # A deterministic load ID keeps retries idempotent if a job stops between writing and logging.
    load_id = hashlib.sha256(f"{run_log.identity()}/{name}".encode()).hexdigest()[:32]

    def run() -> Report:
        return execute(
            spark, replace(Job.from_file(spark, path), run_log=run_log.path), load_id
        )

    try:
        report = run_log.record(name, run)
    except Exception as error:
        logger.warning("job %s failed: %s", name, error)
        return JobOutcome(name, FAILED, error_text=str(error))
    return JobOutcome(name, SUCCEEDED, report.written)
