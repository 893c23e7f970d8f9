"""Config-driven data ingestion on Apache Spark."""

from loadbay.errors import ConfigError, LoadError
from loadbay.plans.batch import JobOutcome, run_batch
from loadbay.plans.job import Job
from loadbay.plans.report import Report
from loadbay.plans.runner import execute, run_job
from loadbay.streaming.runner import stream_job

__all__ = [
    "ConfigError",
    "Job",
    "JobOutcome",
    "LoadError",
    "Report",
    "execute",
    "run_batch",
    "run_job",
    "stream_job",
]
