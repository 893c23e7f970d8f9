"""Persistent log of job runs, using the schema that the alert operators expect."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from loadbay.frames import create_literal_df
from loadbay.operators.alerts import FAILED, SUCCEEDED
from loadbay.plans.report import Report
from loadbay.storage import Location

RUN_LOG_SCHEMA = (
    "run_id string, job_id string, started_at timestamp_ntz, finished_at timestamp_ntz, "
    "run_status string, rows_read bigint, rows_written bigint, rows_rejected bigint, "
    "rows_filtered bigint, rows_skipped bigint, counts map<string, bigint>, error_text string"
)


class RunLog:
    """A Parquet log with one row per run, the job name as ``job_id`` and timestamps in UTC.

    Each row is staged as its own file and then moved into place, so concurrent jobs can share a
    log. ``rows_read`` is measured at the source and should equal the sum of rows filtered by
    steps, rejected, skipped by the target as already present, and written (including deletes).
    """

    def __init__(self, spark: SparkSession, path: str | PathLike) -> None:
        self._spark = spark
        self._folder = Location(spark, path).make_folder()
        self.path = self._folder.uri

    def read(self) -> DataFrame:
        return self._spark.read.schema(RUN_LOG_SCHEMA).parquet(self._folder.uri)

    def identity(self) -> str:
        """Return the log's persistent random ID. A log recreated at this path gets a new one."""
        id_file = self._folder / "_identity"
        if not id_file.exists():
            id_file.write_text(uuid.uuid4().hex)
        return id_file.read_text()

    def record(self, job_name: str, run: Callable[[], Report]) -> Report:
        """Call ``run`` and log its outcome. Exceptions are logged and re-raised."""
        entry = {"run_id": uuid.uuid4().hex, "job_id": job_name, "started_at": _now()}
        try:
            report = run()
        except Exception as error:
            self._append({**entry, "run_status": FAILED, "error_text": str(error)})
            raise
        outcome = {
            "run_status": SUCCEEDED,
            "rows_read": report.read,
            "rows_written": report.written + report.details.get("deleted", 0),
            "rows_rejected": sum(report.rejected.values()),
            "rows_filtered": report.filtered,
            "rows_skipped": report.details.get("skipped", 0),
            "counts": report.counts(),
        }
        self._append(entry | outcome)
        return report

    def _append(self, entry: dict) -> None:
        entry_df = create_literal_df(
            self._spark, [{**entry, "finished_at": _now()}], RUN_LOG_SCHEMA
        )
        with (
            self._folder / f"_entry-{uuid.uuid4().hex}"
        ).as_work_folder() as staging_dir:
            entry_df.write.parquet((staging_dir / "row").uri)
            for file in staging_dir.data_files():
                file.move_to(self._folder / file.name)


def _now() -> str:
    return datetime.now(timezone.utc).replace(tzinfo=None).isoformat()
