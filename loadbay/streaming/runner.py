"""Run a job, or any micro-batch handler, as a streaming query."""

from __future__ import annotations

from collections.abc import Callable
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loadbay.errors import ConfigError
from loadbay.plans.job import Job
from loadbay.plans.report import Report
from loadbay.plans.runner import load, with_run_log
from loadbay.storage import scratch_scope

# Takes a micro-batch and a load ID that is stable across replays of that micro-batch.
BatchHandler = Callable[[DataFrame, str], None]


def start_stream(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``handler``.

    ``every`` is the trigger interval, such as "1 minute". Without it, the query processes the
    available data and stops.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so it is stable across restarts.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            handler(batch_df, f"{query_id}-{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(handle_batch).trigger(**trigger)
    return (
        writer.outputMode(output_mode).option("checkpointLocation", checkpoint).start()
    )


def stream_job(
    spark: SparkSession, config_path: str | PathLike, every: str | None = None
) -> StreamingQuery:
    """Start loading each file in the configured source directory exactly once, across restarts."""
    job = Job.from_file(spark, config_path)
    _check_streamable(job)

    def load_once(batch_df: DataFrame, load_id: str) -> Report:
        with job.hiding_passwords():
            is_replay = job.target.has_load(batch_df.sparkSession, load_id)
            return Report() if is_replay else load(job, batch_df, load_id)

    def load_batch(batch_df: DataFrame, load_id: str) -> None:
        with_run_log(batch_df.sparkSession, job, lambda: load_once(batch_df, load_id))

    return start_stream(
        job.source.scan_arrivals(spark), load_batch, job.checkpoint, every
    )


def _check_streamable(job: Job) -> None:
    if job.checkpoint is None:
        raise ConfigError("the target of a stream needs a checkpoint folder")
    if not all(output.takes_streams for output in job.outputs()):
        raise ConfigError(
            "a stream writes to files in mode append, appendNew or upsert, or appends to a database"
        )
    for step in job.steps:
        if not step.is_row_wise:
            raise ConfigError(
                f"the step {step.name} needs all rows and cannot run in a stream"
            )
    if job.validation and job.validation.key:
        raise ConfigError(
            "a stream cannot validate by key; use mode appendNew or upsert"
        )
