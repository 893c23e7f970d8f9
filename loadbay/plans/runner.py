"""Execution of a single job."""

from __future__ import annotations

import logging
from collections.abc import Callable
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from loadbay.frames import ObservedMetrics
from loadbay.operators import validation
from loadbay.plans.job import Job
from loadbay.plans.report import Report, RowCounter
from loadbay.plans.run_log import RunLog
from loadbay.storage import materialize, scratch_scope
from loadbay.targets import Target

logger = logging.getLogger(__name__)


def run_job(spark: SparkSession, config_path: str | PathLike) -> Report:
    """Run the job defined in a JSON config and report its row counts."""
    job = Job.from_file(spark, config_path)
    return with_run_log(spark, job, lambda: execute(spark, job))


def with_run_log(spark: SparkSession, job: Job, run: Callable[[], Report]) -> Report:
    """Call ``run`` and record the outcome in the job's run log, if one is configured."""
    return RunLog(spark, job.run_log).record(job.name, run) if job.run_log else run()


def execute(spark: SparkSession, job: Job, load_id: str | None = None) -> Report:
    """Run a job over its entire source, unless the target has already committed ``load_id``."""
    with job.hiding_passwords(), scratch_scope():
        if _has_load(spark, job.target, load_id):
            return Report()
        for output in job.outputs():
            if not _has_load(spark, output, load_id):
                output.check_writable(spark, load_id)
        return load(job, job.source.scan(spark), load_id)


def load(job: Job, raw_df: DataFrame, load_id: str | None = None) -> Report:
    """Decode, transform and validate the scanned rows, then write them to the job's outputs.

    All queries are planned before the first write, so a config that does not match the data writes
    nothing. The target is written last, so a load committed there is also in the quarantines.
    """
    issue_metrics = ObservedMetrics()
    quarantine_writes = []
    selected_cols = job.steps[0].keeps if job.steps else ()
    df = job.source.needed_for(selected_cols or ("*",)).decode(raw_df, issue_metrics)
    if job.malformed_to:
        checked_df = materialize(df)
        quarantine_writes.append((job.malformed_to, *job.source.faults(checked_df)))
        df = job.source.loadable(checked_df)
    is_stable = job.source.is_cheap_to_reread or job.malformed_to is not None
    row_counter = RowCounter(
        is_on=job.run_log is not None and not job.target.narrows_source
    )
    if job.steps:
        row_counter.count_before_steps(df)
    for step in job.steps:
        df = step.apply(df)
    if job.validation:
        checked_df = job.validation.screen(
            df, is_stable and all(s.is_row_wise for s in job.steps)
        )
        row_counter.count_after_steps(df if is_stable and not job.steps else checked_df)
        aggs = validation.outcome_counts()
        quarantine_writes.append(
            (job.validation.quarantine, validation.rejected(checked_df), aggs)
        )
        df = validation.get_accepted_rows(checked_df)
    else:
        df = row_counter.watch_after_steps(df)

    if quarantine_writes:
        job.target.check_fits(df)
    for quarantine, rejected_df, _ in quarantine_writes[1:]:
        quarantine.check_fits(rejected_df)
    for quarantine, rejected_df, aggs in quarantine_writes:
        if _has_load(raw_df.sparkSession, quarantine, load_id):
            issue_metrics.note(
                **rejected_df.agg(*(v.alias(k) for k, v in aggs.items()))
                .first()
                .asDict()
            )
        else:
            quarantine.write(issue_metrics.watch(rejected_df, **aggs), load_id)
    details = job.target.write(df, load_id)

    report = row_counter.report(details, issue_metrics.figures(), df.schema)
    level = logging.WARNING if report.warnings else logging.INFO
    logger.log(level, "job %s: %s", job.name, report.counts())
    return report


def _has_load(spark: SparkSession, output: Target, load_id: str | None) -> bool:
    return load_id is not None and output.has_load(spark, load_id)
