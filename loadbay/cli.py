"""Command-line interface. Run ``python -m loadbay`` or pass ``__main__.py`` to spark-submit."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import SparkSession

from loadbay.errors import ConfigError, LoadError
from loadbay.jobs import get_builtin_jobs
from loadbay.jobs.sandbox import OUTPUT_FOLDER_CONF
from loadbay.operators.alerts import FAILED
from loadbay.plans.batch import run_batch
from loadbay.plans.job import Job
from loadbay.plans.runner import run_job
from loadbay.streaming.runner import stream_job
from loadbay.targets.files import FileTarget


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loadbay").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("loadbay").getOrCreate()
    try:
        return options.command(spark, options)
    except LoadError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1


def _run_command(spark: SparkSession, options: argparse.Namespace) -> int:
    print(json.dumps(run_job(spark, options.config).counts()))
    return 0


def _batch_command(spark: SparkSession, options: argparse.Namespace) -> int:
    outcomes = run_batch(spark, options.configs, options.log)
    for outcome in outcomes:
        print(json.dumps(asdict(outcome)))
    return int(any(outcome.outcome == FAILED for outcome in outcomes))


def _stream_command(spark: SparkSession, options: argparse.Namespace) -> int:
    stream_job(spark, options.config, options.every).awaitTermination()
    return 0


def _check_command(spark: SparkSession, options: argparse.Namespace) -> int:
    exit_code = 0
    for path in options.configs:
        try:
            result = {
                "fault": None,
                "ignored_keys": Job.from_file(spark, path).ignored_keys,
            }
        except ConfigError as error:
            result, exit_code = {"fault": str(error)}, 1
        print(json.dumps({"config": path, **result}))
    return exit_code


def _job_command(spark: SparkSession, options: argparse.Namespace) -> int:
    if options.output:
        spark.conf.set(OUTPUT_FOLDER_CONF, options.output)
    try:
        result_df = get_builtin_jobs()[options.name](spark, options.data_dir)
    finally:
        spark.conf.unset(OUTPUT_FOLDER_CONF)
    if options.output:
        print(
            json.dumps(
                FileTarget(f"{options.output}/result", "parquet").write(result_df)
            )
        )
    else:
        result_df.show()
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="loadbay", description="Move data as JSON configs say."
    )
    subparsers = parser.add_subparsers(required=True)

    run = subparsers.add_parser("run", help="run one job")
    run.add_argument("config")
    run.set_defaults(command=_run_command)

    batch = subparsers.add_parser(
        "batch", help="run jobs in order, skipping those already done"
    )
    batch.add_argument("configs", nargs="+")
    batch.add_argument(
        "--log", required=True, help="the folder of this batch's run log"
    )
    batch.set_defaults(command=_batch_command)

    stream = subparsers.add_parser(
        "stream", help="load the files that arrived since the last start"
    )
    stream.add_argument("config")
    stream.add_argument(
        "--every", help='keep running and look this often, such as "1 minute"'
    )
    stream.set_defaults(command=_stream_command)

    check = subparsers.add_parser(
        "check", help="check configs without touching any data"
    )
    check.add_argument("configs", nargs="+")
    check.set_defaults(command=_check_command)

    job = subparsers.add_parser(
        "job", help="run a ready-made job over a folder of Parquet tables"
    )
    job.set_defaults(command=_job_command)
    job_parsers = job.add_subparsers(dest="name", metavar="NAME", required=True)
    for name, func in get_builtin_jobs().items():
        subparser = job_parsers.add_parser(
            name, help=func.__doc__.splitlines()[0].replace("%", "%%")
        )
        subparser.add_argument("data_dir")
        subparser.add_argument(
            "--output", help="a new folder for the result and all that is written"
        )
    return parser
