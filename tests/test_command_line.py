"""Tests for the command-line interface and batch restarts."""

import json

import pytest

from loadbay import run_batch
from loadbay.cli import main
from loadbay.operators.alerts import run_alerts
from loadbay.plans.run_log import RunLog
from tests.comparing import to_multiset
from tests.failing import stopping_at


@pytest.fixture
def command(capsys):
    def run(*arguments):
        exit_code = main(arguments)
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return run


def test_run_reports_row_count_and_fails_on_rerun(box, given, command):
    config = box.config(given([(1,), (2,)], "id int"), box.files("out", "csv"))
    assert command("run", config) == (0, [{"written": 2}])
    assert command("run", config) == (1, [])


def test_check_reports_config_error(box, command):
    valid, invalid = (
        box.config(box.files("in", file_type), box.files("out"))
        for file_type in ("csv", "xml")
    )
    exit_code, lines = command("check", valid, invalid)
    assert exit_code == 1
    assert lines[0]["fault"] is None and "fileType" in lines[1]["fault"]


def test_stream_loads_available_data_once(box, given, command):
    target = box.files("out", mode="append", checkpoint=box.path("checkpoint"))
    config = box.config(given([(1,)], "id int") | {"schema": "id int"}, target)
    assert command("stream", config) == command("stream", config) == (0, [])
    assert to_multiset(box.read(target)) == to_multiset([(1,)])


def test_builtin_job_writes_datasets_to_output_folder(
    spark, data_dir, tmp_path, command
):
    exit_code, (metrics,) = command(
        "job", "accuracy_failed_rows", data_dir, "--output", str(tmp_path)
    )
    row_counts = {
        name: spark.read.parquet(str(tmp_path / name)).count()
        for name in ("result", "quarantine", "employees")
    }
    assert (
        exit_code == 0
        and metrics["written"] == row_counts["result"] == row_counts["quarantine"]
    )
    source_count = spark.read.parquet(f"{data_dir}/employees.parquet").count()
    assert row_counts["employees"] + row_counts["quarantine"] == source_count


def test_restart_reruns_only_job_that_failed_during_write(spark, box, given, command):
    source = given([("1",), ("two",)], "n string")

    def run_batch_command(expression):
        steps = [{"step": "derive", "column": "n", "expression": expression}]
        cast_config = box.config(source, box.files("shaky", steps=steps), "shaky")
        copy_config = box.config(source, box.files("steady"), "steady")
        exit_code, lines = command(
            "batch", "--log", box.path("log"), cast_config, copy_config
        )
        return exit_code, [(line["outcome"], line["rows_written"]) for line in lines]

    assert run_batch_command("int(n)") == (1, [("failed", 0), ("succeeded", 2)])
    assert run_batch_command("try_cast(n AS int)") == (
        0,
        [("succeeded", 2), ("skipped", 0)],
    )
    log_df = RunLog(spark, box.path("log")).read()
    assert (
        "CAST_INVALID_INPUT"
        in log_df.filter("run_status = 'failed'").first().error_text
    )
    alerts_df = run_alerts(log_df, max_seconds=1800, max_reject_percent=5)
    assert to_multiset(alerts_df.select("job_id", "alert")) == to_multiset(
        [("shaky", "run_failed")]
    )


@pytest.mark.parametrize("mode", ["create", "append"])
def test_restart_is_idempotent_after_unlogged_write(spark, box, given, mode):
    target = box.files("out", mode=mode)
    configs = [box.config(given([(1,)], "id int"), target)]
    with stopping_at(RunLog, "_append"):
        run_batch(spark, configs, box.path("log"))
    assert [job.outcome for job in run_batch(spark, configs, box.path("log"))] == [
        "succeeded"
    ]
    assert to_multiset(box.read(target)) == to_multiset([(1,)])
