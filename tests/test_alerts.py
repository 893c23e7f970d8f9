"""Tests for alert thresholds on synthetic runs and for row counts in the loadbay run log."""

import json
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from loadbay.operators import alerts
from loadbay.operators.catalog import compute_run_waves
from loadbay.operators.graphs import compute_reachability
from loadbay.plans.run_log import RunLog
from loadbay.targets.folders import AppendTarget
from tests.comparing import to_multiset

START = datetime(2022, 3, 12)
RUN_SCHEMA = (
    "run_id int, job_id int, started_at timestamp_ntz, finished_at timestamp_ntz, "
    "run_status string, rows_read bigint"
)
STATUS = {"s": "succeeded", "f": "failed", "k": "killed", "r": "running", "-": None}


def timestamp_at_hour(hour):
    return START + timedelta(hours=hour)


def make_job_runs(job_id, status_codes, rows_read=()):
    counts = dict(enumerate(rows_read))
    return [
        (
            100 * job_id + n,
            job_id,
            timestamp_at_hour(n),
            timestamp_at_hour(n),
            STATUS[code],
            counts.get(n),
        )
        for n, code in enumerate(status_codes)
    ]


def test_killed_run_neither_ends_nor_extends_failure_streak(frame):
    runs_df = frame(
        2 * (make_job_runs(1, "ffk-fsffkf") + make_job_runs(2, "ffkks")), RUN_SCHEMA
    )
    expected = [
        (100, 1, 3, timestamp_at_hour(0), timestamp_at_hour(4), timestamp_at_hour(5)),
        (106, 1, 3, timestamp_at_hour(6), timestamp_at_hour(9), None),
    ]
    assert to_multiset(
        alerts.find_failure_streaks(runs_df, min_failures=3)
    ) == to_multiset(expected)


def test_exactly_half_or_double_baseline_volume_is_not_anomalous(frame):
    baseline_counts = [1, 2, 3, 100, 500, 600, 2**62]
    runs = [
        run
        for n in (49, 50, 200, 201)
        for run in make_job_runs(n, "s" * 8, [*baseline_counts, n])
    ]
    runs += make_job_runs(1, "ssssssfs", [*baseline_counts, 0])
    anomalies_df = alerts.detect_volume_anomalies(
        frame(runs * 2, RUN_SCHEMA), history=7, factor=2
    )
    expected = [(49, 100, "drop"), (201, 100, "surge")]
    assert to_multiset(
        anomalies_df.select("rows_read", "usual_rows", "alert")
    ) == to_multiset(expected)


def test_success_exactly_48_hours_ago_is_not_stale(frame):
    runs_df = frame(
        2 * (make_job_runs(1, "fs") + make_job_runs(2, "sfk") + make_job_runs(3, "f")),
        RUN_SCHEMA,
    )
    now = lit(str(timestamp_at_hour(49))).cast("timestamp_ntz")
    stale_df = alerts.find_stale_jobs(
        frame([(n,) for n in (1, 2, 3, 4)], "job_id int"), runs_df, now, 48
    )
    never_loaded = [(3, "never_loaded", None, 1), (4, "never_loaded", None, 0)]
    assert to_multiset(stale_df) == to_multiset(
        [(2, "stale", timestamp_at_hour(0), 2), *never_loaded]
    )


def test_failure_impact_uses_only_latest_finished_run(frame):
    runs = (
        make_job_runs(1, "sfr")
        + make_job_runs(2, "fs")
        + make_job_runs(3, "k")
        + make_job_runs(5, "f")
    )
    edges = [(1, "a", "b"), (2, "b", "c"), (3, "c", "d"), (4, "c", "b"), (5, "d", None)]
    impact_df = alerts.compute_failure_impact(
        frame(runs, RUN_SCHEMA),
        frame(edges, "job_id int, upstream string, downstream string"),
    )
    expected = [(1, 101, "b", 2, 2), (3, 300, "d", 0, 0), (5, 500, None, 0, 0)]
    assert to_multiset(impact_df.drop("started_at")) == to_multiset(expected)


def test_reachability_matches_breadth_first_search(frame, as_if_large):
    rng = random.Random(4)
    edges = [(n, n + 1) for n in range(200) if n % 70] + [(300, 301), (301, 300)]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(8)]
    start_nodes = [1, 90, 150, 200, 300, 999]
    expected = []
    for start in start_nodes:
        visited, frontier, hops = {start}, {start}, 0
        while frontier := {dst for src, dst in edges if src in frontier} - visited:
            visited, hops = visited | frontier, hops + 1
        expected.append((start, len(visited) - 1, hops))
    edges_df = frame(edges, "upstream int, downstream int")
    assert to_multiset(
        compute_reachability(frame([(n,) for n in start_nodes], "n int"), edges_df)
    ) == to_multiset(expected)


def test_job_runs_after_deepest_dependency_and_cycles_have_no_wave(frame):
    def make_config(source, target):
        endpoints = {"source": source, "target": target}
        return json.dumps(
            [{"type": role, "filePath": path} for role, path in endpoints.items()]
        )

    edges = ["ab", "bc", "ac", "cd", "xy", "yx", "yz"]
    configs = [(job_id, make_config(*edge)) for job_id, edge in enumerate(edges)]
    expected = [(0, 0), (1, 1), (0, 0), (2, 2), (1, None), (1, None), (1, None)]
    waves_df = compute_run_waves(frame(configs, "job_id int, config_text string"))
    assert to_multiset(waves_df) == to_multiset(
        (job_id, *row) for job_id, row in enumerate(expected)
    )


@pytest.mark.parametrize("mode", ["appendNew", "upsert", "changes"])
def test_rerun_that_skips_all_rows_raises_no_empty_load_alert(spark, box, given, mode):
    source = given([(n, n % 2) for n in range(10)], "id int, odd int")
    steps = [{"step": "filter", "column": "odd", "equals": 1}]
    target = box.files(
        "out", mode=mode, key="id", version="odd", steps=steps, runLog=box.run_log
    )
    box.copy(source, target, times=2)
    log_df = RunLog(spark, box.run_log).read()
    counts_df = log_df.select(
        "rows_read", "rows_filtered", "rows_skipped", "rows_written"
    )
    assert to_multiset(counts_df) == to_multiset([(10, 5, 0, 5), (10, 5, 5, 0)])
    assert alerts.run_alerts(log_df, max_seconds=1800, max_reject_percent=5).isEmpty()


def test_target_that_drops_rows_raises_count_mismatch_alert(
    spark, box, given, monkeypatch
):
    original_write = AppendTarget.write
    monkeypatch.setattr(
        AppendTarget,
        "write",
        lambda target, df, _: original_write(target, df.filter("id > 2")),
    )
    source = given([(n,) for n in range(10)], "id int")
    box.run(source, box.files("out", mode="append", runLog=box.run_log))
    alerts_df = alerts.run_alerts(RunLog(spark, box.run_log).read(), 1800, 5)
    assert to_multiset(alerts_df.select("alert", "observed")) == to_multiset(
        [("count_mismatch", 3)]
    )
