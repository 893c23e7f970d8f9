"""Tests for streaming jobs and reports, including restarts after a failure between writes."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Row

from loadbay import ConfigError, stream_job
from loadbay.plans.run_log import RunLog
from loadbay.storage import FolderTable
from loadbay.streaming.reports import (
    FailureWindows,
    OverdueFiles,
    PriceJumps,
    RuleViolations,
    ZoneRevenue,
)
from loadbay.targets.databases import TableTarget
from tests.comparing import to_multiset
from tests.failing import InjectedFailure, stopping_at

TRIP_SCHEMA = (
    "trip_id int, revision int, pickup_at timestamp_ntz, pickup_zone_id int, "
    "total_amount decimal(10,2)"
)


@pytest.mark.parametrize("stop", [(TableTarget, "write"), (RunLog, "_append")])
def test_replayed_batch_writes_each_record_exactly_once(box, databases, tmp_path, stop):
    quarantine = box.files("quarantine", mode="append")
    source = box.files(
        "", "csv", filePath=str(tmp_path), schema="n int", quarantine=quarantine
    )
    target = databases.table("postgresql", "numbers", runLog=box.path("log"))

    # The malformed lines are synthetic test data.
    (tmp_path / "first.csv").write_text("n\n1\n1\none\n")
    with stopping_at(*stop), pytest.raises(StreamingQueryException):
        box.run_stream(source, target)
    (tmp_path / "second.csv").write_text("n\n2\n2,2\n")
    box.run_stream(source, target)
    box.run_stream(source, target)

    assert to_multiset(box.read(target)) == to_multiset([(1,), (1,), (2,)])
    assert to_multiset(
        box.read(quarantine).select("line_no", "raw_line")
    ) == to_multiset([(4, "one"), (3, "2,2")])


def test_running_stream_processes_one_file_per_micro_batch(spark, box, tmp_path):
    settings = {"schema": "id int", "options": {"maxFilesPerTrigger": 1}}
    source = box.files("", "json", filePath=str(tmp_path), **settings)
    target = box.files(
        "out",
        mode="appendNew",
        key="id",
        checkpoint=box.path("checkpoint"),
        runLog=box.run_log,
    )
    (tmp_path / "a.json").write_text('{"id": 1}\n{"id": 2}\n')
    (tmp_path / "b.json").write_text('{"id": 2}\n{"id": 3}\n')
    query = stream_job(spark, box.config(source, target), every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert to_multiset(box.read(target)) == to_multiset([(1,), (2,), (3,)])
    log_df = RunLog(spark, box.run_log).read()
    assert to_multiset(log_df.select("rows_written", "counts.skipped")) == to_multiset(
        [(2, 0), (1, 1)]
    )


@pytest.mark.parametrize(
    ("source_settings", "target_settings", "message"),
    [
        ({"schema": None}, {}, "needs a schema"),
        ({}, {"mode": "create"}, "a stream writes to"),
        ({}, {"steps": [{"step": "distinct"}]}, "cannot run in a stream"),
    ],
)
def test_unsupported_streaming_config_is_rejected(
    box, source_settings, target_settings, message
):
    source = box.files("landing", schema="n int") | source_settings
    with pytest.raises(ConfigError, match=message):
        box.run_stream(source, box.files("out", mode="append") | target_settings)


def update_with_injected_failure(report, batch_df, load_id, write_no):
    with stopping_at(FolderTable, "_load", write_no), pytest.raises(InjectedFailure):
        report.update(batch_df, load_id)
    report.update(batch_df, load_id)
    report.update(batch_df, load_id)


def test_trip_correction_retracts_previous_revenue(spark, box, frame):
    zones_df = frame([(1, "Airport")], "zone_id int, zone_name string")
    report = ZoneRevenue(box.path("state"), box.path("report"), zones_df)
    march = datetime(2021, 3, 14, 2, 30)
    june = datetime(2021, 6, 1, 9, 59)
    first_batch = [(1, 0, june, 1, 10), (2, 1, march, 1, None), (3, 0, march, 1, 5)]
    report.update(frame(first_batch, TRIP_SCHEMA), "first")
    second_batch = [
        (1, 1, march, 2, 7),
        (2, 0, june, 1, 99),
        (3, 1, None, 1, 5),
        first_batch[1],
    ]
    update_with_injected_failure(
        report, frame(second_batch, TRIP_SCHEMA), "second", write_no=2
    )
    report.update(frame([(1, 2, march, 2, -8), first_batch[0]], TRIP_SCHEMA), "third")

    hour = datetime(2021, 3, 14, 2)
    assert to_multiset(report.read(spark)) == to_multiset(
        [(hour, 1, "Airport", 1, 0), (hour, 2, None, 1, -8)]
    )


def test_late_successes_retract_failure_alerts(spark, box, frame):
    def make_runs(run_ids, hour, status):
        rows = [(run_id, datetime(2022, 2, 1, hour), status) for run_id in run_ids]
        return frame(rows, "run_id int, started_at timestamp_ntz, run_status string")

    alerts = FailureWindows(box.path("state"), box.path("alerts"), 3, 3, 25)
    alerts.update(make_runs([1, 2, 3, 3], 0, "killed"), "first")
    assert alerts.read(spark).count() == 3
    late_df = make_runs(range(4, 13), 1, None).union(make_runs([1], 0, "killed"))
    update_with_injected_failure(alerts, late_df, "second", write_no=3)
    window = (datetime(2022, 1, 31, 22), datetime(2022, 2, 1, 1))
    assert to_multiset(alerts.read(spark)) == to_multiset([(*window, 3, 3)])


def test_price_correction_updates_alerts_for_same_and_next_month(spark, box, frame):
    def make_prices(*entries):
        rows = [
            (price_id, "s", "p", date(2022, month, 9), Decimal(price))
            for price_id, month, price in entries
        ]
        schema = "price_id int, store_code string, sku string, price_month date, price decimal(8,2)"
        return frame(rows, schema)

    def get_price_jumps():
        return sorted(
            (r.price_month.month, r.direction) for r in alerts.read(spark).collect()
        )

    alerts = PriceJumps(box.path("state"), box.path("alerts"), min_percent=15)
    alerts.update(
        make_prices((1, 1, "1.00"), (2, 2, "1.15"), (3, 3, "1.15"), (4, 5, "9.00")),
        "first",
    )
    assert get_price_jumps() == [(2, "up")]
    update_with_injected_failure(
        alerts, make_prices((5, 2, "1.00"), (6, 2, "0.00")), "second", write_no=2
    )
    assert get_price_jumps() == [(3, "up")]


@pytest.mark.parametrize("kind", ["mongodb", "csv", "json"])
@pytest.mark.parametrize("stop", [(FolderTable, "_publish"), (RunLog, "_append")])
def test_replayed_batch_does_not_duplicate_documents_or_lines(box, given, kind, stop):
    rows = [(1, ""), (1, ""), (2, None), (3, ' a,"b"\n')]
    schema = "n int, note string"
    source = given(rows, schema) | {"schema": schema}
    sink = (
        box.collection("out")
        if kind == "mongodb"
        else box.files("out", kind, mode="append")
    )
    target = sink | {"runLog": box.run_log}
    with stopping_at(*stop), pytest.raises(StreamingQueryException):
        box.run_stream(source, target)
    box.run_stream(source, target)
    assert to_multiset(box.read(target, schema)) == to_multiset(rows)


def test_late_arrivals_add_update_and_retract_overdue_alerts(spark, box, frame):
    start = datetime(2022, 1, 28)

    def make_arrivals(sender, hours_by_name):
        rows = [
            (sender, str(n), start + timedelta(hours=h))
            for n, h in hours_by_name.items()
        ]
        return frame(rows, "sender string, file_name string, arrived_at timestamp_ntz")

    def get_alert_hour_offsets():
        times = (
            alerts.read(spark)
            .select("last_arrived_at", "due_at", "resumed_at")
            .collect()
        )
        return sorted(
            tuple(t and (t - start) / timedelta(hours=1) for t in row) for row in times
        )

    alerts = OverdueFiles(box.path("state"), box.path("alerts"), gaps=7, patience=1.5)
    alerts.update(
        make_arrivals("a", {n: 10 * n for n in range(8)}).union(
            make_arrivals("b", {0: 85})
        ),
        "1",
    )
    assert get_alert_hour_offsets() == []
    alerts.update(make_arrivals("b", {0: 86}), "2")
    assert get_alert_hour_offsets() == [(70, 85, None)]
    update_with_injected_failure(
        alerts, make_arrivals("a", {7: 80, 8: 100}), "3", write_no=3
    )
    assert get_alert_hour_offsets() == [(70, 85, 100)]
    alerts.update(make_arrivals("a", {8: 84}), "4")
    alerts.update(make_arrivals("a", {}), "5")
    assert get_alert_hour_offsets() == [(84, 99, None)]


def test_rule_violation_is_retracted_when_failure_rate_drops_to_threshold(
    spark, box, frame
):
    rule = Row(
        rule_id=1,
        on_table="trips",
        on_column="fare",
        rule_kind="required",
        max_fail_percent=25,
        severity="error",
    )
    report = RuleViolations(
        box.path("state"), box.path("alerts"), [rule], time_column="at"
    )
    schema = "at timestamp_ntz, fare int"
    snapshots = []
    for fares in ([None, 1, 1], [1]):
        batch_df = frame([(datetime(2022, 3, 9), fare) for fare in fares], schema)
        batch_df.write.parquet(box.path("landing"), mode="append")
        stream_df = spark.readStream.schema(schema).parquet(box.path("landing"))
        report.follow(stream_df).awaitTermination()
        snapshots.append(report.read(spark).collect())
    assert snapshots == [[(date(2022, 3, 1), 1, "error", 3, 1)], []]
