"""Tests for validation, rule scoring, consistency checks and alerts, using handwritten data."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql.functions import col

from loadbay.operators import alerts, consistency, scoring
from loadbay.operators.completeness import compute_column_completeness, find_month_gaps
from loadbay.operators.dimensions import build_dimension, with_dimension_key
from loadbay.operators.profiling import profile_columns
from loadbay.plans.run_log import RunLog
from loadbay.storage import FolderTable
from tests.comparing import to_multiset

NAN = float("nan")
RULE_SCHEMA = (
    "rule_id bigint, on_table string, on_column string, rule_kind string, low_bound double, "
    "high_bound double, allowed array<string>, max_fail_percent int, severity string"
)
RUN_SCHEMA = (
    "run_id bigint, job_id bigint, started_at timestamp_ntz, finished_at timestamp_ntz, "
    "run_status string, rows_read bigint, rows_written bigint, rows_rejected bigint"
)


def test_validation_assigns_one_outcome_per_row_and_is_idempotent(
    spark, box, given, as_if_large
):
    rows = [(1, 0, 7, 10)] * 3 + [
        (1, 1, 7, 10),
        (2, 0, None, -1),
        (3, 0, 8, -1),
        (4, 0, 8, 0),
    ]
    rows += [(5, 0, 7, 1), (5, 0, 7, 2), (None, 0, 7, 1), (None, 0, 7, 1)]
    zones = given([(7,), (7,)], "zone_id int", "zones")
    quarantine = box.files("quarantine", mode="replace")
    validation = {
        "key": "id",
        "version": "revision",
        "quarantine": quarantine,
        "rules": [
            {
                "kind": "parent",
                "column": "zone",
                "parent": zones,
                "parentColumn": "zone_id",
            },
            {"kind": "range", "column": "fare", "low": 0},
            {"kind": "required", "column": "zone"},
        ],
    }
    target = box.files(
        "out", mode="replace", validation=validation, runLog=box.path("log")
    )
    source = given(rows, "id int, revision int, zone int, fare int")

    loaded = to_multiset(box.copy(source, target))
    assert to_multiset(box.copy(source, target)) == loaded
    assert loaded + to_multiset(
        box.read(quarantine).drop("outcome", "broken_rules")
    ) == to_multiset(rows)
    assert to_multiset(
        box.read(quarantine).select("id", "outcome", "broken_rules")
    ) == to_multiset(
        [
            *[(1, "repeat", [])] * 2,
            (1, "superseded", []),
            (2, "incomplete", ["fare_range", "zone_parent", "zone_required"]),
            (3, "inaccurate", ["fare_range", "zone_parent"]),
            (4, "orphan", ["zone_parent"]),
            (5, "superseded", []),
            (None, "repeat", []),
        ]
    )
    log_df = RunLog(spark, box.path("log")).read()
    assert to_multiset(
        log_df.select("rows_written", "rows_rejected", "counts.repeat")
    ) == to_multiset([(3, 8, 3)] * 2)


def test_key_only_validation_quarantines_duplicates(box, given):
    target = box.files(
        "out", validation={"key": "id", "quarantine": box.files("quarantine")}
    )
    assert box.run(given([(1,), (1,)], "id int"), target).counts() == {
        "written": 1,
        "repeat": 1,
    }


def test_non_numeric_string_violates_range_rule_without_failing_load(
    box, databases, given
):
    quarantine = databases.table("postgresql", "rejects")
    rules = [{"kind": "range", "column": "speed", "high": 70}]
    target = box.files("out", validation={"rules": rules, "quarantine": quarantine})
    assert to_multiset(
        box.copy(given([("55",), ("55 mph",)], "speed string"), target)
    ) == to_multiset([("55",)])
    assert to_multiset(box.read(quarantine)) == to_multiset(
        [("55 mph", "inaccurate", '["speed_range"]')]
    )


def test_scoring_skips_inapplicable_rules(frame):
    df = frame(
        [(1.0, "a"), (NAN, "A"), (None, None), (9.0, "")], "x double, code string"
    )
    rules = [
        (1, "t", "x", "required", None, None, None, 25, None),
        (2, "t", "x", "range", None, None, None, None, None),
        (3, "t", "x", "range", 1.0, 8.0, None, 75, None),
        (4, "t", "code", "set", None, None, ["a", None], 74, None),
        (5, "t", "code", "set", None, None, None, 100, None),
        (6, "t", "code", "range", 0.0, 1.0, None, 0, None),
        (7, "t", "X", "required", None, None, None, 0, None),
        (8, "t", "x", "unique", None, None, None, 0, None),
        (9, "other", "x", "required", None, None, None, 0, None),
    ]
    scores_df = scoring.score_tables(
        {"t": df, "unruled": df}, frame(rules, RULE_SCHEMA)
    )
    assert to_multiset(
        scores_df.select("rule_id", "failed_rows", "passed")
    ) == to_multiset(
        [(1, 1, True), (2, 2, False), (3, 3, True), (4, 3, False), (5, 4, True)]
    )


def test_quality_gate_blocks_all_rows_of_failing_partition(spark, frame, tmp_path):
    rows = [
        ("clean", 1, 1),
        ("warned", 1, None),
        ("warned", 1, 1),
        ("bad", None, 1),
        ("bad", 1, 1),
    ]
    rules = [
        (1, "t", "a", "required", None, None, None, 0, "error"),
        (2, "t", "b", "required", None, None, None, 0, None),
    ]
    target = FolderTable.open(spark, tmp_path, "delivery")
    violations_df = scoring.load_with_quality_gate(
        frame(rows, "delivery string, a int, b int"),
        frame(rules, RULE_SCHEMA).collect(),
        target,
    )
    result_df = violations_df.select("delivery", "rule_id", "held")
    assert to_multiset(result_df) == to_multiset(
        [("warned", 2, False), ("bad", 1, True)]
    )
    assert to_multiset(target.read()) == to_multiset(rows[:3])


def test_completeness_and_profiling_handle_null_nan_and_blank(frame):
    rows = [(NAN, " ", None), (NAN, "", None), (0.0, "é🚕", None), (None, None, None)]
    df = frame(rows, "x double, `a.b` string, day date")
    assert to_multiset(compute_column_completeness(df)) == to_multiset(
        [("x", 4, 3, 0.25), ("a.b", 4, 3, 0.25), ("day", 4, 4, 0.0)]
    )
    assert to_multiset(profile_columns(df)) == to_multiset(
        [
            ("x", 1, 2, 2, 0.0, 0.0, None, None, None),
            ("a.b", 1, 3, 1, None, None, None, None, 2),
            ("day", 4, 0, 0, None, None, None, None, None),
        ]
    )


def test_gaps_count_calendar_months(frame):
    days = [date(2020, 11, 30), date(2020, 11, 1), date(2021, 2, 15), date(2021, 3, 1)]
    gaps_df = find_month_gaps(
        frame([("a", day) for day in days], "s string, day date"), ["s"], "day"
    )
    assert to_multiset(gaps_df) == to_multiset(
        [("a", date(2020, 12, 1), date(2021, 1, 1), 2)]
    )


def test_reconciliation_compares_rows_as_multisets(frame):
    schema = "id int, x double"
    source_df = frame([(1, None), (2, NAN), (3, 1.0), (4, 1.0)], schema)
    target_df = frame(
        [(1, None), (2, NAN), (3, 1.0), (3, 1.0), (4, 2.0)], schema
    ).select("x", "id")
    result = consistency.reconcile(source_df, target_df)
    assert (result.source_rows, result.target_rows) == (4, 5)
    assert to_multiset(result.differences) == to_multiset(
        [
            (3, 1.0, 1, 2, "surplus"),
            (4, 1.0, 1, 0, "missing"),
            (4, 2.0, 0, 1, "surplus"),
        ]
    )
    self_comparison = consistency.reconcile(source_df, source_df)
    assert self_comparison.differences.isEmpty() and self_comparison.target_rows == 4


def test_fingerprints_detect_duplicated_missing_and_shifted_values(frame):
    schema = "part string, a int, b int"
    common_rows = [("same", 1, 2), ("same", None, None), ("doubled", 1, 1)]
    source_df = frame(
        [*common_rows, ("doubled", 2, 2), ("lost", 1, 1), ("shifted", 1, None)], schema
    )
    target_df = frame(
        [*common_rows[::-1], ("doubled", 1, 1), ("shifted", None, 1)], schema
    )
    assert to_multiset(
        consistency.compare_fingerprints(source_df, target_df, part=col("part"))
    ) == to_multiset(
        [
            ("same", 2, 2, True),
            ("doubled", 2, 2, False),
            ("lost", 1, 0, False),
            ("shifted", 1, 1, False),
        ]
    )


def test_total_check_is_exact_and_flags_incomplete_arrays_separately(frame):
    cent = Decimal("0.01")
    documents = [
        (1, 0, []),
        (2, 0, None),
        (3, cent, [cent, None]),
        (4, cent, [3 * cent, -cent]),
    ]
    df = frame(documents, "id int, total decimal(10,2), amounts array<decimal(10,2)>")
    mismatches_df = consistency.find_total_mismatches(df, "total", col("amounts"))
    assert to_multiset(
        mismatches_df.select("id", "finding", "difference")
    ) == to_multiset(
        [(2, "incomplete", None), (3, "incomplete", None), (4, "mismatch", -cent)]
    )


def test_dimension_lookup_falls_back_to_unknown_member(frame):
    zones_df = build_dimension(
        frame([(0, "north"), (1, None)], "id int, name string"), "id", "key"
    )
    facts_df = frame([(0,), (1,), (2,), (None,)], "zone int")
    keyed_df = with_dimension_key(facts_df, col("zone"), zones_df, "id", "key")
    assert to_multiset(keyed_df.join(zones_df, "key").drop("key")) == to_multiset(
        [
            (0, 0, "north"),
            (1, 1, "unknown"),
            (2, None, "unknown"),
            (None, None, "unknown"),
        ]
    )


def test_run_alerts_at_threshold_boundaries(frame):
    start = datetime(2022, 3, 13, 1, 45)
    runs = [
        (1, 1, start, start + timedelta(seconds=1800.9), "succeeded", 100, 95, 5),
        (
            2,
            1,
            start,
            start + timedelta(seconds=1801),
            "succeeded",
            2**62,
            0,
            2**62 - 1,
        ),
        (3, 1, start, None, "killed", 0, 1, 1),
        (4, 1, start, None, "succeeded", 0, None, None),
    ]
    alerts_df = alerts.run_alerts(
        frame(runs * 2, RUN_SCHEMA), max_seconds=1800, max_reject_percent=5
    )
    assert to_multiset(alerts_df.drop("job_id")) == to_multiset(
        [
            (2, "slow_run", 1801),
            (2, "many_rejects", 2**62 - 1),
            (2, "count_mismatch", 1),
            (3, "run_failed", None),
            (4, "empty_load", 0),
        ]
    )
