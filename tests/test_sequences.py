"""Tests for ordered per-key operators against plain Python, with a hot key spanning partitions."""

import random
import statistics
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, spark_partition_id

from loadbay import LoadError
from loadbay.operators import nesting
from loadbay.operators.nesting import nest_rows
from loadbay.operators.quantiles import compute_medians, find_outliers
from loadbay.operators.sequences import (
    find_consecutive_runs,
    with_preceding,
    with_running_total,
)
from loadbay.operators.versions import history_periods
from tests.comparing import to_multiset

SCHEMA = "key string, at int, value int"


def make_skewed_series(values, stickiness=0.0):
    """Return ordered rows grouped by key, with most rows belonging to one hot key."""
    rng = random.Random(4)
    rows_by_key, value = {}, values[0]
    for key, length in [("hot", 300), (None, 25), ("a", 1), ("b", 2), ("z", 40)]:
        rows_by_key[key] = []
        for at in range(length):
            value = value if rng.random() < stickiness else rng.choice(values)
            rows_by_key[key].append((key, at, value))
    return rows_by_key


def shuffle_rows(rows_by_key):
    rows = [row for rows in rows_by_key.values() for row in rows]
    return random.Random(5).sample(rows, len(rows))


@pytest.mark.parametrize("stretches", [1, 7, 120])
def test_preceding_values(frame, stretches):
    rows_by_key = make_skewed_series(range(1000))
    df = frame(shuffle_rows(rows_by_key), SCHEMA)
    assert to_multiset(
        with_preceding(df, ["key"], ["at"], "value", 7, stretches)
    ) == to_multiset(
        (*row, [value for _, _, value in rows[max(i - 7, 0) : i]])
        for rows in rows_by_key.values()
        for i, row in enumerate(rows)
    )


@pytest.mark.parametrize("stretches", [1, 7, 120])
def test_runs_of_equal_values(frame, stretches):
    rows_by_key = make_skewed_series([None, 1, 2], stickiness=0.8)
    expected = []
    for key, rows in rows_by_key.items():
        for value, run in groupby(rows, lambda row: row[2]):
            times = [at for _, at, _ in run]
            next_start = (times[-1] + 1,) if times[-1] + 1 < len(rows) else None
            expected.append(
                (key, value, len(times), (times[0],), (times[-1],), next_start)
            )
    runs_df = find_consecutive_runs(
        frame(shuffle_rows(rows_by_key), SCHEMA), ["key"], ["at"], ["value"], stretches
    )
    assert to_multiset(runs_df) == to_multiset(expected)


@pytest.mark.parametrize("stretches", [1, 30])
def test_running_totals(frame, stretches):
    rows_by_key = make_skewed_series(range(-3, 9))
    df = frame(shuffle_rows(rows_by_key), SCHEMA)
    assert to_multiset(
        with_running_total(df, ["key"], ["at"], col("value"), stretches)
    ) == to_multiset(
        (*row, running_total, sum(value for _, _, value in rows))
        for rows in rows_by_key.values()
        for row, running_total in zip(rows, accumulate(value for _, _, value in rows))
    )


def test_hot_key_is_spread_across_partitions(spark):
    df = spark.range(40_000).selectExpr(
        "if(id < 30000, -1, id DIV 50) AS key", "id AS at"
    )
    result_df = with_preceding(df, ["key"], ["at"], "at", 7).filter(
        size("preceding") > 0
    )
    partition_sizes_df = (
        result_df.withColumn("task", spark_partition_id()).groupBy("task").count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 8000


def test_medians(frame, as_if_large):
    rows_by_key = make_skewed_series(range(60))
    df = frame([*shuffle_rows(rows_by_key), ("z", 99, None)], SCHEMA)
    assert dict(compute_medians(df, ["key"], "value").collect()) == {
        key: statistics.median(value for _, _, value in rows)
        for key, rows in rows_by_key.items()
    }


def test_value_on_iqr_fence_is_not_an_outlier(frame, as_if_large):
    values = [10] * 10 + [20] * 10 + [-21, -20, 50, 51]
    rows = [("many", 0, value) for value in values] + [
        ("few", 0, v) for v in values[5:]
    ]
    outliers_df = find_outliers(
        frame(rows, SCHEMA), ["key"], "value", spreads=3, min_values=20
    )
    assert to_multiset(outliers_df) == to_multiset(
        [("many", 0, -21, 10, 20), ("many", 0, 51, 10, 20)]
    )


def test_nest_rows_builds_one_document_and_enforces_size_limit(frame, monkeypatch):
    df = frame([("k", at, 0) for at in (3, 1, 2)], SCHEMA)
    assert to_multiset(nest_rows(df, ["key"], ["at"], "items")) == to_multiset(
        [("k", [(1, 0), (2, 0), (3, 0)])]
    )
    monkeypatch.setattr(nesting, "MAX_DOCUMENT_BYTES", 30)
    with pytest.raises(LoadError, match="3 rows of .'k'. exceed one document"):
        nest_rows(df, ["key"], ["at"], "items")


def test_nest_rows_paginates_when_page_length_is_set(frame, as_if_large):
    rows_by_key = make_skewed_series([None, 1, 2])
    documents_df = nest_rows(
        frame(shuffle_rows(rows_by_key), SCHEMA),
        ["key"],
        ["at"],
        "items",
        page_length=40,
    )
    assert to_multiset(documents_df) == to_multiset(
        (key, start // 40 + 1, [row[1:] for row in rows[start : start + 40]])
        for key, rows in rows_by_key.items()
        for start in range(0, len(rows), 40)
    )


def test_history_skips_noop_updates_and_closes_period_on_delete(frame, as_if_large):
    changes = [
        (1, 10, 1, "insert", None),
        (1, 20, 2, "update", None),
        (1, 30, 4, "update", "b"),
        (1, 30, 3, "delete", None),
        (1, 40, 5, "delete", None),
        (1, 40, 5, "delete", None),
        (1, 50, 6, "update", "b"),
        (2, 10, 7, "delete", None),
    ]
    changes_df = frame(changes, "id int, at int, change_id int, op string, team string")
    periods_df = history_periods(
        changes_df, ["id"], "at", ["change_id"], ["team"], col("op") == "delete"
    )
    assert to_multiset(periods_df) == to_multiset(
        [
            (1, 1, None, 10, 30, False),
            (1, 2, "b", 30, 40, False),
            (1, 3, "b", 50, None, True),
        ]
    )


def test_history_tracks_columns_of_any_name(frame):
    changes_df = frame(
        [(1, 1, 5, "a"), (1, 2, 6, "a")], "id int, at int, length int, first string"
    )
    periods_df = history_periods(
        changes_df, ["id"], "at", ["at"], ["length", "first"], lit(False)
    )
    assert to_multiset(periods_df) == to_multiset(
        [(1, 1, 5, "a", 1, 2, False), (1, 2, 6, "a", 2, None, True)]
    )
