"""Tests for schema evolution, change data capture, as-of joins and parent-child tables."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest

from loadbay import LoadError
from loadbay.operators.consistency import find_child_count_mismatches
from loadbay.operators.csv_layouts import infer_types_per_file
from loadbay.operators.lines import LINE_SCHEMA
from loadbay.operators.nesting import build_child_table
from loadbay.operators.versions import with_version_as_of
from tests.comparing import to_multiset


def test_schema_evolution_adds_columns_and_widens_types_without_rewrite(
    spark, box, frame
):
    target = box.target(box.files("out", mode="append", evolveSchema=True))
    old_rows = [
        (2**31 - 1, Decimal("999.99"), date(2021, 3, 14), [None, {"a": None}, {"a": 1}])
    ]
    target.write(
        frame(
            old_rows, "n int, cost decimal(5,2), at date, parts array<struct<a: int>>"
        )
    )
    original_files = set(target.read(spark).inputFiles())
    new_rows = [
        (
            [{"b": "x", "A": 2**40}],
            Decimal("0.1234"),
            0.5,
            datetime(2022, 1, 1, 2),
            True,
        )
    ]
    schema = "parts array<struct<b: string, A: long>>, cost decimal(4,4), N double, at timestamp_ntz"
    target.write(frame(new_rows, f"{schema}, new boolean"))
    target.write(frame([(7,)], "n smallint"))
    for incompatible_schema in (
        "n bigint",
        "at string",
        "cost decimal(38,0)",
        "parts array<int>",
    ):
        with pytest.raises(LoadError, match="no type holds both"):
            target.write(frame([(None,)], incompatible_schema))

    old_parts = [None, (None, None), (1, None)]
    expected = [
        (2**31 - 1, Decimal("999.99"), datetime(2021, 3, 14), old_parts, None),
        (0.5, Decimal("0.1234"), datetime(2022, 1, 1, 2), [(2**40, "x")], True),
        (7, None, None, None, None),
    ]
    assert (
        to_multiset(target.read(spark))
        == to_multiset(spark.read.parquet(target.path))
        == to_multiset(expected)
    )
    assert original_files < set(target.read(spark).inputFiles())


def test_changes_mode_captures_inserts_updates_and_deletes(spark, box, frame):
    target = box.target(box.files("out", mode="changes", key="id"))
    schema = "id int, a string, b int"
    snapshots = [
        [(1, "x", None), (2, None, None), (None, "n", 0)],
        [(1, "X", 5), (2, None, None), (None, "n", 0)],
        [],
        [(2, None, None)],
        [(2, None, None)],
    ]
    for rows in snapshots:
        target.write(frame(rows, schema))
    with pytest.raises(Exception, match="occurs twice"):
        target.write(frame([(3, "a", 1), (3, "b", 1)], schema))
    assert to_multiset(target.read(spark)) == to_multiset(
        [
            *((1, key, "insert", a, b, None) for key, a, b in snapshots[0]),
            (2, 1, "update", "X", 5, "a,b"),
            *((3, key, "delete", None, None, None) for key in (1, 2, None)),
            (4, 2, "insert", None, None, None),
        ]
    )


def test_as_of_join_matches_effective_version_with_skewed_keys(frame, as_if_large):
    rng = random.Random(8)

    def generate_rows(count):
        keys = [None, *[0] * 12, 1, 2, 3]
        times = [None, *range(40)]
        return [(rng.choice(keys), rng.choice(times), i) for i in range(count)]

    facts = generate_rows(600) * 2
    versions = generate_rows(12) * 2
    schema = "key int, at int, no int"

    def get_expected_version(key, as_of):
        matches = [
            v
            for v in versions
            if None not in (key, as_of, v[1]) and v[0] == key and v[1] <= as_of
        ]
        return max(matches, default=None)

    history_df = frame(versions, schema)
    result_df = with_version_as_of(
        frame(facts, schema), "key", "at", history_df, ["at", "no"]
    )
    assert to_multiset(result_df) == to_multiset(
        (*fact, get_expected_version(*fact[:2])) for fact in facts
    )


def test_child_count_check_skips_parents_with_null_declared_count(frame):
    parents = [
        (1, 2, 1),
        (1, None, 2),
        (2, None, 1),
        (2, 2, 2),
        (3, 0, 1),
        (4, 1, 1),
        (None, 5, 1),
    ]
    children = [(1, 1), (2, 1), (2, 1), (2, None), (3, 1), (4, 1), (5, 1), (None, 1)]
    mismatches_df = find_child_count_mismatches(
        frame(parents, "id int, persons int, line int"),
        frame(children, "id int, person int"),
        key="id",
        declared="persons",
        version=["line"],
        child_id="person",
    )
    expected = [(2, 2, 1, "too_few"), (3, 0, 1, "too_many"), (5, None, 1, "no_parent")]
    assert to_multiset(mismatches_df) == to_multiset(expected)


def test_child_table_explodes_arrays_with_positions_and_preserves_null_elements(frame):
    items = [{"sku": "a", "size": {"cm": 3}}, None]
    schema = "id int, items array<struct<sku: string, size: struct<cm: int>>>, tags array<string>"
    parent_df = frame([(1, items, [None, "x"]), (2, [], None)], schema)
    child_df = build_child_table(parent_df, ["id"], "items", "no")
    assert child_df.columns == ["id", "no", "sku", "size_cm"]
    assert to_multiset(child_df) == to_multiset([(1, 1, "a", 3), (1, 2, None, None)])
    assert to_multiset(
        build_child_table(parent_df, ["id"], "tags", "no")
    ) == to_multiset([(1, 1, None), (1, 2, "x")])


def test_infers_column_types_per_file(frame):
    files = {
        "a": ["n,,day", "1,,2022-01-01", " ", "2147483648"],
        "b": ["n", "1", "1.5,extra"],
    }
    lines = [
        (name, i, line) for name in files for i, line in enumerate(files[name], start=1)
    ]
    assert to_multiset(infer_types_per_file(frame(lines, LINE_SCHEMA))) == to_multiset(
        [
            ("a", 1, "n", 2, "bigint"),
            ("a", 2, None, 0, "string"),
            ("a", 3, "day", 1, "date"),
            ("b", 1, "n", 2, "double"),
        ]
    )
