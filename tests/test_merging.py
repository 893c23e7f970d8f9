"""Tests for FolderTable load modes, including recovery from interrupted loads."""

import random
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, format_string, lit, xxhash64

from loadbay import LoadError
from loadbay.operators.key_ranges import build_range_filter
from loadbay.operators.merging import append_increment, append_new_keys, upsert
from loadbay.operators.versions import exclude_existing_keys
from loadbay.storage import FolderTable, Location, folder_table
from tests.comparing import to_multiset
from tests.failing import InjectedFailure, stopping_at

VERSION_SCHEMA = "id int, version int, month string, op string"


def get_file_mtimes(path, folder):
    return {
        (file.name, file.stat().st_mtime_ns) for file in (Path(path) / folder).iterdir()
    }


def merge(table, df):
    return upsert(table, df, ["id"], ["version"], col("op") == "delete")


def test_upsert_rewrites_only_changed_files(spark, frame, tmp_path):
    table = FolderTable.open(spark, tmp_path, "month")
    initial = [(1, 0, "01", "put"), (2, 5, "02", "put"), (3, 0, None, "put")]
    merge(table, frame([*initial, (4, 0, "a/b %20+{*}", "put")], VERSION_SCHEMA))
    original_files = get_file_mtimes(tmp_path, "month=02")

    changes = [
        (1, 1, "03", "put"),
        (2, 4, "02", "put"),
        (3, 1, "02", "put"),
        (4, 1, None, "delete"),
    ]
    assert merge(table, frame(changes, VERSION_SCHEMA)) == {
        "written": 2,
        "deleted": 1,
        "skipped": 1,
    }
    assert to_multiset(table.read()) == to_multiset(
        [changes[0], initial[1], changes[2]]
    )
    assert sorted(folder.name for folder in tmp_path.glob("month=*")) == [
        "month=02",
        "month=03",
    ]
    assert get_file_mtimes(tmp_path, "month=02") > original_files
    assert spark.read.parquet(str(tmp_path)).count() == 3


def test_upsert_recovers_from_failure_at_any_file_move(spark, frame, tmp_path):
    initial_df = frame(
        [(1, 0, "01", "put"), (2, 0, "02", "put"), (3, 0, "02", "put")], VERSION_SCHEMA
    )
    changes_df = frame([(1, 1, "02", "put"), (2, 1, None, "delete")], VERSION_SCHEMA)
    for call_no in count(1):
        path = tmp_path / str(call_no)
        FolderTable.open(spark, path, "month").append(initial_df)
        try:
            with stopping_at(Location, "move_to", call_no):
                merge(FolderTable.open(spark, path, "month"), changes_df)
            break
        except InjectedFailure:
            table = FolderTable.open(spark, path, "month")
            merge(table, changes_df)
            merge(table, initial_df)
            assert to_multiset(table.read()) == to_multiset(
                [(1, 1, "02", "put"), (3, 0, "02", "put")]
            ), call_no
    assert call_no > 5


def test_upsert_is_independent_of_arrival_order(spark, frame, tmp_path, as_if_large):
    rng = random.Random(3)
    changes = [
        (rng.choice([None, 0, 0, 0, *range(25)]), n, rng.choice("abc"), rng.choice(ops))
        for n, ops in enumerate([["put", None, "delete"]] * 90)
    ]
    latest_by_key = {change[0]: change for change in changes}
    shuffled_changes = rng.sample(changes * 2, k=180)
    table = FolderTable.open(spark, tmp_path, "month")
    for start in range(0, 180, 45):
        merge(table, frame(shuffled_changes[start : start + 45], VERSION_SCHEMA))
    assert to_multiset(table.read()) == to_multiset(
        row for row in latest_by_key.values() if row[3] != "delete"
    )


def test_only_new_keys_are_appended(spark, frame, tmp_path):
    def load_batch(rows):
        table = FolderTable.open(spark, tmp_path)
        return append_new_keys(
            table, frame(rows, "code string, no int"), ["code"], ["no"]
        )

    assert load_batch([("a", 1), ("a", 2), (None, 3)]) == {"written": 2, "skipped": 1}
    assert load_batch([("a", 9), ("A", 4), (None, 9), ("", 5)]) == {
        "written": 2,
        "skipped": 2,
    }
    assert load_batch([("A", 4)]) == {"written": 0, "skipped": 1}
    assert load_batch([]) == {"written": 0, "skipped": 0}
    assert to_multiset(FolderTable(spark, tmp_path).read()) == to_multiset(
        [("a", 2), (None, 3), ("A", 4), ("", 5)]
    )


def test_key_lookup_pushes_down_range_filter_and_prunes_columns(
    spark, tmp_path, capsys
):
    table = FolderTable.open(spark, tmp_path)
    table.append(spark.range(100).withColumn("note", lit("wide")))
    exclude_existing_keys(spark.range(95, 105), table.read(), ["id"]).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(id,95)" in plan and "note" not in plan


@pytest.mark.parametrize("call_no", [1, 2, 3])
def test_retried_incremental_load_writes_rows_exactly_once(spark, tmp_path, call_no):
    def run_load(row_count):
        source_df = spark.range(row_count, numPartitions=1)
        return append_increment(FolderTable.open(spark, tmp_path), source_df, "id")[
            "written"
        ]

    assert [run_load(0), run_load(10)] == [0, 10]
    with stopping_at(Location, "move_to", call_no), pytest.raises(InjectedFailure):
        run_load(101)
    run_load(101)
    assert run_load(101) == 0
    assert to_multiset(FolderTable(spark, tmp_path).read()) == to_multiset(
        spark.range(101)
    )


def test_incremental_job_tags_rows_with_run_number(box, given):
    target = box.files(
        "out", mode="incremental", positionColumn="AT", runColumn="run_no"
    )
    box.run(given([(1,), (2,), (2,)], "at int", "earlier"), target)
    assert (
        box.run(given([(1,), (2,), (2,), (10,)], "at int", "later"), target).written
        == 1
    )
    assert to_multiset(box.read(target)) == to_multiset(
        [(1, 1), (2, 1), (2, 1), (10, 2)]
    )


def test_watermark_is_exact_during_dst_overlap(spark, tmp_path):
    overlap_timestamp = lit("2022-11-06 01:30:00-05:00").cast("timestamp")
    df = spark.range(1).select(overlap_timestamp.alias("at"))
    results = [
        append_increment(FolderTable.open(spark, tmp_path), df, "at") for _ in range(2)
    ]
    assert results == [{"written": 1, "read": 1}, {"written": 0, "read": 0}]


def test_incremental_load_fails_on_null_in_watermark_column(spark, frame, tmp_path):
    with pytest.raises(LoadError, match="1 rows have no at"):
        append_increment(
            FolderTable.open(spark, tmp_path), frame([(1,), (None,)], "at int"), "at"
        )


def test_append_rejects_schema_or_partitioning_mismatch(spark, frame, tmp_path):
    df = frame([(1, "a")], "id int, name string")
    table = FolderTable.open(spark, tmp_path)
    table.append(df)
    table.append(df.select("name", "id"))
    with pytest.raises(LoadError, match="in the columns id"):
        table.append(frame([("1", "a")], "id string, name string"))
    with pytest.raises(LoadError, match="in another way"):
        FolderTable.open(spark, tmp_path, "name").append(df)
    assert to_multiset(table.read()) == to_multiset([(1, "a")] * 2)


def test_replace_accepts_external_parquet_and_archives_old_files(spark, tmp_path):
    path = tmp_path / "table"
    spark.range(4).write.parquet(str(path))
    original_files = {file.name for file in path.glob("part-*")}
    table = FolderTable.open(spark, path)
    assert table.replace(table.read().filter("id > 1")) == 2
    assert to_multiset(spark.read.parquet(str(path))) == to_multiset([(2,), (3,)])
    assert {file.name for file in path.glob("_replaced/*/part-*")} == original_files
    with pytest.raises(LoadError, match="more than a Parquet table"):
        FolderTable.open(spark, tmp_path).replace(spark.range(1))


def test_read_fails_until_interrupted_load_is_recovered(spark, tmp_path):
    FolderTable.open(spark, tmp_path).append(spark.range(100, numPartitions=1))
    with stopping_at(Location, "move_to", call_no=3), pytest.raises(InjectedFailure):
        FolderTable.open(spark, tmp_path).replace(spark.range(7))
    with pytest.raises(LoadError, match="unfinished"):
        FolderTable(spark, tmp_path).read()
    assert FolderTable.open(spark, tmp_path).read().count() == 7


def test_range_filter_stays_selective_with_late_numeric_keys(spark):
    batch_df = spark.range(99_000, 100_000).union(spark.range(5, 60_000, 20_000))
    assert to_multiset(
        spark.range(100_000).filter(build_range_filter(batch_df, "id"))
    ) == to_multiset(batch_df)
    sparse_df = spark.range(3000).select(xxhash64("id").alias("id"))
    assert sparse_df.filter(build_range_filter(sparse_df, "id")).count() == 3000


def test_range_filter_stays_selective_with_late_string_keys(spark, frame):
    code = format_string("gateway-%05d", "id").alias("code")
    batch_df = (
        spark.range(99_000, 100_000).union(spark.range(5, 60_000, 20_000)).select(code)
    )
    existing_df = spark.range(100_000).select(code)
    assert to_multiset(
        existing_df.filter(build_range_filter(batch_df, "code"))
    ) == to_multiset(batch_df)
    rng = random.Random(3)
    fragments = ["", " ", "\0", "A", "a", "é", "\uffff", "🚕", "a" * 9]
    random_rows = [
        (None,),
        *(("".join(rng.choices(fragments, k=4)),) for _ in range(500)),
    ]
    for rows in (random_rows, [("",)], [("same",)] * 2, [(None,)], []):
        keys_df = frame(rows, "code string")
        assert to_multiset(
            keys_df.filter(build_range_filter(keys_df, "code"))
        ) == to_multiset(rows)


def test_repeated_upserts_with_late_rows_skip_unaffected_files_and_purge_old_ones(
    spark, tmp_path, session_settings, monkeypatch
):
    monkeypatch.setattr(folder_table, "SMALL_FILE_BYTES", 2000)
    session_settings({"spark.sql.files.maxRecordsPerFile": "1000"})
    initial_df = spark.range(10_000).withColumn("version", lit(0))
    upsert(FolderTable.open(spark, tmp_path), initial_df, ["id"], ["version"])
    initial_files = set(tmp_path.glob("part-*"))
    for i in range(1, 21):
        keys_df = spark.range(10_000 + i * 10, 10_010 + i * 10).union(
            spark.range(i, i + 1)
        )
        table = FolderTable.open(spark, tmp_path, keep_replaced=2)
        upsert(table, keys_df.withColumn("version", lit(i)), ["id"], ["version"])
    assert (
        len(initial_files) == 10
        and len(initial_files - set(tmp_path.glob("part-*"))) == 1
    )
    assert len(list(tmp_path.glob("part-*"))) < 20
    replaced = {file.name for file in tmp_path.glob("_replaced/*/part-*")}
    assert (
        len(replaced) == 3
        and len(replaced & {file.name for file in initial_files}) == 1
    )
    assert table.read().agg(F.count("*"), count_if(col("version") > 0)).first() == (
        10_200,
        220,
    )
