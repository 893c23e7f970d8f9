"""Tests for the target audit's change detection and storage usage."""

from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql.functions import col, lit, reverse

from loadbay.jobs import transfers
from loadbay.jobs.sandbox import OUTPUT_FOLDER_CONF, Sandbox
from loadbay.plans import audit
from loadbay.storage import materialize
from loadbay.targets import Target
from tests.comparing import to_multiset


class TransformingTarget(Target):
    """Fake target that applies a transformation to the written DataFrame on read."""

    def __init__(self, transform):
        self._alter = transform

    def write(self, df, load_id=None):
        self._rows = df
        return {"written": df.count()}

    def read(self, spark, schema=None):
        return self._alter(self._rows)


def changes(df, transform):
    audit_df = audit.audit_targets(
        df, {"altering": lambda: TransformingTarget(transform)}
    )
    changed_df = audit_df.filter("verdict != 'kept'")
    return to_multiset(
        changed_df.select(
            "column_name", "changed_rows", "example_sent", "example_returned"
        )
    )


def test_each_copy_is_compressed_and_deleted_before_the_next(
    spark, given, tmp_path, monkeypatch
):
    files_by_table = {
        table: [] for table in ("taxi_trips", "employees", "receipt_docs")
    }
    for table in files_by_table:
        given([(1, ["a"])], f"{table} int, tags array<string>", table)
    original_changes = audit._changes

    def spy_changes(sent_df, returned_df, fields):
        previous_files = files_by_table[fields[0].name]
        assert not any(file.exists() for file in previous_files)
        previous_files.append(Path(urlparse(returned_df.inputFiles()[0]).path))
        return original_changes(sent_df, returned_df, fields)

    monkeypatch.setattr(audit, "_changes", spy_changes)
    assert (
        transfers.connector_type_loss_audit(spark, str(tmp_path)).count() == 3 * 6 * 2
    )
    for files in files_by_table.values():
        assert [file.suffix for file in files] == [
            ".gz",
            ".gz",
            ".orc",
            *[".parquet"] * 3,
        ]
        assert not any(file.exists() for file in files)


def test_configured_output_folder_retains_temporary_files(spark, tmp_path):
    spark.conf.set(OUTPUT_FOLDER_CONF, str(tmp_path))
    try:
        with Sandbox(spark, str(tmp_path)).throwaway() as sandbox:
            (sandbox.folder / "copy").write_text("rows")
    finally:
        spark.conf.unset(OUTPUT_FOLDER_CONF)
    assert (tmp_path / "copy").read_text() == "rows"


def test_unchanged_columns_are_pruned_from_join(spark, capsys):
    sent_df = materialize(
        spark.range(2000).selectExpr(f"id AS {audit.ROW_ID}", "id", "-id AS intact")
    )
    changes_df = audit._changes(
        sent_df, sent_df.withColumn("id", col("id") * 2), sent_df.schema.fields[1:]
    )
    assert to_multiset(changes_df) == to_multiset([("id", 1999, "1", "2")])
    changes_df.explain()
    assert "intact" not in capsys.readouterr().out


def test_detects_moved_nulls_and_swapped_values(frame):
    df = frame(
        [(1, [None, "a"], []), (2, ["b"], None)],
        "id int, x array<string>, y array<int>",
    )
    replacements = {
        "id": 3 - col("id"),
        "x": reverse("x"),
        "y": lit(None).cast("array<int>"),
    }
    assert changes(
        df.coalesce(1), lambda stored_df: stored_df.withColumns(replacements)
    ) == to_multiset(
        [("id", 2, "1", "2"), ("x", 1, "[null, a]", "[a, null]"), ("y", 1, "[]", None)]
    )


def test_detects_missing_rows_and_duplicated_corrupt_rows(frame):
    df = frame([(1, None), (2, "b")], "id int, `a.b` string")
    assert changes(df, lambda stored_df: stored_df.filter("id = 2")) == to_multiset(
        [("id", 1, "1", None)]
    )

    def append_corrupt_row_twice(stored_df):
        corrupt_df = stored_df.filter("id = 2").withColumn("a.b", lit("c"))
        return stored_df.union(corrupt_df).union(corrupt_df)

    assert changes(df, append_corrupt_row_twice) == to_multiset([("a.b", 2, "b", "c")])
