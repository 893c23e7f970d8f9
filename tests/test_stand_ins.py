"""Tests for the stand-ins that emulate database tables and collections on shared storage."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from loadbay import Job, LoadError, execute
from loadbay.jobs import transfers, transfers_sql
from loadbay.jobs.stand_ins import CLOUD_HOST
from loadbay.sources.databases import StandInSource
from loadbay.targets import documents
from loadbay.targets.documents import with_deterministic_ids
from tests.comparing import assert_matches_sql, to_multiset
from tests.test_databases import ROWS, SCHEMA


@pytest.mark.parametrize(
    ("count", "distance"), [(10, 1.5), (10, float("nan")), (200_001, 1.5)]
)
def test_parallel_extract_always_reads_eight_ranges(
    spark, tmp_path, monkeypatch, count, distance
):
    pickup = expr(
        "timestamp_ntz'2020-12-01' + make_dt_interval(int(nullif(id, 3) * 89 % 800))"
    )
    trips_df = spark.range(count).withColumns(
        {"pickup_at": pickup, "distance": lit(distance)}
    )
    trips_df.write.parquet(f"{tmp_path}/taxi_trips.parquet")
    original_read = StandInSource._in_ranges
    calls = []
    monkeypatch.setattr(
        StandInSource,
        "_in_ranges",
        lambda *args: calls.append(args[-1]) or original_read(*args),
    )
    extracted_df = transfers.parallel_table_extract(spark, str(tmp_path))
    assert [len(predicates) for predicates in calls] == [8]
    assert extracted_df.count() == count and trips_df.exceptAll(extracted_df).isEmpty()


@pytest.mark.parametrize(
    ("kind", "copies", "place"),
    [
        ("postgresql", 2, "postgresql/localhost/5432/db/schema-FleetData/table-trips"),
        ("mysql", 2, "mysql/localhost/3306/db/schema-/table-Trips"),
        (
            "AwsPostgreSQL",
            1,
            f"postgresql/{CLOUD_HOST}/5432/db/schema-FleetData/table-trips",
        ),
    ],
)
def test_database_types_preserve_naming_write_mode_and_idempotency(
    spark, box, given, kind, copies, place
):
    target = box.databases.table(kind, "Trips", "db", partitionColumn="at")
    job = Job.from_file(spark, box.config(given(ROWS, SCHEMA), target))
    written = [
        execute(spark, job, load_id).written for load_id in ("one", "one", "two")
    ]
    assert written == [len(ROWS), 0, len(ROWS)]
    assert to_multiset(box.read(target)) == to_multiset(ROWS * copies)
    assert Path(box.folder.local_path(), place).is_dir()


def test_missing_schema_table_or_column_raises(box, given):
    source = given([(1,)], "id int")
    table = box.databases.table("postgresql", "t")
    with pytest.raises(LoadError, match="no schema Other"):
        box.run(source, table | {"schemaName": "Other"})
    with pytest.raises(LoadError, match="no table"):
        box.run(table, box.files("out"))
    box.run(source, table)
    with pytest.raises(LoadError, match="no table"):
        box.run(table | {"schemaName": "fleetdata"}, box.files("out"))
    with pytest.raises(LoadError, match="unknown column size"):
        box.run(given([(1,)], "size int", "other"), table)
    with pytest.raises(LoadError, match="cannot hold the nested column id"):
        box.run(
            given([(None,)], "id struct<n: int>", "nested"),
            table | {"nestedAsJson": False},
        )


def test_query_source_supports_standard_sql(box, given):
    box.run(given(ROWS, SCHEMA), box.databases.table("postgresql", "t"))
    sql = (
        """SELECT DISTINCT a."Order Note", '"' AS "mark" FROM {t} a WHERE a."id" = 10"""
    )
    assert to_multiset(
        box.copy(box.databases.query(sql, ["t"]), box.files("out"))
    ) == to_multiset([("x", '"')])


def test_join_runs_on_derby_when_configured(spark, data_dir, on_derby):
    joined_df = transfers.sql_join_source(spark, data_dir)
    assert_matches_sql(joined_df, data_dir, transfers_sql.SQL_JOIN_SOURCE)


def test_appended_documents_get_unique_ids_and_millisecond_precision(box, given):
    target = box.collection("orders")
    expected = [
        (*row[:3], row[3] and row[3].replace(microsecond=0), row[4]) for row in ROWS
    ]
    assert to_multiset(box.copy(given(ROWS, SCHEMA), target, times=2)) == to_multiset(
        expected * 2
    )
    assert box.read(target).select("_id").distinct().count() == 2 * len(ROWS)


def test_document_load_is_idempotent_with_deterministic_ids(spark, box, frame):
    df = frame(ROWS, SCHEMA)
    target = box.target(box.collection("orders"))
    for load_id in ("one", "one", "two"):
        target.write(df, load_id)
    assert (
        target.read(spark).select("_id").distinct().count()
        == target.read(spark).count()
        == 12
    )
    assert to_multiset(with_deterministic_ids(df, "one")) == to_multiset(
        with_deterministic_ids(df.repartition(5), "one")
    )


def test_id_assignment_spreads_heavily_duplicated_rows_across_partitions(
    frame, monkeypatch
):
    rows = (
        [(1, "common")] * 205
        + [(2, "two runs")] * 20
        + [(3, "one run")] * 10
        + [(None, None)]
    )
    df = frame(rows, "id int, name string")
    baseline = to_multiset(with_deterministic_ids(df, "one"))
    monkeypatch.setattr(documents, "COPIES_PER_RUN", 10)
    result_df = with_deterministic_ids(df, "one")
    assert to_multiset(result_df) == baseline and len(baseline) == len(rows)
    rows_with_partition = result_df.withColumn("task", spark_partition_id()).collect()
    assert len({row.task for row in rows_with_partition if row.id == 1}) > 2


def test_type_loss_audit_reports_systems_actually_tested(spark, given, tmp_path):
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 123456)
    for table in ("taxi_trips", "employees", "receipt_docs"):
        given(
            [(float("nan"), [timestamp])], "x double, times array<timestamp_ntz>", table
        )
    rows = transfers.connector_type_loss_audit(spark, str(tmp_path)).collect()
    results = {(row.target_system, row.column_name): row for row in rows}
    systems = {"csv", "json", "orc", "parquet", "table_stand_in", "collection_stand_in"}
    assert {system for system, _ in results} == systems
    assert results["table_stand_in", "x"].verdict == "kept"
    assert (
        results["collection_stand_in", "times"].example_returned
        == "[1969-12-31 23:59:59.123]"
    )
