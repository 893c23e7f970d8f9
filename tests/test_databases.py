"""Tests for JDBC sources and targets, run against embedded Derby."""

from datetime import date, datetime
from decimal import Decimal
from itertools import count

import pytest
from pyspark.sql.functions import col, raise_error, when

from loadbay import Job, LoadError, execute
from loadbay.connections.database import Transaction
from loadbay.plans.audit import audit_targets
from loadbay.targets.databases import TableTarget, build_swap_statements
from tests.comparing import to_multiset
from tests.failing import InjectedFailure, stopping_at

SCHEMA = (
    "id bigint, `Order Note` string, cost decimal(12,2), at timestamp_ntz, day date"
)
ROWS = [
    (-5, "", Decimal("0.10"), datetime(2021, 3, 14, 2, 30, 0, 1), date(2001, 1, 1)),
    (0, " NULL\r\n🚕" * 9000, Decimal("-7.00"), datetime(2021, 1, 1), date(2021, 1, 1)),
    (10, "x", Decimal("5.00"), datetime(2022, 1, 1), date(2022, 1, 1)),
    (10, "x", Decimal("5.00"), datetime(2022, 1, 1), date(2022, 1, 1)),
    (2**62, "y", Decimal("9.99"), datetime(2030, 1, 1), date(2030, 1, 1)),
    (None, None, None, None, None),
]


def count_tables(spark, target):
    with target.database.transaction(spark) as transaction:
        count_query = "SELECT COUNT(*) FROM SYS.SYSTABLES WHERE TABLETYPE = 'T'"
        return int(transaction.first_row(count_query)[0])


@pytest.mark.parametrize(
    ("kind", "copies"), [("postgresql", 2), ("mysql", 2), ("AwsPostgreSQL", 1)]
)
def test_rerun_appends_except_for_cloud_target(
    spark, box, databases, given, kind, copies
):
    target = databases.table(kind, "order", indexes="id")
    assert to_multiset(box.copy(given(ROWS, SCHEMA), target, times=2)) == to_multiset(
        ROWS * copies
    )
    assert count_tables(spark, box.target(target)) == 1


def test_append_works_with_staging_disabled(box, databases, given, monkeypatch):
    monkeypatch.delattr(TableTarget, "_staged")
    target = databases.table("postgresql", "t", staged=False)
    assert to_multiset(box.copy(given(ROWS, SCHEMA), target, times=2)) == to_multiset(
        ROWS * 2
    )


def test_write_matches_existing_table_columns_by_name(spark, box, databases, frame):
    target = box.target(databases.table("mysql", "people"))
    with target.database.transaction(spark) as transaction:
        transaction.execute(
            "CREATE TABLE people (id BIGINT, age INT DEFAULT 7, name VARCHAR(9))"
        )
    target.write(frame([("a", 1), (None, 2)], "Name string, id int"))
    assert to_multiset(target.read(spark)) == to_multiset([(1, 7, "a"), (2, 7, None)])


def test_overwrite_ignores_existing_table_schema(box, databases, given):
    target = databases.table("AwsPostgreSQL", "t")
    box.run(given([(True,)], "flag boolean", "earlier"), target)
    assert to_multiset(box.copy(given(ROWS, SCHEMA), target)) == to_multiset(ROWS)


def test_partitioned_read_returns_each_row_exactly_once(spark, box, databases, given):
    table = databases.table("postgresql", "t")
    box.run(given(ROWS, SCHEMA), table)
    date_bounds = {"lowerBound": "2021-01-01", "upperBound": "2023-01-01"}
    for options, expected_partitions in [
        (
            {
                "partitionColumn": "ID",
                "lowerBound": 0,
                "upperBound": 20,
                "numPartitions": 4,
            },
            4,
        ),
        ({"partitionColumn": "id", "lowerBound": 10, "upperBound": 10}, 2),
        ({"partitionColumn": "id", "cutPoints": [10, 0, 10]}, 3),
        ({"partitionColumn": "id", "numPartitions": 1}, 1),
        ({"partitionColumn": "cost"}, 8),
        ({"partitionColumn": "at"}, 8),
        ({"partitionColumn": "at", **date_bounds}, 8),
        ({"partitionColumn": "day", **date_bounds}, 8),
    ]:
        df = Job.from_file(
            spark, box.config(table | options, box.files("out"))
        ).source.read(spark)
        assert (to_multiset(df), df.rdd.getNumPartitions()) == (
            to_multiset(ROWS),
            expected_partitions,
        ), options


def test_query_is_pushed_down_to_database(box, databases, given):
    table = databases.table("postgresql", "t")
    box.run(given(ROWS, SCHEMA), table)
    query = 'SELECT "id", COUNT(*) AS "n" FROM {t} GROUP BY "id" HAVING COUNT(*) > 1'
    assert to_multiset(
        box.copy(databases.query(query, {"t": table}), box.files("out"))
    ) == to_multiset([(10, 2)])


def test_nested_values_are_serialized_as_json(box, databases, given):
    source = given([(1, ["a", None])], "id int, tags array<string>")
    assert to_multiset(box.copy(source, databases.table("mysql", "t"))) == to_multiset(
        [(1, '["a",null]')]
    )


@pytest.mark.parametrize("kind", ["postgresql", "AwsPostgreSQL"])
def test_write_is_atomic_on_task_failure(spark, box, databases, kind):
    target = box.target(databases.table(kind, "t"))
    target.write(spark.range(3))
    failing_expr = when(col("id") == 99, raise_error("made-up failure")).otherwise(
        col("id")
    )
    with pytest.raises(Exception, match="made-up failure"):
        target.write(spark.range(100, numPartitions=4).select(failing_expr.alias("id")))
    assert target.read(spark).count() == 3
    assert count_tables(spark, target) == 1


@pytest.mark.parametrize("spoiled_attempts", [1, 3])
def test_duplicates_from_task_retry_are_never_published(
    spark, box, databases, monkeypatch, spoiled_attempts
):
    original_send, attempts = TableTarget._send, []

    def send_with_duplicates(target, df, staging):
        attempts.append(staging)
        if len(attempts) <= spoiled_attempts:
            original_send(target, df.limit(2), staging)
        return original_send(target, df, staging)

    monkeypatch.setattr(TableTarget, "_send", send_with_duplicates)
    target = box.target(databases.table("postgresql", "t"))
    if spoiled_attempts == 1:
        assert target.write(spark.range(5)) == {"written": 5}
        assert to_multiset(target.read(spark)) == to_multiset(spark.range(5))
    else:
        with pytest.raises(LoadError, match="doubled rows"):
            target.write(spark.range(5))
        assert count_tables(spark, target) == 0


def test_rows_and_load_id_are_committed_atomically(spark, box, databases, given):
    job = Job.from_file(
        spark, box.config(given(ROWS, SCHEMA), databases.table("mysql", "t"))
    )
    assert [execute(spark, job, "first").written for _ in range(2)] == [len(ROWS), 0]
    with stopping_at(Transaction, "execute", call_no=2), pytest.raises(InjectedFailure):
        execute(spark, job, "second")
    assert to_multiset(job.target.read(spark)) == to_multiset(ROWS)
    execute(spark, job, "second")
    assert to_multiset(job.target.read(spark)) == to_multiset(ROWS * 2)


def test_mysql_swaps_tables_in_one_statement(box):
    database = box.target(box.databases.table("mysql", "t")).database
    swap_sql, cleanup_sql = build_swap_statements(database, "staged", "t", exists=True)
    old_table = cleanup_sql.removeprefix("DROP TABLE ")
    assert swap_sql == f"RENAME TABLE `t` TO {old_table}, `staged` TO `t`"


def test_audit_distinguishes_refused_changed_and_retyped_columns(box, databases, frame):
    table_names = (f"t{n}" for n in count())
    target_factories = {
        "derby": lambda: box.target(databases.table("mysql", next(table_names))),
        "csv": lambda: box.target(box.files("out", "csv")),
    }
    df = frame(
        [(1, "007", float("nan")), (2, "42", 0.5)], "id bigint, code string, x double"
    )
    audit_df = audit_targets(df, target_factories).drop("source_type", "returned_type")
    assert to_multiset(audit_df.filter("verdict != 'kept'")) == to_multiset(
        [
            ("derby", "x", 0, None, None, "refused"),
            ("csv", "id", 0, None, None, "retyped"),
            ("csv", "code", 1, "007", "7", "changed"),
        ]
    )
