"""Targets for tables in a relational database or its file-backed stand-in."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from loadbay.connections.database import Database, Transaction, is_jvm_timezone_utc
from loadbay.connections.stand_in import get_schema_folder, get_table_folder
from loadbay.errors import LoadError
from loadbay.frames import Schema, ObservedMetrics, create_empty_df
from loadbay.functions.columns import column, resolve_column_names
from loadbay.functions.nested import NESTED_TYPES, serialize_to_text
from loadbay.functions.widening import widen_to_schema
from loadbay.sources.databases import RangePartitioning, create_relational_source
from loadbay.storage import FolderTable
from loadbay.targets.base import Target

DEFAULT_CONNECTIONS = 16
STAGING_ATTEMPTS = 3
LEDGER_TABLE = "loadbay_loads"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableTarget(Target):
    """Appends to or overwrites a JDBC table, creating it if it does not exist.

    Spark commits each task independently, so a failed job would leave a partial write and a retried
    task could write duplicates. Tasks therefore write to a staging table. Its row count is
    validated, and a single transaction then publishes it and records the load ID.

    With ``staged`` disabled, tasks append directly to the table, which is faster but has both risks.
    When a load creates or replaces the table, each column in ``indexes`` is indexed.
    """

    database: Database
    table: str
    replace: bool = False
    staged: bool = True
    create_schema: bool = False
    connections: int = DEFAULT_CONNECTIONS
    nested_as_json: bool = True
    indexes: Sequence[str] = ()
    read_ranges: RangePartitioning | None = None

    @property
    def takes_streams(self) -> bool:
        return self.staged and not self.replace

    def check_writable(self, spark: SparkSession, load_id: str | None = None) -> None:
        self.database.check_reachable(spark)

    def check_fits(self, df: DataFrame) -> None:
        if not self.replace and self._exists(df.sparkSession):
            self._stored_names(df)

    def has_load(self, spark: SparkSession, load_id: str) -> bool:
        if not self.database.has_table(spark, LEDGER_TABLE):
            return False
        with self.database.transaction(spark) as transaction:
            query = (
                f"SELECT 1 FROM {self.database.table(LEDGER_TABLE)} WHERE load_id = ?"
            )
            return transaction.first_row(query, self._ledger_entry(load_id)) is not None

    def write(self, df: DataFrame, load_id: str | None = None) -> dict[str, int]:
        spark, database = df.sparkSession, self.database
        df = self._storable(df)
        if "timestamp_ntz" in dict(df.dtypes).values() and not is_jvm_timezone_utc(
            spark
        ):
            logger.warning(
                "times may shift on their way to %s: run Spark in UTC", self.table
            )
        self._prepare(spark, df.schema, load_id if self.staged else None)
        if not self.staged:
            return {"written": self._send(df, self.table)}
        exists = self._exists(spark)
        is_append = exists and not self.replace
        names = self._stored_names(df) if is_append else df.columns
        with self._staged(df) as (staging, row_count), database.transaction(
            spark
        ) as transaction:
            if not is_append:
                self._swap_in(transaction, staging, exists)
            elif self._copy_in(transaction, staging, names) != row_count:
                raise LoadError("a task that Spark had given up wrote its rows late")
            if load_id:
                insert_sql = (
                    f"INSERT INTO {database.table(LEDGER_TABLE)} (load_id) VALUES (?)"
                )
                transaction.execute(insert_sql, self._ledger_entry(load_id))
        return {"written": row_count}

    def read(self, spark: SparkSession, schema: Schema | None = None) -> DataFrame:
        if schema is not None and not self._exists(spark):
            return create_empty_df(spark, schema)
        relation = self.database.table(self.table)
        return create_relational_source(self.database, relation, self.read_ranges).read(
            spark
        )

    def _exists(self, spark: SparkSession) -> bool:
        return self.database.has_table(spark, self.table)

    def _too_nested(self, df: DataFrame) -> list[StructField]:
        def is_supported(data_type: DataType) -> bool:
            if isinstance(data_type, ArrayType) and self.database.vendor.holds_arrays:
                data_type = data_type.elementType
            return not isinstance(data_type, NESTED_TYPES)

        return [f for f in df.schema if not is_supported(f.dataType)]

    def _storable(self, df: DataFrame) -> DataFrame:
        nested_fields = self._too_nested(df) if self.nested_as_json else []
        return df.withColumns(
            {
                f.name: serialize_to_text(column(f.name), f.dataType)
                for f in nested_fields
            }
        )

    def _stored_names(self, df: DataFrame) -> list[str]:
        """Resolve the DataFrame's columns to the table's column names, case-insensitively."""
        source = create_relational_source(
            self.database, self.database.table(self.table)
        )
        return resolve_column_names(source.read(df.sparkSession), df.columns)

    def _prepare(
        self, spark: SparkSession, schema: StructType, load_id: str | None
    ) -> None:
        database = self.database
        if self.create_schema and database.schema:
            with database.transaction(spark) as transaction:
                if not transaction.has_schema(database.schema):
                    transaction.execute(
                        f"CREATE SCHEMA {database.quoted(database.schema)}"
                    )
        if load_id and not database.has_table(spark, LEDGER_TABLE):
            with database.transaction(spark) as transaction:
                ledger = database.table(LEDGER_TABLE)
                transaction.execute(
                    f"CREATE TABLE {ledger} (load_id VARCHAR(255) PRIMARY KEY)"
                )
        # MySQL commits implicitly on rename, so an append with a load ID cannot publish that way.
        needs_table = not self.staged or (load_id and not self.replace)
        if needs_table and not self._exists(spark):
            self._create(spark, self.table, schema)
            with database.transaction(spark) as transaction:
                self._add_indexes(transaction, self.table)

    def _create(self, spark: SparkSession, name: str, schema: StructType) -> None:
        database = self.database
        create_empty_df(spark, schema).write.jdbc(
            database.url, database.table(name), properties=database.properties()
        )
        for statement in build_timestamp_precision_statements(database, name, schema):
            with database.transaction(spark) as transaction:
                transaction.execute(statement)

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[tuple[str, int]]:
        """Write each row exactly once to a new staging table, and yield its name and row count."""
        spark, database = df.sparkSession, self.database
        for _ in range(STAGING_ATTEMPTS):
            staging = _generate_unique_name("staging")
            try:
                self._create(spark, staging, df.schema)
                expected_count = self._send(df, staging)
                if database.row_count(spark, staging) == expected_count:
                    yield staging, expected_count
                    return
            finally:
                if database.has_table(spark, staging):
                    with database.transaction(spark) as transaction:
                        transaction.execute(f"DROP TABLE {database.table(staging)}")
        raise LoadError(
            f"retried tasks doubled rows in {STAGING_ATTEMPTS} attempts in a row"
        )

    def _send(self, df: DataFrame, table: str) -> int:
        metrics = ObservedMetrics()
        # Use repartition rather than coalesce so reading and parsing keep their full parallelism.
        observed_df = metrics.watch(df.repartition(self.connections), sent=count("*"))
        database = self.database
        observed_df.write.jdbc(
            database.url, database.table(table), "append", database.properties()
        )
        return metrics["sent"]

    def _copy_in(self, transaction: Transaction, staging: str, names: list[str]) -> int:
        database = self.database
        table = database.table(self.table)
        columns = ", ".join(map(database.quoted, names))
        select_sql = f"SELECT * FROM {database.table(staging)}"
        return transaction.execute(f"INSERT INTO {table} ({columns}) {select_sql}")

    def _swap_in(self, transaction: Transaction, staging: str, exists: bool) -> None:
        self._add_indexes(transaction, staging)
        for statement in build_swap_statements(
            self.database, staging, self.table, exists
        ):
            transaction.execute(statement)

    def _add_indexes(self, transaction: Transaction, table: str) -> None:
        database = self.database
        for name in self.indexes:
            index_spec = f"{database.table(table)} ({database.quoted(name)})"
            transaction.execute(
                f"CREATE INDEX {_generate_unique_name('index')} ON {index_spec}"
            )

    def _ledger_entry(self, load_id: str) -> str:
        return f"{self.table}/{load_id}"


class StandInTableTarget(TableTarget):
    """A file-backed ``TableTarget`` that commits all rows and the load ID atomically."""

    def check_writable(self, spark: SparkSession, load_id: str | None = None) -> None:
        has_schema = get_schema_folder(spark, self.database).exists()
        if self.database.schema and not (has_schema or self.create_schema):
            raise LoadError(f"there is no schema {self.database.schema}")

    def has_load(self, spark: SparkSession, load_id: str) -> bool:
        return self._open(spark).has_load(load_id)

    def write(self, df: DataFrame, load_id: str | None = None) -> dict[str, int]:
        self.check_writable(df.sparkSession)
        table = self._open(df.sparkSession)
        df = self._storable(df)
        if nested_fields := self._too_nested(df):
            raise LoadError(
                f"a table cannot hold the nested column {nested_fields[0].name}"
            )
        if table.exists() and not self.replace:
            df = widen_to_schema(df.toDF(*self._stored_names(df)), table.schema())
        if self.read_ranges:
            # Sorting each file acts like an index: range reads can skip pages outside their range.
            df = df.sortWithinPartitions(column(self.read_ranges.column))
        return {
            "written": (table.replace if self.replace else table.append)(df, load_id)
        }

    def _exists(self, spark: SparkSession) -> bool:
        return FolderTable(
            spark, get_table_folder(spark, self.database, self.table)
        ).exists()

    def _open(self, spark: SparkSession) -> FolderTable:
        return FolderTable.open(
            spark, get_table_folder(spark, self.database, self.table)
        )


def build_swap_statements(
    database: Database, staging: str, table: str, exists: bool
) -> list[str]:
    """Build SQL to replace ``table`` with ``staging``. One of them survives if a statement fails."""
    vendor = database.vendor
    backup = database.table(_generate_unique_name("retired"))
    names = {"old": database.table(staging), "new": database.bare_table(table)}
    if exists and vendor.swap_statement:
        return [
            vendor.swap_statement.format(retired=backup, **names),
            f"DROP TABLE {backup}",
        ]
    drop_statements = [f"DROP TABLE {database.table(table)}"] if exists else []
    return [*drop_statements, vendor.rename_statement.format(**names)]


def _generate_unique_name(purpose: str) -> str:
    return f"loadbay_{purpose}_{uuid.uuid4().hex[:16]}"


def build_timestamp_precision_statements(
    database: Database, table: str, schema: StructType
) -> list[str]:
    """Build SQL to widen timestamp columns that Spark creates without fractional seconds."""
    microsecond_types = database.vendor.microsecond_types
    return [
        f"ALTER TABLE {database.table(table)} "
        f"MODIFY {database.quoted(f.name)} {microsecond_types[f.dataType.simpleString()]}"
        for f in schema
        if f.dataType.simpleString() in microsecond_types
    ]
