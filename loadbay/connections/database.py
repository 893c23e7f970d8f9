"""JDBC connections, identifier quoting, and direct execution of SQL that Spark cannot issue."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from loadbay.connections import CLOUD_POSTGRESQL, MYSQL
from loadbay.errors import ConfigError, LoadError
from loadbay.settings import Settings

JDBC_BATCH_SIZE = "10000"


@dataclass(frozen=True)
class JdbcDialect:
    """Driver settings and SQL syntax for a database engine."""

    jdbc_class: str
    package: str
    port: int | None
    quote_mark: str
    fold_case: Callable[[str], str]
    rename_statement: str
    properties: Mapping[str, str]
    holds_arrays: bool = False
    # Single-statement table swap for engines that implicitly commit on every DROP or RENAME.
    swap_statement: str | None = None
    microsecond_types: Mapping[str, str] = field(default_factory=dict)


# Keyed by JDBC URL scheme. The properties enable streaming reads and batched writes,
# and prevent MySQL from shifting timestamps between time zones.
JDBC_DIALECTS = {
    "postgresql": JdbcDialect(
        jdbc_class="org.postgresql.Driver",
        package="org.postgresql:postgresql",
        port=5432,
        quote_mark='"',
        fold_case=str.lower,
        rename_statement="ALTER TABLE {old} RENAME TO {new}",
        properties={"reWriteBatchedInserts": "true"},
        holds_arrays=True,
    ),
    "mysql": JdbcDialect(
        jdbc_class="com.mysql.cj.jdbc.Driver",
        package="com.mysql:mysql-connector-j",
        port=3306,
        quote_mark="`",
        fold_case=str,
        rename_statement="RENAME TABLE {old} TO {new}",
        swap_statement="RENAME TABLE {new} TO {retired}, {old} TO {new}",
        properties={
            "rewriteBatchedStatements": "true",
            "useCursorFetch": "true",
            "connectionTimeZone": "+00:00",
            "forceConnectionTimeZoneToSession": "true",
        },
        microsecond_types={
            "timestamp_ntz": "DATETIME(6)",
            "timestamp": "TIMESTAMP(6) NULL",
        },
    ),
    # Derby stores Spark strings as CLOBs, which it cannot compare.
    "derby": JdbcDialect(
        jdbc_class="org.apache.derby.jdbc.EmbeddedDriver",
        package="org.apache.derby:derbytools",
        port=None,
        quote_mark='"',
        fold_case=str.upper,
        rename_statement="RENAME TABLE {old} TO {new}",
        properties={"pushDownPredicate": "false"},
    ),
}


@dataclass(frozen=True)
class Database:
    """Connection details for a database and schema. ``url`` is None if a cloud host is not set.

    If ``stand_in_folder`` is set, no server is contacted: each table is stored there as a
    directory of Parquet files, nested by host, database and schema.
    """

    vendor: JdbcDialect
    url: str | None = field(repr=False)
    user: str
    password: str = field(repr=False)
    schema: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    stand_in_folder: str | None = None

    @classmethod
    def from_settings(cls, settings: Settings, connection_type: str) -> Database:
        scheme = "mysql" if connection_type == MYSQL else "postgresql"
        if "url" in settings:
            url = settings.text("url")
            settings.findings.secrets.update(re.findall("(?i)password=([^&;]+)", url))
            scheme = url.removeprefix("jdbc:").partition(":")[0]
            if scheme not in JDBC_DIALECTS:
                raise settings.error(
                    f"url must be a JDBC URL for one of {', '.join(JDBC_DIALECTS)}"
                )
        else:
            url = _build_jdbc_url(settings, connection_type, scheme)
        has_schema = connection_type != MYSQL and "query" not in settings
        return cls(
            vendor=JDBC_DIALECTS[scheme],
            url=url,
            user=settings.text("userName"),
            password=settings.password(),
            schema=settings.text("schemaName") if has_schema else None,
            options=settings.mapping("options"),
            stand_in_folder=settings.text("standInFolder", None),
        )

    def quoted(self, name: str) -> str:
        quote_char = self.vendor.quote_mark
        return quote_char + name.replace(quote_char, quote_char * 2) + quote_char

    def stored_name(self, name: str) -> str:
        """Return a table's name in the catalog, case-folding simple identifiers as if unquoted."""
        return (
            self.vendor.fold_case(name)
            if re.fullmatch("[A-Za-z_][A-Za-z0-9_]*", name)
            else name
        )

    def bare_table(self, name: str) -> str:
        return self.quoted(self.stored_name(name))

    def table(self, name: str) -> str:
        """Return the quoted, schema-qualified table name. The schema's case is preserved."""
        return (
            f"{self.quoted(self.schema)}." if self.schema else ""
        ) + self.bare_table(name)

    def properties(self) -> dict[str, str]:
        """Return the connection properties for Spark's JDBC reader and writer."""
        return {
            "driver": self.vendor.jdbc_class,
            "user": self.user,
            "password": self.password,
            "fetchsize": JDBC_BATCH_SIZE,
            "batchsize": JDBC_BATCH_SIZE,
            "preferTimestampNTZ": "true",
            **self.vendor.properties,
            **self.options,
        }

    def address(self) -> str:
        """Return the JDBC URL without its parameters, which may contain a password."""
        if self.url is None:
            raise ConfigError(
                f"a target of kind {CLOUD_POSTGRESQL} needs a host, or PGHOST"
            )
        return re.split("[?;]", self.url)[0]

    def check_reachable(self, spark: SparkSession) -> None:
        """Raise a clear error if the host is not configured or the JDBC driver JAR is missing."""
        self._jdbc_class(spark)

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[Transaction]:
        """Open a transaction that commits on success and rolls back on any exception."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.properties().items():
            properties.setProperty(name, value)
        connection = self._jdbc_class(spark).newInstance().connect(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield Transaction(connection)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def has_table(self, spark: SparkSession, name: str) -> bool:
        try:
            with self.transaction(spark) as transaction:
                transaction.first_row(f"SELECT 1 FROM {self.table(name)} WHERE 1 = 0")
        except Py4JJavaError as error:
            if _is_undefined_object_error(error):
                return False
            raise
        return True

    def row_count(self, spark: SparkSession, name: str) -> int:
        with self.transaction(spark) as transaction:
            return int(
                transaction.first_row(f"SELECT COUNT(*) FROM {self.table(name)}")[0]
            )

    def _jdbc_class(self, spark: SparkSession):
        self.address()
        class_loader = (
            spark._jvm.java.lang.Thread.currentThread().getContextClassLoader()
        )
        try:
            return class_loader.loadClass(self.vendor.jdbc_class)
        except Py4JJavaError:
            raise LoadError(
                f"start Spark with the package {self.vendor.package}"
            ) from None


class Transaction:
    """Executes statements on a single JDBC connection. Not used to transfer table data."""

    def __init__(self, connection) -> None:
        self._connection = connection

    def execute(self, sql: str, *params: str) -> int:
        """Execute a statement and return the number of affected rows."""
        with self._statement(sql, params) as statement:
            return statement.executeLargeUpdate()

    def first_row(self, sql: str, *params: str) -> list[str | None] | None:
        with self._statement(sql, params) as statement:
            result_set = statement.executeQuery()
            column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
            return (
                [result_set.getString(i) for i in column_indexes]
                if result_set.next()
                else None
            )

    def has_schema(self, name: str) -> bool:
        schemas = self._connection.getMetaData().getSchemas()
        try:
            while schemas.next():
                if schemas.getString(1) == name:
                    return True
            return False
        finally:
            schemas.close()

    @contextmanager
    def _statement(self, sql: str, params: tuple[str, ...]):
        statement = self._connection.prepareStatement(sql)
        try:
            for index, value in enumerate(params, start=1):
                statement.setString(index, value)
            yield statement
        finally:
            statement.close()


def is_jvm_timezone_utc(spark: SparkSession) -> bool:
    """Return whether the JVM's default time zone is UTC.

    JDBC converts wall-clock timestamps using the JVM time zone, not the session time zone.
    """
    jvm_timezone = spark._jvm.java.util.TimeZone.getDefault()
    return jvm_timezone.hasSameRules(spark._jvm.java.util.TimeZone.getTimeZone("UTC"))


def _build_jdbc_url(
    settings: Settings, connection_type: str, scheme: str
) -> str | None:
    # Every load overwrites a cloud table, so its host must never default to localhost.
    default_host = (
        os.environ.get("PGHOST") if connection_type == CLOUD_POSTGRESQL else "localhost"
    )
    host = (
        settings.text("host", None)
        or settings.text("serverDetails", None)
        or default_host
    )
    port = settings.whole("port", JDBC_DIALECTS[scheme].port, minimum=1)
    database_name = quote(settings.text("dataBaseName"), safe="")
    return f"jdbc:{scheme}://{host}:{port}/{database_name}" if host else None


# SQLSTATE codes for an undefined table or schema in PostgreSQL, MySQL and Derby.
_UNDEFINED_OBJECT_SQL_STATES = ("42P01", "3F000", "42S02", "42X05", "42Y07")


def _is_undefined_object_error(error: Py4JJavaError) -> bool:
    cause = error.java_exception
    return (
        "getSQLState" in dir(cause)
        and cause.getSQLState() in _UNDEFINED_OBJECT_SQL_STATES
    )
