"""Emulated relational database backends that provide endpoints for job configs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable
from typing import Any

from pyspark.sql import SparkSession

from loadbay.connections import CLOUD_POSTGRESQL, POSTGRESQL
from loadbay.connections.database import Database
from loadbay.connections.stand_in import get_schema_folder
from loadbay.errors import ConfigError
from loadbay.settings import Settings
from loadbay.storage import Location
from loadbay.storage.scratch import is_local_mode

# A source or target config entry, without its ``type`` key.
Endpoint = dict[str, Any]

# Selects the backend: "folders" (default) or "derby". The choice never depends on the data.
STAND_IN_CONF = "spark.loadbay.standIn"
SCHEMA_NAME = "FleetData"
CLOUD_HOST = "warehouse.example.com"


class DatabaseBackend(ABC):
    # Name of the underlying storage system.
    system: str

    def table(
        self,
        connection_type: str,
        name: str,
        database: str | None = None,
        **settings: Any,
    ) -> Endpoint:
        """Return a table endpoint. The database name defaults to the connection type."""
        table_settings = {"schemaName": SCHEMA_NAME, "tableName": name}
        return {
            **self._database(connection_type, database or connection_type),
            **table_settings,
            **settings,
        }

    def query(self, sql: str, tables: Iterable[str], **settings: Any) -> Endpoint:
        """Return a PostgreSQL query endpoint, schema-qualifying each ``{table}`` placeholder."""
        query = sql.format_map({name: f'"{SCHEMA_NAME}".{name}' for name in tables})
        return {**self._database(POSTGRESQL, POSTGRESQL), "query": query, **settings}

    @abstractmethod
    def _database(self, connection_type: str, name: str) -> Endpoint:
        """Return the connection settings for a database."""


def get_database_backend(spark: SparkSession, folder: Location) -> DatabaseBackend:
    backend_name = spark.conf.get(STAND_IN_CONF, "folders")
    if backend_name == "folders":
        return FolderDatabaseBackend(spark, folder)
    if backend_name != "derby":
        raise ConfigError(f"{STAND_IN_CONF} must be folders or derby")
    if not (is_local_mode(spark) and folder.local_path()):
        raise ConfigError("embedded Derby needs a local session and a local folder")
    return EmbeddedDatabaseBackend(spark, folder.local_path())


def build_connection_settings(connection_type: str, database: str) -> Endpoint:
    return {
        "connectionType": connection_type,
        "userName": "loader",
        "password": "",
        "dataBaseName": database,
    }


class FolderDatabaseBackend(DatabaseBackend):
    """Stores tables of any size on shared storage. Only cloud databases start without a schema."""

    system = "table_stand_in"

    def __init__(self, spark: SparkSession, folder: Location) -> None:
        self._spark = spark
        self._folder = folder

    def _database(self, connection_type: str, name: str) -> Endpoint:
        endpoint = {
            **build_connection_settings(connection_type, name),
            "standInFolder": self._folder.uri,
        }
        if connection_type == POSTGRESQL:
            settings = Settings({**endpoint, "schemaName": SCHEMA_NAME}, "database")
            get_schema_folder(
                self._spark, Database.from_settings(settings, connection_type)
            ).make_folder()
        return (
            {**endpoint, "host": CLOUD_HOST}
            if connection_type == CLOUD_POSTGRESQL
            else endpoint
        )


class EmbeddedDatabaseBackend(DatabaseBackend):
    """Runs the real JDBC code against embedded Derby, which ships with Spark and opens no port.

    Derby is only accessible in-process, does not support NaN or infinity, and requires a UTC JVM.
    """

    system = "derby"

    def __init__(self, spark: SparkSession, local_folder: str) -> None:
        self._folder = local_folder
        # Derby reads these once. Keep its log out of the working directory and limit its cache.
        properties = spark._jvm.java.lang.System.getProperties()
        properties.putIfAbsent(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        properties.putIfAbsent("derby.storage.pageCacheSize", "200")

    def _database(self, connection_type: str, name: str) -> Endpoint:
        return {
            **build_connection_settings(connection_type, name),
            "url": f"jdbc:derby:{self._folder}/{name};create=true",
        }
