"""Directory layout on shared storage for a relational database's Parquet stand-in."""

from __future__ import annotations

import re
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from loadbay.connections.database import Database
from loadbay.storage import FolderTable, Location


def get_database_folder(spark: SparkSession, database: Database) -> Location:
    """Return the database folder, e.g. ``<stand_in_folder>/postgresql/localhost/5432/sales``."""
    url_parts = re.findall("[^:/]+", database.address().removeprefix("jdbc:"))
    return Location(spark, database.stand_in_folder) / "/".join(url_parts)


def get_schema_folder(spark: SparkSession, database: Database) -> Location:
    return (
        get_database_folder(spark, database)
        / f"schema-{quote(database.schema or '', safe='')}"
    )


def get_table_folder(spark: SparkSession, database: Database, name: str) -> Location:
    return (
        get_schema_folder(spark, database)
        / f"table-{quote(database.stored_name(name), safe='')}"
    )


def get_all_tables(
    spark: SparkSession, database: Database
) -> dict[tuple[str, str], FolderTable]:
    """Return all tables keyed by (schema, name). The schema is empty if the database has none."""

    def parse_identifier(folder: Location) -> str:
        return unquote(folder.name.partition("-")[2])

    return {
        (parse_identifier(schema), parse_identifier(table)): FolderTable(spark, table)
        for schema in get_database_folder(spark, database).entries()
        for table in schema.entries()
    }
