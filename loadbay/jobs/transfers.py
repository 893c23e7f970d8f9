"""Jobs that transfer data into, out of and between databases."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    from_json,
    get,
    length,
    lit,
)

from loadbay.connections import (
    CLOUD_POSTGRESQL,
    FILE_SYSTEM,
    MONGODB,
    MYSQL,
    POSTGRESQL,
    SOURCE_CONNECTION_TYPES,
    TARGET_CONNECTION_TYPES,
)
from loadbay.frames import run_concurrently, union_all
from loadbay.jobs.sandbox import Sandbox
from loadbay.jobs.stand_ins import EmbeddedDatabaseBackend, Endpoint
from loadbay.jobs.tables import CRASH_HEADER, INFERRED_CRASH_SCHEMA
from loadbay.operators.csv_layouts import cast_to_schema
from loadbay.plans.audit import ROW_ID, audit_targets
from loadbay.targets import Target

AUDITED_FORMATS = ("csv", "json", "orc", "parquet")
COLLECTION_STAND_IN = "collection_stand_in"
# Uncompressed text can be up to 12 times larger than the same table in Parquet.
FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

TRIPS_WITH_NAMES_QUERY = """
SELECT t."trip_id", t."revision", t."pickup_at", z."district", z."zone_name",
       e."full_name" AS "driver_name", t."total_amount"
FROM {taxi_trips} t
JOIN {taxi_zones} z ON z."zone_id" = t."pickup_zone_id"
LEFT JOIN {employees} e ON e."emp_id" = t."driver_id"
"""


def postgres_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the employees losslessly from PostgreSQL to CSV, and read the export back."""
    sandbox = Sandbox(spark, data_dir)
    source = sandbox.databases.table(POSTGRESQL, "employees", partitionColumn="emp_id")
    return sandbox.copy(
        sandbox.hold("employees", source),
        sandbox.files("export", "csv", singleFile=False),
    )


def mysql_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the price history to CSV from MySQL, where table names are not schema-qualified."""
    sandbox = Sandbox(spark, data_dir)
    source = sandbox.databases.table(MYSQL, "prices", partitionColumn="price_id")
    return sandbox.copy(
        sandbox.hold("price_history", source),
        sandbox.files("export", "csv", singleFile=False),
    )


def parquet_to_postgres_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the trips to PostgreSQL twice, keeping duplicates. The first run creates the table."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.databases.table(POSTGRESQL, "trips", partitionColumn="trip_id")
    return sandbox.copy(sandbox.given("taxi_trips"), target, times=2)


def parquet_to_cloud_postgres_overwrite(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Overwrite a cloud PostgreSQL table with the trips twice, creating its schema if needed."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.databases.table(
        CLOUD_POSTGRESQL, "trips", partitionColumn="trip_id"
    )
    return sandbox.copy(sandbox.given("taxi_trips"), target, times=2)


def postgres_to_mysql_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the employees from a PostgreSQL table to a new MySQL table twice."""
    sandbox = Sandbox(spark, data_dir)
    databases = sandbox.databases
    source = databases.table(POSTGRESQL, "employees", partitionColumn="emp_id")
    target = databases.table(MYSQL, "staff", partitionColumn="emp_id")
    return sandbox.copy(sandbox.hold("employees", source), target, times=2)


def parallel_table_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the trips in eight partitions by pickup time, including rows outside the bounds."""
    sandbox = Sandbox(spark, data_dir)
    source = sandbox.databases.table(
        POSTGRESQL,
        "trips",
        partitionColumn="pickup_at",
        lowerBound="2021-01-01",
        upperBound="2023-01-01",
        numPartitions=8,
    )
    return sandbox.copy(sandbox.hold("taxi_trips", source), sandbox.files("extract"))


def sql_join_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trips with zone and driver names by pushing the join down to the database."""
    sandbox = Sandbox(spark, data_dir)
    databases = sandbox.databases
    index_cols = {
        "taxi_trips": "trip_id",
        "taxi_zones": "zone_id",
        "employees": "emp_id",
    }
    tables = {
        name: sandbox.hold(name, databases.table(POSTGRESQL, name, indexes=index_col))
        for name, index_col in index_cols.items()
    }
    # Explicit partition bounds save the database from running the full join just to compute them.
    min_id, max_id = (
        sandbox.table("taxi_trips").agg(F.min("trip_id"), F.max("trip_id")).first()
    )
    partition_options = {
        "partitionColumn": "trip_id",
        "lowerBound": min_id,
        "upperBound": max_id,
    }
    source = databases.query(TRIPS_WITH_NAMES_QUERY, tables, **partition_options)
    return sandbox.copy(source, sandbox.files("named_trips"))


def csv_to_mongodb_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the crash reports to a collection twice, as documents with inferred field types."""
    sandbox = Sandbox(spark, data_dir)
    source = sandbox.unpack_csv("crash_lines", CRASH_HEADER)
    return cast_to_schema(
        sandbox.copy(source, sandbox.collection("crashes"), times=2),
        INFERRED_CRASH_SCHEMA,
    )


def mongodb_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the receipts collection to Parquet, preserving nested fields."""
    sandbox = Sandbox(spark, data_dir)
    return sandbox.copy(_seed_receipts_collection(sandbox), sandbox.files("receipts"))


def mongodb_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the receipts to CSV with nested fields as JSON, and parse values from that JSON."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.files("export", "csv", singleFile=False)
    nested_schema = sandbox.run(_seed_receipts_collection(sandbox), target).schema
    guest, items, tags = (
        from_json(name, nested_schema[name].dataType)
        for name in ("guest", "line_items", "tags")
    )
    csv_schema = (
        "doc_id string, store_code string, sold_at timestamp_ntz, channel string, guest string, "
        "line_items string, tags string, total_due decimal(10,2), remark string"
    )
    return sandbox.read(target, csv_schema).withColumns(
        {
            "city": guest["address"]["city"],
            "item_count": array_size(items),
            "tag_count": array_size(tags),
            "first_sku": get(items, 0)["sku"],
        }
    )


def any_source_to_any_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the employees from each source type to each target type, and return metrics per copy."""
    sandbox = Sandbox(spark, data_dir)
    databases = sandbox.databases

    def build_endpoint(connection_type: str, name: str) -> Endpoint:
        if connection_type == FILE_SYSTEM:
            return sandbox.files(name)
        if connection_type == MONGODB:
            return sandbox.collection(name)
        return databases.table(
            connection_type,
            "employees",
            name,
            partitionColumn="emp_id",
            numPartitions=4,
        )

    def seed_source(connection_type: str) -> Endpoint:
        return sandbox.hold(
            "employees", build_endpoint(connection_type, f"from_{connection_type}")
        )

    sources = dict(
        zip(
            SOURCE_CONNECTION_TYPES,
            run_concurrently(spark, seed_source, SOURCE_CONNECTION_TYPES),
        )
    )

    def copy_and_profile(type_pair: tuple[str, str]) -> DataFrame:
        source_type, target_type = type_pair
        copied_df = sandbox.copy(
            sources[source_type], build_endpoint(target_type, "_to_".join(type_pair))
        )
        return copied_df.agg(
            lit(source_type.lower()).alias("source_kind"),
            lit(target_type.lower()).alias("target_kind"),
            count("*").alias("row_count"),
            count_distinct("emp_id").alias("distinct_ids"),
            F.sum("salary").alias("salary_sum"),
            count_if(col("notes").isNull()).alias("null_notes"),
            F.sum(length("notes")).alias("note_chars"),
            F.max("hired_on").alias("last_hired_on"),
        )

    return union_all(
        run_concurrently(
            spark,
            copy_and_profile,
            product(SOURCE_CONNECTION_TYPES, TARGET_CONNECTION_TYPES),
        )
    )


def connector_type_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip three tables through each system, and report any data loss per column.

    Each row names the backend actually used, so a local substitute cannot be mistaken for a real
    server. Point ``audit_targets`` at real databases to audit those.
    """
    sandbox = Sandbox(spark, data_dir)
    databases = sandbox.databases

    def audit_table(table: str) -> DataFrame:
        @contextmanager
        def create_temp_target(system: str) -> Iterator[Target]:
            name = f"audit_{uuid.uuid4().hex}"
            with sandbox.throwaway() as temp_sandbox:
                if system == databases.system:
                    # Derby holds its files open, so they cannot be removed early.
                    backend = (
                        databases
                        if system == EmbeddedDatabaseBackend.system
                        else temp_sandbox.databases
                    )
                    endpoint = backend.table(
                        POSTGRESQL, name, table, partitionColumn=ROW_ID
                    )
                elif system == COLLECTION_STAND_IN:
                    endpoint = temp_sandbox.collection(name)
                else:
                    endpoint = temp_sandbox.files(
                        name, system, singleFile=False, spread=False
                    )
                    if system in ("csv", "json"):
                        endpoint["options"] = FAST_GZIP_OPTIONS
                yield sandbox.target({**endpoint, "nestedAsJson": False})

        systems = (*AUDITED_FORMATS, databases.system, COLLECTION_STAND_IN)
        target_factories = {
            system: partial(create_temp_target, system) for system in systems
        }
        findings_df = audit_targets(sandbox.table(table), target_factories)
        return findings_df.select(lit(table).alias("source_table"), "*")

    return union_all(
        run_concurrently(
            spark, audit_table, ["taxi_trips", "employees", "receipt_docs"]
        )
    )


def _seed_receipts_collection(sandbox: Sandbox) -> Endpoint:
    schema = sandbox.table("receipt_docs").schema.toDDL()
    return sandbox.hold("receipt_docs", sandbox.collection("receipts", schema=schema))
