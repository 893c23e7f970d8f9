"""Jobs that build and maintain warehouse tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    lit,
    lower,
    size,
    struct,
    trim,
    when,
    year,
    zeroifnull,
)

from loadbay.connections import POSTGRESQL
from loadbay.frames import ObservedMetrics
from loadbay.functions.columns import first_matching_label
from loadbay.functions.periods import format_year_month
from loadbay.functions.values import money_sum
from loadbay.jobs.sandbox import Sandbox
from loadbay.jobs.tables import get_latest_trips
from loadbay.operators import nesting
from loadbay.operators.dimensions import UNKNOWN, build_dimension, with_dimension_key
from loadbay.operators.graphs import ROOTED, trace_to_roots
from loadbay.operators.shaping import rank_top_n
from loadbay.operators.validation import LOADED
from loadbay.operators.versions import with_version_as_of
from loadbay.storage import materialize


def top_ten_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a CSV export of the trips into PostgreSQL; rank the top ten drivers by 2022 revenue."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.databases.table(POSTGRESQL, "trips", partitionColumn="trip_id")
    trips_df = sandbox.copy(sandbox.export("taxi_trips", "csv"), target)
    revenue_df = (
        get_latest_trips(trips_df, ["driver_id", "pickup_at", "total_amount"])
        .filter(col("driver_id").isNotNull() & (year("pickup_at") == 2022))
        .groupBy("driver_id")
        .agg(count("*").alias("trips"), money_sum("total_amount").alias("revenue"))
    )
    names_df = sandbox.table("employees").select(
        col("emp_id").alias("driver_id"), "full_name"
    )
    top_ten_df = materialize(rank_top_n(revenue_df, 10, ["revenue desc", "driver_id"]))
    enriched_df = top_ten_df.join(
        names_df.join(top_ten_df, "driver_id", "left_semi"), "driver_id", "left"
    )
    return enriched_df.select(
        "place", "driver_id", "full_name", "trips", "revenue"
    ).orderBy("place")


def upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the employees, then upsert their change log into that table by key."""
    sandbox = Sandbox(spark, data_dir)
    # A null change_id sorts lowest, so a change overrides the initial row when timestamps tie.
    target = sandbox.files(
        "employees",
        mode="upsert",
        key="emp_id",
        version=["updated_at", "change_id"],
        deletedWhen="op = 'delete'",
    )
    common_cols = "emp_id, department, salary, is_active"
    initial_load_sql = f"SELECT {common_cols}, updated_at, BIGINT(NULL) change_id, 'load' op FROM employees"
    changes_sql = f"SELECT {common_cols}, changed_at updated_at, change_id, op FROM employee_changes"
    sandbox.run(sandbox.selection(initial_load_sql, "employees"), target)
    merged_df = sandbox.copy(sandbox.selection(changes_sql, "employee_changes"), target)
    return merged_df.drop("change_id", "op")


def change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history table with one row per employee and validity period."""
    sandbox = Sandbox(spark, data_dir)
    history_step = {
        "step": "history",
        "key": "emp_id",
        "timeColumn": "changed_at",
        "version": "change_id",
        "columns": ["department", "salary", "is_active"],
        "deletedWhen": "op = 'delete'",
    }
    target = sandbox.files("history", mode="replace", steps=[history_step])
    return sandbox.copy(sandbox.given("employee_changes"), target)


def documents_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize receipts into receipt, item and tag tables, then join receipts to their items."""
    sandbox = Sandbox(spark, data_dir)
    documents_df = sandbox.table("receipt_docs")
    databases = sandbox.databases

    def store_table(df: DataFrame, table: str) -> DataFrame:
        return sandbox.store(
            df, databases.table(POSTGRESQL, table, partitionColumn="sold_at")
        )

    # Child tables include sold_at so that all three tables can be partitioned for parallel reads.
    parent_cols = ["doc_id", "sold_at"]
    receipts_df = store_table(nesting.build_parent_table(documents_df), "receipts")
    items_df = store_table(
        nesting.build_child_table(documents_df, parent_cols, "line_items", "item_no"),
        "items",
    )
    store_table(
        nesting.build_child_table(documents_df, parent_cols, "tags", "tag_no"), "tags"
    )
    return receipts_df.join(items_df.drop("sold_at"), "doc_id", "left").select(
        "doc_id",
        zeroifnull("item_no").alias("item_no"),
        "store_code",
        "sold_at",
        col("guest_loyalty_no").alias("loyalty_no"),
        col("guest_address_city").alias("city"),
        "sku",
        "quantity",
        "unit_price",
    )


def tables_to_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize zones and trips into one document per zone and day, then summarize each one."""
    sandbox = Sandbox(spark, data_dir)
    group_keys = ["pickup_zone_id", "pickup_date"]
    has_zone_and_time = col("pickup_zone_id").isNotNull() & col("pickup_at").isNotNull()
    metrics = ObservedMetrics()
    trips_df = get_latest_trips(
        sandbox.table("taxi_trips"), ["pickup_zone_id", "pickup_at", "total_amount"]
    )
    valid_df = metrics.watch(
        trips_df, without_zone_or_time=count_if(~has_zone_and_time)
    ).filter(has_zone_and_time)
    dated_trips_df = materialize(valid_df).withColumn(
        "pickup_date", col("pickup_at").cast("date")
    )
    zones_df = sandbox.table("taxi_zones").select(
        col("zone_id").alias("pickup_zone_id"), struct("*").alias("zone")
    )
    nested_df = nesting.nest_rows(
        dated_trips_df, group_keys, ["pickup_at", "trip_id"], "trips"
    )
    documents_df = nested_df.join(zones_df, "pickup_zone_id", "left")
    stored_df = sandbox.store_and_log(
        "tables_to_documents", documents_df, sandbox.collection("zone_days"), metrics
    )
    money_type = "decimal(20,2)"
    amount_sum = aggregate(
        "trips.total_amount",
        lit(0).cast(money_type),
        lambda acc, amount: (acc + zeroifnull(amount)).cast(money_type),
    )
    return stored_df.select(
        *group_keys,
        "zone.zone_name",
        size("trips").alias("trip_count"),
        element_at("trips.trip_id", 1).alias("first_trip_id"),
        element_at("trips.trip_id", -1).alias("last_trip_id"),
        amount_sum.alias("amount_sum"),
    )


def star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trip facts with zone and payment dimensions, and report monthly revenue from them."""
    sandbox = Sandbox(spark, data_dir)

    def store_table(df: DataFrame, table: str) -> DataFrame:
        return sandbox.store(df, sandbox.files(table, mode="replace"))

    trips_df = sandbox.table("taxi_trips")
    dim_zone_df = store_table(
        build_dimension(sandbox.table("taxi_zones"), "zone_id", "zone_key"), "dim_zone"
    )
    payment_types_df = trips_df.select(_normalize_payment_type().alias("payment"))
    dim_payment_df = store_table(
        build_dimension(payment_types_df, "payment", "payment_key"), "dim_payment"
    )

    measures = [
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "tolls_amount",
        "total_amount",
    ]
    fact_df = get_latest_trips(
        trips_df, ["pickup_at", "pickup_zone_id", "payment_type", *measures]
    )
    fact_df = with_dimension_key(
        fact_df, col("pickup_zone_id"), dim_zone_df, "zone_id", "zone_key"
    )
    fact_df = with_dimension_key(
        fact_df, _normalize_payment_type(), dim_payment_df, "payment", "payment_key"
    )
    fact_df = store_table(fact_df.drop("pickup_zone_id", "payment_type"), "fact_trip")

    month = coalesce(format_year_month(col("pickup_at")), lit(UNKNOWN)).alias(
        "pickup_month"
    )
    return (
        fact_df.join(dim_zone_df, "zone_key")
        .join(dim_payment_df, "payment_key")
        .groupBy(month, "district", "payment")
        .agg(
            count("*").alias("trips"),
            money_sum("total_amount").alias("revenue"),
            money_sum("tip_amount").alias("tips"),
        )
    )


def point_in_time_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trip facts with an as-of join to the driver record in effect at pickup time."""
    sandbox = Sandbox(spark, data_dir)
    driver_cols = [col("emp_id").alias("driver_id"), "department", "is_active"]
    initial_df = sandbox.table("employees").select(
        *driver_cols, col("updated_at").alias("changed_at")
    )
    changes_df = sandbox.table("employee_changes").select(
        *driver_cols, "changed_at", "change_id", "op"
    )
    # A null change_id sorts lowest, so a change overrides the initial row when timestamps tie.
    versions_df = changes_df.unionByName(initial_df, allowMissingColumns=True)
    trips_df = get_latest_trips(
        sandbox.table("taxi_trips"), ["driver_id", "pickup_at", "total_amount"]
    )
    order_cols = ["changed_at", "change_id"]
    joined_df = with_version_as_of(
        trips_df, "driver_id", "pickup_at", versions_df, order_cols
    )

    version = col("as_of")
    state = first_matching_label(
        [(version.isNull(), UNKNOWN), (version["op"] == "delete", "deleted")], "known"
    )
    fact_df = joined_df.select(
        *trips_df.columns,
        state.alias("driver_state"),
        version["changed_at"].alias("version_at"),
        *(
            when(state == "known", version[name]).alias(name)
            for name in ("department", "is_active")
        ),
    )
    return sandbox.store(fact_df, sandbox.files("fact_trip", mode="replace"))


def evolving_schema_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append four meter batches that add columns and widen types, then read the evolved table."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.files("readings", mode="append", evolveSchema=True)
    for delivery_no in range(1, 5):
        delivery_sql = (
            f"SELECT reading_id, {delivery_no} AS delivery_no, delivery_{delivery_no}.* "
            f"FROM meter_deliveries WHERE delivery_{delivery_no} IS NOT NULL"
        )
        sandbox.run(sandbox.selection(delivery_sql, "meter_deliveries"), target)
    return sandbox.read(target)


def parent_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load employees by hierarchy level, quarantining those whose manager chain has no root."""
    sandbox = Sandbox(spark, data_dir)
    employees_df = sandbox.table("employees")
    hierarchy_df = trace_to_roots(
        employees_df.select("emp_id", "manager_id").toDF("node", "parent")
    )
    hierarchy_df = hierarchy_df.toDF("emp_id", "outcome", "top_id", "load_level")
    joined_df = materialize(employees_df.join(hierarchy_df, "emp_id"))
    is_rooted = col("outcome") == ROOTED
    sorted_df = (
        joined_df.filter(is_rooted).drop("outcome").orderBy("load_level", "emp_id")
    )
    loaded_df = sandbox.store(sorted_df, sandbox.files("employees", mode="replace"))
    invalid_df = joined_df.filter(~is_rooted).drop("top_id", "load_level")
    quarantined_df = sandbox.store(
        invalid_df, sandbox.files("quarantine", mode="replace")
    )
    return (
        loaded_df.withColumn("outcome", lit(LOADED))
        .unionByName(quarantined_df, allowMissingColumns=True)
        .select("emp_id", "outcome", "load_level", "top_id")
    )


def _normalize_payment_type() -> Column:
    """Return the trimmed, lowercase payment type, or null if it is blank or unknown."""
    payment_type = lower(trim("payment_type"))
    return when(~payment_type.isin("", UNKNOWN), payment_type)
