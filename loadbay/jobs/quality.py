"""Data quality checks (format, completeness, accuracy, consistency) and loads that enforce them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, lit, size, zip_with

from loadbay.frames import spread, union_all
from loadbay.jobs.sandbox import Sandbox
from loadbay.jobs.tables import (
    CRASH_VALIDATION_SETTINGS,
    PRICE_FEED_VALIDATION_SETTINGS,
    get_latest_trips,
    delivery_month,
    read_table,
)
from loadbay.operators import consistency, scoring
from loadbay.operators.completeness import compute_column_completeness, find_month_gaps
from loadbay.operators.csv_layouts import read_by_position, cast_to_schema
from loadbay.operators.quantiles import find_outliers
from loadbay.operators.records import QUARANTINE_SCHEMA, RecordLayout, read_quarantined
from loadbay.operators.validation import LOADED
from loadbay.storage import FolderTable, materialize

EMPLOYEE_RULES = [
    {
        "name": "department_set",
        "kind": "set",
        "column": "department",
        "allowed": ["driving", "dispatch", "workshop", "finance", "support"],
    },
    {
        "name": "email_pattern",
        "kind": "pattern",
        "column": "email",
        "pattern": r"[A-Za-z0-9._-]+@[A-Za-z0-9_-]*\.[A-Za-z0-9._-]*",
    },
    {
        "name": "permit_type",
        "kind": "type",
        "column": "permit_expiry",
        "dataType": "date",
    },
    {
        "name": "postal_pattern",
        "kind": "pattern",
        "column": "postal_code",
        "pattern": "[0-9]{5}",
    },
    {
        "name": "salary_range",
        "kind": "range",
        "column": "salary",
        "low": 10000,
        "high": 250000,
    },
]

# Maps each foreign key column to the parent column it references.
FOREIGN_KEYS = {
    "taxi_trips.driver_id": "employees.emp_id",
    "employees.manager_id": "employees.emp_id",
    "taxi_trips.pickup_zone_id": "taxi_zones.zone_id",
    "taxi_trips.dropoff_zone_id": "taxi_zones.zone_id",
    "job_runs.job_id": "job_configs.job_id",
}


def quarantine_malformed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load well-formed crash reports and return malformed ones with their raw text and reason."""
    return _load_and_read_quarantine(
        Sandbox(spark, data_dir), "crash_lines", CRASH_VALIDATION_SETTINGS
    )


def quarantine_malformed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load well-formed price feed records and return those with parse or type errors."""
    return _load_and_read_quarantine(
        Sandbox(spark, data_dir), "price_feed", PRICE_FEED_VALIDATION_SETTINGS
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover quarantined crash reports where only the speed limit or closing date is invalid.

    The quarantine stores raw lines, so a second job can reprocess them with relaxed validation.
    """
    sandbox = Sandbox(spark, data_dir)
    _load_and_read_quarantine(sandbox, "crash_lines", CRASH_VALIDATION_SETTINGS)
    source = sandbox.files(
        "quarantine",
        **CRASH_VALIDATION_SETTINGS,
        checkedFields=["case_no", "crash_date", "persons", "damage", "hit_and_run"],
        quarantine=sandbox.files("still_malformed"),
    )
    return sandbox.copy(source, sandbox.files("recovered", runLog=sandbox.run_log))


def format_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all crash reports and summarize nulled values and field count mismatches per file."""
    sandbox = Sandbox(spark, data_dir)
    error_report = sandbox.files("format_errors")
    source = sandbox.given(
        "crash_lines",
        **CRASH_VALIDATION_SETTINGS,
        fileNameColumn="file_name",
        errorReport=error_report,
    )
    loaded_df = sandbox.copy(source, sandbox.files("crashes"))
    rows_per_file_df = loaded_df.groupBy("file_name").agg(
        count("*").alias("loaded_rows")
    )
    return sandbox.read(error_report).join(rows_per_file_df, "file_name")


def quarantine_multiline_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV documents in two column orders, quarantining rows where ``n_chars`` overflows.

    Records span multiple lines. The result includes quarantined records, parsed from raw text.
    """
    sandbox = Sandbox(spark, data_dir)
    documents_df = sandbox.table("documents")
    is_english = col("lang").eqNullSafe("en")
    exports = {
        "english": documents_df.filter(is_english),
        "others": documents_df.filter(~is_english).select(
            *reversed(documents_df.columns)
        ),
    }
    for name, df in exports.items():
        sandbox.target(sandbox.files(f"exports/{name}", "csv", singleFile=False)).write(
            df
        )

    quarantine = sandbox.files("quarantine")
    source = sandbox.files(
        "exports/*",
        "csv",
        schema="doc_id bigint, text string, lang string, source string, n_chars decimal(4,0)",
        multiLine=True,
        byHeader=True,
        keepEmptyText=True,
        quarantine=quarantine,
    )
    loaded_df = sandbox.copy(source, sandbox.files("loaded", runLog=sandbox.run_log))
    lenient_layout = RecordLayout(
        documents_df.schema, by_header=True, keeps_empty_text=True
    )
    dfs_by_outcome = {
        LOADED: cast_to_schema(loaded_df, documents_df.schema),
        "quarantined": read_quarantined(sandbox.read(quarantine), lenient_layout),
    }
    output_columns = ["doc_id", "outcome", "text", "lang", "source", "n_chars"]
    labelled_dfs = [
        df.withColumn("outcome", lit(outcome)) for outcome, df in dfs_by_outcome.items()
    ]
    return union_all(labelled_dfs).select(*output_columns)


def completeness_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column in each monthly batch of trips."""
    trips_df = read_table(spark, data_dir, "taxi_trips")
    return compute_column_completeness(trips_df, batch_month=delivery_month())


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing months in the price history of each store and product."""
    prices_df = read_table(spark, data_dir, "price_history")
    return find_month_gaps(prices_df, ["store_code", "sku"], "price_month")


def accuracy_failed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load employees that pass all five rules and list the violations for each rejected row."""
    sandbox = Sandbox(spark, data_dir)
    quarantine = sandbox.files("quarantine")
    validation = {"rules": EMPLOYEE_RULES, "quarantine": quarantine}
    sandbox.run(
        sandbox.given("employees"), sandbox.files("employees", validation=validation)
    )
    return sandbox.read(quarantine).select(
        "emp_id",
        array_join("broken_rules", ",").alias("broken_rules"),
        size("broken_rules").alias("broken_count"),
    )


def validated_trip_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, validate and load trips, returning the outcome of every source row."""
    sandbox = Sandbox(spark, data_dir)
    required_columns = (
        "driver_id",
        "pickup_at",
        "dropoff_at",
        "pickup_zone_id",
        "total_amount",
    )
    foreign_keys = [
        ("driver_id", "employees", "emp_id"),
        ("pickup_zone_id", "taxi_zones", "zone_id"),
    ]
    rules = [
        *({"kind": "required", "column": column} for column in required_columns),
        {
            "kind": "condition",
            "name": "ends_after_start",
            "expression": "dropoff_at > pickup_at",
        },
        {"kind": "range", "column": "total_amount", "low": 0, "high": 500},
        *(
            {
                "kind": "parent",
                "column": column,
                "parent": sandbox.given(table),
                "parentColumn": key,
            }
            for column, table, key in foreign_keys
        ),
    ]
    quarantine = sandbox.files("quarantine", mode="replace")
    validation = {
        "key": "trip_id",
        "version": "revision",
        "rules": rules,
        "quarantine": quarantine,
    }
    target = sandbox.files(
        "trips", mode="replace", validation=validation, runLog=sandbox.run_log
    )
    loaded_df = sandbox.copy(sandbox.given("taxi_trips"), target).withColumn(
        "outcome", lit(LOADED)
    )
    output_columns = ["trip_id", "revision", "total_amount", "outcome"]
    return loaded_df.select(*output_columns).unionByName(
        sandbox.read(quarantine).select(*output_columns)
    )


def rule_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score trips, employees and prices against the rules in the ``quality_rules`` table."""
    table_names = ("taxi_trips", "employees", "price_history")
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    rules_df = read_table(spark, data_dir, "quality_rules")
    return scoring.score_tables(tables, rules_df).drop("severity")


def quality_gate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load monthly trip batches with no error-level rule violations and return all violations."""
    sandbox = Sandbox(spark, data_dir)
    violations_df = scoring.load_with_quality_gate(
        rows=sandbox.table("taxi_trips").withColumn("batch_month", delivery_month()),
        rules=scoring.read_rules(sandbox.table("quality_rules"), ["taxi_trips"]),
        target=FolderTable.open(spark, sandbox.path("trips"), folder_by="batch_month"),
    )
    alerts_df = violations_df.select(
        "batch_month",
        "rule_id",
        "severity",
        col("checked_rows").alias("batch_rows"),
        "failed_rows",
        col("held").alias("batch_held"),
    )
    return sandbox.store(alerts_df, sandbox.files("alerts", mode="replace"))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate trip IDs, classified as exact duplicates or conflicting versions."""
    return consistency.classify_duplicate_keys(
        read_table(spark, data_dir, "taxi_trips"),
        key=["trip_id"],
        first_recorded_at=F.min("recorded_at"),
        last_recorded_at=F.max("recorded_at"),
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign key values that are missing from their parent table."""

    def select_key_column(qualified_name: str) -> DataFrame:
        table, column = qualified_name.split(".")
        return tables[table].select(column)

    table_names = {name.split(".")[0] for pair in FOREIGN_KEYS.items() for name in pair}
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    orphan_dfs = [
        consistency.find_missing_parents(
            select_key_column(child), select_key_column(parent)
        ).select(lit(child).alias("child_column"), "*")
        for child, parent in FOREIGN_KEYS.items()
    ]
    return union_all(orphan_dfs)


def copy_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export trips to CSV and reconcile the export with the source using monthly fingerprints."""
    sandbox = Sandbox(spark, data_dir)
    exported_df = sandbox.copy(
        sandbox.given("taxi_trips"), sandbox.files("export", "csv", singleFile=False)
    )
    trips_df = sandbox.table("taxi_trips")
    return consistency.compare_fingerprints(
        trips_df, exported_df, batch_month=delivery_month()
    )


def parent_child_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cases whose person record count differs from the count in the crash report."""
    crashes_df = read_by_position(
        spread(read_table(spark, data_dir, "crash_lines")),
        "case_no bigint, persons int",
        [1, 7],
    )
    persons_df = read_by_position(
        spread(read_table(spark, data_dir, "person_lines")),
        "case_no bigint, person_no int",
        [1, 2],
    )
    mismatches_df = consistency.find_child_count_mismatches(
        crashes_df,
        persons_df,
        key="case_no",
        declared="persons",
        version=["file_name", "line_no"],
        child_id="person_no",
    )
    renamed_df = mismatches_df.toDF(
        "case_no", "declared_persons", "found_persons", "finding"
    )
    return renamed_df.replace("no_parent", "no_crash", ["finding"])


def document_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipts whose total differs from the sum of their line items or cannot be checked."""
    receipts_df = read_table(spark, data_dir, "receipt_docs")
    amounts = zip_with(
        "line_items.quantity", "line_items.unit_price", lambda qty, price: qty * price
    )
    findings_df = consistency.find_total_mismatches(receipts_df, "total_due", amounts)
    return findings_df.select(
        "doc_id", "finding", "total_due", "items_total", "difference"
    )


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fares more than 3 IQRs outside the exact quartiles of their pickup zone."""
    trips_df = read_table(spark, data_dir, "taxi_trips")
    fares_df = materialize(
        get_latest_trips(trips_df, ["pickup_zone_id", "fare_amount"]).dropna()
    )
    outliers_df = find_outliers(
        fares_df, ["pickup_zone_id"], "fare_amount", spreads=3, min_values=20
    )
    return outliers_df.select(*fares_df.columns, "lower_quartile", "upper_quartile")


def _load_and_read_quarantine(
    sandbox: Sandbox, table: str, settings: dict
) -> DataFrame:
    quarantine = sandbox.files("quarantine")
    target = sandbox.files("records", runLog=sandbox.run_log)
    sandbox.run(sandbox.given(table, quarantine=quarantine, **settings), target)
    return sandbox.read(quarantine, QUARANTINE_SCHEMA)
