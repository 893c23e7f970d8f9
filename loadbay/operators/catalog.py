"""Operators for the job config catalog, a DataFrame of ``job_id`` and ``config_text``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    forall,
    from_json,
    get,
    lit,
    lower,
    nullif,
    posexplode,
    size,
    when,
    zeroifnull,
)

from loadbay import connections as kinds
from loadbay.frames import with_column_computed_once
from loadbay.functions.columns import all_of, first_matching_label
from loadbay.functions.json_text import (
    elements,
    members,
    quote_numbers,
    with_json_array,
)
from loadbay.operators.graphs import compute_longest_paths, compute_shortest_paths
from loadbay.operators.rules import is_in_set
from loadbay.storage import materialize

# Maps config keys to the columns exposed by the catalog. The password is excluded.
ENDPOINT_COLUMNS = {
    "type": "endpoint_type",
    "connectionType": "connection_type",
    "filePath": "file_path",
    "fileType": "file_type",
    "userName": "user_name",
    "serverDetails": "server_details",
    "dataBaseName": "database_name",
    "schemaName": "schema_name",
    "tableName": "table_name",
    "collection": "collection_name",
}

# Required config keys for each connection type.
_LOGIN_KEYS = ("userName", "password", "dataBaseName")
REQUIRED_KEYS = {
    kinds.FILE_SYSTEM: ("filePath", "fileType"),
    kinds.POSTGRESQL: (*_LOGIN_KEYS, "schemaName", "tableName"),
    kinds.CLOUD_POSTGRESQL: (*_LOGIN_KEYS, "schemaName", "tableName"),
    kinds.MYSQL: (*_LOGIN_KEYS, "tableName"),
    kinds.MONGODB: (*_LOGIN_KEYS, "serverDetails", "collection"),
}

# Config keys that together identify an endpoint's dataset.
DATASET_KEYS = (
    "filePath",
    "serverDetails",
    "dataBaseName",
    "schemaName",
    "tableName",
    "collection",
)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the config files at ``path`` into a catalog, using each file path as its ``job_id``."""
    return spark.read.text(path, wholetext=True).select(
        col("_metadata.file_path").alias("job_id"), col("value").alias("config_text")
    )


def list_endpoints(catalog: DataFrame) -> DataFrame:
    """One row per object of every config that is a JSON array of objects."""

    def get_raw_value(key: str) -> Column:
        """Read a value, reparsing numbers as strings so Spark does not normalize 1.50 to 1.5."""
        value = col("_entry")[key]
        reparsed = from_json(
            quote_numbers(col("config_text")), f"array<struct<{key}: string>>"
        )
        is_number = value.rlike(r"\A(?:[-0-9]|\"?-?Infinity)")
        return when(is_number, reparsed[col("_no")][key]).otherwise(value)

    exploded_entries = posexplode("_entries").alias("_no", "_entry")
    entries = _with_entries(catalog).select("job_id", "config_text", exploded_entries)
    endpoint_cols = (
        get_raw_value(key).alias(name) for key, name in ENDPOINT_COLUMNS.items()
    )
    return entries.select("job_id", (col("_no") + 1).alias("entry_no"), *endpoint_cols)


def check_configs(catalog: DataFrame) -> DataFrame:
    """Return each config's ``verdict``: its first error, or ok. No path or server is accessed."""
    source = col("_source")
    target = col("_target")
    has_valid_types = _is_in_ignore_case(
        source["connectionType"], kinds.SOURCE_CONNECTION_TYPES
    ) & _is_in_ignore_case(target["connectionType"], kinds.TARGET_CONNECTION_TYPES)
    is_file_source = _is_in_ignore_case(source["connectionType"], [kinds.FILE_SYSTEM])
    error_cases = [
        (col("_entries").isNull(), "bad_json"),
        (source.isNull(), "source_count"),
        (target.isNull(), "target_count"),
        (~has_valid_types, "bad_kind"),
        (~(_has_required_keys(source) & _has_required_keys(target)), "missing_key"),
        (
            is_file_source
            & ~_is_in_ignore_case(source["fileType"], kinds.SOURCE_FILE_TYPES),
            "bad_file_type",
        ),
    ]
    verdict = first_matching_label(error_cases, otherwise="ok")
    return _with_endpoints(catalog).select("job_id", verdict.alias("verdict"))


def extract_job_edges(catalog: DataFrame) -> DataFrame:
    """Return the source and target datasets (null if empty) of jobs with exactly one of each."""

    def build_dataset_id(endpoint_col: str) -> Column:
        return nullif(
            concat_ws("/", *(col(endpoint_col)[key] for key in DATASET_KEYS)), lit("")
        )

    jobs = _with_endpoints(catalog).filter(
        col("_source").isNotNull() & col("_target").isNotNull()
    )
    return jobs.select(
        "job_id",
        build_dataset_id("_source").alias("upstream"),
        build_dataset_id("_target").alias("downstream"),
    )


def compute_run_waves(catalog: DataFrame) -> DataFrame:
    """Return each job's number of direct upstream jobs and the earliest ``wave`` it can run in.

    The wave is null for jobs in or downstream of a cycle. Depth is computed per dataset, which
    avoids a many-to-many join between the writers and readers of a heavily used dataset.
    """
    jobs = materialize(extract_job_edges(catalog))
    writers = jobs.filter(col("downstream").isNotNull())
    dataset_dependencies = (
        writers.groupBy("downstream")
        .agg(count("*").alias("waits_for"))
        .join(compute_longest_paths(writers), "downstream")
        .withColumnRenamed("downstream", "upstream")
    )
    wave = when(col("waits_for").isNull(), 0).otherwise(col("depth"))
    return jobs.join(materialize(dataset_dependencies), "upstream", "left").select(
        "job_id", zeroifnull("waits_for").alias("waits_for"), wave.alias("wave")
    )


def build_lineage(catalog: DataFrame) -> DataFrame:
    """Return each connected ``upstream``/``downstream`` dataset pair with its minimum ``hops``."""
    return compute_shortest_paths(extract_job_edges(catalog))


def _with_entries(catalog: DataFrame) -> DataFrame:
    """Add the config's objects as ``_entries``; null unless it is a JSON array of objects."""
    config_text = col("config_text")
    is_object_array = forall(
        elements(col("_parsed")), lambda entry: members(entry).isNotNull()
    )
    entry_schema = ", ".join(
        f"{key}: string" for key in (*ENDPOINT_COLUMNS, "password")
    )
    entries = when(
        is_object_array, from_json(config_text, f"array<struct<{entry_schema}>>")
    )
    return with_column_computed_once(
        with_json_array(catalog, "_parsed", config_text), "_entries", entries
    )


def _with_endpoints(catalog: DataFrame) -> DataFrame:
    """Add ``_source`` and ``_target``, each null unless the config has exactly one."""

    def get_single_endpoint(endpoint_type: str) -> Column:
        matches = F.filter("_entries", lambda entry: entry["type"] == endpoint_type)
        return when(size(matches) == 1, get(matches, 0))

    with_source = with_column_computed_once(
        _with_entries(catalog), "_source", get_single_endpoint("source")
    )
    return with_column_computed_once(
        with_source, "_target", get_single_endpoint("target")
    )


def _is_in_ignore_case(value: Column, names: Iterable[str]) -> Column:
    return is_in_set(lower(value), [name.lower() for name in names])


def _has_required_keys(endpoint: Column) -> Column:
    return all_of(
        ~_is_in_ignore_case(endpoint["connectionType"], [conn_type])
        | all_of(endpoint[key].isNotNull() for key in keys)
        for conn_type, keys in REQUIRED_KEYS.items()
    )
