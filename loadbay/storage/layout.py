"""Partitioning and clustering helpers for Hive-style file layouts."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, raise_error, when
from pyspark.sql.types import StringType

from loadbay.frames import estimate_size_bytes
from loadbay.functions.columns import column

# The value Spark uses for null in partition directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

TINY_WRITE_BYTES = 1024 * 1024


def format_partition_value(value: Column) -> Column:
    """Format a value as it appears in its partition directory name."""
    return coalesce(value.cast("string"), lit(NULL_PARTITION))


def parse_partition_value(dir_name: str) -> str:
    return unquote(dir_name.partition("=")[2])


def rebalance_partitions(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Shuffle rows by the partition columns so that a write produces few, well-sized files.

    Rebalancing splits a skewed partition across many tasks. It would also coalesce all partitions
    of a tiny input into one task, so tiny inputs are repartitioned across the cores instead.
    """
    if not names:
        return df
    is_tiny = estimate_size_bytes(df) < TINY_WRITE_BYTES
    df = _with_checked_partitions(df, names)
    if is_tiny:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        return df.repartition(parallelism, *map(column, names))
    return df.hint("rebalance", *map(column, names))


def cluster_files(
    df: DataFrame, partition_cols: Sequence[str], key: Sequence[str]
) -> DataFrame:
    """Sort rows so that each file covers one key range and lookups can skip the other files."""
    sort_cols = dict.fromkeys([*partition_cols, *key])
    return _with_checked_partitions(df, partition_cols).orderBy(*map(column, sort_cols))


def _with_checked_partitions(df: DataFrame, names: Sequence[str]) -> DataFrame:
    string_cols = [
        name for name in names if isinstance(df.schema[name].dataType, StringType)
    ]
    return df.withColumns({name: _reject_empty_string(name) for name in string_cols})


def _reject_empty_string(name: str) -> Column:
    """Fail the write on an empty partition value, which Spark would silently store as null."""
    error_expr = raise_error(f"an empty string in {name} cannot name a folder")
    return when(column(name) == "", error_expr).otherwise(column(name))
