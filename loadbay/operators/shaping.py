"""Filter, project, deduplicate and limit the data in a load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
)
from pyspark.sql.types import DecimalType

from loadbay.errors import ConfigError
from loadbay.functions.columns import (
    column,
    quoted,
    resolve_column_name,
    resolve_column_names,
)
from loadbay.functions.values import parse_value
from loadbay.storage import materialize

MAX_SINGLE_TASK_ROWS = 10_000
# monotonically_increasing_id() stores the per-partition row index in this many low bits, and the
# partition ID in the bits above them.
_ROW_INDEX_BITS = 33


def keep_equal(rows: DataFrame, name: str, value: str) -> DataFrame:
    """Filter to rows where a column equals ``value``, which its type must represent exactly."""
    name = resolve_column_name(rows, name)
    data_type = rows.schema[name].dataType
    parsed_value = parse_value(lit(value), data_type)
    value_scale = len(value.partition(".")[2].rstrip("0"))
    exceeds_scale = isinstance(data_type, DecimalType) and value_scale > data_type.scale
    if (
        exceeds_scale
        or rows.sparkSession.sql("VALUES (0)").select(parsed_value.isNull()).first()[0]
    ):
        raise ConfigError(
            f"the {data_type.simpleString()} column {name} cannot hold {value}"
        )
    return rows.filter(column(name) == parsed_value)


def keep_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns in order. Names are case-insensitive, and ``*`` selects all."""
    if not names:
        raise ConfigError("at least one column must be kept")
    return rows.select(*map(quoted, resolve_column_names(rows, names)))


def keep_distinct(rows: DataFrame, names: Sequence[str] = ("*",)) -> DataFrame:
    return keep_columns(rows, names).distinct()


def keep_first(rows: DataFrame, count: int, order_by: Sequence[str] = ()) -> DataFrame:
    """Limit to ``count`` rows, optionally sorted by specs such as ``amount desc``, nulls last.

    Without ``order_by``, the rows returned are arbitrary. Spark's built-in limit ends in a single
    task, so it is only used for up to ``MAX_SINGLE_TASK_ROWS`` rows.
    """
    if count < 0:
        raise ConfigError("the number of rows to keep must not be negative")
    if order_by:
        rows = rows.orderBy(*(_sort_order(rows, sort_spec) for sort_spec in order_by))
    return (
        rows.limit(count)
        if count <= MAX_SINGLE_TASK_ROWS
        else _distributed_limit(rows, count)
    )


def rank_top_n(rows: DataFrame, count: int, order_by: Sequence[str]) -> DataFrame:
    """Return the top ``count`` rows, ranked in ``place``. The limit runs before the window."""
    window = Window.orderBy(*(_sort_order(rows, sort_spec) for sort_spec in order_by))
    rank = row_number().over(window).alias("place")
    return keep_first(rows, count, order_by).select(rank, "*")


def _distributed_limit(rows: DataFrame, count: int) -> DataFrame:
    """Limit in parallel by assigning row IDs and deriving a cutoff from per-partition counts."""
    row_id = col("_row_number")
    indexed_df = materialize(
        rows.withColumn("_row_number", monotonically_increasing_id()).filter(
            row_id % 2**_ROW_INDEX_BITS < count
        )
    )
    partition_sizes = (
        indexed_df.groupBy(shiftright(row_id, _ROW_INDEX_BITS)).count().collect()
    )
    for partition_id, size in sorted(partition_sizes):
        if size >= count:
            return indexed_df.filter(
                row_id < (partition_id << _ROW_INDEX_BITS) + count
            ).drop("_row_number")
        count -= size
    return indexed_df.drop("_row_number")


def _sort_order(rows: DataFrame, sort_spec: str) -> Column:
    name, _, direction = sort_spec.rpartition(" ")
    if not name or direction.lower() not in ("asc", "desc"):
        name, direction = sort_spec, "asc"
    value = column(resolve_column_name(rows, name))
    return (
        value.desc_nulls_last()
        if direction.lower() == "desc"
        else value.asc_nulls_last()
    )
