"""Exact profiling statistics for every column of a table."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    length,
    lit,
    stack,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, NumericType, StringType

from loadbay.frames import create_literal_df, run_concurrently, spread, union_all
from loadbay.functions.columns import column
from loadbay.functions.nested import serialize_to_text
from loadbay.functions.values import TIMESTAMP_TYPES, as_number
from loadbay.storage import materialize

CELLS_PER_TASK = 1_000_000
SAMPLED_CELLS = 200_000

_CELL = ("_column_no", "_value")


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return each column's null count, distinct count, top value frequency, min/max and max length.

    Columns of the same type are scanned and aggregated together, so values are compared without
    casting. This takes several scans: ``materialize`` the input if it is expensive to read or may
    change between them.
    """
    row_count = rows.count()
    indices_by_type = defaultdict(list)
    for col_index, f in enumerate(rows.schema):
        indices_by_type[f.dataType].append(col_index)

    def profile_column_group(col_indices: list[int]) -> DataFrame:
        return _aggregate_column_stats(_value_counts(rows, col_indices, row_count))

    stats_df = union_all(
        run_concurrently(
            rows.sparkSession, profile_column_group, indices_by_type.values()
        )
    )
    name_rows = [
        {"_column_no": i, "column_name": name} for i, name in enumerate(rows.columns)
    ]
    return (
        create_literal_df(
            rows.sparkSession, name_rows, "_column_no int, column_name string"
        )
        .join(stats_df, "_column_no", "left")
        .fillna(0, ["null_rows", "distinct_values", "top_value_rows"])
        .drop("_column_no")
    )


def _value_counts(rows: DataFrame, col_indices: list[int], row_count: int) -> DataFrame:
    """Count rows per column and value, keeping per-task state bounded regardless of table size.

    Frequent values are pre-aggregated before the shuffle to avoid skew. Pre-aggregating rare values
    would only waste memory, so they are counted after the shuffle, with the number of partitions
    scaled to the cell count. Frequent values are identified from a sample, which affects only where
    a value is aggregated; the counts remain exact.
    """
    cells_df = _unpivot_columns(spread(rows), col_indices)
    cell_count = row_count * len(col_indices)
    if cell_count <= CELLS_PER_TASK:
        return _sum_counts(cells_df)
    cell_hash = xxhash64(
        "_column_no",
        serialize_to_text(col("_value"), cells_df.schema["_value"].dataType),
    )
    sample_df = _unpivot_columns(
        rows.sample(SAMPLED_CELLS / cell_count, seed=0), col_indices
    )
    repeated_df = (
        sample_df.groupBy(cell_hash.alias("_common")).count().filter(col("count") > 1)
    )
    frequent_df = broadcast(materialize(repeated_df.drop("count")))
    is_frequent = cell_hash == col("_common")
    frequent_counts_df = _sum_counts(cells_df.join(frequent_df, is_frequent, "semi"))
    rare_df = cells_df.join(frequent_df, is_frequent, "anti")
    return _sum_counts(
        frequent_counts_df.union(rare_df).repartition(
            math.ceil(cell_count / CELLS_PER_TASK), *_CELL
        )
    )


def _unpivot_columns(rows: DataFrame, col_indices: list[int]) -> DataFrame:
    stack_args = (
        expr for i in col_indices for expr in (lit(i), column(rows.columns[i]))
    )
    stacked = stack(lit(len(col_indices)), *stack_args).alias(*_CELL)
    return rows.select(stacked, lit(1).cast("bigint").alias("_rows"))


def _sum_counts(cells_df: DataFrame) -> DataFrame:
    return cells_df.groupBy(*_CELL).agg(F.sum("_rows").alias("_rows"))


def _aggregate_column_stats(counts: DataFrame) -> DataFrame:
    value = col("_value")
    data_type = counts.schema["_value"].dataType

    def apply_if_type(
        types: type | tuple, func: Callable[[Column], Column], result_type: str
    ) -> Column:
        return (
            func(value) if isinstance(data_type, types) else lit(None).cast(result_type)
        )

    number = apply_if_type(NumericType, as_number, "double")
    timestamp = apply_if_type(
        (DateType, *TIMESTAMP_TYPES), _to_timestamp_ntz, "timestamp_ntz"
    )
    is_null = value.isNull()
    return counts.groupBy("_column_no").agg(
        F.sum(when(is_null, col("_rows"))).alias("null_rows"),
        count_if(~is_null).alias("distinct_values"),
        F.max(when(~is_null, col("_rows"))).alias("top_value_rows"),
        F.min(number).alias("min_number"),
        F.max(number).alias("max_number"),
        F.min(timestamp).alias("min_time"),
        F.max(timestamp).alias("max_time"),
        F.max(apply_if_type(StringType, length, "int")).alias("max_length"),
    )


def _to_timestamp_ntz(value: Column) -> Column:
    return value.cast("timestamp_ntz")
