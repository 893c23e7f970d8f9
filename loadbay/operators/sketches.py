"""Approximate statistics from fixed-size, mergeable sketches. Only the sketches are shuffled."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from loadbay.frames import create_literal_df
from loadbay.functions.columns import column
from loadbay.functions.values import as_number

# 2^14 registers give a standard error of 0.8% of the distinct count.
HLL_PRECISION = 14
# A quantile's rank error is at most about 1/2000 of the row count.
QUANTILE_ACCURACY = 2000
SKETCHES_PER_CORE = 4
WHOLE_TABLE = "all"


def estimate_distinct(df: DataFrame, names: Sequence[str], batch: Column) -> DataFrame:
    """Return each column's non-null count and approximate distinct count, per batch and overall.

    Table-level estimates come from merging the per-batch sketches, which avoids a second pass.
    """

    def summarize_column(name: str) -> Column:
        value_hash = when(column(name).isNotNull(), xxhash64(column(name)))
        return struct(
            lit(name).alias("column_name"),
            count(column(name)).alias("_values"),
            hll_sketch_agg(value_hash, HLL_PRECISION).alias("_sketch"),
        )

    return (
        df.groupBy(batch.alias("batch"))
        .agg(array(*map(summarize_column, names)).alias("_columns"))
        .select("batch", inline("_columns"))
        .withColumn("batch", explode(array("batch", lit(WHOLE_TABLE))))
        .groupBy("column_name", "batch")
        .agg(
            F.sum("_values").alias("value_rows"),
            hll_sketch_estimate(hll_union_agg("_sketch")).alias("distinct_estimate"),
        )
    )


def estimate_quantiles(
    df: DataFrame,
    names: Sequence[str],
    percentiles: Sequence[int],
    **group_exprs: Column,
) -> DataFrame:
    """Compute approximate percentiles of each numeric column per group, without interpolation."""
    probabilities = [percentile / 100 for percentile in percentiles]

    def summarize_column(name: str) -> Column:
        number = as_number(column(name))
        return struct(
            lit(name).alias("column_name"),
            count(number).alias("value_rows"),
            percentile_approx(number, probabilities, QUANTILE_ACCURACY).alias(
                "_estimates"
            ),
        )

    percentile_col = lit(list(percentiles))[col("_place")].alias("percentile_no")
    return (
        df.groupBy(*(expr.alias(name) for name, expr in group_exprs.items()))
        .agg(array(*map(summarize_column, names)).alias("_columns"))
        .select(*group_exprs, inline("_columns"))
        .select("*", posexplode("_estimates").alias("_place", "estimate"))
        .select(*group_exprs, "column_name", percentile_col, "value_rows", "estimate")
    )


def find_frequent_values(
    df: DataFrame, names: Sequence[str], min_share: float
) -> DataFrame:
    """Find non-null values that occur in at least ``min_share`` of the rows (heavy hitters).

    All columns must have the same type. The count error is less than a quarter of the threshold, so
    every qualifying value is returned and no value below half the threshold is.
    """
    max_items_tracked = math.ceil(32 / min_share)
    k = math.ceil(2 / min_share) + 1

    def summarize_column(name: str) -> Column:
        top_k = call_function(
            "approx_top_k", column(name), lit(k), lit(max_items_tracked)
        )
        return struct(lit(name).alias("column_name"), top_k.alias("_top"))

    return (
        _limit_partitions(df)
        .agg(
            count("*").alias("total_rows"),
            array(*map(summarize_column, names)).alias("_columns"),
        )
        .select("total_rows", inline("_columns"))
        .select(
            "column_name",
            inline("_top").alias("key_value", "estimated_rows"),
            "total_rows",
        )
        .filter(col("key_value").isNotNull())
        .filter(col("estimated_rows") >= col("total_rows") * min_share * 0.75)
    )


def cut_points(df: DataFrame, name: str, num_ranges: int) -> list[str]:
    """Return ``num_ranges - 1`` boundaries that split a column into ranges of similar row count.

    Boundaries are returned as strings. The list is empty if the column has no non-null values.
    """
    if num_ranges < 2:
        return []
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    boundaries = percentile_approx(column(name), probabilities, QUANTILE_ACCURACY).cast(
        "array<string>"
    )
    return _limit_partitions(df).agg(boundaries).first()[0] or []


def range_number(df: DataFrame, name: str, boundaries: Sequence[str]) -> Column:
    """Return each row's 1-based range number. Upper bounds are inclusive; nulls go in range 1."""
    data_type = df.schema[name].dataType
    exceeded_flags = [
        when(column(name) > lit(b).cast(data_type), 1).otherwise(0) for b in boundaries
    ]
    return sum(exceeded_flags, lit(1))


def compute_balanced_ranges(df: DataFrame, name: str, num_ranges: int) -> DataFrame:
    """Split a column into ranges of similar row count and return their bounds and exact counts."""
    boundaries = cut_points(df, name, num_ranges)
    upper_bounds = dict(enumerate(boundaries, start=1))
    range_rows = [
        {"range_no": i, "lower": upper_bounds.get(i - 1), "upper": upper_bounds.get(i)}
        for i in range(1, num_ranges + 1)
    ]
    counts_df = df.groupBy(range_number(df, name, boundaries).alias("range_no")).count()
    data_type = df.schema[name].dataType
    return (
        create_literal_df(
            df.sparkSession, range_rows, "range_no int, lower string, upper string"
        )
        .join(counts_df, "range_no", "left")
        .select(
            "range_no",
            col("lower").cast(data_type).alias("lower_bound"),
            col("upper").cast(data_type).alias("upper_bound"),
            zeroifnull("count").alias("row_count"),
        )
    )


def _limit_partitions(df: DataFrame) -> DataFrame:
    """Coalesce so the final task's sketch count scales with cluster size rather than data size."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parallelism = max(spark.sparkContext.defaultParallelism, shuffle_partitions)
    return df.coalesce(parallelism * SKETCHES_PER_CORE)
