"""Data completeness checks for missing column values and time series gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    collect_set,
    count,
    count_if,
    get,
    inline,
    lit,
    nullifzero,
    sort_array,
    struct,
    transform,
)

from loadbay.functions.columns import column, quoted
from loadbay.functions.periods import month_index, month_start
from loadbay.functions.values import is_missing


def compute_column_completeness(df: DataFrame, **group_exprs: Column) -> DataFrame:
    """Count null, NaN and blank values per group and column in a single pass."""
    missing_counts = array(
        *(
            struct(
                lit(field.name).alias("column_name"),
                count_if(is_missing(column(field.name), field.dataType)).alias(
                    "missing_rows"
                ),
            )
            for field in df.schema
        )
    )
    fill_rate = (col("total_rows") - col("missing_rows")) / nullifzero("total_rows")
    return (
        df.groupBy(*(expr.alias(name) for name, expr in group_exprs.items()))
        .agg(count("*").alias("total_rows"), missing_counts.alias("_columns"))
        .select("*", inline("_columns"))
        .select(*group_exprs, "column_name", "total_rows", "missing_rows")
        .withColumn("filled_share", fill_rate)
    )


def find_month_gaps(
    df: DataFrame, series_cols: Sequence[str], date_col: str
) -> DataFrame:
    """Find each range of consecutive missing months between two observed months of a series.

    Each series is aggregated to its distinct months before the shuffle, so the set size is bounded
    by the date range.
    """

    def build_gap_after(month: Column, index: Column) -> Column:
        next_observed_month = get("_months", index + 1)
        return struct(
            add_months(month, 1).alias("gap_start"),
            add_months(next_observed_month, -1).alias("gap_end"),
            (month_index(next_observed_month) - month_index(month) - 1).alias(
                "months_missing"
            ),
        )

    months = sort_array(collect_set(month_start(column(date_col))))
    return (
        df.groupBy(*map(quoted, series_cols))
        .agg(months.alias("_months"))
        .select(
            *map(quoted, series_cols), inline(transform("_months", build_gap_after))
        )
        .filter(col("months_missing") > 0)
    )
