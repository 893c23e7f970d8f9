"""Exact quantiles per key that scale to groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from loadbay.functions.columns import column, quoted
from loadbay.operators.sequences import with_running_total
from loadbay.storage import materialize


def get_values_at_ranks(
    df: DataFrame,
    key: Sequence[str],
    value: str,
    **rank_fns: Callable[[Column], Column],
) -> DataFrame:
    """Return each key's ``value_count`` and its values at the given ranks, ignoring nulls.

    Each of ``rank_fns`` maps the value count to a 1-based rank in ascending order. Duplicate values
    are aggregated into counts before sorting.
    """
    counts_df = (
        df.filter(column(value).isNotNull())
        .groupBy(*map(quoted, [*key, value]))
        .agg(count("*").alias("_copies"))
    )
    running_total = col("running_total")
    key_total = col("key_total")
    agg_exprs = (
        F.min(when(running_total >= rank_fn(key_total), column(value))).alias(name)
        for name, rank_fn in rank_fns.items()
    )
    totals_df = with_running_total(counts_df, key, [value], col("_copies"))
    return totals_df.groupBy(*map(quoted, key)).agg(
        F.max(key_total).alias("value_count"), *agg_exprs
    )


def compute_medians(df: DataFrame, key: Sequence[str], value: str) -> DataFrame:
    """Compute each key's ``median`` as a double, averaging the middle pair for even counts."""
    middle_df = get_values_at_ranks(
        df, key, value, _low=lambda n: ceil(n / 2), _high=lambda n: floor(n / 2) + 1
    )
    median = ((col("_low") + col("_high")) / 2).cast("double")
    return middle_df.select(*map(quoted, key), median.alias("median"))


def find_outliers(
    df: DataFrame,
    key: Sequence[str],
    value: str,
    spreads: int = 3,
    min_values: int = 20,
) -> DataFrame:
    """Return rows more than ``spreads`` interquartile ranges (IQRs) outside their key's quartiles.

    Adds ``lower_quartile`` and ``upper_quartile``. Keys with fewer than ``min_values`` non-null
    values are skipped.
    """
    quartiles_df = get_values_at_ranks(
        df,
        key,
        value,
        lower_quartile=lambda n: ceil(n / 4),
        upper_quartile=lambda n: ceil(n * 3 / 4),
    )
    eligible_df = materialize(
        quartiles_df.filter(col("value_count") >= min_values).drop("value_count")
    )
    q1 = col("lower_quartile")
    q3 = col("upper_quartile")
    margin = (q3 - q1) * spreads
    return df.join(eligible_df, list(key)).filter(
        ~column(value).between(q1 - margin, q3 + margin)
    )
