"""Skew-resistant window operations that avoid processing a whole key in a single task.

A standard window sorts all rows of a key in one task. Here the rows are first range-partitioned by
the key and order columns into roughly equal partitions (identified by ``_stretch``), so a hot key
spans many. Windows are evaluated within each partition, and only the few boundary rows are
colocated by key to reconcile results across partitions.

``order_by`` must uniquely identify a row within its key. ``num_partitions`` defaults to the
session's number of shuffle partitions, or fewer for a small input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    lag,
    last,
    lead,
    lit,
    max_by,
    pmod,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from loadbay.frames import choose_num_partitions
from loadbay.functions.columns import column, null_safe_join, quoted, build_struct
from loadbay.storage import materialize


def with_preceding(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    value: str,
    count: int,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``preceding``: the non-null values of up to ``count`` previous rows, oldest first."""

    def collect_preceding(window: WindowSpec) -> Column:
        return collect_list(column(value)).over(window.rowsBetween(-count, -1))

    num_partitions = num_partitions or choose_num_partitions(df)
    local_window = _window([*key, "_stretch"], order_by)
    near_start = row_number().over(local_window) <= count
    near_end = lead("_stretch", count).over(local_window).isNull()
    partial_df = (
        _range_partition(df, key, order_by, num_partitions)
        .repartitionById(num_partitions, "_stretch")
        .withColumns(
            {
                "preceding": when(~near_start, collect_preceding(local_window)),
                "_seam": near_start | near_end,
            }
        )
    )
    preceding = coalesce(
        "preceding", collect_preceding(_window([*key, "_stretch", "_seam"], order_by))
    )
    colocated_df = _colocate_boundary_rows(partial_df, key, num_partitions)
    return colocated_df.withColumn("preceding", preceding).drop("_stretch", "_seam")


def find_consecutive_runs(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    state_cols: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same state (gaps and islands).

    State comparison is null-safe. The output has the key and state columns, ``length``, and structs
    of the order columns for the run's ``first`` and ``last`` rows and for the ``next`` row, which
    is null for the key's last run.
    """
    num_partitions = num_partitions or choose_num_partitions(df)
    sort_key = build_struct(order_by)
    single_row_runs_df = (
        _range_partition(df, key, order_by, num_partitions)
        .repartitionById(num_partitions, "_stretch")
        .withColumns({"length": lit(1), "first": sort_key, "last": sort_key})
        .withColumn("next", when(lit(False), sort_key))
    )
    partial_runs_df = _merge_adjacent_runs(
        single_row_runs_df, [*key, "_stretch"], state_cols, may_continue=lit(True)
    )
    starts_partition = col("_offset") == 0
    ends_partition = col("next").isNull()
    partial_runs_df = _colocate_boundary_rows(
        partial_runs_df.withColumn("_seam", starts_partition | ends_partition),
        key,
        num_partitions,
    )
    runs_df = _merge_adjacent_runs(
        partial_runs_df,
        [*key, "_stretch", "_seam"],
        state_cols,
        may_continue=starts_partition,
    )
    return runs_df.select(
        *map(quoted, [*key, *state_cols]), "length", "first", "last", "next"
    )


def _merge_adjacent_runs(
    runs_df: DataFrame,
    group_cols: Sequence[str],
    state_cols: Sequence[str],
    may_continue: Column,
) -> DataFrame:
    """Merge adjacent runs with equal state; ``_offset`` is each run's row offset in its group."""
    window = _window(group_cols, ["first"])
    state = build_struct(state_cols)
    is_run_start = ~(may_continue & state.eqNullSafe(lag(state).over(window)))
    flagged_df = runs_df.withColumns(
        {
            "_opens": is_run_start,
            "_reached": F.sum("length").over(_cumulative_window(window)),
            "next": coalesce("next", lead("first").over(window)),
        }
    )

    def get_run_start_value(expr: Column) -> Column:
        return last(when(col("_opens"), expr), ignorenulls=True).over(
            _cumulative_window(window)
        )

    run_ends_df = flagged_df.withColumns(
        {
            "_closes": lead("_opens", default=True).over(window),
            "_offset": get_run_start_value(col("_reached") - col("length")),
            "first": get_run_start_value(col("first")),
        }
    ).filter("_closes")
    return run_ends_df.withColumn("length", col("_reached") - col("_offset"))


def with_running_total(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``running_total`` and ``key_total``: each key's cumulative and total ``weight``."""
    num_partitions = num_partitions or choose_num_partitions(df)
    group_cols = [*key, "_stretch"]
    partitioned_df = materialize(
        _range_partition(
            df.withColumn("_weight", weight), key, order_by, num_partitions
        )
    )
    key_window = Window.partitionBy(*map(quoted, key))
    running_window = _cumulative_window(_window(key, ["_stretch"]))
    offsets_df = (
        partitioned_df.groupBy(*map(quoted, group_cols))
        .agg(F.sum("_weight").alias("_own"))
        .select(
            *map(quoted, group_cols),
            (F.sum("_own").over(running_window) - col("_own")).alias("_earlier"),
            (F.sum("_own").over(key_window) - col("_own")).alias("_elsewhere"),
        )
        .filter((col("_earlier") != 0) | (col("_elsewhere") != 0))
    )
    local_running_total = F.sum("_weight").over(
        _cumulative_window(_window(group_cols, order_by))
    )
    local_total = F.sum("_weight").over(Window.partitionBy(*map(quoted, group_cols)))
    # Only a partition's first and last keys can span partitions, so the broadcast has at most two
    # rows per partition.
    return (
        null_safe_join(
            partitioned_df.repartitionById(num_partitions, "_stretch"),
            broadcast(offsets_df),
            group_cols,
            "left",
        )
        .withColumns(
            {
                "running_total": local_running_total + zeroifnull("_earlier"),
                "key_total": local_total + zeroifnull("_elsewhere"),
            }
        )
        .drop("_stretch", "_weight", "_earlier", "_elsewhere")
    )


def with_forward_fill(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    value: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``last_known``: the key's last non-null value up to and including the current row."""
    num_partitions = num_partitions or choose_num_partitions(df)
    group_cols = [*key, "_stretch"]
    value_col = column(value)
    partitioned_df = materialize(_range_partition(df, key, order_by, num_partitions))
    preceding_window = _window(key, ["_stretch"]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover_df = (
        partitioned_df.groupBy(*map(quoted, group_cols))
        .agg(
            max_by(
                value_col, when(value_col.isNotNull(), build_struct(order_by))
            ).alias("_last")
        )
        .select(
            *map(quoted, group_cols),
            last("_last", True).over(preceding_window).alias("_carried"),
        )
        .filter(col("_carried").isNotNull())
    )
    local_last_value = last(value_col, True).over(
        _cumulative_window(_window(group_cols, order_by))
    )
    # Only a partition's first key can occur in earlier partitions, so the broadcast has at most one
    # row per partition.
    return (
        null_safe_join(
            partitioned_df.repartitionById(num_partitions, "_stretch"),
            broadcast(carryover_df),
            group_cols,
            "left",
        )
        .withColumn("last_known", coalesce(local_last_value, "_carried"))
        .drop("_stretch", "_carried")
    )


def with_row_number(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number within each key."""
    totals_df = with_running_total(df, key, order_by, lit(1))
    return totals_df.withColumnRenamed("running_total", name).drop("key_total")


def _range_partition(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], num_partitions: int
) -> DataFrame:
    partitioned_df = df.repartitionByRange(
        num_partitions, *map(quoted, [*key, *order_by])
    )
    return partitioned_df.withColumn("_stretch", spark_partition_id())


def _colocate_boundary_rows(
    df: DataFrame, key: Sequence[str], num_partitions: int
) -> DataFrame:
    """Move each key's boundary rows (``_seam``) to one partition, leaving other rows in place."""
    hash_partition_id = pmod(F.hash(*map(quoted, key)), lit(num_partitions))
    partition_id = when(col("_seam"), hash_partition_id).otherwise(col("_stretch"))
    return df.withColumn("_stretch", partition_id).repartitionById(
        num_partitions, "_stretch"
    )


def _window(group_cols: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*map(quoted, group_cols)).orderBy(*map(quoted, order_by))


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
