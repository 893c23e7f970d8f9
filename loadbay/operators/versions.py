"""Operators for versioned rows: latest row per key, as-of joins and SCD Type 2 history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import any_value, col, lit, max_by, struct, when

from loadbay.functions.columns import (
    column,
    null_safe_join,
    quoted,
    row_hash,
    build_struct,
)
from loadbay.operators.key_ranges import build_range_filter
from loadbay.operators.sequences import (
    find_consecutive_runs,
    with_forward_fill,
    with_row_number,
)
from loadbay.storage import materialize


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], version: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the highest-version row per key, or an arbitrary one if ``version`` is empty.

    Uses an aggregation instead of a window, so a hot key is reduced to one row per task before
    the shuffle. ``extra_aggs`` are additional aggregates computed per key.
    """
    value_cols = [name for name in df.columns if name not in key]
    row_struct = build_struct(value_cols or key)
    latest = (
        max_by(row_struct, build_struct(version)) if version else any_value(row_struct)
    )
    grouped_df = df.groupBy(*map(quoted, key)).agg(
        latest.alias("_newest"), *(agg.alias(name) for name, agg in extra_aggs.items())
    )
    output_cols = (
        f"_newest.{quoted(c)}" if c in value_cols else quoted(c) for c in df.columns
    )
    return grouped_df.select(*output_cols, *extra_aggs)


def exclude_existing_keys(
    df: DataFrame, stored_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key does not exist in ``stored_df``."""
    df, matched_df = _match_stored_rows(df, stored_df.select(*map(quoted, key)), key)
    return null_safe_join(df, matched_df, key, "left_anti")


def filter_newer_than_stored(
    df: DataFrame, stored_df: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the rows that are newer than every stored row with the same key.

    Keys in ``df`` must be unique. Adds the latest stored row as the struct ``_previous``, which
    is null for new keys.
    """
    df, matched_df = _match_stored_rows(df, stored_df, key)
    latest_stored_df = get_latest_per_key(matched_df, key, version).select(
        *map(quoted, key), build_struct(stored_df.columns).alias("_previous")
    )
    previous = col("_previous")
    is_newer = previous.isNull()
    if version:
        previous_version = struct(*(previous[name].alias(name) for name in version))
        is_newer = is_newer | (build_struct(version) > previous_version)
    return null_safe_join(df, latest_stored_df, key, "left").filter(is_newer)


def _match_stored_rows(
    df: DataFrame, stored_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized input and the stored rows that match its keys.

    The scan skips stored files and pages outside the input's ranges for the first key column. If
    the input is small enough to broadcast, the stored rows are not shuffled.
    """
    df = materialize(df)
    pruned_df = stored_df.filter(build_range_filter(df, key[0]))
    return df, null_safe_join(pruned_df, df.select(*map(quoted, key)), key, "left_semi")


def with_version_as_of(
    facts_df: DataFrame,
    key: str,
    time: str,
    versions_df: DataFrame,
    order_by: Sequence[str],
) -> DataFrame:
    """Add an ``as_of`` struct with the latest version of each fact's key at its time, or null.

    ``versions_df`` must use the same key column name. The first ``order_by`` column is its time
    column and the rest break ties. Null keys and times never match. Facts and versions are unioned
    and forward-filled instead of joined, which avoids row explosion for keys with many of either.
    """
    version_events_df = versions_df.dropna(
        subset=[quoted(key), quoted(order_by[0])]
    ).select(
        column(key).alias("key"),
        column(order_by[0]).alias("time"),
        lit(False).alias("is_fact"),
        build_struct(order_by).alias("order"),
        build_struct(versions_df.columns).alias("version"),
    )
    fact_events_df = facts_df.select(
        column(key).alias("key"),
        column(time).alias("time"),
        lit(True).alias("is_fact"),
        # Salt so that many facts with the same key and time can be split across tasks.
        row_hash(facts_df.columns).alias("spread"),
        build_struct(facts_df.columns).alias("fact"),
    )
    timeline_df = version_events_df.unionByName(
        fact_events_df, allowMissingColumns=True
    )
    filled_df = with_forward_fill(
        timeline_df, ["key"], ["time", "is_fact", "order", "spread"], "version"
    )
    return filled_df.filter("is_fact").select(
        "fact.*", col("last_known").alias("as_of")
    )


def history_periods(
    changes: DataFrame,
    key: Sequence[str],
    time: str,
    version: Sequence[str],
    tracked: Sequence[str],
    deleted: Column,
) -> DataFrame:
    """Build SCD Type 2 history from a change log: one row per period of unchanged tracked values.

    If a key has several changes at the same time, the highest version is used. A delete closes a
    period without opening a new one. Returns the key, ``version_no``, the tracked columns,
    ``valid_from``, ``valid_to`` and ``is_current``.
    """
    states_df = changes.select(
        build_struct(key).alias("key"),
        column(time).alias("time"),
        build_struct(version).alias("version"),
        when(~deleted.eqNullSafe(True), build_struct(tracked)).alias("state"),
    )
    deduplicated_df = get_latest_per_key(states_df, ["key", "time"], ["version"])
    periods_df = (
        find_consecutive_runs(deduplicated_df, ["key"], ["time"], ["state"])
        .filter(col("state").isNotNull())
        .select("key", "state", "first", "next")
    )
    return with_row_number(periods_df, ["key"], ["first"], "version_no").select(
        "key.*",
        col("version_no").cast("int"),
        "state.*",
        col("first.time").alias("valid_from"),
        col("next.time").alias("valid_to"),
        col("next").isNull().alias("is_current"),
    )
