"""Row-level validation that assigns exactly one outcome to each row of a load."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count_if,
    lit,
    max_by,
    monotonically_increasing_id,
    when,
)

from loadbay.errors import ConfigError
from loadbay.frames import union_all
from loadbay.functions.columns import (
    column,
    first_matching_label,
    null_safe_join,
    quoted,
    row_hash,
    build_struct,
)
from loadbay.operators.consistency import find_duplicate_keys, find_missing_parents
from loadbay.storage import materialize

LOADED = "loaded"
REPEAT = "repeat"
SUPERSEDED = "superseded"
INCOMPLETE = "incomplete"
INACCURATE = "inaccurate"
ORPHAN = "orphan"

# In order of precedence: a row that fails several kinds of rule gets the first matching outcome.
_RULE_OUTCOMES = (INCOMPLETE, INACCURATE, ORPHAN)
_VERDICT_COLUMNS = ("outcome", "broken_rules")


@dataclass(frozen=True)
class Check:
    """A named, non-null predicate and the outcome assigned to rows that fail it."""

    name: str
    passes: Column
    outcome: str = INACCURATE


@dataclass(frozen=True)
class ParentCheck:
    """A foreign key check: ``column`` values must exist in the single-column ``parent_ids``."""

    name: str
    column: str
    parent_ids: DataFrame


def validate_rows(
    df: DataFrame,
    checks: Sequence[Check | ParentCheck],
    key: Sequence[str] = (),
    version: Sequence[str] = (),
    is_stable: bool = False,
) -> DataFrame:
    """Return all rows with their ``outcome`` and the sorted names of their ``broken_rules``.

    If a key is given, all but one of a set of exact duplicates are marked as repeats, and a row is
    superseded if its key has a higher version. These outcomes take precedence over failed checks.
    Rows with no other outcome are marked as loaded.

    The result is materialized, so it is consistent across actions. Keys are counted in separate
    column-pruned scans, so the input is materialized for those first unless ``is_stable`` is set.
    """
    if set(_VERDICT_COLUMNS) & {name.lower() for name in df.columns}:
        raise ConfigError(
            f"validated rows must not have a column {' or '.join(_VERDICT_COLUMNS)}"
        )
    if not is_stable and (
        key or any(isinstance(check, ParentCheck) for check in checks)
    ):
        df = materialize(df)
    joined_df, row_checks = df, []
    for index, check in enumerate(checks):
        if isinstance(check, ParentCheck):
            # Join only the missing IDs, which are usually few even for a large parent table.
            foreign_key = column(check.column)
            missing_col = f"_missing_{index}"
            orphans_df = find_missing_parents(df.select(foreign_key), check.parent_ids)
            missing_ids_df = materialize(
                orphans_df.select(col("missing_id").alias(missing_col))
            )
            joined_df = joined_df.join(
                missing_ids_df, foreign_key == col(missing_col), "left"
            )
            check = Check(
                check.name, foreign_key.isNotNull() & col(missing_col).isNull(), ORPHAN
            )
        row_checks.append(check)

    by_outcome = sorted(
        row_checks, key=lambda check: _RULE_OUTCOMES.index(check.outcome)
    )
    outcome = first_matching_label(
        ((~c.passes, c.outcome) for c in by_outcome), otherwise=LOADED
    )
    by_name = sorted(row_checks, key=lambda check: check.name)
    failed_rules = array(*(when(c.passes, "").otherwise(c.name) for c in by_name))
    output_cols = [
        *map(quoted, df.columns),
        outcome.alias("outcome"),
        array_remove(failed_rules.cast("array<string>"), "").alias("broken_rules"),
    ]
    if not key:
        return materialize(joined_df.select(*output_cols))

    # Only rows with duplicate keys get a row ID, so only those are ranked and joined back.
    dup_keys_df = find_duplicate_keys(df, key).withColumn("_repeated", lit(True))
    row_id = when(col("_repeated"), monotonically_increasing_id()).alias("_row")
    checked_df = materialize(
        null_safe_join(joined_df, dup_keys_df, key, "left").select(*output_cols, row_id)
    )
    dup_rows_df = checked_df.filter(col("_row").isNotNull())
    redundant_df = _find_duplicate_and_superseded_rows(
        dup_rows_df.drop(*_VERDICT_COLUMNS), key, version
    )
    ranked_df = dup_rows_df.join(redundant_df, "_row", "left")
    resolved_df = ranked_df.withColumn(
        "outcome", coalesce("_standing", "outcome")
    ).drop("_standing")
    return (
        checked_df.filter(col("_row").isNull())
        .unionByName(materialize(resolved_df))
        .drop("_row")
    )


def get_accepted_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(col("outcome") == LOADED).drop(*_VERDICT_COLUMNS)


def rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(col("outcome") != LOADED)


def outcome_counts() -> dict[str, Column]:
    """Return aggregate expressions that count rejected rows by outcome."""
    outcomes = (REPEAT, SUPERSEDED, *_RULE_OUTCOMES)
    return {outcome: count_if(col("outcome") == outcome) for outcome in outcomes}


def _find_duplicate_and_superseded_rows(
    df: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the ``_row`` ID and outcome (``_standing``) of all but the latest row per key.

    Row IDs are unioned from three sets: all rows, deduplicated rows and the latest row per key.
    An ID that appears once is a repeat; one that appears twice is superseded. Using aggregations
    instead of a join on the key avoids skew from hot keys. A content hash breaks version ties.
    """
    content_hash = row_hash([name for name in df.columns if name != "_row"]).alias(
        "_content"
    )
    group_cols = map(quoted, dict.fromkeys([*key, *version]))
    deduplicated_df = df.groupBy(*group_cols, content_hash).agg(
        F.min("_row").alias("_row")
    )
    latest_df = deduplicated_df.groupBy(*map(quoted, key)).agg(
        max_by("_row", build_struct([*version, "_content"])).alias("_row")
    )
    row_ids_df = union_all(
        [subset.select("_row") for subset in (df, deduplicated_df, latest_df)]
    )
    count = F.count("*")
    outcome = first_matching_label(
        [(count == 1, REPEAT), (count == 2, SUPERSEDED)]
    ).alias("_standing")
    return row_ids_df.groupBy("_row").agg(outcome).dropna()
