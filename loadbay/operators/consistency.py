"""Cross-row and cross-table consistency checks that aggregate before comparing to handle skew."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    when,
    zeroifnull,
)

from loadbay.frames import ObservedMetrics
from loadbay.functions.columns import (
    column,
    first_matching_label,
    null_safe_join,
    quoted,
    row_hash,
    build_struct,
)
from loadbay.storage import materialize


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Find duplicate keys from the key columns alone, materialized so Spark has size statistics."""
    key_counts = df.groupBy(*map(quoted, key)).agg(count("*").alias("_rows"))
    return materialize(key_counts.filter(col("_rows") > 1).drop("_rows"))


def classify_duplicate_keys(
    df: DataFrame, key: Sequence[str], **agg_exprs: Column
) -> DataFrame:
    """Label each duplicate key as a ``repeat`` if its rows are identical, else as a ``conflict``.

    ``agg_exprs`` are additional aggregations over each key's distinct rows.
    """
    duplicate_rows = null_safe_join(df, find_duplicate_keys(df, key), key, "left_semi")
    distinct_rows = duplicate_rows.groupBy(*map(quoted, df.columns)).agg(
        count("*").alias("_copies")
    )
    return distinct_rows.groupBy(*map(quoted, key)).agg(
        F.sum("_copies").alias("row_count"),
        count("*").alias("distinct_rows"),
        when(count("*") == 1, "repeat").otherwise("conflict").alias("finding"),
        *(expr.alias(name) for name, expr in agg_exprs.items()),
    )


def find_missing_parents(child_ids: DataFrame, parent_ids: DataFrame) -> DataFrame:
    """Count orphaned ``child_rows`` per ``missing_id``. Both inputs must have a single column."""
    referenced_ids = child_ids.toDF("missing_id").filter(col("missing_id").isNotNull())
    child_counts = referenced_ids.groupBy("missing_id").agg(
        count("*").alias("child_rows")
    )
    return child_counts.join(
        parent_ids.toDF("missing_id").distinct(), "missing_id", "left_anti"
    )


@dataclass(frozen=True)
class Reconciliation:
    """Row totals and ``differences``: rows with ``source_copies``, ``target_copies``, ``finding``."""

    differences: DataFrame
    source_rows: int
    target_rows: int


def reconcile(source: DataFrame, target: DataFrame) -> Reconciliation:
    """Compare two tables as multisets of full rows, using one shuffle for both directions."""
    in_source = col("_in_source")
    source_copies = col("source_copies")
    target_copies = col("target_copies")
    row_counts = (
        source.withColumn("_in_source", lit(True))
        .unionByName(target.withColumn("_in_source", lit(False)))
        .groupBy(*map(quoted, source.columns))
        .agg(
            count_if(in_source).alias("source_copies"),
            count_if(~in_source).alias("target_copies"),
        )
    )
    metrics = ObservedMetrics()
    observed = metrics.watch(
        row_counts, source=F.sum(source_copies), target=F.sum(target_copies)
    )
    finding = when(source_copies > target_copies, "missing").otherwise("surplus")
    differences = materialize(
        observed.filter(source_copies != target_copies).withColumn("finding", finding)
    )
    totals = metrics.figures()
    return Reconciliation(
        differences, totals.get("source") or 0, totals.get("target") or 0
    )


def compare_fingerprints(
    source: DataFrame, target: DataFrame, **group_exprs: Column
) -> DataFrame:
    """Compare source and target per group using row counts and checksums (summed row hashes).

    Only partial aggregates are shuffled, so this is cheap enough to run after every copy, and
    ``reconcile`` only needs to check the groups that differ.
    """

    def hash_rows(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            *(expr.alias(name) for name, expr in group_exprs.items()),
            lit(sign).alias("_side"),
            (row_hash(source.columns).cast("decimal(26,0)") * sign).alias("_hash"),
        )

    return (
        hash_rows(source, 1)
        .unionByName(hash_rows(target, -1))
        .groupBy(*group_exprs)
        .agg(
            count_if(col("_side") > 0).alias("source_rows"),
            count_if(col("_side") < 0).alias("target_rows"),
            ((F.sum("_side") == 0) & (F.sum("_hash") == 0)).alias("is_equal"),
        )
    )


def find_child_count_mismatches(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    declared: str,
    version: Sequence[str],
    child_id: str,
) -> DataFrame:
    """Find keys whose actual child count differs from the count on the latest parent record.

    Returns the key, ``declared``, ``found`` (distinct child ids) and ``finding``: ``no_parent``,
    ``too_few`` or ``too_many``. Parents with a null declared count are skipped.
    """
    expected_counts = parents.groupBy(column(key)).agg(
        max_by(column(declared), build_struct(version)).alias("declared"),
        lit(True).alias("_has_parent"),
    )
    child_counts = children.groupBy(column(key)).agg(
        count_distinct(column(child_id)).alias("found")
    )
    actual_count = zeroifnull("found")
    finding = first_matching_label(
        [
            (col("_has_parent").isNull(), "no_parent"),
            (actual_count < col("declared"), "too_few"),
            (actual_count > col("declared"), "too_many"),
        ]
    )
    return (
        expected_counts.join(child_counts, key, "full")
        .select(
            column(key),
            "declared",
            actual_count.alias("found"),
            finding.alias("finding"),
        )
        .filter(column(key).isNotNull() & col("finding").isNotNull())
    )


def find_total_mismatches(
    documents: DataFrame, total_col: str, item_amounts: Column
) -> DataFrame:
    """Find documents whose total does not equal the exact sum of the ``item_amounts`` array.

    Adds ``items_total``, ``difference`` and ``finding``: ``mismatch``, or ``incomplete`` if a
    value is null. Sums are computed within each row, so no shuffle is needed.
    """
    decimal_type = "decimal(28,2)"
    items_total = aggregate(
        item_amounts,
        lit(0).cast(decimal_type),
        lambda acc, amount: (acc + amount).cast(decimal_type),
    )
    difference = col("difference")
    finding = first_matching_label(
        [(difference.isNull(), "incomplete"), (difference != 0, "mismatch")]
    )
    return (
        documents.withColumn("items_total", items_total)
        .withColumn(
            "difference", (column(total_col) - col("items_total")).cast(decimal_type)
        )
        .filter(~difference.eqNullSafe(0))
        .withColumn("finding", finding)
    )
