"""Exact deduplication, with heavy hitters resolved map-side to avoid skew.

A Misra-Gries sketch identifies candidate frequent digests. Their retained ids and group sizes are
computed exactly and broadcast, so duplicates of a frequent text are never shuffled. The remaining
rows have no hot keys and are shuffled by digest as usual.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    desc,
    inline,
    lit,
    sha2,
    spark_partition_id,
)

from loadbay.frames import with_column_computed_once
from loadbay.functions.columns import column
from loadbay.llm.expressions import lower_ascii, null_to_empty
from loadbay.llm.rows import AliasedRows
from loadbay.storage import materialize

SKETCH_COUNTERS = 10_000
MIN_HEAVY_HITTER_COUNT = 16
# Merge sketches in two stages so that no single task receives one from every input partition.
MERGE_GROUPS = 64


def text_digest(text: Column) -> Column:
    """Return the hex SHA-256 of the text after ASCII lowercasing. Null is treated as empty."""
    return sha2(lower_ascii(null_to_empty(text)), 256)


def mark_exact_duplicates(
    docs: DataFrame,
    *,
    counters: int = SKETCH_COUNTERS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of each input row.

    Texts are compared ignoring ASCII case, and the row with the largest id in each group is kept.
    Texts of any length are read once and never shuffled; null is treated as empty. Null ids rank
    last, and all rows tied for the largest id are marked as kept. Other columns are not read.
    Empty input produces an empty result.
    """
    digests = _materialize_digests(docs, id_col, text_col)
    heavy_hitters = broadcast(find_heavy_hitters(digests, counters))
    digest_window = Window.partitionBy("digest")
    infrequent_rows = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "keep_id": F.max("id").over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
    return infrequent_rows.unionByName(digests.join(heavy_hitters, "digest")).select(
        col("id").alias(id_col),
        "keep_id",
        "group_size",
        col("id").eqNullSafe(col("keep_id")).alias("kept"),
        col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    counters: int = SKETCH_COUNTERS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows kept by ``mark_exact_duplicates``, with all columns regardless of name.

    Exactly one row is retained per text. Ties on the largest id are broken by the other columns.
    """
    heavy_hitters = find_heavy_hitters(
        _materialize_digests(docs, id_col, text_col), counters
    )
    aliased = AliasedRows(docs)
    rows = aliased.working(id=column(id_col), digest=text_digest(column(text_col)))
    candidates = (
        with_column_computed_once(rows, "digest", col("digest"))
        .join(broadcast(heavy_hitters), "digest", "left")
        .filter(col("group_size").isNull() | col("id").eqNullSafe(col("keep_id")))
    )
    return aliased.restored(
        aliased.first_per(candidates, "digest", text_col, desc("id"))
    )


def find_heavy_hitters(
    digests: DataFrame, counters: int = SKETCH_COUNTERS
) -> DataFrame:
    """Return the exact ``keep_id`` and ``group_size`` for up to ``counters`` frequent digests.

    Spark's ``approx_top_k`` uses the mergeable Misra-Gries sketch from Apache DataSketches. It
    finds every digest in more than 6 / ``counters`` of the rows, bounding the remaining group sizes.
    """
    sketch_size = lit(counters)
    sketch = call_function("approx_top_k_accumulate", col("digest"), sketch_size)
    merged_sketch = call_function("approx_top_k_combine", col("summary"), sketch_size)
    candidates = (
        digests.groupBy(spark_partition_id() % MERGE_GROUPS)
        .agg(sketch.alias("summary"))
        # Group by a constant so empty input yields no groups; a global aggregation would fail.
        .groupBy(lit("all"))
        .agg(merged_sketch.alias("summary"))
        .select(
            inline(call_function("approx_top_k_estimate", col("summary"), sketch_size))
        )
        .filter(col("count") >= MIN_HEAVY_HITTER_COUNT)
        .select(col("item").alias("digest"))
    )
    return materialize(
        digests.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max("id").alias("keep_id"), count("*").alias("group_size"))
        .filter(col("group_size") >= MIN_HEAVY_HITTER_COUNT)
    )


def _materialize_digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    digest = text_digest(column(text_col))
    return materialize(docs.select(column(id_col).alias("id"), digest.alias("digest")))
