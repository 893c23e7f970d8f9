"""Remove boilerplate lines that appear on many distinct sites.

Distinct sites per line are estimated with a HyperLogLog sketch. Sketches are merged during
aggregation, so even a line on every page costs only one small sketch per task. Exact counts are
computed only for lines whose estimate is too close to the threshold to be reliable.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from loadbay.functions.columns import column
from loadbay.llm.expressions import WHITESPACE_CHARS, document_key
from loadbay.llm.rows import AliasedRows
from loadbay.storage import materialize

MIN_SITES = 5
HLL_PRECISION = 12
# Estimates within this many standard errors of the threshold are verified with an exact count.
STD_ERROR_MARGIN = 6


def remove_boilerplate_lines(
    docs: DataFrame,
    *,
    min_sites: int = MIN_SITES,
    max_removed_share: float = 1.0,
    sketch_bits: int = HLL_PRECISION,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites and add a ``lines_removed`` column.

    Text is split on line feeds, and lines are trimmed and compared by 64-bit hash. Blank lines and
    lines repeated on only a few sites are retained. A document mirrored on many sites would lose
    all its content. To leave such documents to near-deduplication, which keeps one copy, lower
    ``max_removed_share``: a text that would lose more than that fraction is left unchanged.

    Null and empty texts are unchanged, and all null sites count as one site. Cost is linear in text
    length. Ids may be null or duplicated, and duplicate rows are preserved. Other columns pass
    through, but an existing ``lines_removed`` is overwritten. Empty input produces an empty result.
    """
    text = column(text_col).cast("string")
    key = document_key(column(id_col), text)
    keyed_docs = docs.select(key, xxhash64(column(site_col)), text).toDF(
        "key", "site", "text"
    )
    trimmed_line = btrim("line", lit(WHITESPACE_CHARS))
    occurrences = materialize(
        keyed_docs.select(
            "key", "site", posexplode(split("text", "\n")).alias("place", "line")
        )
        .filter(trimmed_line != "")
        .select("key", "site", "place", xxhash64(trimmed_line).alias("line_hash"))
    )
    removals = materialize(
        occurrences.join(
            find_boilerplate_lines(occurrences, min_sites, sketch_bits), "line_hash"
        )
        .groupBy("key")
        .agg(collect_set("place").alias("places"))
    )

    aliased = AliasedRows(docs)
    lines = col("lines")
    removed_indices = col("places")
    retained_indices = array_except(sequence(lit(0), size(lines) - 1), removed_indices)
    cleaned_text = array_join(transform(retained_indices, lambda i: lines[i]), "\n")
    rows = (
        aliased.working(key=key)
        .join(removals, "key", "left")
        .withColumn("text", aliased.column(text_col).cast("string"))
        .withColumn("lines", when(removed_indices.isNotNull(), split("text", "\n")))
        .withColumn("cleaned", when(removed_indices.isNotNull(), cleaned_text))
    )
    use_cleaned = length("cleaned") >= (1 - max_removed_share) * length("text")
    return aliased.restored(
        rows,
        {
            text_col: when(use_cleaned, col("cleaned")).otherwise(col("text")),
            "lines_removed": when(use_cleaned, size(removed_indices))
            .otherwise(0)
            .cast("long"),
        },
    )


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int = HLL_PRECISION
) -> DataFrame:
    """Return each ``line_hash`` that has at least ``min_sites`` distinct ``site`` values."""
    standard_error = 1.04 / math.sqrt(2**sketch_bits)
    margin = math.ceil(STD_ERROR_MARGIN * standard_error * min_sites)
    site_count = col("sites")
    estimates = materialize(
        occurrences.groupBy("line_hash")
        .agg(hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("sites"))
        .filter(site_count >= min_sites - margin)
    )
    exceeds_margin = site_count > min_sites + margin
    # Materialize the join to decouple it from the aggregation, so Spark can split skewed partitions.
    borderline_rows = occurrences.join(
        estimates.filter(~exceeds_margin), "line_hash", "left_semi"
    )
    confirmed = (
        materialize(borderline_rows.select("line_hash", "site"))
        .groupBy("line_hash")
        .agg(count_distinct("site").alias("sites"))
        .filter(site_count >= min_sites)
    )
    return materialize(
        estimates.filter(exceeds_margin).unionByName(confirmed).select("line_hash")
    )
