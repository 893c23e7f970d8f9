"""SimHash near-duplicate detection with pigeonhole blocking (Manku, Jain and Das Sarma, 2007).

If two fingerprints differ in at most k bits and are split into b blocks, at least b - k blocks
match. Each combination of b - k blocks is therefore a join key, and Hamming distance is checked
only for fingerprints that share a key. More blocks mean more keys but smaller buckets; b scales
with the corpus size and never affects the result.

Fingerprints are deduplicated before the join. Buckets that are still skewed by near duplicates are
salted into cells, and each cell is first searched independently. This connects most of a large
cluster, and connected fingerprints need no further comparison: only the rest of the bucket is
compared with the other cells, with cell pairs distributed across tasks. Tasks emit only enough
edges to preserve connectivity, rather than every matching pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from loadbay.errors import ConfigError
from loadbay.frames import prepare_skew_join_lookup
from loadbay.functions.columns import column
from loadbay.llm.components import connected_components
from loadbay.llm.expressions import document_key, null_to_empty
from loadbay.llm.fingerprints import fingerprint, find_connected_groups
from loadbay.llm.rows import AliasedRows
from loadbay.storage import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Add blocks until random collisions per bucket drop to this size or the key limit is reached.
CHANCE_BUCKET_SIZE = 8
MAX_KEYS = 256
CROWDED_BUCKET_SIZE = 32
CELL_SIZE = 1024


def mark_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, 64-bit ``fingerprint`` and ``component_id`` of each input row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and the component id is
    the smallest id in the connected component. Texts are fingerprinted in full after ASCII
    lowercasing and are never shuffled. A text with too few words forms a single shingle; a null
    text or one with no words has fingerprint 0. Tied bit votes resolve to 0. The component id is
    null only if all its ids are null. Duplicate rows are preserved, other columns are not read,
    and empty input returns no rows.
    """
    clustered = _cluster_documents(docs, shingle_words, max_distance, id_col, text_col)
    component_ids = clustered.groupBy("component").agg(
        F.min("key.id").alias("component_id")
    )
    return clustered.join(prepare_skew_join_lookup(component_ids), "component").select(
        col("key.id").alias(id_col), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the full row with the smallest id in each ``mark_near_duplicates`` component.

    Exactly one row is kept per component; ties on id are broken by the remaining values.
    """
    clustered = _cluster_documents(docs, shingle_words, max_distance, id_col, text_col)
    min_key = F.min(struct(col("key.id").isNull(), "key"))["key"]
    retained_keys = materialize(
        clustered.groupBy("component").agg(min_key.alias("key")).select("key")
    )
    aliased = AliasedRows(docs)
    # Cast to the exact materialized key type so the join reuses the preceding shuffle.
    key = document_key(column(id_col), column(text_col)).cast(
        retained_keys.schema["key"].dataType
    )
    keyed_docs = aliased.working(key=key)
    return aliased.restored(
        aliased.first_per(keyed_docs, "key", text_col).join(retained_keys, "key")
    )


def build_similarity_edges(
    fingerprints: DataFrame, max_distance: int, num_blocks: int | None = None
) -> DataFrame:
    """Return edges between distinct fingerprints, with the same connectivity as all matching pairs."""
    masks = _key_masks(
        num_blocks or choose_block_count(fingerprints.count(), max_distance),
        max_distance,
    )
    bucketed = fingerprints.select(
        "fingerprint", explode(array(*masks)).alias("mask")
    ).select("fingerprint", _bucket(col("fingerprint"), col("mask")).alias("bucket"))
    large_buckets = materialize(
        bucketed.groupBy("bucket")
        .count()
        .filter(col("count") > CROWDED_BUCKET_SIZE)
        .select("bucket", ceil(col("count") / CELL_SIZE).alias("cells"))
    )
    small_bucket_edges = _small_bucket_edges(
        bucketed.join(large_buckets, "bucket", "left_anti"), masks, max_distance
    )
    return small_bucket_edges.union(
        _large_bucket_edges(bucketed.join(large_buckets, "bucket"), max_distance)
    )


def choose_block_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the smallest block count whose keys are long enough to limit random collisions."""
    num_blocks = max_distance + 1
    while (
        num_fingerprints
        > CHANCE_BUCKET_SIZE * 2 ** (64 * (num_blocks - max_distance) // num_blocks)
        and math.comb(num_blocks + 1, max_distance) <= MAX_KEYS
    ):
        num_blocks += 1
    return num_blocks


def _key_masks(num_blocks: int, max_distance: int) -> list[Column]:
    """Return a bitmask for each combination of ``num_blocks - max_distance`` blocks."""
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = np.array(
        [
            sum(subset)
            for subset in combinations(block_masks, num_blocks - max_distance)
        ],
        np.uint64,
    )
    return [lit(mask).cast("long") for mask in masks.view(np.int64).tolist()]


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return the ``key``, ``fingerprint`` and ``component`` of each row."""
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ConfigError(
            "shingles need a word at least, and the distance is 0 to 63 bits"
        )

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprinted = materialize(
        docs.select(
            document_key(column(id_col), column(text_col)).alias("key"),
            simhash(null_to_empty(column(text_col)).cast("binary")).alias(
                "fingerprint"
            ),
        )
    )
    distinct_fingerprints = materialize(fingerprinted.select("fingerprint").distinct())
    components = connected_components(
        build_similarity_edges(distinct_fingerprints, max_distance)
    )
    return materialize(_with_component(fingerprinted, components))


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add each fingerprint's ``component``. A fingerprint with no edges is its own component."""
    joined = rows.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    return joined.withColumn("component", coalesce("component", "fingerprint"))


def _bucket(value: Column, mask: Column) -> Column:
    return xxhash64(mask, value.bitwiseAND(mask))


def _small_bucket_edges(
    bucketed: DataFrame, masks: list[Column], max_distance: int
) -> DataFrame:
    """Self-join small buckets, emitting each matching pair only from its first shared bucket."""
    left, right = col("one"), col("other")
    diff_bits = left.bitwiseXOR(right)
    first_shared_mask = coalesce(
        *(when(diff_bits.bitwiseAND(mask) == 0, mask) for mask in masks)
    )
    return (
        bucketed.select("bucket", col("fingerprint").alias("one"))
        .join(
            bucketed.select("bucket", col("fingerprint").alias("other")).hint("merge"),
            "bucket",
        )
        .filter((left < right) & (bit_count(diff_bits) <= max_distance))
        .filter(col("bucket") == _bucket(left, first_shared_mask))
        .select(left, right)
    )


def _large_bucket_edges(bucketed: DataFrame, max_distance: int) -> DataFrame:
    """Build spanning edges for matches in large buckets, first within cells and then across them."""
    salted = materialize(bucketed.withColumn("cell", _random_cell("cells")))
    members = collect_list("fingerprint")
    diagonal_tiles = salted.groupBy("bucket", "cell").agg(
        members.alias("left"), members.alias("right")
    )
    intra_cell_edges = _tile_links(diagonal_tiles, max_distance)
    multi_cell_rows = salted.filter(col("cells") > 1).select("bucket", "fingerprint")
    if multi_cell_rows.isEmpty():
        return intra_cell_edges
    components = connected_components(intra_cell_edges).toDF("fingerprint", "component")
    clustered = materialize(_with_component(multi_cell_rows, components))
    return components.union(_tile_links(_remaining_cell_pairs(clustered), max_distance))


def _random_cell(cell_count_col: str) -> Column:
    """Hash a fingerprint to a cell, salting by bucket so cells overlap and connect across buckets."""
    return pmod(xxhash64("bucket", "fingerprint"), cell_count_col)


def _remaining_cell_pairs(clustered: DataFrame) -> DataFrame:
    """Return cell pairs covering all pairs in a bucket except those within its largest component."""
    cell = col("cell")
    outer_cells = col("outer_cells")
    members = col("members")
    bucket_layouts = materialize(
        clustered.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("component", "count").alias("core"),
            ceil(F.max("count") / CELL_SIZE).alias("core_cells"),
            ceil((F.sum("count") - F.max("count")) / CELL_SIZE).alias("outer_cells"),
        )
        .filter(outer_cells > 0)
    )
    core_cell = when(
        col("component") == col("core"), outer_cells + _random_cell("core_cells")
    )
    assigned_cell = core_cell.otherwise(_random_cell("outer_cells"))
    cells = (
        materialize(
            clustered.join(bucket_layouts, "bucket").withColumn("cell", assigned_cell)
        )
        .groupBy("bucket", "outer_cells", "core_cells", "cell")
        .agg(collect_list("fingerprint").alias("members"))
    )
    high_cell = explode(sequence(cell, outer_cells + col("core_cells") - 1))
    low_cell = explode(sequence(lit(0), least(cell, outer_cells - 1)))
    join_keys = ["bucket", "low", "high"]
    left = cells.filter(cell < outer_cells).select("bucket", cell, high_cell, members)
    right = cells.select("bucket", low_cell, cell, members)
    return left.toDF(*join_keys, "left").join(
        right.toDF(*join_keys, "right").hint("merge"), join_keys
    )


def _tile_links(tiles: DataFrame, max_distance: int) -> DataFrame:
    """Build spanning edges for matches between each tile's ``left`` and ``right`` fingerprints."""

    def cluster_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = [
                group
                for left, right in zip(batch["left"], batch["right"])
                for group in find_connected_groups(
                    left.values.to_numpy(), right.values.to_numpy(), max_distance
                )
            ]
            yield pa.record_batch([pa.array(groups, pa.list_(pa.int64()))], ["members"])

    members = col("members")
    return (
        tiles.select("left", "right")
        .mapInArrow(cluster_batches, "members array<long>")
        .select(members[0].alias("one"), members)
        .select("one", explode(members).alias("other"))
    )
