"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from loadbay.storage import materialize, materialize_counted


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``component``, identified by a representative node.

    ``edges`` must have two columns of the same type. Edge direction, duplicate edges, self-loops
    and edges with a null endpoint are ignored.

    Each iteration contracts every node into its minimum-hash neighbour and retains only the edges
    between distinct contracted nodes. This removes a constant fraction of the nodes, so any graph
    takes O(log n) iterations on shrinking data. Neighbours are aggregated before the shuffle and
    never collected, so high-degree nodes cause no skew. Each iteration is written to shared storage.
    """
    edges, edge_count = _materialize_distinct_edges(edges.toDF("one", "other"))
    if not edge_count:
        return edges.toDF("node", "component")
    mappings: list[DataFrame] = []
    while edge_count:
        mapping = materialize(_least_neighbours(edges, seed=len(mappings)))
        mappings.append(mapping)
        for endpoint in ("one", "other"):
            edges = edges.join(mapping.toDF(endpoint, f"new_{endpoint}"), endpoint)
        edges, edge_count = _materialize_distinct_edges(
            edges.select("new_one", "new_other").toDF("one", "other")
        )
    components = mappings.pop()
    for mapping in reversed(mappings):
        final_mapping = components.toDF("component", "final")
        components = mapping.join(final_mapping, "component", "left").select(
            "node", coalesce("final", "component").alias("component")
        )
    return materialize(components) if mappings else components


def _materialize_distinct_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Materialize distinct undirected edges without self-loops and return them with their count."""
    normalized_edges = edges.filter(col("one") != col("other")).select(
        least("one", "other").alias("one"), greatest("one", "other").alias("other")
    )
    return materialize_counted(normalized_edges.distinct())


def _least_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    src_hash, dst_hash = (
        xxhash64(lit(seed), endpoint) for endpoint in ("one", "other")
    )
    return (
        edges.select(
            explode(array("one", "other")).alias("node"),
            when(src_hash <= dst_hash, col("one"))
            .otherwise(col("other"))
            .alias("least"),
            least(src_hash, dst_hash).alias("hash"),
        )
        .groupBy("node")
        .agg(min_by("least", "hash").alias("component"))
    )
