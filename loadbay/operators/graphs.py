"""Cycle-safe graph traversal to any depth.

Each iteration doubles the distance covered (pointer jumping), so a path of n edges takes about
log2(n) iterations. Each iteration is materialized to shared storage, which keeps query plans short
and tolerates executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from loadbay.frames import ObservedMetrics, prepare_skew_join_lookup, union_all
from loadbay.operators.joins import join_many_to_many
from loadbay.storage import materialize, materialize_counted

ROOTED = "rooted"
ORPHAN = "orphan"
LOOP = "loop"

# Cap on path lengths, which would double indefinitely in a cycle. Such lengths are discarded later.
_ENDLESS = 2**60


def trace_to_roots(parents_df: DataFrame) -> DataFrame:
    """Follow ``parent`` references from each ``node`` to its root. Nodes must be unique.

    Returns ``node`` and its status in ``fate``: ``rooted`` if the path ends at a null parent,
    ``orphan`` if it reaches an unknown parent, or ``loop`` if it enters a cycle. Rooted nodes also
    have a ``root`` and ``depth``.
    """
    status = col("fate")
    is_root = col("parent").isNull()
    active_df = parents_df.select(
        "node",
        coalesce("parent", "node").alias("reached"),
        when(is_root, 0).otherwise(1).cast("long").alias("steps"),
        when(is_root, ROOTED).alias("fate"),
    )
    resolved_dfs: list[DataFrame] = []
    while True:
        lookup_df = union_all([*resolved_dfs, active_df]).toDF(
            "reached", "_reached", "_steps", "_fate"
        )
        resolved_dfs.append(active_df.filter(status.isNotNull()))
        advanced_df = (
            active_df.filter(status.isNull())
            .join(lookup_df, "reached", "left")
            .select(
                "node",
                col("_reached").alias("reached"),
                (col("steps") + col("_steps")).alias("steps"),
                when(col("_steps").isNull(), ORPHAN)
                .otherwise(col("_fate"))
                .alias("fate"),
            )
        )
        metrics = ObservedMetrics()
        active_df = materialize(
            metrics.watch(advanced_df, nodes=count("*"), decided=count(status))
        )
        # On an acyclic path, each iteration resolves at least the pending node nearest to the end.
        if metrics["decided"] in (0, metrics["nodes"]):
            break
    return union_all([*resolved_dfs, active_df]).select(
        "node",
        coalesce(status, lit(LOOP)).alias("fate"),
        when(status == ROOTED, col("reached")).alias("root"),
        when(status == ROOTED, col("steps")).cast("int").alias("depth"),
    )


def compute_longest_paths(edges_df: DataFrame) -> DataFrame:
    """Return each ``downstream`` node's ``depth``, the edge count of the longest path to it.

    The depth is null for nodes in or downstream of a cycle. An edge with a null ``upstream``
    starts a path.

    Each working row represents a path and its length. A path is closed (null ``upstream``) once
    traced back to its start, and open until then. Each iteration extends a path through its
    upstream node if at most one open path enters that node, so the number of open paths never
    grows. Nodes where paths merge take one iteration each. Closed paths are kept separately, so
    later iterations read them without rewriting them.
    """
    upstream = col("upstream")
    length = col("length")
    is_open = upstream.isNotNull()
    paths_df = materialize(
        edges_df.select(
            "downstream", "upstream", lit(1).cast("long").alias("length")
        ).distinct()
    )
    closed_dfs: list[DataFrame] = []
    while True:
        all_paths_df = union_all([*closed_dfs, paths_df])
        incoming_df = all_paths_df.groupBy(col("downstream").alias("_node")).agg(
            count(upstream).alias("_open"),
            F.max(upstream).alias("_upstream"),
            F.max(when(is_open, length)).alias("_open_length"),
            F.max(when(~is_open, length)).alias("_closed_length"),
        )
        open_in_degree = zeroifnull("_open")
        closed_path = _path_struct(lit(None), length + zeroifnull("_closed_length"))
        extended_path = _path_struct(col("_upstream"), length + col("_open_length"))
        next_paths = (
            when(open_in_degree == 0, array(closed_path))
            .when(open_in_degree == 1, array(closed_path, extended_path))
            .otherwise(array(_path_struct(upstream, length)))
        )
        advanced_df = (
            paths_df.filter(is_open)
            .join(
                prepare_skew_join_lookup(incoming_df), upstream == col("_node"), "left"
            )
            .select(
                "downstream",
                inline(next_paths),
                (open_in_degree == 0).alias("_just_closed"),
            )
            .groupBy("downstream", "upstream")
            .agg(
                F.max(length).alias("length"),
                F.max("_just_closed").alias("_just_closed"),
            )
        )
        closed_dfs.append(paths_df.filter(~is_open))
        metrics = ObservedMetrics()
        observed_df = metrics.watch(
            advanced_df, open=count(upstream), closed=count_if("_just_closed")
        )
        paths_df = materialize(observed_df.drop("_just_closed"))
        # If no path was closed, every open path has an open predecessor, which implies a cycle.
        if not metrics["open"] or not metrics["closed"]:
            break
    depth = when(count(upstream) == 0, F.max(length)).cast("int")
    return (
        union_all([*closed_dfs, paths_df])
        .groupBy("downstream")
        .agg(depth.alias("depth"))
    )


def compute_reachability(starts_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Count the other ``nodes`` reachable from each ``start``, and the hops to the ``farthest``.

    A node with in-degree 1 is reachable only through its one incoming edge. Trees of such nodes
    are therefore contracted into their roots, and the search moves from root to root, beginning
    only at the start nodes. No pairs are generated for other sources or for nodes inside a tree.
    """
    node = col("node")
    start = col("start")
    hops = col("hops")
    endpoints = ["upstream", "downstream"]
    edges_df = materialize(
        edges_df.filter(col(endpoints[0]) != col(endpoints[1]))
        .select(*endpoints)
        .distinct()
    )
    starts_df, frontier_size = materialize_counted(
        starts_df.toDF("start").dropna().distinct()
    )
    incoming_df = union_all(
        [
            edges_df.toDF("parent", "node").withColumn("ways", lit(1)),
            edges_df.select(lit(None), "upstream", lit(0)).toDF(
                "parent", "node", "ways"
            ),
            # Treat start nodes as having multiple incoming edges so that they are always roots.
            starts_df.select(lit(None), start, lit(2)).toDF("parent", "node", "ways"),
        ]
    )
    single_parent = when(F.sum("ways") == 1, F.max("parent")).alias("parent")
    traced_df = trace_to_roots(
        materialize(incoming_df.groupBy(node).agg(single_parent))
    )
    trees_df = traced_df.filter(col("fate") == ROOTED)
    roots_df = trees_df.filter(col("depth") == 0).select(node.alias("downstream"))
    root_edges_df, root_edge_count = materialize_counted(
        edges_df.join(roots_df, "downstream")
        .join(trees_df.withColumnRenamed("node", "upstream"), "upstream")
        .groupBy("root", "downstream")
        .agg((F.min("depth") + 1).alias("length"))
    )
    frontier_df = starts_df.select(start, start.alias("root"), lit(0).alias("hops"))
    frontier_dfs = [frontier_df]
    while frontier_size:
        visited_df = union_all(frontier_dfs).toDF("_start", "_root", "_hops")
        is_not_shorter = expr("start = _start AND root = _root AND hops >= _hops")
        frontier_df, frontier_size = materialize_counted(
            join_many_to_many(
                frontier_df,
                root_edges_df,
                "root",
                most_pairs=frontier_size * root_edge_count,
            )
            .groupBy(start, col("downstream").alias("root"))
            .agg(F.min(hops + col("length")).alias("hops"))
            .join(visited_df, is_not_shorter, "left_anti")
        )
        frontier_dfs.append(frontier_df)
    tree_sizes_df = trees_df.groupBy("root").agg(
        count("*").alias("size"), F.max("depth").alias("depth")
    )
    min_hops_df = (
        union_all(frontier_dfs).groupBy(start, "root").agg(F.min(hops).alias("hops"))
    )
    return (
        min_hops_df.join(prepare_skew_join_lookup(tree_sizes_df), "root")
        .groupBy(start)
        .agg(
            (F.sum("size") - 1).alias("nodes"),
            F.max(hops + col("depth")).alias("farthest"),
        )
    )


def compute_shortest_paths(edges_df: DataFrame) -> DataFrame:
    """Return the shortest path length in ``hops`` for each connected pair of distinct nodes.

    Once all pairs within n hops are known, any new path within 2n hops starts with a path of
    exactly n. Only those paths are extended, and only new pairs are written. Paths through a
    high-degree node are distributed across many tasks.
    """
    endpoints = ["upstream", "downstream"]
    endpoints_differ = col("upstream") != col("downstream")
    path_dfs = [
        materialize(
            edges_df.filter(endpoints_differ)
            .select(*endpoints, lit(1).alias("hops"))
            .distinct()
        )
    ]
    hop_limit = max_hops_found = 1
    while max_hops_found == hop_limit:
        all_paths_df = union_all(path_dfs)
        frontier_df = (
            path_dfs[-1]
            .filter(col("hops") == hop_limit)
            .toDF("upstream", "_via", "_hops")
        )
        new_paths_df = (
            join_many_to_many(
                frontier_df, all_paths_df.toDF("_via", "downstream", "hops"), "_via"
            )
            .filter(endpoints_differ)
            .groupBy(*endpoints)
            .agg((F.min("hops") + hop_limit).alias("hops"))
            .join(all_paths_df.select(*endpoints), endpoints, "left_anti")
        )
        metrics = ObservedMetrics()
        path_dfs.append(materialize(metrics.watch(new_paths_df, longest=F.max("hops"))))
        hop_limit = hop_limit * 2
        max_hops_found = metrics["longest"]
    return union_all(path_dfs)


def _path_struct(upstream: Column, length: Column) -> Column:
    return struct(
        upstream.alias("upstream"), least(length, lit(_ENDLESS)).alias("length")
    )
