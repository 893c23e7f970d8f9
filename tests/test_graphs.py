"""Test graph traversal against Python reference results, covering long paths, hubs and cycles."""

import random
from collections import defaultdict
from functools import cache
from itertools import pairwise

import pytest

from loadbay.operators import graphs, joins
from tests.comparing import to_multiset

EDGE_SCHEMA = "upstream int, downstream int"


def make_complex_graph():
    rng = random.Random(6)
    chain = [*pairwise(range(70)), (3, 40)]
    cycles = [
        (100, 100),
        (100, 101),
        (110, 111),
        (111, 112),
        (112, 110),
        (5, 110),
        (112, 113),
    ]
    hub = [(200, 201 + n) for n in range(30)] + [(201 + n, 240) for n in range(30)]
    random_dag = [tuple(sorted(rng.sample(range(300, 320), 2))) for _ in range(40)]
    return chain + cycles + hub + random_dag


def compute_shortest_distances(edges):
    successors = defaultdict(set)
    for upstream, downstream in edges:
        successors[upstream].add(downstream)
    distances = {}
    for start in list(successors):
        frontier, hops = successors[start], 1
        while frontier:
            distances.update({(start, node): hops for node in frontier})
            frontier = {
                n
                for node in frontier
                for n in successors[node]
                if (start, n) not in distances
            }
            hops += 1
    return distances


@pytest.mark.parametrize("tile_side", [5, joins.TILE_SIDE])
def test_shortest_paths_match_reference(frame, monkeypatch, tile_side):
    monkeypatch.setattr(joins, "TILE_SIDE", tile_side)
    expected = [
        (a, b, hops)
        for (a, b), hops in compute_shortest_distances(make_complex_graph()).items()
        if a != b
    ]
    edges_df = frame([*make_complex_graph(), (None, 1), (1, None)], EDGE_SCHEMA)
    assert to_multiset(graphs.compute_shortest_paths(edges_df)) == to_multiset(expected)


def test_reachability_from_multiple_sources_through_shared_hub(frame, monkeypatch):
    monkeypatch.setattr(joins, "TILE_SIDE", 5)
    edges = [(n, 100) for n in range(20)]
    edges += [(hub, 200 + n) for hub in (100, 101) for n in range(30)]
    result_df = graphs.compute_reachability(
        frame([(n,) for n in range(20)], "n int"), frame(edges, EDGE_SCHEMA)
    )
    assert to_multiset(result_df) == to_multiset((n, 31, 2) for n in range(20))


def test_longest_paths_match_reference(frame, as_if_large):
    edges = [*make_complex_graph(), (None, 0)]
    distances = compute_shortest_distances(edges)

    @cache
    def compute_depth(node):
        if any(end == node and (start, start) in distances for start, end in distances):
            return None
        return max(
            (compute_depth(src) + 1 for src, dst in edges if dst == node), default=0
        )

    result_df = graphs.compute_longest_paths(frame(edges, EDGE_SCHEMA))
    assert dict(result_df.collect()) == {node: compute_depth(node) for _, node in edges}


def test_trace_to_roots_converges_in_logarithmic_iterations(frame, monkeypatch):
    parents = {0: None, **{n + 1: n for n in range(1000)}, -1: None}
    parents |= {
        2000: 9999,
        2001: 2000,
        3000: 3000,
        3001: 3000,
        3010: 3011,
        3011: 3012,
        3012: 3010,
    }
    calls = []
    original_materialize = graphs.materialize
    monkeypatch.setattr(
        graphs, "materialize", lambda df: calls.append(1) or original_materialize(df)
    )

    result_df = graphs.trace_to_roots(frame(parents.items(), "node int, parent int"))
    expected = [(n, "rooted", 0, n) for n in range(1001)] + [(-1, "rooted", -1, 0)]
    expected += [
        (n, "orphan" if n < 3000 else "loop", None, None) for n in parents if n >= 2000
    ]
    assert to_multiset(result_df) == to_multiset(expected)
    assert len(calls) <= 11
