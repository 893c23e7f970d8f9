"""Test connected components against a pure-Python set-merging reference."""

import random

from pyspark.sql.functions import collect_list

from loadbay.llm import components
from loadbay.llm.components import connected_components
from tests.llm.corpus import find_connected_components


def test_converges_quickly_on_chain_star_cycle_and_random_edges(
    frame, as_if_large, monkeypatch
):
    rng = random.Random(7)
    edges = [(n, n + 1) for n in range(300)] + [(-1, n) for n in range(1000, 2000)]
    edges += [(5000 + n, 5000 + (n + 1) % 9) for n in range(9)]
    edges += [
        (rng.randrange(6000, 6400), rng.randrange(6400, 6800)) for _ in range(400)
    ]
    seeds, original = [], components._least_neighbours
    monkeypatch.setattr(
        components,
        "_least_neighbours",
        lambda df, seed: seeds.append(seed) or original(df, seed),
    )
    ignored_edges = [(None, 1), (7, None), (9000, 9000), (1, 0), (0, 1)]
    components_df = connected_components(
        frame(edges + ignored_edges, "a bigint, b bigint")
    )
    groups = components_df.groupBy("component").agg(collect_list("node")).collect()
    assert {frozenset(nodes) for _, nodes in groups} == find_connected_components(edges)
    assert all(
        component_id in nodes and len(set(nodes)) == len(nodes)
        for component_id, nodes in groups
    )
    assert len(seeds) < 20


def test_handles_empty_input(frame):
    components_df = connected_components(frame([], "a string, b string"))
    assert (components_df.columns, components_df.collect()) == (
        ["node", "component"],
        [],
    )
