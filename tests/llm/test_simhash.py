"""Tests for SimHash deduplication against a brute-force, all-pairs reference."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size, xxhash64
from xxhash import xxh64_intdigest

from loadbay.llm import jobs, simhash
from loadbay.llm.fingerprints import fingerprint
from loadbay.llm.simhash import (
    choose_block_count,
    build_similarity_edges,
    drop_near_duplicates,
    mark_near_duplicates,
)
from tests.comparing import to_multiset, fetch_sql_rows
from tests.llm import corpus
from tests.llm.corpus import find_connected_components, prose


def compute_reference_fingerprint(text):
    words = corpus.split_words(corpus.lower_ascii(text))
    starts = range(max(len(words) - 3, min(len(words), 1)))
    hashes = [xxh64_intdigest(" ".join(words[n : n + 4]).encode(), 42) for n in starts]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]


def compute_expected_dedup_rows(rows):
    doc_fingerprints = [
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text, *_ in rows
    ]
    fingerprints = {value for _, value in doc_fingerprints}
    for cluster in find_connected_components(
        [*find_near_duplicate_pairs(fingerprints, 4), *zip(fingerprints, fingerprints)]
    ):
        members = [
            (doc_id, value) for doc_id, value in doc_fingerprints if value in cluster
        ]
        canonical_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield [(doc_id, value, canonical_id) for doc_id, value in members]


def test_fingerprints_and_clusters_match_brute_force(spark, data_dir):
    clusters = compute_expected_dedup_rows(
        fetch_sql_rows(data_dir, "SELECT doc_id, text FROM documents")
    )
    expected = [
        (doc_id, f"{value:016x}", canonical_id)
        for cluster in clusters
        for doc_id, value, canonical_id in cluster
    ]
    assert to_multiset(jobs.find_near_duplicates(spark, data_dir)) == to_multiset(
        expected
    )


def test_single_shingle_matches_xxhash64_and_bit_counts_do_not_overflow(spark):
    expected_df = spark.range(1).select(
        xxhash64(lit("a É c")), xxhash64(lit("a a a a"))
    )
    texts = ["A\tÉ\n c ", "a " * 70_000 + prose(1, 65_000)]
    assert tuple(fingerprint(text.encode(), 4) for text in texts) == expected_df.first()


@pytest.mark.parametrize(("distance", "blocks"), [(4, 5), (4, 7), (2, 4)])
def test_blocking_and_cell_splitting_preserve_components(
    documents, monkeypatch, distance, blocks
):
    monkeypatch.setattr(simhash, "CELL_SIZE", 100)
    rng = random.Random(9)

    def flip_bits(centre, bits, flips):
        return centre ^ sum(1 << bit for bit in rng.sample(bits, flips))

    dense_centre, *centres = (rng.getrandbits(64) for _ in range(200))
    fingerprints = {
        flip_bits(dense_centre, range(3, 64, 5), rng.randrange(6)) for _ in range(1200)
    }
    fingerprints |= {
        flip_bits(dense_centre, range(64), rng.randrange(3, 9)) for _ in range(300)
    }
    fingerprints |= {
        flip_bits(centre, range(64), flips)
        for centre in centres
        for flips in (0, 2, 4, 5)
    }
    rows = [(value - (value >> 63 << 64),) for value in fingerprints]
    edges_df = build_similarity_edges(
        documents(rows, "fingerprint bigint"), distance, blocks
    )
    edges = [(a % 2**64, b % 2**64) for a, b in edges_df.distinct().collect() if a != b]
    assert find_connected_components(edges) == find_connected_components(
        find_near_duplicate_pairs(fingerprints, distance)
    )


def test_dense_cluster_produces_few_edges_per_node(documents):
    cluster = [(1 << i | 1 << j,) for i, j in combinations(range(63), 2)]
    edges = build_similarity_edges(
        documents(cluster, "fingerprint bigint"), max_distance=4
    ).collect()
    assert [len(component) for component in find_connected_components(edges)] == [
        len(cluster)
    ]
    assert len(edges) < 12 * len(cluster)


def test_comparison_count_is_linear_in_connected_cluster_size(documents, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_SIZE", 64)
    comparison_counts = []
    original_tile_links = simhash._tile_links

    def spy_tile_links(tiles_df, distance):
        comparison_counts.append(
            tiles_df.agg(F.sum(size("left") * size("right"))).first()[0] or 0
        )
        return original_tile_links(tiles_df, distance)

    monkeypatch.setattr(simhash, "_tile_links", spy_tile_links)
    # `leaf` is within the Hamming distance threshold of exactly one member; `isolated` of none.
    cluster = range(2**14)
    leaf = 0b1111 << 20 | 77
    isolated = 0b11111 << 30 | 77
    df = documents(
        [(value,) for value in (*cluster, leaf, isolated)], "fingerprint bigint"
    )
    edges_df = (
        build_similarity_edges(df, max_distance=4)
        .toDF("one", "other")
        .filter("one != other")
    )
    assert find_connected_components(edges_df.collect()) == {
        frozenset([*cluster, leaf])
    }
    key_count = choose_block_count(len(cluster), 4)
    assert sum(comparison_counts) < 1.1 * key_count * 64 * len(cluster)


def test_block_count_grows_with_corpus_size():
    assert [choose_block_count(10**power, 4) for power in (0, 6, 8, 10, 15)] == [
        5,
        6,
        7,
        8,
        10,
    ]
    assert choose_block_count(10**15, 0) == 1


def test_handles_edge_cases_and_conflicting_columns(documents, as_if_large):
    original = prose(9, 2000)
    edited = [(10 + n, f"{original} edit{n}".replace("b", "B"), "s") for n in range(60)]
    rows = [
        *corpus.make_edge_case_documents(),
        *edited,
        (None, original, "s"),
        (10, original, "t"),
    ]
    docs_df = corpus.with_conflicting_columns(documents(rows))
    clusters = list(compute_expected_dedup_rows(rows))
    assert max(map(len, clusters)) == 62
    marked = [
        (doc_id, value % 2**64, canonical_id)
        for doc_id, value, canonical_id in mark_near_duplicates(docs_df).collect()
    ]
    assert to_multiset(marked) == to_multiset(
        row for cluster in clusters for row in cluster
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert corpus.get_physical_plan(deduplicated_df).count("Exchange") == 2
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        (cluster[0][2],) for cluster in clusters
    )
    corpus.assert_extra_columns_preserved(deduplicated_df)


def test_handles_empty_input(documents):
    assert mark_near_duplicates(documents([])).collect() == []
