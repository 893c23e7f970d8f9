"""NumPy kernels for SimHash: fingerprinting text and grouping near duplicates within a tile."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import xxhash

HASH_SEED = 42
MAX_SHINGLES_PER_CHUNK = 65_535


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed 64-bit integer: the bitwise majority of the shingles' XXH64."""
    # On bytes, lower() affects only A-Z and split() uses only the six ASCII whitespace characters.
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    while len(chunk := np.fromiter(islice(hashes, MAX_SHINGLES_PER_CHUNK), np.uint64)):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        shingle_count += len(chunk)
    return int(np.packbits(2 * bit_counts > shingle_count).view(np.int64)[0])


def find_connected_groups(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield groups of fingerprints connected by left-right pairs within the Hamming threshold."""
    adjacency = (
        np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= max_distance
    )
    left_unvisited = adjacency.any(axis=1)
    right_unvisited = adjacency.any(axis=0)
    while left_unvisited.any():
        frontier = np.flatnonzero(left_unvisited)[:1]
        members = []
        while len(frontier):
            left_unvisited[frontier] = False
            neighbours = np.flatnonzero(
                adjacency[frontier].any(axis=0) & right_unvisited
            )
            right_unvisited[neighbours] = False
            members += [left[frontier], right[neighbours]]
            frontier = np.flatnonzero(
                adjacency[:, neighbours].any(axis=1) & left_unvisited
            )
        yield np.unique(np.concatenate(members))
