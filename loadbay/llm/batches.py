"""Helpers to convert Arrow text arrays to and from NumPy buffers and batch them by size."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of ``texts``, which must have no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_by_byte_size(texts: pa.Array, target_bytes: int) -> Iterator[pa.Array]:
    """Yield similarly sized batches of whole texts, each at most ``target_bytes`` plus one text."""
    if len(texts) == 0:
        return
    _, offsets = to_byte_buffer(texts)
    split_offsets = np.linspace(0, offsets[-1], offsets[-1] // target_bytes + 2)[:-1]
    for start, end in pairwise(
        np.unique([*np.searchsorted(offsets, split_offsets), len(texts)])
    ):
        yield texts[start:end]


def segment_positions(counts: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(count)`` for each count."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
