"""Vectorized SentencePiece tokenization of a batch of texts using a suffix array and a lattice.

The distinct words of the batch are concatenated and indexed by a suffix array. A binary search for
every piece gives the range of its occurrences, each of which is an edge of the lattice. The edges
are sorted by their position in the word, and relaxed position by position for all words at once.

Under byte-pair encoding (BPE), a path is the encoding of its text if and only if every pair of
adjacent pieces is unchanged when encoded in isolation. Exactly one edge into each position
therefore extends a valid path, and relaxing with that check yields the same ids as SentencePiece.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from loadbay.llm.batches import (
    to_byte_buffer,
    from_byte_buffer,
    segment_positions,
    split_by_byte_size,
)

BYTES_OF_WORDS = 384 * 1024
LATTICE_CHARACTERS = 512 * 1024
LONG_WORD = 64
REMEMBERED_PAIRS = 300_000
LAST_CHARACTER = "\U0010ffff"
SPACE = ord(" ")


@dataclass(frozen=True)
class Vocabulary:
    """A model's pieces, with space markers replaced by spaces. ``surfaces`` maps ids to bytes."""

    pieces: dict[int, str]
    scores: dict[str, float]
    surfaces: list[bytes]
    byte_ids: list[int]
    unknown_id: int
    adds_space: bool


def suffix_array(text: np.ndarray, prefix_length: int) -> np.ndarray:
    """Return suffix offsets sorted by the first ``prefix_length`` characters (prefix doubling)."""
    ranks = np.cumsum(np.bincount(text) > 0)[text]
    sorted_length = 1
    while True:
        bits = int(ranks.max()).bit_length()
        keys = np.zeros(len(text), np.int64)
        for step in range(63 // bits):
            shifted_ranks = ranks[step * sorted_length :]
            keys <<= bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        sorted_length *= 63 // bits
        order = np.argsort(keys)
        if sorted_length >= prefix_length:
            return order
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)


class Decoder:
    """Decodes lists of token ids to UTF-8 bytes."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._surfaces = pa.array(vocabulary.surfaces, pa.large_binary())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._vocabulary.unknown_id
        )
        data, offsets = to_byte_buffer(self._surfaces.take(ids))
        counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        texts = from_byte_buffer(data, offsets[np.append(0, np.cumsum(counts))])
        if not self._vocabulary.adds_space:
            return texts
        without_prefix = pc.binary_replace_slice(texts, 0, 1, "")
        return pc.if_else(pc.starts_with(texts, " "), without_prefix, texts)


class Encoder:
    """Encodes texts as lists of token ids. Use one instance per task."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._size = len(vocabulary.surfaces)
        self._ids = np.array(
            sorted(vocabulary.pieces, key=vocabulary.pieces.get), np.int32
        )
        pieces = [vocabulary.pieces[piece_id] for piece_id in self._ids.tolist()]
        self._longest = max(map(len, pieces))
        self._lower_bounds = np.array(pieces)
        self._upper_bounds = np.strings.ljust(
            self._lower_bounds, self._longest, LAST_CHARACTER
        )
        self._lengths = np.ones(self._size, np.int32)
        self._lengths[self._ids] = np.strings.str_len(self._lower_bounds)
        self._byte_ids = np.array(vocabulary.byte_ids, np.int32)
        self._separable = _separable_bytes(pieces)
        self._merges = cache(self._merges)
        self._stay_apart = lru_cache(REMEMBERED_PAIRS)(self._stay_apart)

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(texts)
        if self._vocabulary.adds_space:
            non_empty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][non_empty], SPACE)
            offsets = offsets + np.append(0, np.cumsum(non_empty))
        # Split at boundaries that no piece spans, so words can be encoded independently.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_byte_buffer(data, boundaries).dictionary_encode()
        encoded = [
            self._encode_words(chunk)
            for chunk in split_by_byte_size(words.dictionary, BYTES_OF_WORDS)
        ]
        ids = (
            pa.chunked_array(encoded, pa.list_(pa.int32()))
            .combine_chunks()
            .take(words.indices)
        )
        first_word_indices = np.searchsorted(boundaries, offsets)
        return pa.ListArray.from_arrays(
            ids.offsets.take(first_word_indices), ids.values
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(words)
        # No piece contains NUL, so a NUL before each word stops matches from spanning words.
        data = np.insert(data, offsets[:-1], 0)
        separator_offsets = offsets[:-1] + np.arange(len(words))
        is_char_start = data & 0xC0 != 0x80
        byte_to_char = np.cumsum(is_char_start) - 1
        text = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        word_lengths = np.diff(byte_to_char[separator_offsets], append=len(text))
        positions = segment_positions(word_lengths)
        last_piece = self._last_pieces(text, positions)
        on_path = self._trace_back(last_piece, positions, np.cumsum(word_lengths) - 1)

        piece_ids = last_piece[byte_to_char]
        is_byte_fallback = piece_ids == self._vocabulary.unknown_id
        emit_mask = on_path[byte_to_char] & (is_char_start | is_byte_fallback)
        ids = np.where(is_byte_fallback, self._byte_ids[data], piece_ids)[emit_mask]
        id_offsets = np.append(np.cumsum(emit_mask)[separator_offsets], len(ids))
        return pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids)

    def _last_pieces(self, text: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """For each character, return the last piece of the encoded word prefix ending there."""
        last_piece = np.full(len(text), self._vocabulary.unknown_id, np.int32)
        for start in range(0, len(text), LATTICE_CHARACTERS):
            window_start = max(start - self._longest, 0)
            pieces, ends = self._edges(text[window_start : start + LATTICE_CHARACTERS])
            is_new = ends + window_start >= start
            self._relax(
                pieces[is_new], ends[is_new] + window_start, positions, last_piece
            )
        return last_piece

    def _edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece id and inclusive end index of every piece occurrence in ``text``."""
        order = suffix_array(text, self._longest)
        windows = sliding_window_view(
            np.pad(text, (0, self._longest - 1)), self._longest
        )
        suffixes = np.ascontiguousarray(windows).view(self._lower_bounds.dtype).ravel()
        first_match = np.searchsorted(suffixes, self._lower_bounds, "left", order)
        counts = (
            np.searchsorted(suffixes, self._upper_bounds, "right", order) - first_match
        )
        pieces = np.repeat(self._ids, counts)
        starts = order[np.repeat(first_match, counts) + segment_positions(counts)]
        return pieces, starts + self._lengths[pieces] - 1

    def _relax(
        self,
        pieces: np.ndarray,
        ends: np.ndarray,
        positions: np.ndarray,
        last_piece: np.ndarray,
    ) -> None:
        """Update ``last_piece`` in place at the end of each edge that extends a valid path."""
        # Single-character pieces are the default; valid longer pieces overwrite them.
        is_single_char = self._lengths[pieces] == 1
        last_piece[ends[is_single_char]] = pieces[is_single_char]
        pieces, ends = pieces[~is_single_char], ends[~is_single_char]
        prev_ends = ends - self._lengths[pieces]
        right_keys = pieces * np.int64(self._size)
        end_positions = np.minimum(positions[ends], LONG_WORD).astype(np.uint8)
        bucket_ends = np.cumsum(np.bincount(end_positions, minlength=LONG_WORD))[
            :LONG_WORD
        ]
        *by_position, tail_edges = np.split(
            np.argsort(end_positions, kind="stable"), bucket_ends
        )
        for edges in filter(len, by_position):
            pairs = pa.array(
                right_keys[edges] + last_piece[prev_ends[edges]]
            ).dictionary_encode()
            pair_is_valid = map(self._stay_apart, pairs.dictionary.to_numpy().tolist())
            valid_edges = edges[
                np.fromiter(pair_is_valid, bool)[pairs.indices.to_numpy()]
            ]
            last_piece[ends[valid_edges]] = pieces[valid_edges]
        # Too few words reach LONG_WORD to benefit from vectorization, so loop over the rest.
        tail_edges, last_piece_view = tail_edges[
            np.argsort(ends[tail_edges])
        ], memoryview(last_piece)
        for piece, prev_end, end in zip(
            *(memoryview(arr[tail_edges]) for arr in (pieces, prev_ends, ends))
        ):
            if self._stay_apart(piece * self._size + last_piece_view[prev_end]):
                last_piece_view[end] = piece

    def _trace_back(
        self, last_piece: np.ndarray, positions: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the characters at which a piece of the final encoding ends."""
        on_path = np.zeros(len(last_piece), bool)
        while len(ends):
            on_path[ends] = True
            ends = ends - self._lengths[last_piece[ends]]
            ends = ends[positions[ends] > 0]
        return on_path

    def _stay_apart(self, pair_key: int) -> bool:
        """Return whether BPE builds two adjacent pieces without merging across their boundary."""
        right_id, left_id = divmod(pair_key, self._size)
        right = self._merges(right_id)
        if not right or left_id == self._vocabulary.unknown_id:
            return bool(right)
        left = self._merges(left_id)
        scores = self._vocabulary.scores
        left_step = right_step = 0
        while right_step < len(right):
            (left_score, _, tail), (right_score, head, _) = (
                left[left_step],
                right[right_step],
            )
            # The highest-scoring merge is applied first; ties go to the leftmost.
            if left_score < scores.get(tail + head, -math.inf) >= right_score:
                return False
            if left_score >= right_score and left_score > -math.inf:
                left_step += 1
            else:
                right_step += 1
        return True

    def _merges(self, piece_id: int) -> list[tuple[float, str, str]]:
        """Return (next merge score, first symbol, last symbol) for each BPE step of a piece.

        The list is empty if the piece is unreachable through merges.
        """
        symbols = list(self._vocabulary.pieces[piece_id])
        steps = []
        while True:
            scores = [
                self._vocabulary.scores.get(a + b, -math.inf)
                for a, b in pairwise(symbols)
            ]
            best_score = max(scores, default=-math.inf)
            steps.append((best_score, symbols[0], symbols[-1]))
            if best_score == -math.inf:
                return steps if len(symbols) == 1 else []
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]


def _separable_bytes(pieces: list[str]) -> np.ndarray:
    """Return a mask of byte pairs that occur in no piece and whose second byte starts a character."""
    data = np.frombuffer("\0".join(pieces).encode(), np.uint8)
    separable = np.ones((256, 256), bool)
    separable[data[:-1], data[1:]] = False
    separable[0, :] = separable[:, 0] = True
    separable[:, 0x80:0xC0] = False
    return separable
