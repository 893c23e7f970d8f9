"""A small byte-level convolutional text classifier, implemented in NumPy.

Each text is split into overlapping chunks. Learned filters are convolved over the byte embeddings
of each chunk and max-pooled. The pooled activations are averaged over all chunks and passed through
a hidden layer to produce one probability.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from loadbay.llm.batches import to_byte_buffer, segment_positions

CHUNK_BYTES = 128
FILTER_BYTES = 5
# Chunks overlap enough that every window of FILTER_BYTES fits within a single chunk.
CHUNK_STRIDE = CHUNK_BYTES - FILTER_BYTES + 1
EMBEDDING_SIZE = 8
FILTERS = 32
HIDDEN_UNITS = 16
# This byte never occurs in UTF-8.
PADDING = 0xFF
CHUNK_BATCH_SIZE = 48

TEXTS_PER_STEP = 32
CHUNKS_PER_TEXT_PER_STEP = 4
LEARNING_RATE = 0.01
ADAM_BETAS = (0.9, 0.999)


class Chunks:
    """Overlapping byte chunks. A text's last chunk is end-aligned; only short texts are padded."""

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = to_byte_buffer(texts)
        lengths = np.diff(offsets)
        last_start = np.maximum(lengths - CHUNK_BYTES, 0)
        self.counts = -(-last_start // CHUNK_STRIDE) + 1
        self.firsts = np.cumsum(self.counts) - self.counts
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        relative_starts = np.minimum(
            segment_positions(self.counts) * CHUNK_STRIDE, last_start[self.owners]
        )
        self._starts = offsets[self.owners] + relative_starts
        self._text_lengths = lengths[self.owners]
        self._windows = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)

    def __getitem__(self, indices: slice | np.ndarray) -> np.ndarray:
        valid_mask = np.arange(CHUNK_BYTES) < self._text_lengths[indices, None]
        return np.where(valid_mask, self._windows[self._starts[indices]], PADDING)


class ByteNetwork(NamedTuple):
    """The network's weights."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def init_network(rng: np.random.Generator) -> ByteNetwork:
    """Initialize random weights with a zeroed output layer, so every text initially scores 0.5."""

    def init_layer(fan_in: int, fan_out: int) -> np.ndarray:
        return rng.normal(0, fan_in**-0.5, (fan_in, fan_out))

    embedding = rng.normal(0, 0.5, (256, EMBEDDING_SIZE))
    embedding[PADDING] = 0
    weights = (
        embedding,
        *(init_layer(FILTER_BYTES * EMBEDDING_SIZE, FILTERS), np.zeros(FILTERS)),
        *(init_layer(FILTERS, HIDDEN_UNITS), np.zeros(HIDDEN_UNITS)),
        *(np.zeros(HIDDEN_UNITS), np.zeros(1)),
    )
    return ByteNetwork(*(values.astype(np.float32) for values in weights))


def predict_proba(network: ByteNetwork, texts: pa.Array) -> np.ndarray:
    """Return the probability of label 1 for each text, processing all chunks in small batches."""
    chunks = Chunks(texts)
    pooled = np.empty((len(chunks.owners), FILTERS), np.float32)
    for start in range(0, len(pooled), CHUNK_BATCH_SIZE):
        batch_slice = slice(start, start + CHUNK_BATCH_SIZE)
        pooled[batch_slice] = _compute_filter_activations(
            network, chunks[batch_slice]
        ).max(axis=0)
    relu_output = np.maximum(pooled + network.filter_bias, 0)
    feature_sums = np.add.reduceat(relu_output, chunks.firsts, dtype=np.float64)
    return _forward_dense_layers(network, feature_sums / chunks.counts[:, None])[1]


def fit_network(
    texts: pa.Array, labels: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Minimize log loss with Adam. Each step samples random chunks from a mini-batch of texts."""
    rng = np.random.default_rng(seed)
    network = init_network(rng)
    if len(texts) == 0:
        return network
    chunks = Chunks(texts)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in ADAM_BETAS
    )
    beta1, beta2 = ADAM_BETAS
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(texts), size=TEXTS_PER_STEP)
        text_indices = np.repeat(batch_indices, CHUNKS_PER_TEXT_PER_STEP)
        batch_chunks = chunks[
            chunks.firsts[text_indices] + rng.integers(chunks.counts[text_indices])
        ]
        step_size = LEARNING_RATE * min(1.0, 2 * (1 - (step - 1) / steps))
        step_size *= (1 - beta2**step) ** 0.5 / (1 - beta1**step)
        grads = compute_gradients(network, batch_chunks, labels[batch_indices])
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += (1 - beta1) * (grad - m)
            v += (1 - beta2) * (grad**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)
    return network


def compute_gradients(
    network: ByteNetwork, chunks: np.ndarray, labels: np.ndarray
) -> ByteNetwork:
    """Return mean log loss gradients. ``chunks`` must be grouped by text, equally many per text."""
    chunks_per_text = len(chunks) // len(labels)
    activations = _compute_filter_activations(network, chunks)
    relu_output = np.maximum(activations.max(axis=0) + network.filter_bias, 0)
    features = relu_output.reshape(len(labels), chunks_per_text, FILTERS).mean(axis=1)
    hidden, probabilities = _forward_dense_layers(network, features)

    d_logit = (probabilities - labels) / len(labels)
    d_hidden = np.outer(d_logit, network.output) * (1 - hidden**2)
    d_pooled = (
        np.repeat(d_hidden @ network.hidden.T, chunks_per_text, axis=0)
        * (relu_output > 0)
        / chunks_per_text
    )
    # Max pooling propagates gradients only to the bytes in each filter's argmax window.
    argmax_positions = activations.argmax(axis=0)[:, :, None] + np.arange(FILTER_BYTES)
    argmax_bytes = chunks[np.arange(len(chunks))[:, None, None], argmax_positions]
    inputs = network.embedding[argmax_bytes].reshape(len(chunks), FILTERS, -1)
    d_inputs = (d_pooled[:, :, None] * network.filters.T).reshape(-1, EMBEDDING_SIZE)
    d_embedding = [
        np.bincount(argmax_bytes.ravel(), grads, 256) for grads in d_inputs.T
    ]
    return ByteNetwork(
        embedding=np.column_stack(d_embedding),
        filters=np.einsum("cfi,cf->if", inputs, d_pooled),
        filter_bias=d_pooled.sum(axis=0),
        hidden=features.T @ d_hidden,
        hidden_bias=d_hidden.sum(axis=0),
        output=hidden.T @ d_logit,
        output_bias=d_logit.sum(keepdims=True),
    )


def _compute_filter_activations(network: ByteNetwork, chunks: np.ndarray) -> np.ndarray:
    """Return the convolution outputs, with shape (positions, chunks, filters)."""
    embedded = network.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
    windows = sliding_window_view(embedded, len(network.filters), axis=1)[
        :, ::EMBEDDING_SIZE
    ]
    inputs = windows.transpose(1, 0, 2).reshape(-1, len(network.filters))
    return (inputs @ network.filters).reshape(-1, len(chunks), FILTERS)


def _forward_dense_layers(
    network: ByteNetwork, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(features @ network.hidden + network.hidden_bias)
    logit = hidden @ network.output + network.output_bias
    return hidden, 0.5 + 0.5 * np.tanh(logit / 2)
