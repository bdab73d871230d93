"""A small convolutional classifier over hashed word embeddings.

The network follows Kim, "Convolutional Neural Networks for Sentence Classification" (2014): filters of
several widths, global max pooling, and a logistic output. A word's embedding is the sum of one row from each
third of a table, indexed by hashes of the word, a long stem and a short stem. So no vocabulary is needed, a
single hash collision has little effect, and unseen inflections get embeddings similar to known forms.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattloom.llm.batches import WHITESPACE_BYTES, WordSpans, iter_chunk_slices
from wattloom.llm.shingle_sets import shingle_sets

ROWS_PER_HASH = 1 << 18
NUM_EMBEDDINGS = 1 + 3 * ROWS_PER_HASH
EMBEDDING_DIM = 8
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
SHORT_STEM_BYTES = 4
LONG_STEM_BYTES = 6

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_FILTER_MASK = (
    np.arange(_MAX_FILTER_WIDTH * EMBEDDING_DIM)
    < EMBEDDING_DIM * np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)[:, None]
)
# Row 0 stays zero and pads the text, so that even the widest filter sees every word at each of its positions.
_PADDING = np.zeros((_MAX_FILTER_WIDTH - 1, 3), np.int32)
_HASH_ROW_OFFSETS = 1 + ROWS_PER_HASH * np.arange(3, dtype=np.int32)
_WORDS_PER_CHUNK = 1 << 14
_LEARNING_RATE = 0.05
_EMBEDDING_LEARNING_RATE = 0.01
_MIN_STEPS = 3000


def iter_embedding_indices(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield each text's padded embedding indices, three per word. Case and ASCII punctuation are ignored."""
    for chunk in iter_chunk_slices(texts, 1 << 18):
        words = WordSpans(
            pc.utf8_lower(texts[chunk]), WHITESPACE_BYTES + punctuation.encode()
        )
        # Use different bits of each hash, so that a short word, which is its own stem, gets three independent indices.
        hashes = [
            words.hashes(),
            words.hashes(LONG_STEM_BYTES) >> 20,
            words.hashes(SHORT_STEM_BYTES) >> 40,
        ]
        stacked_hashes = np.stack(hashes, axis=1).astype(np.int32)
        for indices in words.by_text(
            (stacked_hashes & (ROWS_PER_HASH - 1)) + _HASH_ROW_OFFSETS
        ):
            yield np.concatenate([_PADDING, indices, _PADDING])


@dataclass
class TextCnn:
    """The model weights. Every filter is zero-padded to the maximum filter width."""

    table: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each text, without truncation."""
        return np.array(
            [
                self._probability(self._pooled(indices)[0])
                for indices in iter_embedding_indices(texts)
            ],
            np.float64,
        )

    def _vectors(self, indices: np.ndarray) -> np.ndarray:
        return sum(
            self.table.take(indices[..., hash_index], axis=0) for hash_index in range(3)
        )

    def _pooled(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's max-pooled ReLU activation and its position."""
        filter_ids = np.arange(len(self.filters))
        pooled = np.zeros(len(self.filters), np.float32)
        positions = np.zeros_like(filter_ids)
        for start in range(0, len(indices) - _MAX_FILTER_WIDTH + 1, _WORDS_PER_CHUNK):
            embeddings = self._vectors(
                indices[start : start + _WORDS_PER_CHUNK + _MAX_FILTER_WIDTH - 1]
            )
            n_windows = len(embeddings) - _MAX_FILTER_WIDTH + 1
            feature_maps = (
                self.filters
                @ np.concatenate(
                    [
                        embeddings[shift : shift + n_windows]
                        for shift in range(_MAX_FILTER_WIDTH)
                    ],
                    1,
                ).T
            )
            chunk_argmax = feature_maps.argmax(axis=1)
            chunk_max = feature_maps[filter_ids, chunk_argmax] + self.filter_bias
            positions = np.where(chunk_max > pooled, start + chunk_argmax, positions)
            pooled = np.maximum(chunk_max, pooled)
        return pooled, positions

    def _probability(self, pooled: np.ndarray) -> float:
        return 0.5 + 0.5 * np.tanh(
            float(pooled @ self.output + self.output_bias[0]) / 2
        )

    def gradients(self, indices: np.ndarray, label: int) -> tuple[np.ndarray, TextCnn]:
        """Return the embedding indices that affect one text's log loss, and the gradient of that loss.

        The gradient's ``table`` is sparse: it only has rows for the returned indices.
        """
        pooled, positions = self._pooled(indices)
        error = np.float32(self._probability(pooled) - label)
        conv_grad = error * self.output * (pooled > 0)
        windows = indices[positions[:, None] + np.arange(_MAX_FILTER_WIDTH)]
        embedding_grad = (conv_grad[:, None] * self.filters).reshape(-1, EMBEDDING_DIM)
        filter_grad = (
            conv_grad[:, None]
            * self._vectors(windows).reshape(self.filters.shape)
            * _FILTER_MASK
        )
        return windows.ravel(), TextCnn(
            np.repeat(embedding_grad, 3, axis=0),
            filter_grad,
            conv_grad,
            error * pooled,
            error,
        )


def _compute_log_count_ratios(examples: Sequence[tuple[np.ndarray, int]]) -> np.ndarray:
    """Compute each embedding row's smoothed log-ratio of positive to negative document frequency, clipped at zero.

    Positive counts are reduced by one; otherwise each rare word in a training text would leak that text's label.
    """
    counts = np.zeros((2, NUM_EMBEDDINGS), np.float32)
    for indices, label in examples:
        counts[label, indices.ravel()] += 1
    class_proportions = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    counts[1] = np.maximum(counts[1] - 1, 0)
    log_negative, log_positive = np.log(counts / class_proportions + 5)
    return np.maximum(log_positive - log_negative, 0)


def train(
    texts: pa.Array, labels: Sequence[int], epochs: int = 2, seed: int = 0
) -> TextCnn:
    """Fit the network by stochastic gradient descent. If either class has no examples, it predicts a constant score.

    Only windows selected by max pooling receive a gradient, so a few predictive words in a long text are hard to
    learn from a random initialization. Each third of the embedding table therefore has its own dimension
    initialized from ``_compute_log_count_ratios``.
    """
    # Near duplicates usually share their minimum shingle hash. Deduplicate on it to avoid overfitting to their wording.
    unique_examples = {}
    for shingles, indices, label in zip(
        shingle_sets(texts, 5), iter_embedding_indices(texts), labels
    ):
        unique_examples.setdefault((*shingles[:1], label), (indices, label))
    examples = list(unique_examples.values())
    n_positive = sum(label for _, label in examples)

    rng = np.random.default_rng(seed)
    model = TextCnn(
        table=0.01 * rng.standard_normal((NUM_EMBEDDINGS, EMBEDDING_DIM), np.float32),
        filters=0.2
        * rng.standard_normal(_FILTER_MASK.shape, np.float32)
        * _FILTER_MASK,
        filter_bias=np.zeros(len(_FILTER_MASK), np.float32),
        output=np.zeros(len(_FILTER_MASK), np.float32),
        output_bias=np.log(
            [(n_positive + 1) / (len(examples) - n_positive + 2)], dtype=np.float32
        ),
    )
    model.table[np.arange(1, NUM_EMBEDDINGS), np.repeat(range(3), ROWS_PER_HASH)] = (
        _compute_log_count_ratios(examples)[1:]
    )
    model.table[0] = 0
    if not 0 < n_positive < len(examples):
        return model

    squared_grad_sums = {
        name: np.full_like(values, 1e-3)
        for name, values in vars(model).items()
        if name != "table"
    }
    for _ in range(max(epochs, _MIN_STEPS // len(examples))):
        for index in rng.permutation(len(examples)):
            active_indices, gradient = model.gradients(*examples[index])
            # Dense weights use AdaGrad. Embeddings use plain SGD, since rare rows would otherwise memorize texts.
            for name, accumulator in squared_grad_sums.items():
                accumulator += getattr(gradient, name) ** 2
                getattr(model, name)[...] -= (
                    _LEARNING_RATE * getattr(gradient, name) / np.sqrt(accumulator)
                )
            np.subtract.at(
                model.table, active_indices, _EMBEDDING_LEARNING_RATE * gradient.table
            )
            model.table[0] = 0
    return model
