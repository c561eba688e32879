"""A convolutional text classifier (Kim, 2014) over hashed word embeddings, trained in NumPy.

A word's embedding is the sum of three rows of the embedding table. Two are indexed by different bits of the word's
hash, so two words rarely collide in both. The third is indexed by the hash of its stem, which generalizes to unseen
word forms. Convolution filters of several widths are followed by max pooling and a logistic output layer. Only the
argmax window of each filter receives a gradient, which makes training as cheap as inference.
"""

from collections.abc import Callable, Sequence
from copy import deepcopy
from functools import partial

import numpy as np
import pyarrow as pa

from wordpairs.llm.words import hash_spans, split_terms

_ROWS_PER_WORD = 3
_BUCKET_BITS = 19
_STEM_BYTES = 6
_SLICE_WORDS = 1 << 15
_BATCH_TEXTS = 32
# Minimum absolute improvement. On separable data, the loss would keep falling by a fixed fraction indefinitely.
_NEGLIGIBLE_LOSS = 1e-4

# Texts encoded by `word_buckets`, and their binary labels.
Examples = tuple[Sequence[np.ndarray], np.ndarray]
# Applies a function to every block of a dataset and sums the results, which are flat arrays of the given size.
BlockSum = Callable[[Callable[..., np.ndarray], int], np.ndarray]


def in_memory_block_sum(*columns: object) -> BlockSum:
    """Return a `BlockSum` that treats an in-memory dataset as a single block."""
    return lambda function, size: function(*columns)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def word_buckets(texts: pa.Array) -> list[np.ndarray]:
    """Return the embedding indices of each text's words, ignoring case and punctuation. Index 0 is for padding."""
    words = split_terms(texts)
    starts, hashes = words.edges[::2], words.hashes()
    stems = hash_spans(
        words.data, starts, np.minimum(words.edges[1::2], starts + _STEM_BYTES)
    )
    hash_parts = np.column_stack(
        [part.astype(np.int32) for part in (hashes, hashes >> 20, stems >> 40)]
    )
    return np.split((hash_parts & (1 << _BUCKET_BITS) - 1) + 1, words.bounds[1:])[:-1]


def _document_frequencies(
    n_rows: int, texts: Sequence[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Count the texts that use each embedding row, per label. Every text counts towards row 0, the padding row."""
    doc_freqs = np.zeros((2, n_rows))
    for buckets, label in zip(texts, labels, strict=True):
        doc_freqs[label, np.append(buckets, 0)] += 1
    return doc_freqs.ravel()


def _log_count_ratios(doc_freqs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the smoothed log-ratio of observed to expected positive texts for each embedding row.

    Also return the leave-one-out corrections: per label, how much a single text using the row adds to its log-ratio.
    """
    positive_rate, doc_freqs = float(
        doc_freqs[1, 0] / doc_freqs[:, 0].sum()
    ), doc_freqs.astype(np.float32)
    doc_freqs[:, 0] = 0

    def log_ratio(counts: np.ndarray) -> np.ndarray:
        return np.log((counts[1] + 2) / (counts.sum(axis=0) * positive_rate + 2))

    loo_ratios = [
        log_ratio(np.maximum(doc_freqs - one_hot[:, None], 0))
        for one_hot in np.eye(2, dtype=np.float32)
    ]
    return log_ratio(doc_freqs), log_ratio(doc_freqs) - loo_ratios


class _Adam:
    """An Adam optimizer that updates the weight arrays in place."""

    def __init__(self, weights: Sequence[np.ndarray]) -> None:
        self._states = [(w, np.zeros_like(w), np.zeros_like(w)) for w in weights]
        self._steps = np.zeros(1)

    def arrays(self) -> list[np.ndarray]:
        """Return every array that `step` mutates, including the weights."""
        return [self._steps, *(array for state in self._states for array in state)]

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        steps = self._steps.item()
        for (weights, mean, mean_square), gradient in zip(
            self._states, gradients, strict=True
        ):
            mean += 0.1 * (gradient - mean)
            mean_square += 0.01 * (gradient**2 - mean_square)
            weights -= (
                learning_rate
                * mean
                / (1 - 0.9**steps)
                / (np.sqrt(mean_square / (1 - 0.99**steps)) + 1e-8)
            )


class TextCnn:
    """A binary CNN text classifier. Each input text is the `word_buckets` array of all its words."""

    def __init__(
        self,
        widths: Sequence[int] = (1, 2, 3),
        filters: int = 8,
        dimensions: int = 8,
        seed: int = 0,
    ) -> None:
        self._random = np.random.default_rng(seed)
        self._span = max(widths)
        # All filters share one matrix, so narrower filters mask out the trailing words of the window.
        self._taps = (
            np.arange(self._span).repeat(dimensions)
            < np.repeat(widths, filters)[:, None]
        ).astype(np.float32)
        self._table = np.zeros(((1 << _BUCKET_BITS) + 1, dimensions), np.float32)
        self._filters = (
            self._random.normal(0, 0.1, self._taps.shape).astype(np.float32)
            * self._taps
        )
        self._biases = np.zeros(len(self._taps), np.float32)
        self._output = np.full(len(self._taps), 1 / len(self._taps), np.float32)
        self._intercept = np.zeros(1, np.float32)

    def logits(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the log-odds of the positive class for each text."""
        pooled = np.array(
            [self._pool(self._padded(buckets))[0] for buckets in texts]
        ).reshape(-1, len(self._output))
        return (pooled * self._output).sum(axis=1, dtype=float) + self._intercept

    def loss(self, texts: Sequence[np.ndarray], labels: np.ndarray) -> float:
        """Return the mean logistic loss, or 0 for empty input."""
        return float(
            np.logaddexp(0, (1 - 2 * labels) * self.logits(texts)).sum()
            / max(len(labels), 1)
        )

    def fit(
        self,
        train_data: Examples,
        val_data: Examples,
        patience: int = 3,
        tolerance: float = 0.01,
    ) -> list[float]:
        """Train on in-memory examples. See `fit_blocks`."""
        return self.fit_blocks(
            in_memory_block_sum(*train_data),
            in_memory_block_sum(*val_data),
            patience,
            tolerance,
        )

    def fit_blocks(
        self,
        train_data: BlockSum,
        val_data: BlockSum,
        patience: int = 3,
        tolerance: float = 0.01,
    ) -> list[float]:
        """Minimize the logistic loss, and return the validation loss before training and after every epoch.

        In each epoch, every block of `Examples` trains a copy of the network, and the copies are averaged, weighted
        by number of texts (iterative parameter mixing; McDonald, Hall and Mann, 2010).

        An epoch is bad if it does not improve the best validation loss by the fraction `tolerance`. Each bad epoch
        halves the learning rate, and training stops after `patience` of them in total. The best weights are restored.

        One embedding dimension is initialized from log-count ratios. With random embeddings, max pooling would select
        arbitrary words, and rare predictive words would seldom receive a gradient. A leave-one-out correction removes
        each training text's own contribution to the ratios, so it is scored like an unseen text.
        """
        doc_freqs = train_data(
            partial(_document_frequencies, len(self._table)), 2 * len(self._table)
        ).reshape(2, -1)
        n_negative, n_positive = doc_freqs[:, 0]
        self._intercept[0] = np.log((n_positive + 1) / (n_negative + 2))
        if not n_negative or not n_positive:
            return []
        self._table[:, 0], loo_corrections = _log_count_ratios(doc_freqs)
        self._filters[:, 0] += 1
        self._biases -= self._random.uniform(0, 3, len(self._biases))

        weights = (
            self._table,
            self._filters,
            self._biases,
            self._output,
            self._intercept,
        )
        adam = _Adam(weights[1:])
        losses = [self._mean_loss(val_data)]
        best_weights = deepcopy(weights)
        bad_epochs = 0
        state = [self._table, *adam.arrays()]
        ends = np.cumsum([array.size for array in state])
        while bad_epochs < patience:
            deltas = train_data(
                partial(
                    self._epoch, adam, loo_corrections, len(losses), 0.5**bad_epochs
                ),
                int(ends[-1]),
            )
            for array, delta in zip(state, np.split(deltas, ends[:-1]), strict=True):
                array += delta.reshape(array.shape) / (n_negative + n_positive)
            loss = self._mean_loss(val_data)
            bad_epochs += not loss < (1 - tolerance) * min(losses) - _NEGLIGIBLE_LOSS
            best_weights = deepcopy(weights) if loss < min(losses) else best_weights
            losses.append(loss)
        for array, best_array in zip(weights, best_weights, strict=True):
            array[:] = best_array
        return losses

    def _mean_loss(self, block_sum: BlockSum) -> float:
        loss, n_texts = block_sum(self._summed_loss, 2)
        return float(loss / max(n_texts, 1))

    def _summed_loss(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> np.ndarray:
        return len(texts) * np.array([self.loss(texts, labels), 1])

    def _epoch(
        self,
        adam: _Adam,
        loo_corrections: np.ndarray,
        epoch: int,
        learning_rate: float,
        texts: Sequence[np.ndarray],
        labels: np.ndarray,
    ) -> np.ndarray:
        """Train a copy for one epoch and return the embedding and `adam` array deltas, scaled by the text count."""
        network, local_adam = deepcopy((self, adam))
        *_, order = (network._random.permutation(len(texts)) for _ in range(epoch))
        for batch in np.split(order, range(_BATCH_TEXTS, len(order), _BATCH_TEXTS)):
            rows, row_grads, dense_grads = network._gradients(
                [texts[i] for i in batch], labels[batch], loo_corrections
            )
            np.subtract.at(network._table, rows, learning_rate * row_grads)
            network._table[0] = 0
            local_adam.step(dense_grads, 0.02 * learning_rate)
        deltas = [network._table, *local_adam.arrays()]
        for delta, initial in zip(deltas, [self._table, *adam.arrays()], strict=True):
            delta -= initial
            delta *= len(texts)
        return np.concatenate(deltas, axis=None, dtype=np.float32)

    def _gradients(
        self,
        texts: Sequence[np.ndarray],
        labels: np.ndarray,
        loo_corrections: np.ndarray,
    ) -> tuple:
        """Backpropagate the mean loss. Return the embedding rows used, their gradients and the four dense gradients."""
        forward_cache = []
        for padded, label in zip(map(self._padded, texts), labels, strict=True):
            activations, positions = self._pool(padded, loo_corrections[label])
            buckets = padded[positions[:, None] + np.arange(self._span)]
            vectors = self._vectors(
                buckets.reshape(-1, _ROWS_PER_WORD), loo_corrections[label]
            )
            forward_cache.append(
                (activations, buckets, vectors.reshape(len(activations), -1))
            )
        pooled, rows, windows = map(np.array, zip(*forward_cache, strict=True))

        errors = (
            (sigmoid(pooled @ self._output + self._intercept) - labels) / len(labels)
        ).astype(np.float32)
        conv_grads = errors[:, None] * self._output * (pooled > 0)
        word_grads = (conv_grads[:, :, None] * self._filters).reshape(
            *rows.shape[:3], 1, -1
        )
        filter_grads = np.einsum("tf,tfw->fw", conv_grads, windows) * self._taps
        return (
            rows,
            word_grads,
            (
                filter_grads,
                conv_grads.sum(axis=0),
                errors @ pooled,
                errors.sum(keepdims=True),
            ),
        )

    def _padded(self, buckets: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [buckets, np.zeros((self._span, _ROWS_PER_WORD), np.int32)]
        )

    def _vectors(
        self, buckets: np.ndarray, loo_correction: np.ndarray | None
    ) -> np.ndarray:
        vectors = self._table.take(buckets.T, axis=0).sum(axis=0)
        if loo_correction is not None:
            vectors[:, 0] -= loo_correction.take(buckets.T).sum(axis=0)
        return vectors

    def _pool(
        self, padded: np.ndarray, loo_correction: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's maximum ReLU activation and its position. Long texts are read in overlapping slices."""
        pooled = np.zeros(len(self._biases), np.float32)
        positions = np.zeros(len(self._biases), np.int64)
        for start in range(0, len(padded) - self._span + 1, _SLICE_WORDS):
            chunk = padded[start : start + _SLICE_WORDS + self._span - 1]
            vectors = self._vectors(chunk, loo_correction)
            windows = np.hstack(
                [
                    vectors[shift : len(chunk) - self._span + 1 + shift]
                    for shift in range(self._span)
                ]
            )
            responses = self._filters @ windows.T
            argmax = responses.argmax(axis=1)
            chunk_max = responses[np.arange(len(argmax)), argmax] + self._biases
            pooled, positions = np.maximum(pooled, chunk_max), np.where(
                chunk_max > pooled, start + argmax, positions
            )
        return pooled, positions
