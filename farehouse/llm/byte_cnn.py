"""A text quality classifier based on a small byte-level convolutional network.

Each text is split into overlapping chunks that cover it fully. Each chunk's bytes are embedded,
convolved with learned filters and max-pooled. The resulting features are mean- and max-pooled across
chunks, then passed through one hidden layer to produce a probability.

A filter can't learn to detect the repetition of an arbitrary word. Bytes that repeat a recent
sequence are therefore replaced with a repeat marker, a byte that never occurs in UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from farehouse.llm.batches import apply_text_udf
from farehouse.llm.frames import encode_utf8
from farehouse.llm.logistic import sigmoid
from farehouse.llm.training import Sample, fit_on_sample
from farehouse.llm.words import lengths_to_offsets, positions_within_runs

CHUNK_BYTES = 128
FILTER_BYTES = 6

_EMBEDDING, _FILTERS, _HIDDEN = 4, 32, 16
_STRIDE = CHUNK_BYTES - FILTER_BYTES + 1
_DITTO, _LONGEST_ECHO = 0xFF, 20
_CHUNK_BATCH_SIZE = 32
_TRAIN_BATCH_SIZE = 16
_LEARNING_RATE = 0.01


class ByteCnn(NamedTuple):
    """The model's weights."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(cls, rng: np.random.Generator) -> ByteCnn:
        """Initialize an untrained model, which scores every text 0.5."""

        def init_weights(*shape: int, fan_in: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, shape).astype(np.float32)

        window_dim = FILTER_BYTES * _EMBEDDING
        return cls(
            init_weights(256, _EMBEDDING, fan_in=1),
            init_weights(window_dim, _FILTERS, fan_in=window_dim),
            np.full(_FILTERS, -1, np.float32),
            init_weights(2 * _FILTERS, _HIDDEN, fan_in=2 * _FILTERS),
            *(np.zeros(size, np.float32) for size in (_HIDDEN, _HIDDEN, 1)),
        )

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        chunks, counts = _prepare_inputs(texts)
        chunk_features = np.concatenate(
            [feature_maps.max(axis=0) for feature_maps in self._responses(chunks)]
        )
        return self._combine(chunk_features, counts)[-1]

    def gradient(self, texts: list[bytes], labels: np.ndarray) -> ByteCnn:
        """Return the gradient of the mean log loss, backpropagating only through each filter's argmax per chunk."""
        chunks, counts = _prepare_inputs(texts)
        argmax = np.concatenate(
            [feature_maps.argmax(axis=0) for feature_maps in self._responses(chunks)]
        )
        window_bytes = chunks[
            np.arange(len(chunks))[:, None, None],
            argmax[:, :, None] + np.arange(FILTER_BYTES),
        ]
        windows = self.embedding.take(window_bytes, axis=0).reshape(*argmax.shape, -1)
        activations, pooled, hidden, scores = self._combine(
            np.einsum("cfw,wf->cf", windows, self.filters), counts
        )

        d_logits = ((scores - labels) / len(texts)).astype(hidden.dtype)
        d_hidden = d_logits[:, None] * self.output * (1 - hidden**2)
        d_mean, d_max = np.split(
            np.repeat(d_hidden @ self.hidden.T, counts, axis=0), 2, axis=1
        )
        is_max = activations == np.repeat(pooled[:, _FILTERS:], counts, axis=0)
        ties = np.repeat(
            np.add.reduceat(
                is_max, lengths_to_offsets(counts)[:-1], dtype=hidden.dtype
            ),
            counts,
            axis=0,
        )
        d_features = (
            d_mean / np.repeat(counts, counts)[:, None] + d_max * is_max / ties
        ) * (activations > 0)
        d_windows = (d_features[:, :, None] * self.filters.T).reshape(-1, _EMBEDDING)
        return ByteCnn(
            np.column_stack(
                [
                    np.bincount(window_bytes.ravel(), column, 256)
                    for column in d_windows.T
                ]
            ),
            np.einsum("cfw,cf->wf", windows, d_features),
            d_features.sum(axis=0),
            pooled.T @ d_hidden,
            d_hidden.sum(axis=0),
            hidden.T @ d_logits,
            d_logits.sum(keepdims=True),
        )

    def _responses(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield convolution outputs of shape (position, chunk, filter), one batch of chunks at a time."""
        for start in range(0, len(chunks), _CHUNK_BATCH_SIZE):
            batch = chunks[start : start + _CHUNK_BATCH_SIZE]
            embedded = self.embedding.take(batch, axis=0).reshape(len(batch), -1)
            windows = sliding_window_view(embedded, len(self.filters), axis=1)[
                :, ::_EMBEDDING
            ].swapaxes(0, 1)
            flat = np.ascontiguousarray(windows).reshape(-1, len(self.filters))
            yield (flat @ self.filters).reshape(_STRIDE, len(batch), _FILTERS)

    def _combine(
        self, chunk_features: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        activations = np.maximum(chunk_features + self.filter_bias, 0)
        offsets = lengths_to_offsets(counts)[:-1]
        means = np.add.reduceat(activations, offsets, dtype=float) / counts[:, None]
        pooled = np.hstack([means, np.maximum.reduceat(activations, offsets)])
        hidden = np.tanh(pooled @ self.hidden + self.hidden_bias)
        return (
            activations,
            pooled,
            hidden,
            sigmoid(hidden @ self.output + self.output_bias),
        )


def fit_byte_cnn(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 4000,
    max_bytes: int = 12 << 20,
    steps: int = 800,
) -> ByteCnn:
    """Fit a model for ``label`` on a labelled sample capped by ``max_rows`` and ``max_bytes``; see ``fit_on_sample``.

    Training is deterministic. If there are no labelled documents, all scores are 0.5.
    """
    return fit_on_sample(
        lambda sample: train(sample, steps),
        documents,
        labels,
        label,
        max_rows,
        max_bytes,
    )


def score_with_cnn(documents: DataFrame, model: ByteCnn) -> DataFrame:
    """Add a ``score`` column between 0 and 1, computed from each document's full text.

    Null or empty text is scored as a single chunk of padding. Rows are scored independently without
    a shuffle, so ids, duplicate rows and other columns do not affect the score.
    """
    return documents.withColumn(
        "score",
        apply_text_udf(
            lambda texts: pa.array(model.scores(texts)), "double", encode_utf8()
        ),
    )


def train(sample: Sample, steps: int) -> ByteCnn:
    """Train a model with Adam on class-balanced batches, then correct the output bias for the true class prior.

    Each time a text is sampled, it is randomly cropped to between one chunk and its full length to avoid
    overfitting a small sample.
    """
    rng = np.random.default_rng(0)

    def random_crop(text: bytes) -> bytes:
        length = min(
            len(text),
            int(CHUNK_BYTES * max(1, len(text) / CHUNK_BYTES) ** rng.random()),
        )
        start = rng.integers(len(text) - length + 1)
        return text[start : start + length]

    model = ByteCnn.random(rng)
    if not sample.texts:
        return model
    classes = sample.labels.astype(int)
    inv_freq = 1 / np.bincount(classes)[classes]
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )
    for step, rows in enumerate(
        rng.choice(
            len(classes), (steps, _TRAIN_BATCH_SIZE), p=inv_freq / inv_freq.sum()
        ),
        1,
    ):
        grads = model.gradient(
            [random_crop(sample.texts[row]) for row in rows], sample.labels[rows]
        )
        step_size = (
            _LEARNING_RATE
            * min(1, 2 * (steps + 1 - step) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            model, grads, first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    negatives, positives = np.bincount(classes, sample.weights, 2) + 1
    return model._replace(output_bias=model.output_bias + np.log(positives / negatives))


def split_into_chunks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return all chunks and the chunk count per text. Chunks overlap so that every filter window fits in one.

    The last chunk is aligned to the end of its text. Only texts shorter than one chunk are zero-padded.
    """
    padded = [text.ljust(CHUNK_BYTES, b"\0") for text in texts]
    lengths = np.fromiter(map(len, padded), np.int64)
    counts = -((CHUNK_BYTES - lengths) // _STRIDE) + 1
    starts = np.minimum(
        positions_within_runs(counts) * _STRIDE,
        np.repeat(lengths - CHUNK_BYTES, counts),
    )
    windows = sliding_window_view(
        np.frombuffer(b"".join(padded), np.uint8), CHUNK_BYTES
    )
    return windows[np.repeat(lengths_to_offsets(lengths)[:-1], counts) + starts], counts


def _prepare_inputs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Run ``split_into_chunks``, then replace each byte ending a 4-gram seen recently in its chunk with ``_DITTO``."""
    chunks, counts = split_into_chunks(texts)
    by_position = np.ascontiguousarray(chunks.T)
    is_repeat = np.zeros(by_position.shape, bool)
    for lag in range(1, _LONGEST_ECHO + 1):
        byte_matches = by_position[lag:] == by_position[:-lag]
        bigram_matches = byte_matches[1:] & byte_matches[:-1]
        is_repeat[lag + 3 :] |= bigram_matches[2:] & bigram_matches[:-2]
    return np.where(is_repeat.T, np.uint8(_DITTO), chunks), counts
