"""Quality filtering by exact text statistics and a calibrated logistic regression on hashed n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from farehouse.llm.batches import slice_by_size, apply_text_udf
from farehouse.llm.frames import temp_column_name, encode_utf8
from farehouse.llm.logistic import LogisticModel, SparseRows, calibrate, fit_logistic
from farehouse.llm.training import Sample, fit_on_sample
from farehouse.llm.words import Words, mix64, top_bits

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_PROBABILITY = 0.5
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_FEATURE_BITS = 18
_CHUNK_BYTES = 1 << 18
_CALIBRATION_FRACTION = 0.25
_SYMBOLS = b"#*$%&|<>"
_WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_rows: int = 4000,
    max_bytes: int = 6 << 20,
) -> LogisticModel:
    """Fit a classifier for ``label_column`` on a sample capped at ``max_rows`` labelled documents and ``max_bytes``.

    See ``fit_on_sample`` for the sampling. A quarter of the sample is held out for probability calibration.
    If the sample is empty, the model always predicts 0.5.
    """
    return fit_on_sample(
        _fit_calibrated_model, documents, labels, label_column, max_rows, max_bytes
    )


def evaluate_quality(
    documents: DataFrame, model: LogisticModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Add the ``STATISTICS`` columns, the predicted quality ``probability``, and ``base_failed`` and ``kept`` flags.

    The statistics count words, code points in words, ``#*$%&|<>`` characters, non-blank lines that duplicate
    an earlier line, and words in repeated trigrams. ``base_failed`` is true if a text has fewer than 50 words
    or more than half of them are in repeated trigrams. Otherwise, ``kept`` is true if the probability is at
    least ``min_probability``. A null or empty text has all-zero statistics and fails. Rows are evaluated
    independently, without a shuffle, so ids, duplicate rows and other columns don't affect the result.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def compute_metrics(texts: list[bytes]) -> pa.Array:
        words = Words(texts)
        columns = [
            *_compute_statistics(texts, words),
            broadcast_model.value.probabilities(_extract_features(texts, words)),
        ]
        return pa.StructArray.from_arrays(columns, [*STATISTICS, "probability"])

    temp_column = temp_column_name()
    metrics = col(temp_column)
    fails_rules = (metrics.n_words < MIN_WORDS) | (
        100 * metrics.n_repeat_words > MAX_REPEATED_PERCENT * metrics.n_words
    )
    fields = ", ".join(f"{statistic} long" for statistic in STATISTICS)
    return (
        documents.withColumn(
            temp_column,
            apply_text_udf(
                compute_metrics,
                f"struct<{fields}, probability double>",
                encode_utf8(),
                _CHUNK_BYTES,
            ),
        )
        .withColumns({field: metrics[field] for field in (*STATISTICS, "probability")})
        .withColumns(
            {
                "base_failed": fails_rules,
                "kept": ~fails_rules & (metrics.probability >= min_probability),
            }
        )
        .drop(temp_column)
    )


def _fit_calibrated_model(sample: Sample) -> LogisticModel:
    def build_examples(rows: slice) -> tuple[SparseRows, np.ndarray, np.ndarray]:
        texts = sample.texts[rows]
        chunks = [
            texts[chunk_slice]
            for chunk_slice in slice_by_size(
                np.array([len(text) + 64 for text in texts]), _CHUNK_BYTES
            )
        ]
        features = SparseRows.stack(
            [_extract_features(chunk, Words(chunk)) for chunk in chunks or [[]]]
        )
        return features, sample.labels[rows], sample.weights[rows]

    split_index = int(len(sample.texts) * _CALIBRATION_FRACTION)
    return calibrate(
        fit_logistic(*build_examples(slice(split_index, None)), steps=80, ridge=0.01),
        *build_examples(slice(split_index)),
    )


def _compute_statistics(texts: list[bytes], words: Words) -> list[np.ndarray]:
    def count_duplicate_lines(text: bytes) -> int:
        lines = list(filter(bytes.strip, text.split(b"\n")))
        return len(lines) - len(set(lines))

    return [
        words.counts,
        np.array(
            [
                len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES))
                for text in texts
            ]
        ),
        np.array([len(text) - len(text.translate(None, _SYMBOLS)) for text in texts]),
        np.array([count_duplicate_lines(text) for text in texts]),
        _count_repeated_words(words),
    ]


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text's repeated trigrams. Trigrams are dictionary-encoded to avoid hash collisions."""
    _, word_ids = words.vocabulary
    text_indices = words.owners
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    ngram_ids = text_indices[starts]
    for offset in range(3):
        ngram_ids = (
            pa.array(ngram_ids << 32 | word_ids[starts + offset])
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_duplicate = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_duplicate]
        ngram_ids = ngram_ids[is_duplicate].astype(np.int64)
    in_repeated_trigram = np.zeros(len(word_ids), bool)
    in_repeated_trigram[starts[:, None] + np.arange(3)] = True
    return np.bincount(text_indices[in_repeated_trigram], minlength=len(words.counts))


def _extract_features(texts: list[bytes], words: Words) -> SparseRows:
    """Return each text's square-rooted relative frequencies of hashed words, word bigrams and byte trigrams.

    A bigram is hashed from the difference of its word hashes, so all doubled words map to the same feature.
    """
    hashes = words.hashes()
    text_indices = words.owners
    is_bigram = text_indices[1:] == text_indices[:-1]
    data = np.frombuffer(b"".join(b" %s " % text for text in texts), np.uint8).astype(
        np.uint32
    )
    byte_text_indices = np.repeat(
        np.arange(len(texts), dtype=np.uint32), [len(text) + 2 for text in texts]
    )
    is_trigram = byte_text_indices[2:] == byte_text_indices[:-2]
    trigram_hashes = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(
        0x9E3779B1
    ) >> (32 - _FEATURE_BITS)
    flat_indices = [
        text_indices << _FEATURE_BITS | top_bits(hashes, _FEATURE_BITS),
        (
            text_indices[1:] << _FEATURE_BITS
            | top_bits(mix64(hashes[1:] - hashes[:-1]), _FEATURE_BITS)
        )[is_bigram],
        (byte_text_indices[2:] << _FEATURE_BITS | trigram_hashes)[is_trigram],
    ]
    flat_indices, counts = np.unique(
        np.concatenate(flat_indices, dtype=np.uint32, casting="unsafe"),
        return_counts=True,
    )
    rows, columns = np.divmod(flat_indices.astype(np.int64), 1 << _FEATURE_BITS)
    frequencies = counts / np.bincount(rows, counts)[rows]
    return SparseRows(
        np.bincount(rows, minlength=len(texts)),
        columns,
        np.sqrt(frequencies),
        1 << _FEATURE_BITS,
    )
