"""Toxicity scoring on deobfuscated text."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from farehouse.llm.batches import CHUNK_BYTES, slice_by_size, apply_text_udf
from farehouse.llm.deobfuscation import (
    CharacterModel,
    fit_character_model,
    extract_alphabetic_words,
)
from farehouse.llm.frames import encode_utf8
from farehouse.llm.logistic import LogisticModel, SparseRows, fit_logistic
from farehouse.llm.training import Sample, fit_on_sample
from farehouse.llm.words import (
    Words,
    bytes_and_offsets,
    hash_spans,
    mix64,
    lengths_to_offsets,
    positions_within_runs,
)

THRESHOLD = 0.5

_STEM_BYTES = range(4, 9)
_MAX_CANDIDATE_FEATURES = 4096
_REGULARIZATION_STRENGTH = 0.5
_MIN_TOXIC_TEXTS = 3
_MIN_PREDICTIVE_LOG_ODDS = 1.0
_NON_TOXIC_PSEUDOCOUNT = 6.5
_REPEAT_FLAG = np.uint64(1)


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscation and a logistic regression on binary features.

    ``cues`` holds the feature hashes, each of a word or a stem. A hash with its lowest bit set means
    that at least two distinct words in the text share that stem.
    """

    characters: CharacterModel
    cues: np.ndarray
    regression: LogisticModel

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability that each UTF-8 text is toxic."""
        return self.regression.probabilities(
            _build_feature_matrix(list(map(self.characters.restore, texts)), self.cues)
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_rows: int = 8000,
    max_bytes: int = 12 << 20,
) -> ToxicityModel:
    """Fit the character model on all documents and the classifier on a labelled sample.

    There is no built-in word list. The words and stems most strongly associated with label 1 become
    candidate features, and a non-negative lasso regression selects among them. An insult therefore
    counts the same regardless of text length, and non-toxic text cannot offset it. With no labelled
    documents, all scores are 0.5. The sample is capped at ``max_rows`` and ``max_bytes``; see
    ``fit_on_sample`` for how it is drawn.
    """
    characters = fit_character_model(documents)
    features, regression = fit_on_sample(
        partial(_fit_classifier, characters),
        documents,
        labels,
        label_col,
        max_rows,
        max_bytes,
    )
    return ToxicityModel(characters, features, regression)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1, computed over the full text.

    Null and empty texts get the minimum score, like any text with no matching features. Rows are scored
    independently without a shuffle, so ids, duplicate rows and other columns do not affect the result.
    """
    return documents.withColumn("score", _score_column(documents.sparkSession, model))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents scoring below ``threshold``, unchanged. A model with no features drops nothing."""
    return (
        documents.filter(_score_column(documents.sparkSession, model) < threshold)
        if len(model.cues)
        else documents
    )


def restore_texts(documents: DataFrame, characters: CharacterModel) -> DataFrame:
    """Add the deobfuscated text used for scoring as ``restored``, to help explain why a document was dropped."""
    broadcast_model = documents.sparkSession.sparkContext.broadcast(characters)
    restored = apply_text_udf(
        lambda texts: pa.array(map(broadcast_model.value.restore, texts), pa.string()),
        "string",
        encode_utf8(),
    )
    return documents.withColumn("restored", restored)


def _score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    return apply_text_udf(
        lambda texts: pa.array(broadcast_model.value.scores(texts)),
        "double",
        encode_utf8(),
    )


def _fit_classifier(
    characters: CharacterModel, sample: Sample
) -> tuple[np.ndarray, LogisticModel]:
    texts = list(map(characters.restore, sample.texts))
    candidates = _select_candidate_features(texts, sample.labels)
    regression = fit_logistic(
        _build_feature_matrix(texts, candidates),
        sample.labels,
        sample.weights,
        steps=800,
        lasso=_REGULARIZATION_STRENGTH,
    )
    weights = Counter(
        dict(zip(candidates.tolist(), regression.coefficients, strict=True))
    )
    weights += _compute_weight_boosts(texts, sample.labels, candidates, regression)
    return np.fromiter(weights, np.uint64), LogisticModel(
        np.fromiter(weights.values(), float), regression.intercept
    )


def _select_candidate_features(texts: list[str], labels: np.ndarray) -> np.ndarray:
    """Select the features that are significantly overrepresented in toxic texts, ranked by z-score."""
    toxic_hashes = np.concatenate(
        [
            _extract_text_features(words)[1]
            for words in _tokenize_in_batches(list(compress(texts, labels)))
        ]
    )
    features, toxic_counts = np.unique(toxic_hashes, return_counts=True)
    features, toxic_counts = (
        features[toxic_counts >= _MIN_TOXIC_TEXTS],
        toxic_counts[toxic_counts >= _MIN_TOXIC_TEXTS],
    )
    doc_freq = sum(
        np.bincount(
            _build_batch_feature_matrix(words, features).columns,
            minlength=len(features),
        )
        for words in _tokenize_in_batches(texts)
    )
    base_rate = (labels.sum() + 0.5) / (len(labels) + 1)
    # Scaled so that a feature occurring in n toxic texts and no others scores sqrt(n).
    scores = (toxic_counts - base_rate * doc_freq) / (
        np.sqrt(doc_freq) * (1 - base_rate)
    )
    significant = np.flatnonzero(scores > np.sqrt(_MIN_TOXIC_TEXTS - 1))
    return features[
        significant[
            np.argsort(-scores[significant], kind="stable")[:_MAX_CANDIDATE_FEATURES]
        ]
    ]


def _compute_weight_boosts(
    texts: list[str],
    labels: np.ndarray,
    features: np.ndarray,
    regression: LogisticModel,
) -> dict[int, float]:
    """Compute weight boosts, keyed by feature hash, for predictive words that rarely occur in non-toxic texts.

    Insults tend to co-occur, so the regression splits the weight among them. A word on its own should
    yield at least the empirical odds of the texts containing it, smoothed with a non-toxic pseudocount.
    """
    counts_by_label = (Counter(), Counter())
    margins = {}
    for label, counter in enumerate(counts_by_label):
        for words in _tokenize_in_batches(list(compress(texts, labels == label))):
            vocabulary, token_ids = words.vocabulary
            word_ids, hashes = _extract_word_features(vocabulary)
            log_odds = np.bincount(
                word_ids,
                np.append(regression.coefficients, 0)[
                    _lookup_indices(hashes, features)
                ],
            )
            word_hashes, is_predictive = (
                hashes[np.cumsum(np.bincount(word_ids)) - 1],
                log_odds >= _MIN_PREDICTIVE_LOG_ODDS,
            )
            token_mask = is_predictive[token_ids]
            counter.update(
                feature
                for _, feature in set(
                    zip(
                        words.owners[token_mask],
                        word_hashes[token_ids[token_mask]].tolist(),
                        strict=True,
                    )
                )
            )
            margins.update(
                zip(
                    word_hashes[is_predictive].tolist(),
                    regression.intercept + log_odds[is_predictive],
                    strict=True,
                )
            )
    non_toxic_counts, toxic_counts = counts_by_label
    smoothed_odds = {
        feature: toxic_counts[feature]
        / (non_toxic_counts[feature] + _NON_TOXIC_PSEUDOCOUNT)
        for feature in toxic_counts
    }
    return {
        feature: np.log(odds) - margins[feature]
        for feature, odds in smoothed_odds.items()
        if odds > 1 + non_toxic_counts[feature]
    }


def _tokenize_in_batches(texts: list[str]) -> Iterator[Words]:
    slices = list(
        slice_by_size(np.array([len(text) + 1 for text in texts]), CHUNK_BYTES)
    )
    return (
        extract_alphabetic_words(texts[batch_slice])
        for batch_slice in slices or [slice(0)]
    )


def _build_feature_matrix(texts: list[str], features: np.ndarray) -> SparseRows:
    """Build a sparse binary matrix indicating which ``features`` occur in each text."""
    return SparseRows.stack(
        [
            _build_batch_feature_matrix(words, features)
            for words in _tokenize_in_batches(texts)
        ]
    )


def _build_batch_feature_matrix(words: Words, features: np.ndarray) -> SparseRows:
    text_indices, hashes = _extract_text_features(words, among=features & ~_REPEAT_FLAG)
    columns = _lookup_indices(hashes, features)
    counts = np.bincount(text_indices[columns >= 0], minlength=len(words.counts))
    return SparseRows(
        counts, columns[columns >= 0], np.ones(counts.sum()), len(features)
    )


def _extract_text_features(
    words: Words, among: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, feature hash) pairs, ordered by text. ``among`` optionally filters words and stems."""
    vocabulary, token_ids = words.vocabulary
    word_ids, hashes = _extract_word_features(vocabulary)
    among = hashes if among is None else among
    hash_indices = _lookup_indices(hashes, among)
    features_per_word = np.bincount(
        word_ids[hash_indices >= 0], minlength=len(vocabulary)
    )
    text_word_keys, _ = np.unique(
        (words.owners << 32 | token_ids)[features_per_word[token_ids] > 0],
        return_counts=True,
    )
    text_indices, matched_word_ids = np.divmod(text_word_keys, 1 << 32)
    feature_indices = hash_indices[hash_indices >= 0][
        np.repeat(
            lengths_to_offsets(features_per_word)[matched_word_ids],
            features_per_word[matched_word_ids],
        )
        + positions_within_runs(features_per_word[matched_word_ids])
    ]
    text_feature_keys, counts = np.unique(
        np.repeat(text_indices, features_per_word[matched_word_ids]) << 32
        | feature_indices,
        return_counts=True,
    )
    capped_counts = np.minimum(counts, 2)
    text_indices, feature_indices = np.divmod(
        np.repeat(text_feature_keys, capped_counts), 1 << 32
    )
    return text_indices, among[feature_indices] | positions_within_runs(
        capped_counts
    ).view(np.uint64)


def _extract_word_features(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return (word index, feature hash) pairs for each word and its stems, in word order, with repeated letters collapsed."""
    data, offsets = bytes_and_offsets(vocabulary)
    is_run_start = np.diff(data, prepend=0) != 0
    is_run_start[offsets[:-1]] = True
    data = data[is_run_start]
    offsets = lengths_to_offsets(is_run_start)[offsets]
    starts, lengths = offsets[:-1], np.diff(offsets)
    stem_counts = np.clip(lengths - _STEM_BYTES.start + 1, 0, len(_STEM_BYTES))
    stem_hashes = hash_spans(
        data,
        np.repeat(starts, stem_counts),
        _STEM_BYTES.start + positions_within_runs(stem_counts),
    )
    hashes = np.insert(
        stem_hashes,
        lengths_to_offsets(stem_counts)[:-1],
        mix64(hash_spans(data, starts, lengths)),
    )
    return np.repeat(np.arange(len(starts)), stem_counts + 1), hashes & ~_REPEAT_FLAG


def _lookup_indices(hashes: np.ndarray, known_hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash's first occurrence in ``known_hashes``, or -1 if absent."""
    return (
        pc.index_in(hashes, pa.array(known_hashes))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
