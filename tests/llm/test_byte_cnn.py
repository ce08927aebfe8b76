"""Tests for the byte-level CNN classifier: chunking, gradients and holdout accuracy."""

import numpy as np
import pytest

from farehouse.llm import queries
from farehouse.llm.byte_cnn import (
    CHUNK_BYTES,
    FILTER_BYTES,
    ByteCnn,
    split_into_chunks,
    fit_byte_cnn,
    score_with_cnn,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    to_multiset,
    make_documents_df,
    compute_holdout_error_rates,
    make_labelled_corpus,
    with_conflicting_columns,
)


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    return ByteCnn(
        *(
            weights + rng.normal(0, 0.1, weights.shape)
            for weights in ByteCnn.random(rng)
        )
    )


def test_quality_scores_have_low_holdout_error(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    false_positive_rate, false_negative_rate = compute_holdout_error_rates(
        queries.quality_scores(spark, data_dir), data_dir, "quality"
    )
    assert false_positive_rate <= 0.06
    assert false_negative_rate <= 0.01


@pytest.mark.parametrize(
    "length",
    [0, 7, CHUNK_BYTES, CHUNK_BYTES + 1, 2 * CHUNK_BYTES - FILTER_BYTES + 2, 5000],
)
def test_chunks_cover_every_convolution_window(length):
    def get_windows(data):
        return {
            data[start : start + FILTER_BYTES]
            for start in range(len(data) - FILTER_BYTES + 1)
        }

    text = np.random.default_rng(length).bytes(length)
    chunks, _ = split_into_chunks([text])
    assert set().union(
        *(get_windows(chunk.tobytes()) for chunk in chunks)
    ) == get_windows(text.ljust(CHUNK_BYTES, b"\0"))


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    texts = [rng.bytes(length) for length in (0, 40, 700)]
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss(**overrides):
        return -np.log(
            np.abs(network._replace(**overrides).scores(texts) + labels - 1)
        ).mean()

    for name, weights, gradient in zip(
        network._fields, network, network.gradient(texts, labels), strict=True
    ):
        perturbation = 1e-6 * rng.normal(size=weights.shape)
        loss_delta = compute_loss(**{name: weights + perturbation}) - compute_loss(
            **{name: weights - perturbation}
        )
        assert loss_delta == pytest.approx(
            2 * (gradient * perturbation).sum(), rel=1e-4
        )


def test_end_of_long_text_affects_score(network):
    text = b"ka " * 100_000
    base_score, score_with_junk = network.scores([text, text + b"$$$ ### |||"])
    assert abs(base_score - score_with_junk) > 1e-3


def test_edge_case_rows_are_scored_independently(spark, network):
    actual = score_with_cnn(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS), "score"),
        network,
    ).collect()
    assert to_multiset(actual, "doc_id", "text") == to_multiset(EDGE_CASE_ROWS)
    assert all(
        row.score == pytest.approx(network.scores([(row.text or "").encode()])[0])
        for row in actual
    )
    assert_conflicting_columns_preserved(actual)


def test_empty_input_returns_untrained_model_and_no_rows(spark):
    untrained = fit_byte_cnn(*make_labelled_corpus(spark, [], "quality"))
    assert untrained.scores([b"any text"]).tolist() == [0.5]
    assert score_with_cnn(make_documents_df(spark, []), untrained).collect() == []
