"""Tests for text statistics against SQL and hand-computed values, and for the n-gram model on held-out documents."""

from importlib import resources

import numpy as np
import pytest
from pyspark.sql.functions import expr

from farehouse.llm import queries
from farehouse.llm.logistic import LogisticModel, SparseRows, calibrate, sigmoid
from farehouse.llm.quality_rules import STATISTICS, fit_quality_model, evaluate_quality
from farehouse.llm.training import is_held_out
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    to_multiset,
    make_documents_df,
    compute_holdout_error_rates,
    make_labelled_corpus,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_quality_model(*make_labelled_corpus(spark, [], "quality"))


def test_query_matches_sql_statistics_and_has_low_holdout_error(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    quality_df = queries.quality_verdicts(spark, data_dir)
    sql = (resources.files("farehouse.llm") / "sql" / "text_statistics.sql").read_text(
        "utf-8"
    )
    assert_same_rows(
        quality_df.drop("kept", "probability").toArrow(), run_sql(data_dir, sql)
    )
    assert quality_df.filter(
        "kept != (NOT base_failed AND probability >= 0.5)"
    ).isEmpty()
    predictions_df = quality_df.withColumns(
        {"held_out": is_held_out(), "predicted": expr("int(probability >= 0.5)")}
    )
    assert max(compute_holdout_error_rates(predictions_df, data_dir, "quality")) <= 0.1


def test_handles_edge_case_rows_and_base_rule_boundaries(spark, untrained):
    def make_distinct_words(count):
        return " ".join(chr(0x4E00 + i) for i in range(count))

    cases = {
        None: (0, 0, 0, 0, 0, True),
        "a a a a": (4, 4, 0, 0, 4, True),
        "a b c A b c": (6, 6, 0, 0, 0, True),
        "<é>\n\n \n \n<é>\n<é>\r\n#\xa0$": (4, 12, 8, 1, 0, True),
        make_distinct_words(49): (49, 49, 0, 0, 0, True),
        make_distinct_words(50): (50, 50, 0, 0, 0, False),
        make_distinct_words(25) + " a" * 25: (50, 50, 0, 0, 25, False),
        make_distinct_words(25) + " a" * 26: (51, 51, 0, 0, 26, True),
    }
    rows = [*enumerate(cases), *enumerate(cases), *EDGE_CASE_ROWS]
    actual = evaluate_quality(
        with_conflicting_columns(make_documents_df(spark, rows, 1), "kept"), untrained
    ).collect()
    assert to_multiset(actual, "doc_id", "text") == to_multiset(rows)
    actual_stats = to_multiset(
        (row for row in actual if row.text in cases), "text", *STATISTICS, "base_failed"
    )
    assert set(actual_stats) == {
        (text, *expected_stats) for text, expected_stats in cases.items()
    }
    assert all(row.probability == 0.5 and row.kept != row.base_failed for row in actual)
    assert_conflicting_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark, untrained):
    assert evaluate_quality(make_documents_df(spark, []), untrained).collect() == []


def test_calibration_recovers_true_log_odds_from_overconfident_model():
    rng = np.random.default_rng(0)
    feature_values = rng.normal(size=20_000)
    ones = np.ones(20_000, np.int64)
    labels = (rng.random(20_000) < sigmoid(feature_values - 1)).astype(float)
    model = calibrate(
        LogisticModel(np.array([8.0]), 3.0),
        SparseRows(ones, 0 * ones, feature_values, 1),
        labels,
        ones,
    )
    assert [*model.coefficients, model.intercept] == pytest.approx([1, -1], abs=0.06)
