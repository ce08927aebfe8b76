"""Tests for line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from fractions import Fraction

import pytest

from farehouse.definitions import load_sql_definition
from farehouse.llm import line_dedup, queries, set_join
from farehouse.llm.line_dedup import remove_repeated_lines
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    to_multiset,
    make_documents_df,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def brute_force_line_dedup(rows, threshold):
    seen_word_sets = []
    min_jaccard = Fraction(str(threshold))
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in text.split("\n"):
            words = set(line.encode().lower().split())
            if not (
                words
                and any(
                    len(words & other) >= min_jaccard * len(words | other)
                    for other in seen_word_sets
                )
            ):
                retained_lines.append(line)
            seen_word_sets.append(words)
        yield doc_id, "\n".join(retained_lines), text.count("\n") + 1 - len(
            retained_lines
        )


def generate_near_duplicate_lines(seed):
    """Generate documents of near-duplicate lines from a small vocabulary, so many pairs are close to the threshold."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}é" for i in range(600)]
    lines = [
        rng.sample(vocabulary[: size + 8], size)
        for size in [*range(1, 25), 60, 150, 500]
    ]
    for _ in range(700):
        words = rng.choice(lines)
        words = rng.sample(
            words, max(0, len(words) - rng.randint(0, 1 + len(words) // 6))
        )
        lines.append(
            words
            + rng.choices(
                vocabulary[: 2 * len(words) + 3], k=rng.randint(0, 1 + len(words) // 6)
            )
        )
    rng.shuffle(lines)
    return [
        (doc_id, "\n".join(map(" ".join, lines[doc_id::150]))) for doc_id in range(150)
    ]


def test_query_matches_sql_definition(spark, small_dir):
    expected = run_sql(small_dir, load_sql_definition(queries.without_repeated_lines))
    assert_same_rows(
        queries.without_repeated_lines(spark, small_dir).toArrow(), expected
    )


@pytest.mark.parametrize(
    ("threshold", "bits", "reach"),
    [(0.8, 16, 512), (0.8, 6, 6), (0.55, 16, 40), (1, 16, 512)],
)
def test_matches_brute_force_regardless_of_tuning_parameters(
    strained_spark, threshold, bits, reach
):
    rows = generate_near_duplicate_lines(reach)
    actual = remove_repeated_lines(
        make_documents_df(strained_spark, rows), threshold, bits, reach
    ).collect()
    assert to_multiset(actual) == to_multiset(brute_force_line_dedup(rows, threshold))


def test_skew_join_fallback_matches_brute_force_when_probes_exceed_broadcast_limit(
    strained_spark, monkeypatch
):
    monkeypatch.setattr(set_join, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(set_join, "_POSTINGS_PER_PART", 5)
    rows = generate_near_duplicate_lines(1)
    actual = remove_repeated_lines(
        make_documents_df(strained_spark, rows), counter_bits=6, reach=12
    ).collect()
    assert to_multiset(actual) == to_multiset(brute_force_line_dedup(rows, 0.8))


def test_handles_edge_case_rows_and_lines_at_similarity_threshold(spark):
    cases = [
        (1, "a b c d\n\nA  b\tc d d\n \n", "a b c d\n\n \n", 1),
        (2, "e d c b a\na b c x", "a b c x", 1),
        (3, "é stays\na b c d e f", "é stays", 1),
        (4, "one\none\r", "", 2),
        (None, "one id with\nis earlier", "is earlier", 1),
        *[(5, "said twice\nsaid twice", "said twice", 1)] * 2,
        *((doc_id, text, text, 0) for doc_id, text in EDGE_CASE_ROWS),
    ]
    actual = remove_repeated_lines(
        with_conflicting_columns(make_documents_df(spark, cases), "removed_lines")
    ).collect()
    assert to_multiset(actual, "doc_id", "text", "removed_lines") == to_multiset(
        (doc_id, *expected) for doc_id, _, *expected in cases
    )
    assert_conflicting_columns_preserved(actual)


def test_large_near_duplicate_cluster_verifies_few_candidate_pairs(spark, monkeypatch):
    candidate_counts = []
    original_verify = line_dedup._verified
    monkeypatch.setattr(
        line_dedup,
        "_verified",
        lambda *args: candidate_counts.append(args[0].count())
        or original_verify(*args),
    )
    template = " ".join(f"w{i}" for i in range(20))
    rows = [(doc_id, f"{template} own{doc_id}") for doc_id in range(5000)]
    unchanged_rows = (
        remove_repeated_lines(make_documents_df(spark, rows), reach=32)
        .filter("removed_lines = 0")
        .collect()
    )
    assert [row.doc_id for row in unchanged_rows] == [0]
    assert sum(candidate_counts) < 5 * len(rows)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).collect() == []
