"""Tests for exact deduplication against its SQL definition and a brute-force reference implementation."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import expr

from farehouse.definitions import load_sql_definition
from farehouse.llm import exact_dedup, queries
from farehouse.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    to_multiset,
    make_documents_df,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

ROWS = [
    *EDGE_CASE_ROWS,
    (1, "a b"),
    (2, "a\t\nb"),
    (3, " ab "),
    (4, "A b"),
    (5, "a\xa0b"),
    (None, "on e"),
    (6, "o ne"),
]
ROWS += [(doc_id, f"text {doc_id % 150}") for doc_id in range(100, 300)] + [
    (doc_id, "hot") for doc_id in range(300, 500)
]


def brute_force_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[b"".join((text or "").encode().split())].append((doc_id, text))
    for normalized_text, members in groups.items():
        members.sort(key=lambda row: (-len(row[1] or ""), row[0] is None, row[0]))
        for rank, (doc_id, text) in enumerate(members):
            yield doc_id, members[0][0], len(members), rank == 0, sha256(
                normalized_text
            ).hexdigest(), text


def test_query_matches_sql_definition(spark, small_dir):
    expected = run_sql(small_dir, load_sql_definition(queries.exact_duplicates))
    assert_same_rows(queries.exact_duplicates(spark, small_dir).toArrow(), expected)


@pytest.mark.parametrize(
    "filter_bits", [exact_dedup.MAX_FILTER_BITS, 6], ids=["roomy", "saturated"]
)
def test_matches_brute_force_regardless_of_filter_size(strained_spark, filter_bits):
    actual_df = find_exact_duplicates(
        with_conflicting_columns(make_documents_df(strained_spark, ROWS), "kept"),
        filter_bits,
    )
    assert to_multiset(actual_df.collect()) == to_multiset(
        row[:-1] for row in brute_force_exact_dedup(ROWS)
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark):
    actual = drop_exact_duplicates(
        with_conflicting_columns(make_documents_df(spark, ROWS), "text_sha256")
    ).collect()
    assert to_multiset(actual, "doc_id", "text") == to_multiset(
        (row[0], row[-1]) for row in brute_force_exact_dedup(ROWS) if row[3]
    )
    assert_conflicting_columns_preserved(actual)


def test_prefilter_finds_all_cross_partition_duplicates_with_few_false_positives(spark):
    df = spark.range(20_100, numPartitions=5).withColumn(
        "text_sha256", expr("sha2(string(id % 20000), 256)")
    )
    candidate_ids = {
        row.id
        for row in df.filter(exact_dedup._build_duplicate_prefilter(df, 29)).collect()
    }
    assert candidate_ids >= {*range(100), *range(20_000, 20_100)}
    assert len(candidate_ids) < 300


@pytest.mark.parametrize("operator", [find_exact_duplicates, drop_exact_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents_df(spark, [])).collect() == []
