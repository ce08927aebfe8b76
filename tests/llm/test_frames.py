"""Tests for the DataFrame helpers shared by the operators."""

from farehouse.llm.frames import select_distinct_texts, select_keyed_texts, skew_join
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    with_conflicting_columns,
)


def test_select_distinct_texts_deduplicates_heavily_repeated_rows(spark):
    df = with_conflicting_columns(
        make_documents_df(
            spark, [*EDGE_CASE_ROWS, *[(7, "again and again"), (None, None)] * 2000]
        )
    )
    row_counts = to_multiset(select_distinct_texts(df).collect())
    assert set(row_counts.values()) == {1}
    assert row_counts.keys() == to_multiset(select_keyed_texts(df).collect()).keys()


def test_select_distinct_texts_avoids_shuffle_when_ids_are_unique(spark, capsys):
    select_distinct_texts(
        spark.range(100).selectExpr("id AS doc_id", "'the same' AS text")
    ).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_skew_join_matches_inner_join(strained_spark):
    index_df = strained_spark.range(300).selectExpr(
        "if(id % 3 = 0, 0, id % 40) AS key", "id AS target"
    )
    probe_df = strained_spark.range(90).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id AS source"
    )
    actual = skew_join(index_df, probe_df, "key", "target", rows_per_part=7).collect()
    assert to_multiset(actual) == to_multiset(probe_df.join(index_df, "key").collect())
