"""Shared test corpora and helpers. All text, including the garbled samples, is synthetic."""

import random
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from farehouse.sources.datasets import table_path

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = [
    "id",
    "digest",
    "row",
    "start",
    "end",
    "size",
    "group",
    "serial",
    "first",
    "spans",
    "rank",
    "a.b",
]

EDGE_CASE_ROWS = [
    (-5, None),
    (-4, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (-2, "one"),
    (-1, "ÉCOLE École no\xa0break \x1c \x00 \U0001f6eb é 中文<|endoftext|> it's"),
    (2**63 - 1, "\n\nthe last id\r\n\n"),
    (None, "a text without an id"),
    (None, "another text that has none"),
    (None, None),
    (9001, "a repeated row of some words"),
    (9001, "a repeated row of some words"),
    (9002, "one id with"),
    (9002, "two different texts"),
    (9003, "x" * 70_000),
    (9004, " ".join(f"w{i}" for i in range(40_000))),
]


def generate_text(seed, num_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(
        _make_word(int(vocab_size ** rng.random())) for _ in range(num_words)
    )


def _make_word(word_id):
    return "".join(
        "ka lo mi ne su ta ri é po vu".split()[int(digit)] for digit in str(word_id)
    )


def make_documents_df(spark, rows, num_partitions=3):
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(
        num_partitions
    )


def with_conflicting_columns(df, *extra_columns):
    return df.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMNS, *extra_columns]}
    )


def assert_conflicting_columns_preserved(rows):
    assert {tuple(row[name] for name in CONFLICTING_COLUMNS) for row in rows} == {
        tuple(CONFLICTING_COLUMNS)
    }


def to_multiset(rows, *columns):
    return Counter(
        tuple(row[name] for name in columns) if columns else tuple(row) for row in rows
    )


def read_document_rows(data_dir):
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(table_path(data_dir, "documents")).to_pylist()
    ]


def compute_holdout_error_rates(predictions_df, data_dir, label_col):
    """Return the misclassification rates of held-out documents for label 0 and label 1."""
    holdout = (
        predictions_df.toPandas()
        .merge(pq.read_table(table_path(data_dir, "labels")).to_pandas())
        .query("held_out")
    )
    return (
        (holdout.predicted != holdout[label_col])
        .groupby(holdout[label_col])
        .mean()
        .tolist()
    )


def make_labelled_corpus(spark, texts_and_labels, label_col):
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(texts_and_labels)]
    documents_df = make_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(texts_and_labels)]
    )
    return documents_df, spark.createDataFrame(labels, f"doc_id long, {label_col} int")


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data_dir, "documents")).create_view(
            "documents"
        )
        return connection.sql(sql).to_arrow_table()
