"""Tests for selecting the labelled rows used to train the classifiers."""

from zlib import crc32

import pytest

from farehouse.llm import queries
from farehouse.llm.training import fit_on_sample
from tests.llm.corpora import (
    make_documents_df,
    make_labelled_corpus,
    with_conflicting_columns,
)


def sample_labelled(*args):
    return fit_on_sample(lambda sample: sample, *args)


def test_training_labels_exclude_holdout_set(spark, small_dir):
    doc_ids = [
        row.doc_id for row in queries.read_training_labels(spark, small_dir).collect()
    ]
    assert {crc32(str(doc_id).encode()) % 5 for doc_id in doc_ids} == {1, 2, 3, 4}


def test_sample_excludes_invalid_or_conflicting_labels_and_deduplicates_texts(spark):
    rows = [
        (1, "good"),
        (1, "good"),
        (2, None),
        (3, "both"),
        (4, "null"),
        (5, "seven"),
        (6, "none"),
        (None, "no id"),
    ]
    rows += [(7, "good")]
    labels = [
        (1, 1),
        (1, 1),
        (1, None),
        (2, 0),
        (3, 0),
        (3, 1),
        (4, None),
        (5, 7),
        (None, 1),
        (99, 1),
        (7, 1),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    sample = sample_labelled(
        with_conflicting_columns(make_documents_df(spark, rows), "label"),
        labels,
        "quality",
        100,
        1000,
    )
    assert sorted(zip(sample.texts, sample.labels, strict=True)) == [
        (b"", 0),
        (b"good", 1),
    ]


@pytest.mark.parametrize(("max_rows", "max_bytes"), [(100, 10**6), (10**6, 1000)])
def test_sample_is_bounded_deterministic_and_reweighted_to_corpus_distribution(
    spark, max_rows, max_bytes
):
    docs_df, labels_df = make_labelled_corpus(
        spark, [(f"{i:10}", int(i < 30)) for i in range(1000)], "toxic"
    )
    sample, repartitioned_sample = (
        sample_labelled(docs_df.repartition(n), labels_df, "toxic", max_rows, max_bytes)
        for n in (1, 4)
    )
    assert sample.texts == repartitioned_sample.texts
    assert (len(sample.texts), sample.labels.sum()) == (100, 30)
    assert sample.weights @ sample.labels / sample.weights.sum() == pytest.approx(0.03)
