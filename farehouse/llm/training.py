"""Size-limited sampling of labelled documents for classifier training."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, length, struct, xxhash64

from farehouse.llm.batches import Columns, map_batches
from farehouse.llm.frames import (
    KEY_COLUMNS,
    document_key,
    select_keyed_texts,
    store,
    encode_utf8,
)

FOLDS = 5

Model = TypeVar("Model")


@dataclass(frozen=True)
class Sample:
    """Untruncated texts in random order, with binary labels and weights that restore the original class distribution."""

    texts: list[bytes]
    labels: np.ndarray
    weights: np.ndarray


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% evaluation holdout. Documents with a null id are never held out."""
    return (crc32(col(id_col).cast("string")) % FOLDS).eqNullSafe(0)


def fit_on_sample(
    fit_fn: Callable[[Sample], Model],
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    max_bytes: int,
) -> Model:
    """Apply ``fit_fn`` to a deterministic sample of labelled documents, capped at ``max_rows`` and ``max_bytes`` of text.

    The minority class may use up to half of each limit. Null ids, null or non-binary labels, and ids
    with conflicting labels are ignored. Duplicate texts count once. ``fit_fn`` runs on an executor, so
    the texts are never collected to the driver.
    """
    examples = store(_distinct_examples(documents, labels, label_col))
    label_counts = dict(examples.groupBy("label").count().collect())

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = sorted(
            (row["digest"], row["label"], row["text"])
            for batch in batches
            for row in batch.to_pylist()
        )
        yield {
            "model": [pickle.dumps(fit_fn(_build_weighted_sample(rows, label_counts)))]
        }

    sample_df = select_keyed_texts(documents).join(
        broadcast(_select_sample_keys(examples, label_counts, max_rows, max_bytes)),
        list(KEY_COLUMNS),
    )
    model_rows = map_batches(
        sample_df.distinct().repartition(1), fit_partition, "model binary"
    ).collect()
    return (
        pickle.loads(model_rows[0].model)
        if model_rows
        else fit_fn(_build_weighted_sample([], label_counts))
    )


def _distinct_examples(
    documents: DataFrame, labels: DataFrame, label_col: str
) -> DataFrame:
    consistent_labels = (
        labels.select(
            col("doc_id").cast("long").alias("id"),
            col(label_col).cast("int").alias("label"),
        )
        .filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
    )
    example = struct(*KEY_COLUMNS, "size")
    return (
        documents.filter("doc_id IS NOT NULL")
        .select(
            *document_key(),
            length(encode_utf8()).alias("size"),
            xxhash64(encode_utf8()).alias("content"),
        )
        .distinct()
        .join(consistent_labels, "id")
        .groupBy("content", "label")
        .agg(F.min(example).alias("first"))
        .select("first.*", "label")
    )


def _select_sample_keys(
    examples: DataFrame, label_counts: dict[int, int], max_rows: int, max_bytes: int
) -> DataFrame:
    """Return the keys and labels of the lowest-digest examples that fit within the row and byte limits."""
    selected_rows = []
    for i, label in enumerate(
        sorted(label_counts, key=lambda label: (label_counts[label], label))
    ):
        remaining_labels = len(label_counts) - i
        byte_budget = (
            max_bytes - sum(row.size for row in selected_rows)
        ) // remaining_labels
        for row in (
            examples.filter(col("label") == label)
            .orderBy("digest")
            .take((max_rows - len(selected_rows)) // remaining_labels)
        ):
            if row.size <= byte_budget:
                selected_rows.append(row)
                byte_budget -= row.size
    columns = {
        name: pa.array([row[name] for row in selected_rows], pa.int64())
        for name in (*KEY_COLUMNS, "label")
    }
    return examples.sparkSession.createDataFrame(pa.table(columns))


def _build_weighted_sample(
    rows: list[tuple[int, int, bytes]], label_counts: dict[int, int]
) -> Sample:
    labels = np.array([label for _, label, _ in rows], np.int64)
    weights = (
        np.array([label_counts.get(0, 0), label_counts.get(1, 0)])
        / np.maximum(np.bincount(labels, minlength=2), 1)
    )[labels]
    return Sample(
        [text for _, _, text in rows],
        labels.astype(float),
        weights * len(labels) / max(weights.sum(), 1),
    )
