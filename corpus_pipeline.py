"""Five-stage pipeline that turns raw documents into packed training sequences, persisting each stage's output.

Each stage takes a SparkSession, the previous stage's output and the dataset directory. All stages except
the last preserve the input columns. See each operator for how it handles nulls, duplicate rows and
empty tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, struct, when

from farehouse.llm.frames import store
from farehouse.llm.line_dedup import remove_repeated_lines
from farehouse.llm.packing import pack_documents
from farehouse.llm.queries import (
    PACKING_TOKENIZER,
    read_documents,
    read_training_labels,
    vocabulary_path,
)
from farehouse.llm.simhash import drop_near_duplicates
from farehouse.llm.substring_dedup import remove_repeated_passages
from farehouse.llm.toxicity import drop_toxic, fit_toxicity_model


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the dataset's training labels and drop documents classified as toxic."""
    return drop_toxic(
        docs, fit_toxicity_model(docs, read_training_labels(spark, sf_dir))
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank."""
    return _edited(docs, remove_repeated_lines, "removed_lines")


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the earliest document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate substrings, keeping the first occurrence, and drop documents that become blank."""
    return _edited(docs, remove_repeated_passages, "removed_bytes")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into sequences, returning each chunk with its token IDs and their checksum."""
    return pack_documents(docs, vocabulary_path(PACKING_TOKENIZER)).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents and return the packed chunks."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def _edited(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame], amount: str
) -> DataFrame:
    """Apply a text-removal transform, drop documents that become blank, and update ``n_chars`` if present.

    ``amount`` names the column in which the transform reports how much text it removed.
    """
    transformed = transform(docs.select("doc_id", "text", struct("*").alias("row")))
    is_unchanged = col(amount) == 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = char_length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(length)
        )
    return (
        transformed.filter(is_unchanged | col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )
