"""Named queries that apply each operator to a dataset's ``documents`` table.

Queries that tokenize read their vocabulary from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2

from farehouse.llm import toxicity
from farehouse.llm.byte_bpe import ByteBpe, read_ranks
from farehouse.llm.byte_cnn import fit_byte_cnn, score_with_cnn
from farehouse.llm.exact_dedup import find_exact_duplicates
from farehouse.llm.frames import encode_utf8
from farehouse.llm.line_dedup import remove_repeated_lines
from farehouse.llm.packing import pack_documents
from farehouse.llm.quality_rules import STATISTICS, fit_quality_model, evaluate_quality
from farehouse.llm.sharding import assign_shards, text_group_key, text_size
from farehouse.llm.simhash import find_near_duplicates
from farehouse.llm.substring_dedup import remove_repeated_passages
from farehouse.llm.token_cache import ID_BYTES
from farehouse.llm.training import is_held_out
from farehouse.sources.datasets import table_path

PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
SHARDS = 16
MIN_QUALITY_SCORE = 0.3


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's ``documents`` table."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's ``labels`` table, excluding the held-out split."""
    return spark.read.parquet(table_path(data_dir, "labels")).filter(~is_held_out())


def vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that duplicate text from an earlier document."""
    return remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its connected component.

    Documents are connected if their fingerprints have a Hamming distance of at most 2.
    """
    return find_near_duplicates(read_documents(spark, data_dir))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, keeping identical texts in the same shard."""
    metadata = read_documents(spark, data_dir).select(
        "doc_id",
        text_size().alias("size"),
        crc32(encode_utf8()).alias("text_crc32"),
        text_group_key().alias("text_group"),
    )
    return assign_shards(
        metadata, shards=SHARDS, size=col("size"), group=col("text_group")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's checksum, sequence id and offset."""
    pieces = pack_documents(
        read_documents(spark, data_dir),
        vocabulary_path(PACKING_TOKENIZER, tokenizer_dir),
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that have a Jaccard similarity of at least 0.8 to an earlier line."""
    return remove_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules and the n-gram classifier."""
    documents = read_documents(spark, data_dir)
    scored = evaluate_quality(
        documents, fit_quality_model(documents, read_training_labels(spark, data_dir))
    )
    return scored.select("doc_id", *STATISTICS, "base_failed", "kept", "probability")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability after normalizing obfuscated words."""
    documents = read_documents(spark, data_dir)
    model = toxicity.fit_toxicity_model(
        documents, read_training_labels(spark, data_dir)
    )
    return _select_predictions(
        toxicity.score_toxicity(documents, model), toxicity.THRESHOLD
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer = ByteBpe(spark, read_ranks(vocabulary_path(BYTE_RANKS, tokenizer_dir)))
    encoded = read_documents(spark, data_dir).select(
        "doc_id", tokenizer.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        (length("ids") / ID_BYTES).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, using a byte-level CNN."""
    documents = read_documents(spark, data_dir)
    model = fit_byte_cnn(documents, read_training_labels(spark, data_dir))
    return _select_predictions(score_with_cnn(documents, model), MIN_QUALITY_SCORE)


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
