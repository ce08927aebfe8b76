"""Shared DataFrame utilities for materialization, document keys, row numbering and text edits."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    struct,
    substring,
    transform,
    xxhash64,
    zeroifnull,
    zip_with,
)

from farehouse.runtime import broadcast_if_small, scratch_path, session_settings

KEY_COLUMNS = ("id", "digest")
MAX_ID = 2**63 - 1

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SERIAL_BITS_PER_PARTITION = 33


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as compressed Parquet in the shared scratch directory and read it back.

    Shuffle file cleanup is enabled for the write, since those files will not be read again.
    Joining a materialized table rather than its source aggregation also lets Spark split skewed keys.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "corpus")
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def encode_utf8(text: Column | str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def document_key() -> list[Column]:
    """Return the non-null ``id`` and ``digest`` columns that order documents. Only duplicate rows share both."""
    doc_id = col("doc_id").cast("long")
    return [
        coalesce(doc_id, lit(MAX_ID)).alias("id"),
        xxhash64(doc_id, "text").alias("digest"),
    ]


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select each document's key columns and its ``text`` as UTF-8 bytes."""
    return documents.select(*document_key(), encode_utf8().alias("text"))


def select_distinct_texts(documents: DataFrame) -> DataFrame:
    """Return ``select_keyed_texts`` deduplicated by key, so that joins that fetch text don't fan out."""
    return deduplicate_by_key(select_keyed_texts(documents))


def deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Deduplicate ``df`` on ``KEY_COLUMNS``, comparing full keys only for rows with a duplicate ``id``."""
    duplicate_ids = broadcast_if_small(
        df.groupBy("id").count().filter("count > 1").select("id")
    )
    if duplicate_ids.isEmpty():
        return df
    deduped_df = store(
        df.join(duplicate_ids, "id", "left_semi").dropDuplicates(list(KEY_COLUMNS))
    )
    return df.join(duplicate_ids, "id", "left_anti").unionByName(deduped_df)


def apply_decisions(
    documents: DataFrame,
    decisions: DataFrame,
    build_updates: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``decisions`` on the document key and set the columns returned by ``build_updates``.

    The callback receives the matching decision as a struct column, which is null for unmatched documents.
    """
    decision_col = temp_column_name()
    decision = col(decision_col)
    join_conditions = [
        value == decision[field]
        for field, value in zip(KEY_COLUMNS, document_key(), strict=True)
    ]
    joined_df = documents.join(
        decisions.select(struct("*").alias(decision_col)), join_conditions, "left"
    )
    return joined_df.withColumns(dict(build_updates(decision))).drop(decision_col)


def link_to_first_in_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return rows in multi-row groups, adding ``group_size`` and the minimum ``order_by`` struct as ``first``.

    Linking each row to a single representative keeps the output linear in the group size.
    """
    groups = df.groupBy(*group_by).agg(
        F.min(struct(*order_by)).alias("first"), count("*").alias("group_size")
    )
    return df.join(store(groups.filter("group_size > 1")), list(group_by))


def skew_join(
    build_df: DataFrame,
    probe_df: DataFrame,
    join_key: str,
    salt_by: str,
    rows_per_part: int,
) -> DataFrame:
    """Run a many-to-many inner join, salting each skewed key in proportion to its row count.

    Rows of ``build_df`` are salted by hashing ``salt_by``, and rows of ``probe_df`` are replicated for every salt.
    """
    salt_counts = build_df.groupBy(join_key).agg(
        ceil(count("*") / rows_per_part).alias("parts")
    )
    skewed_keys = broadcast_if_small(salt_counts.filter("parts > 1"))
    num_salts = coalesce("parts", lit(1))
    build_df = build_df.join(skewed_keys, join_key, "left").withColumn(
        "part", pmod(xxhash64(salt_by), num_salts)
    )
    probe_df = probe_df.join(skewed_keys, join_key, "left").withColumn(
        "part", explode(sequence(lit(0), num_salts - 1))
    )
    return probe_df.join(build_df, [join_key, "part"]).drop("part", "parts")


def add_group_row_number(
    df: DataFrame, group_col: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row number per group as ``output_col``. ``order_by`` must be unique within each group.

    Rows are evenly range-partitioned and sorted, so a large group can span several partitions. Each
    partition numbers its own rows, then offsets them by the group's row count in preceding partitions.
    """
    partition_col = temp_column_name()
    offset_col = temp_column_name()
    sorted_df = df.repartitionByRange(group_col, *order_by).sortWithinPartitions(
        group_col, *order_by
    )
    numbered_df = store(sorted_df.withColumn(output_col, monotonically_increasing_id()))
    numbered_df = numbered_df.withColumn(
        partition_col, shiftright(output_col, _SERIAL_BITS_PER_PARTITION)
    )
    preceding_window = (
        Window.partitionBy(group_col)
        .orderBy(partition_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = numbered_df.groupBy(group_col, partition_col).agg(
        (
            zeroifnull(F.sum(count("*")).over(preceding_window)) - F.min(output_col)
        ).alias(offset_col)
    )
    joined_df = numbered_df.join(
        broadcast_if_small(offsets), [group_col, partition_col]
    )
    return joined_df.withColumn(output_col, col(output_col) + col(offset_col)).drop(
        partition_col, offset_col
    )


def slice_bytes(data: Column | str, start: Column, end: Column) -> Column:
    """Return the bytes of ``data`` from offset ``start`` (inclusive) to ``end`` (exclusive)."""
    return substring(data, start + 1, end - start)


def remove_spans(data: Column, spans: Column) -> Column:
    """Remove sorted, disjoint byte spans (``start``, ``end``) from ``data`` and return the remaining text."""

    def concat_remaining(buffer: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], length(buffer))
        return array_join(
            zip_with(
                starts, ends, lambda a, b: slice_bytes(buffer, a, b).cast("string")
            ),
            "",
        )

    # Bind the bytes to a lambda argument so they are evaluated once rather than once per span.
    return transform(array(data), concat_remaining)[0]
