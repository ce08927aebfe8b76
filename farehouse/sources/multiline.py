"""Reassemble CSV records whose quoted fields contain line breaks, in files of any size.

Spark's built-in multiline mode reads each file in one task and normalizes the line breaks. This module keeps
files splittable: a line starts a record if an even number of quotes precedes it. An initial scan counts the quotes
per split so that each split can join its own lines. Only records that cross split boundaries need a further merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    format_string,
    isnotnull,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    replace,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from farehouse.runtime import broadcast_if_small, materialize_and_measure

MAX_LINES_PER_RECORD = 100_000

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_VALID_RECORD_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"
_SPLIT_KEY = ["split_start", "path"]
_RECORD_KEY = ["path", "split_start", "place"]


def detect_cr_line_endings(fields_df: DataFrame) -> DataFrame:
    """Detect whether each ``path`` uses bare CR line endings, given its text split on commas.

    If a file ends with a line ending, that one is used because it can't be inside quotes. Otherwise
    the first line ending, which terminates the header, is used.
    """
    text = col("text")
    is_bare_cr = when(text.contains("\r"), text.rlike(r"^[^\r\n]*+\r(?!\n)")).when(
        text.contains("\n"), False
    )
    ends_with_cr = when(text.endswith("\r"), True).when(text.endswith("\n"), False)

    def aggregate_line_endings(order_by: str) -> list[Column]:
        first_is_bare_cr = min_by("lone", when(isnotnull("lone"), col(order_by)))
        return [
            max_by("final", order_by).alias("final"),
            first_is_bare_cr.alias("lone"),
        ]

    # Aggregate in two steps so that each ordering key is a single number. A composite key would make Spark sort all fields.
    return (
        fields_df.withColumns(
            {
                "place": monotonically_increasing_id(),
                "lone": is_bare_cr,
                "final": ends_with_cr,
            }
        )
        .groupBy(*_SPLIT_KEY)
        .agg(*aggregate_line_endings("place"))
        .groupBy("path")
        .agg(*aggregate_line_endings("split_start"))
        .select("path", coalesce("final", "lone").alias("lone"))
    )


def join_quoted_lines(lines_df: DataFrame) -> DataFrame:
    """Return one row per record, with its ``text`` and its position (``place``) in the split where it starts.

    ``lines_df`` must have a ``line_end`` column. Blank lines between records are dropped. A stray quote would
    silently merge the records after it, so an improperly quoted multiline record fails the job with an
    error that names its file.
    """
    is_complete = (col("place") > 0) & col("closed")
    fragments_df, split_metrics = materialize_and_measure(
        _join_within_splits(lines_df), fault=_first_malformed_record(is_complete)
    )
    merged_df, merge_metrics = materialize_and_measure(
        _join_across_splits(fragments_df.filter(~is_complete)),
        fault=_first_malformed_record(),
    )
    records_df = (
        fragments_df.filter(is_complete)
        .select(*_RECORD_KEY, "text")
        .union(merged_df.select(*_RECORD_KEY, "text"))
    )
    if malformed_keys := [
        metrics["fault"]
        for metrics in (split_metrics, merge_metrics)
        if metrics["fault"]
    ]:
        _raise_stray_quote_error(records_df, min(malformed_keys))
    return records_df


def _join_within_splits(lines_df: DataFrame) -> DataFrame:
    """Join each split's lines into records, numbered from ``place`` 1.

    The last record may not be ``closed``. ``place`` 0 continues a record from an earlier split.
    """
    text = col("text")
    quote_count = octet_length(text) - octet_length(replace(text, lit('"')))
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    splits_df = lines_df.groupBy(*_SPLIT_KEY).agg(
        zeroifnull(F.sum(F.sum(quote_count)).over(preceding_window)).alias(
            "quotes_before"
        )
    )
    file_changed_error = raise_error(
        concat("path", lit(" changed while it was being read."))
    )

    running_window = (
        Window.partitionBy(*_SPLIT_KEY)
        .orderBy("line")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    starts_record = (col("quotes_so_far") - col("quotes")) % 2 == 0
    start_line = coalesce(
        F.max(when(starts_record, col("line"))).over(running_window),
        F.min("line").over(running_window),
    )
    return (
        lines_df.withColumns(
            {"line": monotonically_increasing_id(), "quotes": quote_count}
        )
        .join(broadcast_if_small(splits_df), _SPLIT_KEY, "left")
        .withColumn(
            "quotes_so_far",
            coalesce("quotes_before", file_changed_error)
            + F.sum("quotes").over(running_window),
        )
        .filter(~(starts_record & text.rlike(r"^ *+\r?\z")))
        .withColumns(
            {"place": count_if(starts_record).over(running_window), "top": start_line}
        )
        .groupBy(*_SPLIT_KEY, "place", "line_end")
        .agg(
            _concat_record_text("line", col("line") - col("top") + 1),
            count("*").alias("lines"),
            (F.max("quotes_so_far") % 2 == 0).alias("closed"),
        )
    )


def _join_across_splits(fragments_df: DataFrame) -> DataFrame:
    """Merge the fragments of records that cross split boundaries. Each split has at most two fragments."""
    running_window = Window.orderBy("piece").rowsBetween(Window.unboundedPreceding, 0)
    return (
        fragments_df.withColumn("piece", struct("split_start", "place"))
        .withColumn(
            "top",
            F.max(when(col("place") > 0, col("piece"))).over(
                running_window.partitionBy("path")
            ),
        )
        .withColumn(
            "lines_so_far",
            F.sum("lines").over(running_window.partitionBy("path", "top")),
        )
        .groupBy("path", "top", "line_end")
        .agg(
            _concat_record_text("piece", col("lines_so_far")),
            F.sum("lines").alias("lines"),
        )
        .select("path", "top.*", "text", "lines")
    )


def _concat_record_text(order_by: str, running_line_count: Column) -> Column:
    """Return an aggregate expression that concatenates a record's ``text``.

    Lines beyond ``MAX_LINES_PER_RECORD`` are dropped to limit memory use, since such a record fails the job anyway.
    """
    parts = collect_list(
        when(running_line_count <= MAX_LINES_PER_RECORD, struct(order_by, "text"))
    )
    return call_function(
        "array_join", sort_array(parts)["text"], col("line_end")
    ).alias("text")


def _first_malformed_record(condition: Column | bool = True) -> Column:
    line_count = col("lines")
    is_malformed = (line_count > MAX_LINES_PER_RECORD) | (
        (line_count > 1) & ~col("text").rlike(_VALID_RECORD_PATTERN)
    )
    return F.min(when(lit(condition) & is_malformed, struct(*_RECORD_KEY)))


def _raise_stray_quote_error(records_df: DataFrame, malformed_key: Row) -> None:
    path, split_start, position = map(lit, malformed_key)
    precedes_in_split = (col("split_start") == split_start) & (col("place") < position)
    preceding_df = records_df.filter(
        (col("path") == path) & ((col("split_start") < split_start) | precedes_in_split)
    )
    preceding_df.select(
        raise_error(
            format_string("%s has a stray quote in record %d.", path, count("*"))
        )
    ).first()
