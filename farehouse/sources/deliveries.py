"""Read delivered CSV files using per-file headers, and assign source row numbers.

Spark's CSV source applies one header to all files and doesn't expose a record's position in its file,
so the files are scanned twice as text. The first scan aggregates each input split to its line count
and first line, which gives each file's header and each split's row offset. The second scan joins
to that index and parses the records. No records are shuffled, and a large file is read in parallel,
with one task per split.

A delivery is either a single file or a ``file_name=NAME`` folder whose ordered ``part-N`` files form
one logical file. Only marker files, such as those written by Hadoop and Spark, are skipped.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    first,
    from_csv,
    get,
    greatest,
    isnotnull,
    left,
    length,
    lit,
    ltrim,
    min_by,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    size,
    substring_index,
    transform,
    url_decode,
    when,
)

from farehouse.functions.csv_text import (
    BYTE_ORDER_MARK,
    count_fields,
    parse_header_fields,
    normalize_header,
    null_if_token,
)
from farehouse.runtime import (
    broadcast_if_within_limit,
    materialize_and_measure,
    scratch_path,
    size_in_bytes,
)
from farehouse.schemas import RECORD
from farehouse.sources.filesystem import FileSystem, escape_glob
from farehouse.sources.multiline import join_quoted_lines, detect_cr_line_endings

# The split index takes about 400 bytes per 128 MB of input, and broadcasting it avoids shuffling the input.
INDEX_BROADCAST_LIMIT_BYTES = 128 << 20

# Marker, metadata and temporary paths that writers and file managers create alongside the data.
_MARKER_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|\.spark-staging-.*|\..*\.crc|.*\._COPYING_|\.DS_Store"
)

_TEXT_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}
_PART_FILE_PATTERN = r"/file_name=([^/]*)/part-(\d+)[^/]*$"
_SPLIT_KEY = ["split_start", "path"]
_SPLIT_INDEX_COLUMNS = [
    *_SPLIT_KEY,
    "file_name",
    "first_place",
    "lines",
    "lines_before",
    "header_width",
    "positions",
]


class UnreadableDeliveryError(ValueError):
    """A delivered file can't be read in the requested mode. Nothing was staged."""


class Deliveries:
    """A set of delivered files, built from the lines read by ``scan_csv`` or ``stream_csv_lines``.

    ``files`` has one row per file: ``file_name``, ``record_count``, the ``header`` fields and their
    normalized ``column_names``. The last two are null if the file has no header. Files that share a
    name across folders are identified by their full path instead.
    """

    def __init__(self, lines_df: DataFrame):
        self._lines = _add_line_positions(lines_df)
        index_df = _index_splits(self._lines)
        splits_df, metrics = materialize_and_measure(
            index_df,
            size=size_in_bytes(index_df.select(*_SPLIT_INDEX_COLUMNS).schema),
            records=F.sum(when(col("opens_file"), col("record_count"))),
            width=F.max(array_max("positions")),
            shared_names=count_if("name_is_shared"),
            unsplit=F.min(
                when(array_join("header", "").contains("\r"), col("file_name"))
            ),
        )
        if metrics["unsplit"] and "place" not in lines_df.columns:
            raise UnreadableDeliveryError(
                f"{metrics['unsplit']} has CR line ends; read it as a mixed export."
            )
        self._lookup = broadcast_if_within_limit(
            splits_df.select(*_SPLIT_INDEX_COLUMNS),
            metrics["size"],
            INDEX_BROADCAST_LIMIT_BYTES,
        )
        self._width = metrics["width"] or 0
        self.record_count: int = metrics["records"] or 0
        self.has_shared_names = bool(metrics["shared_names"])
        self.files = splits_df.filter("opens_file").select(
            "file_name", "record_count", "header", "column_names"
        )

    def fields(self) -> DataFrame:
        """Return one row per record with its lineage, the record columns as strings, and ``has_surplus_fields``.

        Fields are mapped to columns using each file's header. Missing fields and null tokens become null.
        """
        # Prepend an empty field 0 as a placeholder for missing columns. It also stops the parser dropping a leading BOM.
        padded_text = concat(lit(","), "text")
        schema_ddl = ", ".join(
            f"field_{position} string" for position in range(self._width + 1)
        )
        # Pass the array as a lambda argument so that it is built once rather than once per column.
        mapped_fields = transform(array("values"), _map_fields_by_position)[0]
        return (
            add_source_row_number(self._lines, self._lookup)
            .withColumn(
                "parsed", from_csv(padded_text, lit(schema_ddl), {"escape": '"'})
            )
            .withColumn("values", array("parsed.*"))
            .withColumns(
                {
                    "bound": mapped_fields,
                    "has_surplus_fields": count_fields(col("text"))
                    > col("header_width"),
                }
            )
            .select(
                "file_name",
                "source_row_number",
                *(
                    get("bound", index).alias(name)
                    for index, name in enumerate(RECORD.columns)
                ),
                "has_surplus_fields",
            )
        )


def scan_csv(
    spark: SparkSession, paths: str | Sequence[str], multiline: bool = False
) -> Deliveries:
    """Scan the CSV files under ``paths``, which may be files, folders or globs. A missing path raises an error.

    With ``multiline``, line breaks in quoted fields are preserved, and each file may use LF, CRLF or
    CR line endings. This requires an extra scan and shuffles the lines.
    """
    # Both scans must produce the same splits, even if the executor count changes between them.
    if spark.conf.get("spark.sql.files.minPartitionNum", None) is None:
        spark.conf.set(
            "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
        )
    paths = [paths] if isinstance(paths, str) else list(paths)
    paths += [
        _copy_to_visible_path(spark, hidden_path)
        for path in paths
        for hidden_path in list_hidden_deliveries(spark, path)
    ]

    def read_lines(separator: str, files: Sequence[str]) -> DataFrame:
        return _lines(
            spark.read.options(**_TEXT_OPTIONS).text(files, lineSep=separator)
        )

    detected_endings = (
        detect_cr_line_endings(read_lines(",", paths)).collect() if multiline else []
    )
    if not detected_endings:
        return Deliveries(read_lines("\n", paths))
    paths_by_ending: dict[str, list[str]] = {}
    for path, uses_cr in detected_endings:
        paths_by_ending.setdefault("\r" if uses_cr else "\n", []).append(
            escape_glob(unquote(path))
        )
    line_dfs = [
        read_lines(ending, files).withColumn("line_end", lit(ending))
        for ending, files in paths_by_ending.items()
    ]
    return Deliveries(join_quoted_lines(reduce(DataFrame.union, line_dfs)))


def list_hidden_deliveries(spark: SparkSession, path: str) -> list[str]:
    """List the files under ``path`` that Spark's readers would silently skip as hidden."""
    return FileSystem(spark, path).hidden_files(path, _MARKER_FILE_PATTERN)


def stream_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines of files arriving in ``folder``. Each micro-batch can be wrapped in ``Deliveries``."""
    # By default, Spark ignores files modified more than a week before the newest file.
    return _lines(
        spark.readStream.options(**_TEXT_OPTIONS, maxFileAge="36500d").text(folder)
    )


def list_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path`` and ``file_name`` of every file or part file in ``folder`` without reading its contents."""
    listing_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    hidden_paths = lit(
        [quote(path, safe="/:=") for path in list_hidden_deliveries(spark, folder)]
    ).cast("array<string>")
    paths_df = listing_df.select(col("_metadata.file_path").alias("path"))
    return add_file_name(paths_df.union(spark.range(1).select(explode(hidden_paths))))


def collect_readable_paths(listing_df: DataFrame) -> list[str]:
    """Collect glob-escaped paths from a subset of ``list_deliveries``. The result is no larger than Spark's own listing."""
    return [
        escape_glob(unquote(row.path)) for row in listing_df.select("path").collect()
    ]


def write_deliveries(
    lines_df: DataFrame, folder: str, subfolders: Sequence[str] = ()
) -> None:
    """Write a table of ``file_name``, ``line_no`` and ``line_text`` as CSV files in a new folder.

    A file too large for one task is written as multiple part files. ``subfolders`` lists extra partition columns.
    """
    text = col("line_text")
    # Readers strip a BOM at the start of any part file. Prepend a blank line to preserve a mid-file BOM.
    has_mid_file_bom = text.startswith(BYTE_ORDER_MARK) & (col("line_no") > 1)
    partition_columns = [*subfolders, "file_name"]
    (
        lines_df.repartitionByRange(*partition_columns, "line_no")
        .sortWithinPartitions(*partition_columns, "line_no")
        .select(
            *partition_columns,
            when(has_mid_file_bom, concat(lit("\n"), text))
            .otherwise(text)
            .alias("line"),
        )
        .write.partitionBy(*partition_columns)
        .text(folder)
    )


def add_file_name(rows: DataFrame) -> DataFrame:
    """Add the delivery's ``file_name``, derived from the URI in ``path``."""
    folder_name = _percent_decode(
        _percent_decode(regexp_extract("path", _PART_FILE_PATTERN, 1))
    )
    base_name = _percent_decode(substring_index("path", "/", -1))
    return rows.withColumn(
        "file_name",
        when(col("path").rlike(_PART_FILE_PATTERN), folder_name).otherwise(base_name),
    )


def add_source_row_number(lines_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Number each file's records from 1, using the line's position in its split and the split's row offset.

    Headers and blank lines are dropped. A line not covered by the ``splits_df`` index fails the job.
    """
    offset_in_split = col("place") - col("first_place")
    is_indexed = offset_in_split.between(0, col("lines") - 1)
    file_changed_error = raise_error(
        concat("path", lit(" changed while it was being read."))
    )
    return (
        lines_df.filter(isnotnull("place"))
        .join(splits_df, _SPLIT_KEY, "left")
        .filter(~(col("lines_before") + offset_in_split).eqNullSafe(0))
        .withColumns(
            {
                "source_row_number": col("lines_before") + offset_in_split,
                "file_name": when(is_indexed, col("file_name")).otherwise(
                    file_changed_error
                ),
            }
        )
    )


def _map_fields_by_position(values: Column) -> Column:
    return transform("positions", lambda position: null_if_token(get(values, position)))


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def _copy_to_visible_path(spark: SparkSession, path: str) -> str:
    """Copy a hidden file to a single-part scratch delivery, since Spark skips hidden files even if given their path."""
    name = quote(path.rpartition("/")[2], safe="")
    target_path = f"{scratch_path(spark, 'delivery')}/file_name={name}/part-0-{name}"
    FileSystem(spark, target_path).copy_from(FileSystem(spark, path), path, target_path)
    return escape_glob(target_path)


def _lines(text_df: DataFrame) -> DataFrame:
    lines_df = text_df.select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    )
    return lines_df.toDF("path", "split_start", "text")


def _add_line_positions(lines_df: DataFrame) -> DataFrame:
    """Strip trailing CRs and number each split's non-blank lines consecutively in ``place``, unless it already exists.

    Positions are assigned during the scan, before any shuffle, so they are deterministic across task retries.
    """
    text = col("text")
    stripped_df = lines_df.withColumn(
        "text", when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    )
    if "place" in lines_df.columns:
        return stripped_df
    return stripped_df.withColumn(
        "place", when(ltrim(text) != "", monotonically_increasing_id())
    )


def _index_splits(placed: DataFrame) -> DataFrame:
    """Build the split index: one row per split, with its row offset and its file's parsed header."""
    # Aggregating a string makes Spark sort all lines, unless the aggregation also includes a collect function.
    splits_df = placed.groupBy("path", col("split_start").alias("split")).agg(
        collect_set("split_start")[0].alias("split_start"),
        count("place").alias("lines"),
        F.min("place").alias("first_place"),
        min_by("text", "place").alias("first_line"),
    )
    part_number = regexp_extract("path", _PART_FILE_PATTERN, 2).try_cast("long")
    delivery_path = when(part_number.isNull(), col("path")).otherwise(
        regexp_replace("path", "/[^/]*$", "")
    )
    name_window = Window.partitionBy("file_name")
    ordered_window = Window.partitionBy("file_name", "delivery").orderBy(
        part_number, "path", "split_start"
    )
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    file_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    positions = [array_position("column_names", name) for name in RECORD.columns]
    return (
        add_file_name(splits_df)
        .withColumn("delivery", _percent_decode(delivery_path))
        .withColumn(
            "name_is_shared",
            F.min("delivery").over(name_window) != F.max("delivery").over(name_window),
        )
        .select(
            *_SPLIT_KEY,
            when(col("name_is_shared"), col("delivery"))
            .otherwise(col("file_name"))
            .alias("file_name"),
            "name_is_shared",
            "first_place",
            "lines",
            (F.sum("lines").over(running_window) - col("lines")).alias("lines_before"),
            (row_number().over(ordered_window) == 1).alias("opens_file"),
            greatest(F.sum("lines").over(file_window) - 1, lit(0)).alias(
                "record_count"
            ),
            first("first_line", ignorenulls=True).over(file_window).alias("header"),
        )
        .withColumn("header", parse_header_fields(col("header")))
        .withColumn("column_names", transform("header", normalize_header))
        .withColumns(
            {
                "header_width": size("header"),
                "positions": array(*positions).cast("array<int>"),
            }
        )
    )
