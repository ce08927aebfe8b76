"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded chunks of text rows."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

CHUNK_BYTES = 1 << 20

_BYTES_PER_ROW = 64
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Any]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose total size is at most ``limit``, excluding each slice's last item."""
    slice_ids = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(sizes)]))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield the rows of ``batches`` in chunks of about ``chunk_bytes`` of ``text``. A text is never split."""
    for batch in batches:
        yield from (batch[rows] for rows in _slice_texts(batch["text"], chunk_bytes))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield arrays keyed by the columns in ``schema``."""
    _configure_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(map_partition, spark_schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk of ``df`` to any number of rows matching ``schema``. Requires a binary ``text`` column."""
    return map_batches(
        df, lambda batches: map(func, iter_chunks(batches, chunk_bytes)), schema
    )


def apply_text_udf(
    func: Callable[[list[bytes]], pa.Array],
    return_type: str,
    text_col: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of the binary column ``text_col``, producing one value per text."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows].to_pylist()) for rows in _slice_texts(texts, chunk_bytes)]
        )

    return apply_batch_udf(run, return_type, text_col)


def apply_batch_udf(
    func: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF.

    The UDF is marked non-deterministic only to stop Spark from re-evaluating it when filtering on its result.
    """
    _configure_workers(SparkSession.active())

    def run(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    return arrow_udf(run, return_type).asNondeterministic()(*columns)


def _slice_texts(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    return slice_by_size(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _BYTES_PER_ROW,
        chunk_bytes,
    )


def _configure_workers(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, and add this package to local workers' PYTHONPATH.

    The cap limits memory use, since a batch is copied several times during transfer to Python. On a
    cluster, the package must be installed or shipped with ``--py-files``.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * CHUNK_BYTES)
    sc = spark.sparkContext
    if sc.master.partition("[")[0] == "local":
        existing_paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
        paths = dict.fromkeys(
            filter(None, [*existing_paths, str(Path(__file__).parents[2])])
        )
        sc.environment["PYTHONPATH"] = os.pathsep.join(paths)
