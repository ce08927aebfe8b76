"""Helpers for running jobs on a cluster: shared scratch space, checkpoints and parallel actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, octet_length, to_json
from pyspark.sql.types import AtomicType, StringType, StructType

BROADCAST_LIMIT_BYTES = 64 << 20
MAX_PARALLEL_ACTIONS = 8

_BYTES_PER_VALUE = 16


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="farehouse-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings for jobs and streams started within the block."""
    original_settings = {
        name: old_value
        for name in settings
        if (old_value := spark.conf.get(name, None)) != settings[name]
    }
    for name in original_settings:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a reliable checkpoint that survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_measure(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df), observation.get


def size_in_bytes(schema: StructType) -> Column:
    """Return an aggregate expression estimating the memory that rows of ``schema`` use in a hash table."""
    row_size = lit(_BYTES_PER_VALUE * (len(schema) + 1)).cast("long")
    for field in schema:
        if isinstance(field.dataType, StringType):
            row_size += coalesce(octet_length(field.name), lit(0))
        elif not isinstance(field.dataType, AtomicType):
            row_size += 2 * coalesce(octet_length(to_json(field.name)), lit(0))
    return coalesce(F.sum(row_size), lit(0))


def broadcast_if_within_limit(
    rows: DataFrame, size: int, limit: int | None = None
) -> DataFrame:
    """Add a broadcast hint to ``rows`` if ``size`` is within ``limit`` (default: ``BROADCAST_LIMIT_BYTES``)."""
    return (
        broadcast(rows)
        if size <= (BROADCAST_LIMIT_BYTES if limit is None else limit)
        else rows
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join and broadcast it if its measured size is within the broadcast limit.

    Larger inputs are shuffled. Because they are read from a checkpoint rather than directly from an
    aggregation, adaptive query execution (AQE) can split the join's skewed partitions.
    """
    materialized_df, metrics = materialize_and_measure(
        rows, size=size_in_bytes(rows.schema)
    )
    return broadcast_if_within_limit(materialized_df, metrics["size"])


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure, so none is left running in the background.
    """
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
