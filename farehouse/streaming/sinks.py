"""Streaming sinks for warehouse tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from farehouse.sources.tables import Table


def foreach_batch(
    stream_df: DataFrame,
    checkpoint: str,
    write_fn: Callable[[DataFrame, str], object],
    mode: str = "append",
) -> DataStreamWriter:
    """Pass each micro-batch to ``write_fn`` with a unique load ID.

    A micro-batch replayed after a restart gets the same ID, so ``write_fn`` can be idempotent.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_fn(batch_df, f"stream-{query_id[:8]}-{batch_id}")

    return (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )


def upsert_aggregates(
    aggregates_df: DataFrame, table: Table, checkpoint: str
) -> DataStreamWriter:
    """Upsert the updated rows of a streaming aggregation into ``table`` by its key.

    The rows contain totals rather than increments, so the upsert is idempotent.
    """
    return foreach_batch(aggregates_df, checkpoint, table.merge, mode="update")
