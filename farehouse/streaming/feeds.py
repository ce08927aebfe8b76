"""Replay stored data as a stream to test streaming jobs and checkpoint recovery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from farehouse.runtime import scratch_path
from farehouse.sources.deliveries import write_deliveries
from farehouse.sources.filesystem import FileSystem

WAVES = 3
WAVES_BEFORE_RESTART = 2


class Feed:
    """A simulated file source that moves files from ``pending`` to ``watched`` in batches called waves."""

    def __init__(self, spark: SparkSession):
        root = scratch_path(spark, "feed")
        self.pending = f"{root}/pending"
        self.watched = f"{root}/watched"
        self._files = FileSystem(spark, root)
        self._files.make_folder(self.watched)

    def release(self, wave: int) -> None:
        """Move one wave's files into the watched directory. A wave may be empty."""
        pending_path = f"{self.pending}/wave={wave}"
        if self._files.exists(pending_path):
            self._files.move(pending_path, f"{self.watched}/wave-{wave}")


def create_table_feed(rows: DataFrame, *hash_cols: str) -> tuple[Feed, DataFrame]:
    """Hash-partition ``rows`` into waves regardless of event time. Return the feed and the stream that reads it."""
    spark = rows.sparkSession
    feed = Feed(spark)
    rows.withColumn("wave", _assign_wave(*hash_cols)).write.partitionBy("wave").parquet(
        feed.pending
    )
    return feed, spark.readStream.schema(rows.schema).option(
        "recursiveFileLookup", "true"
    ).parquet(feed.watched)


def create_delivery_feed(lines_df: DataFrame) -> Feed:
    """Create a feed of complete CSV files from a DataFrame of their lines."""
    feed = Feed(lines_df.sparkSession)
    write_deliveries(
        lines_df.withColumn("wave", _assign_wave("file_name")),
        feed.pending,
        subfolders=["wave"],
    )
    return feed


def play_with_restart(
    writers: Sequence[DataStreamWriter], feeds: Sequence[Feed]
) -> None:
    """Run streaming queries over their feeds, stopping midway and restarting from their checkpoints."""
    for waves in (range(WAVES_BEFORE_RESTART), range(WAVES_BEFORE_RESTART, WAVES)):
        queries = []
        try:
            for writer in writers:
                queries.append(writer.start())
            for wave in waves:
                for feed in feeds:
                    feed.release(wave)
                for query in queries:
                    query.processAllAvailable()
        finally:
            for query in queries:
                query.stop()


def _assign_wave(*columns: str) -> Column:
    return pmod(xxhash64(*columns), lit(WAVES))
