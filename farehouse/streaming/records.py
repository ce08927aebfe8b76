"""Streaming jobs with unbounded per-record state.

A duplicate or join match may arrive arbitrarily late, so no watermark can evict their state. Start them
within ``use_rocksdb_state_store``: state is then kept in RocksDB rather than on the heap, and a micro-batch
looks up and checkpoints only its own keys. The jobs only append to their tables and never read them.
"""

from __future__ import annotations

from contextlib import AbstractContextManager
from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    isnull,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from farehouse.functions.dates import MICROS_PER_SECOND
from farehouse.runtime import session_settings
from farehouse.schemas import TIMESTAMP, LONG, STAGED_FIELDS, Field, TableSpec
from farehouse.sources.tables import Table
from farehouse.streaming.sinks import foreach_batch

SOURCE_RECORDS = TableSpec(
    "source_records", (*STAGED_FIELDS, Field("copies", LONG)), key=("id",)
)

CORRECTION_MATCHES = TableSpec(
    "correction_matches",
    (
        Field("correction_id", LONG),
        Field("id", LONG),
        Field("quarantine_timestamp", TIMESTAMP),
        Field("corrected_at", TIMESTAMP),
        Field("wait_seconds", LONG),
    ),
    key=("correction_id",),
)


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use the RocksDB state store for streams started in this context, with at most two partitions per core."""
    partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        2 * spark.sparkContext.defaultParallelism,
    )
    prefix = "spark.sql.streaming.stateStore"
    settings = {
        f"{prefix}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{prefix}.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
    }
    return session_settings(spark, settings)


def deduplicate_staged_rows(
    staged_df: DataFrame, table: Table, checkpoint: str
) -> DataStreamWriter:
    """Append a new version of each incoming source record to ``table``: its lowest-ID row and ``copies`` so far.

    Rows with a null file name or row number are distinct records. ``get_latest_source_records`` reads the
    table without the superseded versions, and ``compact_source_records`` removes them.
    """
    deduped_df = _group_by_source_record(staged_df).agg(
        min_by(struct("*"), "id").alias("first"), count("*").alias("copies")
    )
    return foreach_batch(
        deduped_df.select("first.*", "copies"),
        checkpoint,
        table.replace_load,
        mode="update",
    )


def get_latest_source_records(table: Table) -> DataFrame:
    """Return the latest version of each source record, identified by the highest ``copies`` count."""
    return (
        _group_by_source_record(table.read())
        .agg(max_by(struct("*"), "copies").alias("latest"))
        .select("latest.*")
    )


def compact_source_records(table: Table) -> None:
    """Overwrite the table with each record's latest version. Run periodically, while the stream is stopped."""
    table.overwrite(get_latest_source_records(table))


def match_corrections(
    quarantined_df: DataFrame,
    corrections_df: DataFrame,
    table: Table,
    checkpoint: str,
    max_delay: timedelta = timedelta(days=14),
    num_salts: int = 4,
) -> DataStreamWriter:
    """Append each correction made within ``max_delay`` after its row was quarantined to ``table``, exactly once.

    Either side of the stream-stream join may arrive first. To limit skew, each ID's corrections are spread
    over ``num_salts`` salt buckets, and its quarantine timestamp is replicated to every bucket.
    """
    delay_micros = unix_micros("corrected_at") - unix_micros("quarantine_timestamp")
    salted_df = quarantined_df.select(
        "id", "quarantine_timestamp", explode(lit(list(range(num_salts)))).alias("salt")
    )
    matched_df = (
        corrections_df.select("correction_id", "id", "corrected_at")
        .dropna()
        .dropDuplicates(["correction_id"])
        .withColumn("salt", pmod(F.hash("correction_id"), lit(num_salts)))
        .join(salted_df.dropna(), ["id", "salt"])
        .filter(delay_micros.between(0, max_delay // timedelta(microseconds=1)))
        .withColumn("wait_seconds", floor(delay_micros / MICROS_PER_SECOND))
    )
    return foreach_batch(matched_df, checkpoint, table.replace_load)


def _group_by_source_record(df: DataFrame) -> GroupedData:
    fallback_key = when(isnull("file_name") | isnull("source_row_number"), col("id"))
    return df.groupBy("file_name", "source_row_number", fallback_key)
