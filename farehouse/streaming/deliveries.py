"""End-to-end streaming ETL that loads files as they arrive in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from farehouse.plans.etl import run_etl_per_file
from farehouse.runs import DEFAULT_POLICY, Policy, Run
from farehouse.sources.deliveries import (
    Deliveries,
    UnreadableDeliveryError,
    list_hidden_deliveries,
    stream_csv_lines,
)
from farehouse.sources.warehouse import Warehouse
from farehouse.streaming.sinks import foreach_batch


def load_arriving_files(
    warehouse: Warehouse,
    input_dir: str,
    checkpoint: str,
    policy: Policy = DEFAULT_POLICY,
) -> DataStreamWriter:
    """Process each file in ``input_dir`` once: validate, apply a per-file quality gate, load facts and update KPIs.

    Files must appear atomically, for example by being written elsewhere and then moved in. Spark can't
    stream files whose names start with ``_`` or ``.``, so the job fails and lists them rather than skip them.
    """
    if policy.multiline:
        raise UnreadableDeliveryError(
            "A stream reads one record per line; poll for mixed exports instead."
        )

    def check_no_hidden_files() -> None:
        if hidden := list_hidden_deliveries(warehouse.spark, input_dir):
            raise UnreadableDeliveryError(
                f"A stream can't read {', '.join(hidden)}; rename or ingest as a batch."
            )

    def process_batch(lines_df: DataFrame, batch_id: str) -> None:
        check_no_hidden_files()
        run_etl_per_file(warehouse, Deliveries(lines_df), Run(batch_id, policy=policy))

    check_no_hidden_files()
    return foreach_batch(
        stream_csv_lines(warehouse.spark, input_dir), checkpoint, process_batch
    )
