"""Load, repair and query a warehouse of airline fare records."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from farehouse.catalog import discover_queries
from farehouse.operators.keys import KeyConflictError
from farehouse.operators.quality import QualityGateError
from farehouse.plans import batches, etl, ingest, kpis, load, repairs, setup, validate
from farehouse.plans.database import export_kpis, run_database_etl
from farehouse.plans.lookups import LookupTable, cluster_tables
from farehouse.runs import DEFAULT_POLICY, MIXED_EXPORTS_POLICY, Policy, Run
from farehouse.session import build_session
from farehouse.sources.clustered import LAYOUTS
from farehouse.sources.database import Database
from farehouse.sources.datasets import TABLES
from farehouse.sources.deliveries import UnreadableDeliveryError, scan_csv
from farehouse.sources.tables import Table
from farehouse.sources.warehouse import Warehouse
from farehouse.streaming.deliveries import load_arriving_files

Job = Callable[[Warehouse, Run, argparse.Namespace], object]

_INGEST_MODES = {
    "all": ingest.ingest_csv,
    "strict": ingest.ingest_strict,
    "new-files": ingest.ingest_new_files,
}
_LOAD_MODES = {
    "new": load.load_new_facts,
    "merge": load.merge_facts,
    "replace": load.replace_facts,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. Return 1 on a quality gate failure, key conflict, unreadable file or out-of-order stage."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("farehouse").setLevel(logging.INFO)
    if args.command == "queries":
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0

    spark = spark or build_session(f"farehouse {args.command}")
    try:
        if args.command == "query":
            result = discover_queries()[args.name](spark, args.dataset)
        elif args.command == "database-etl":
            databases = Database(spark, args.staging_url), Database(
                spark, args.analytics_url
            )
            result = run_database_etl(*databases, _create_run(args), args.include_held)
        else:
            result = args.job(Warehouse(spark, args.warehouse), _create_run(args), args)
    except (
        QualityGateError,
        KeyConflictError,
        batches.StageOrderError,
        UnreadableDeliveryError,
    ) as error:
        print(error, file=sys.stderr)
        return 1
    if isinstance(result, DataFrame):
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(args.rows, truncate=60)
    return 0


def _create_run(args: argparse.Namespace) -> Run:
    run_time = args.run_time or datetime.now(UTC)
    policy = Policy(
        max_invalid_pct=args.max_invalid_pct,
        peak_seasons=tuple(args.peak_season or DEFAULT_POLICY.peak_seasons),
        top_route_count=args.top_routes,
        time_format=args.time_format
        or (MIXED_EXPORTS_POLICY.time_format if args.mixed else None),
        multiline=args.mixed,
    )
    return Run(
        args.batch_id or f"{args.command}-{run_time:%Y%m%dT%H%M%S}", run_time, policy
    )


def _get_table(warehouse: Warehouse, name: str) -> Table:
    if name not in warehouse.tables:
        raise SystemExit(
            f"There is no table {name!r}. Choose from: {', '.join(warehouse.tables)}."
        )
    return warehouse.tables[name]


def _init(warehouse: Warehouse, run: Run, args: argparse.Namespace) -> None:
    """Create the seven tables if they don't exist."""
    setup.init_staging_tables(warehouse.spark, warehouse.location)
    setup.init_analytics_tables(warehouse.spark, warehouse.location)


def _attach(warehouse: Warehouse, run: Run, args: argparse.Namespace) -> None:
    """Add existing Parquet data to a table without copying it."""
    _get_table(warehouse, args.table).attach(args.path, args.batch_id)


def _etl(warehouse: Warehouse, run: Run, args: argparse.Namespace) -> DataFrame:
    """Run the full ETL pipeline from CSV files to the fact and KPI tables."""
    if args.per_file:
        return etl.run_etl_per_file(
            warehouse, scan_csv(warehouse.spark, args.path, args.mixed), run
        )
    etl.run_etl(warehouse, args.path, run, resume=args.resume)
    return warehouse.validation_summaries.read(run.batch_id)


def _ingest(warehouse: Warehouse, run: Run, args: argparse.Namespace) -> object:
    """Ingest CSV files into staging."""
    result = _INGEST_MODES[args.mode](warehouse, args.path, run)
    batches.register_empty_batch(warehouse, run.batch_id)
    return result


def _validate(warehouse: Warehouse, run: Run, args: argparse.Namespace) -> DataFrame:
    """Move the invalid rows of a staged batch to quarantine and apply the quality gate."""
    validate.validate_batch(warehouse, run)
    return warehouse.rule_hits.read(run.batch_id)


def _load(warehouse: Warehouse, run: Run, args: argparse.Namespace) -> None:
    """Load valid staged rows into the fact table and update the KPI tables."""
    if args.mode == "batch":
        load.load_batch(warehouse, run)
    else:
        _LOAD_MODES[args.mode](warehouse, run, args.include_held)
    if args.mode == "merge":
        kpis.refresh_kpis(warehouse, run)


def _refresh_kpis(warehouse: Warehouse, run: Run, args: argparse.Namespace) -> None:
    """Recompute the four KPI tables from the fact table."""
    kpis.refresh_kpis(warehouse, run, prune=args.prune)


def _apply_corrections(
    warehouse: Warehouse, run: Run, args: argparse.Namespace
) -> DataFrame:
    """Apply a Parquet table of corrections to quarantine and release the rows that become valid."""
    corrections_df = warehouse.spark.read.schema(
        TABLES["fare_corrections"].schema
    ).parquet(args.path)
    return repairs.reprocess_corrections(warehouse, corrections_df, run)


def _rollback(warehouse: Warehouse, run: Run, args: argparse.Namespace) -> None:
    """Delete a batch from the fact and quarantine tables, and put its staged rows on hold."""
    repairs.rollback_batch(warehouse, args.batch, run)


def _remove_reloaded_facts(
    warehouse: Warehouse, run: Run, args: argparse.Namespace
) -> DataFrame:
    """Deduplicate facts that were reloaded by a later batch."""
    return repairs.deduplicate_facts(warehouse, run)


def _compact(warehouse: Warehouse, run: Run, args: argparse.Namespace) -> None:
    """Compact the small loads in every table and list unreferenced directories."""
    batches.compact_tables(warehouse)
    kpis.fact_totals(warehouse)
    for table in warehouse.tables.values():
        for folder in table.unused_folders():
            print(folder)


def _optimize_layout(warehouse: Warehouse, run: Run, args: argparse.Namespace) -> None:
    """Cluster facts, staging and quarantine for lookups by month and route, and keep later loads clustered."""
    cluster_tables(warehouse)


def _export_lookup_tables(
    warehouse: Warehouse, run: Run, args: argparse.Namespace
) -> None:
    """Copy facts, staging and quarantine to a new directory, optimized for lookups by month and route."""
    for layout in LAYOUTS:
        LookupTable.build(warehouse.table(layout.spec).read(), args.path, layout)


def _export_kpis(warehouse: Warehouse, run: Run, args: argparse.Namespace) -> None:
    """Export the four KPI tables to the SQL database at a JDBC URL."""
    export_kpis(warehouse, Database(warehouse.spark, args.url))


def _watch(warehouse: Warehouse, run: Run, args: argparse.Namespace) -> None:
    """Load CSV files as they arrive in a directory."""
    writer = load_arriving_files(warehouse, args.path, args.checkpoint, run.policy)
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    writer.trigger(**trigger).start().awaitTermination()


def _show(warehouse: Warehouse, run: Run, args: argparse.Namespace) -> DataFrame:
    """Show or export a table."""
    return _get_table(warehouse, args.table).read(args.batch_id)


def _build_parser() -> argparse.ArgumentParser:
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    output.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to show"
    )

    run = argparse.ArgumentParser(add_help=False)
    run.add_argument(
        "--batch-id", help="names the batch; giving the same one again replays it"
    )
    run.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="the time to stamp rows with; by default now",
    )
    run.add_argument(
        "--max-invalid-pct",
        type=Decimal,
        default=DEFAULT_POLICY.max_invalid_pct,
        help="the gate's limit",
    )
    run.add_argument(
        "--peak-season",
        action="append",
        help="a season that counts as peak; may be repeated",
    )
    run.add_argument(
        "--top-routes",
        type=int,
        default=DEFAULT_POLICY.top_route_count,
        help="how many routes to rank",
    )
    run.add_argument(
        "--time-format",
        action="append",
        help="a Spark datetime pattern for CSV times; may be repeated",
    )
    run.add_argument(
        "--mixed",
        action="store_true",
        help="accept quoted line breaks, any line end and common times",
    )
    held_kwargs = {
        "action": "store_true",
        "help": "also load the rows that failed a gate or were rolled back",
    }

    parser = argparse.ArgumentParser(prog="farehouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(name: str, job: Job, *arguments: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__, parents=[run, output]
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("warehouse", help="the folder that holds the tables")
        for argument in arguments:
            subparser.add_argument(argument)
        return subparser

    add_command("init", _init)
    add_command("attach", _attach, "table", "path")
    etl_modes = add_command("etl", _etl, "path").add_mutually_exclusive_group()
    etl_modes.add_argument(
        "--per-file", action="store_true", help="gate each file on its own"
    )
    etl_modes.add_argument(
        "--resume",
        action="store_true",
        help="skip the stages that a stopped run finished",
    )
    add_command("ingest", _ingest, "path").add_argument(
        "--mode", choices=_INGEST_MODES, default="all"
    )
    add_command("validate", _validate)
    load_parser = add_command("load", _load)
    load_parser.add_argument("--mode", choices=["batch", *_LOAD_MODES], default="batch")
    load_parser.add_argument("--include-held", **held_kwargs)
    add_command("refresh-kpis", _refresh_kpis).add_argument(
        "--prune", action="store_true", help="also delete outdated keys"
    )
    add_command("correct", _apply_corrections, "path")
    add_command("rollback", _rollback, "batch")
    add_command("remove-reloads", _remove_reloaded_facts)
    add_command("compact", _compact)
    add_command("lay-out", _optimize_layout)
    add_command("lookups", _export_lookup_tables, "path")
    add_command("export-kpis", _export_kpis, "url")
    add_command("watch", _watch, "path", "checkpoint").add_argument(
        "--every",
        help="keep polling at this interval, such as '5 minutes'; by default stop when caught up",
    )
    add_command("show", _show, "table")

    description = "Take the rows staged in one SQL database to the facts and KPI tables of another."
    database_parser = subparsers.add_parser(
        "database-etl", help=description, description=description, parents=[run]
    )
    database_parser.add_argument("staging_url")
    database_parser.add_argument("analytics_url")
    database_parser.add_argument("--include-held", **held_kwargs)

    subparsers.add_parser("queries", help="List the named queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a named query on a dataset.", parents=[output]
    )
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument("dataset", help="a folder of NAME.parquet tables")
    return parser
