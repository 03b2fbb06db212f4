"""Command-line interface to set up, load, update and query a warehouse, and to run checks, reports and models."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from cupel import schemas
from cupel.incremental import deliveries
from cupel.job_list import discover_jobs, takes
from cupel.plans import run_log, setup
from cupel.plans.bronze import MAX_REJECTED_LINES, load_bronze
from cupel.plans.erasure import erase_customers
from cupel.plans.export import export_sales
from cupel.plans.freshness import find_stale_tables
from cupel.plans.full_load import full_load
from cupel.plans.inputs import open_inputs
from cupel.plans.layers import refresh_stale, refresh_wide_tables
from cupel.plans.run_log import LoadError
from cupel.quality.reports import CheckError
from cupel.session import start_session
from cupel.sources.extracts import ExtractPaths
from cupel.storage.files import Folder
from cupel.storage.scratch import clear_scratch
from cupel.storage.warehouse import AUDIT, DATA_LAYERS, Warehouse
from cupel.streaming.customers import LatestCustomers
from cupel.streaming.extracts import ExtractStreams
from cupel.streaming.landing import LandingZone, await_all
from cupel.streaming.sales import (
    SalesChangesStream,
    DailySalesStream,
    FactAppender,
    HourlyQualityStream,
)

STREAMS = {
    "extracts": ExtractStreams,
    "customers": LatestCustomers,
    "sales-changes": SalesChangesStream,
    "fact": FactAppender,
    "daily-sales": DailySalesStream,
    "hourly-quality": HourlyQualityStream,
}
MERGES = {
    "customers": deliveries.merge_customers,
    "products": deliveries.merge_products,
    "sales": deliveries.merge_sales,
    "sales-summary": deliveries.refresh_summary,
}

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a load failed, a check could not run or a table is missing."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "jobs":
        for name, job in sorted(discover_jobs().items()):
            print(
                f"{name}{'' if takes(job, 'source') else ' (snapshot only)'}: {job.__doc__.splitlines()[0]}"
            )
        return 0
    if options.command == "run":
        job = discover_jobs()[options.job]
        if options.warehouse and not takes(job, "source"):
            parser.error(f"{options.job} runs on a snapshot only")
        if options.cutoff and not takes(job, "cutoff"):
            parser.error(f"{options.job} takes no cutoff")
        if options.as_of and not takes(job, "source"):
            parser.error(f"{options.job} takes no day to report on")
    if options.command == "load" and options.layer in (None, "bronze"):
        if not options.source and set(dict(options.path)) != set(schemas.TABLES):
            parser.error("give --source, or a --path for every table")
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = start_session()
    try:
        options.run(spark, options)
    except (LoadError, CheckError, FileNotFoundError) as error:
        logger.error("%s", error)
        return 1
    finally:
        clear_scratch(spark)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cupel", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    name_args = argparse.ArgumentParser(add_help=False)
    name_args.add_argument(
        "--name",
        default="dwh",
        help="prefix of the layers' databases (default: %(default)s)",
    )
    warehouse_args = argparse.ArgumentParser(add_help=False, parents=[name_args])
    warehouse_args.add_argument(
        "--warehouse", required=True, help="folder that holds the tables"
    )
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output",
        help="new folder for the whole result as Parquet; otherwise its start is shown",
    )

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("init", _init, warehouse_args).add_argument(
        "--reset", action="store_true", help="first drop every table"
    )

    load_time_args = argparse.ArgumentParser(add_help=False, parents=[warehouse_args])
    load_time_args.add_argument(
        "--load-time",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="stamp of silver rows (default: now)",
    )

    load = add_command("load", _load, load_time_args)
    load.add_argument(
        "--layer",
        choices=DATA_LAYERS,
        help="load only this; silver and gold as far as they are stale",
    )
    load.add_argument(
        "--source", help="folder with one folder of CSV files per raw table"
    )
    load.add_argument(
        "--path",
        type=_parse_table_path,
        action="append",
        default=[],
        metavar="TABLE=PATH",
        help="a table's file or folder",
    )
    load.add_argument(
        "--max-rejected",
        type=int,
        default=MAX_REJECTED_LINES,
        help="bad lines tolerated per file",
    )
    load.add_argument(
        "--strict-dates", action="store_true", help="fail on an impossible sales date"
    )
    load.add_argument(
        "--loose-keys",
        action="store_true",
        help="link keys regardless of case and trailing spaces",
    )
    load.add_argument(
        "--restart",
        metavar="RUN_ID",
        help="resume a stopped run after its last finished raw table",
    )

    update = add_command("update", _update, load_time_args)
    update.add_argument(
        "--customers",
        required=True,
        help="Parquet file or folder with a full customer extract",
    )
    update.add_argument(
        "--changes", required=True, help="Parquet file or folder with sales changes"
    )

    erase = add_command("erase", _erase_customers, load_time_args)
    erase.add_argument(
        "--ids",
        required=True,
        help="Parquet file or folder with one column of customer ids",
    )
    erase.add_argument(
        "--loose-keys",
        action="store_true",
        help="give this if the warehouse was loaded with it",
    )

    add_command("stale", _list_stale_tables, warehouse_args)
    add_command("sql", _run_sql, warehouse_args, output_args).add_argument("query")
    add_command("export", _export, warehouse_args).add_argument(
        "--target", required=True, help="folder of the exports"
    )
    add_command("compact", _compact, warehouse_args)
    add_command("unused", _list_unused_folders, warehouse_args)

    merge = add_command("merge", _merge, warehouse_args)
    merge.add_argument("kind", choices=MERGES)
    merge.add_argument(
        "--input", required=True, help="Parquet file or folder with the raw rows"
    )
    merge.add_argument(
        "--batch",
        required=True,
        help="name of the delivery; merging it again changes nothing",
    )

    stream = add_command("stream", _run_stream, warehouse_args)
    stream.add_argument("stream", choices=STREAMS)
    stream.add_argument(
        "--landing", required=True, help="folder in which the files arrive"
    )
    stream.add_argument(
        "--files-per-batch", type=int, default=LandingZone.files_per_batch
    )
    stream.add_argument(
        "--poll-every",
        help='keep running and look for files this often, such as "1 minute"',
    )

    job = add_command("run", _run_job, name_args, output_args)
    job.add_argument("job", choices=sorted(discover_jobs()), metavar="JOB")
    source_group = job.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--warehouse",
        help="folder of a loaded warehouse, which keeps what the job stores",
    )
    source_group.add_argument(
        "--snapshot", help="folder with the raw tables as Parquet"
    )
    job.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        help="first day that a model does not learn from",
    )
    job.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="day to report on (default: that of the last load)",
    )
    subparsers.add_parser("jobs", help="List the jobs that can be run.")
    return parser


def _parse_table_path(argument: str) -> tuple[str, str]:
    table, _, path = argument.partition("=")
    if table not in schemas.TABLES or not path:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=PATH for one of {', '.join(schemas.TABLES)}"
        )
    return table, path


def _resolve_extract_paths(options: argparse.Namespace) -> ExtractPaths:
    if not options.path:
        return options.source
    return {table: f"{options.source}/{table}" for table in schemas.TABLES} | dict(
        options.path
    )


def _open_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.name)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(50, truncate=False)


def _init(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create the layers and recreate empty bronze and silver tables."""
    warehouse = _open_warehouse(spark, options)
    setup.create_layers(warehouse, options.reset)
    setup.create_tables(warehouse)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild all layers from CSV extracts and show the quality reports, or load one layer and show its log."""
    warehouse = _open_warehouse(spark, options)
    if options.layer:
        _load_layer(warehouse, options)
        return
    full_load(
        _resolve_extract_paths(options),
        warehouse,
        options.load_time,
        max_rejected=options.max_rejected,
        strict_dates=options.strict_dates,
        loose_keys=options.loose_keys,
        restart=options.restart,
    )
    for layer in ("bronze", "gold"):
        warehouse.table(AUDIT, f"{layer}_quality_report").read().show(
            50, truncate=False
        )


def _load_layer(warehouse: Warehouse, options: argparse.Namespace) -> None:
    setup.create_tables(warehouse, keep_existing=True)
    if options.layer == "bronze":
        load = load_bronze(
            warehouse,
            _resolve_extract_paths(options),
            options.max_rejected,
            options.restart,
        )
    else:
        load = refresh_stale(
            warehouse,
            options.layer,
            options.load_time,
            options.strict_dates,
            options.loose_keys,
        )
    outcomes = run_log.read_run_outcomes(warehouse, options.layer)
    outcomes.where(outcomes.run_id == load.run.id).show(50, truncate=False)
    load.raise_if_failed()
    if options.layer == "gold":
        refresh_wide_tables(warehouse)


def _update(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a customer extract and sales changes into silver and the star schema, preserving surrogate keys."""
    deliveries.update_star(
        _open_warehouse(spark, options),
        options.customers,
        options.changes,
        options.load_time,
    )


def _erase_customers(spark: SparkSession, options: argparse.Namespace) -> None:
    """Erase customers from all three layers and list the folders of old table versions that must still be deleted."""
    customer_ids = spark.read.parquet(options.ids)
    for folder in erase_customers(
        _open_warehouse(spark, options),
        customer_ids,
        options.load_time,
        options.loose_keys,
    ):
        print(folder)


def _list_stale_tables(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the silver and gold tables that are older than their upstream tables."""
    for table_id in find_stale_tables(_open_warehouse(spark, options)):
        print(".".join(table_id))


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL query on the warehouse's tables."""
    _open_warehouse(spark, options).publish()
    _write_or_show(spark.sql(options.query), options)


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the flat sales table as CSV, and show the control totals."""
    sales_flat = _open_warehouse(spark, options).table("gold", "sales_flat").read()
    export_sales(sales_flat, Folder(spark, options.target)).show(50, truncate=False)


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a batch of customers, product versions or sales changes."""
    MERGES[options.kind](
        _open_warehouse(spark, options), options.input, options.batch
    ).show(50, truncate=False)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the small files appended by streams and logs. Stop the streams first."""
    for table in _open_warehouse(spark, options).tables():
        table.compact()


def _list_unused_folders(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the folders of superseded table versions."""
    for table in _open_warehouse(spark, options).tables(dropped=True):
        for folder in table.unused_folders():
            print(folder)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Start or resume a stream from a landing folder."""
    landing = LandingZone(options.landing, options.files_per_batch, options.poll_every)
    await_all(STREAMS[options.stream](_open_warehouse(spark, options)).start(landing))


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one job on a loaded warehouse or a snapshot folder."""
    job_kwargs = {"cutoff": options.cutoff} if options.cutoff else {}
    source = options.snapshot or _open_warehouse(spark, options)
    if options.as_of:
        source = open_inputs(spark, source, options.as_of)
    _write_or_show(discover_jobs()[options.job](spark, source, **job_kwargs), options)
