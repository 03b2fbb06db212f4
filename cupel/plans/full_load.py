"""End-to-end warehouse load: ingest the extracts into bronze, build silver and gold, and run the quality reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from cupel import schemas
from cupel.layer import Layer
from cupel.plans import gold, setup
from cupel.plans.bronze import MAX_REJECTED_LINES, load_bronze
from cupel.plans.layers import refresh_wide_tables
from cupel.plans.silver import load_silver, with_normalized_keys
from cupel.quality import reports
from cupel.session import run_concurrently, run_steps
from cupel.sources.extracts import ExtractPaths
from cupel.storage.warehouse import Warehouse


def full_load(
    source: ExtractPaths,
    warehouse: Warehouse,
    load_time: datetime | None = None,
    *,
    max_rejected: int | None = MAX_REJECTED_LINES,
    strict_dates: bool = False,
    loose_keys: bool = False,
    restart: str | None = None,
) -> DataFrame:
    """Rebuild every layer from the CSV extracts, and return the flat sales table.

    If a table fails to load, the failure is logged, downstream layers are left unchanged and ``LoadError`` is raised.
    Pass its run id as ``restart`` once the source is fixed. Quality findings are stored and do not block the load;
    a check that cannot run raises ``CheckError`` after all other work finishes. Each table is committed atomically,
    so an interrupted run can be restarted or simply rerun.

    With ``loose_keys``, silver's string keys are uppercased and stripped of trailing spaces, so the sources
    join as they would in a database that ignores case and trailing spaces.
    """
    load_time = load_time or datetime.now()
    setup.create_layers(warehouse)
    setup.create_tables(warehouse, keep_existing=True)

    bronze_result = load_bronze(warehouse, source, max_rejected, restart)
    bronze_result.raise_if_failed()
    bronze = warehouse.layer("bronze")
    raw = with_normalized_keys(bronze) if loose_keys else bronze
    load_silver(
        warehouse, load_time, raw, strict_dates, bronze_result.run
    ).raise_if_failed()
    silver = warehouse.layer("silver")
    flat_table = warehouse.table("gold", "sales_flat")

    def check_bronze() -> None:
        reports.run_bronze_report(warehouse, bronze, silver, load_time.date())

    def build_gold() -> None:
        gold.publish_star(
            warehouse, silver, bronze_result.run, wanted=schemas.KEYED_TABLES
        ).raise_if_failed()
        run_steps(warehouse.spark, lambda: refresh_wide_tables(warehouse), check_gold)

    def check_gold() -> None:
        reports.run_gold_report(
            warehouse,
            silver,
            lambda: gold.filter_star_to_orphans(gold.read_star(warehouse)),
        )

    run_steps(warehouse.spark, build_gold, check_bronze)
    return flat_table.read()


def load_typed_tables(warehouse: Warehouse, raw: Layer, load_time: datetime) -> None:
    """Write already typed raw tables to bronze, then build silver and the star schema from them."""
    run_concurrently(
        warehouse.spark,
        lambda name: warehouse.table("bronze", name).replace(raw[name]),
        schemas.TABLES,
    )
    load_silver(warehouse, load_time).raise_if_failed()
    gold.publish_star(warehouse).raise_if_failed()
