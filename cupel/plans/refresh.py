"""Full refresh of a layer, shared by bronze, silver and gold.

The tables are independent, so their writes are staged concurrently. They are committed in load order until the
first failure; the failed table and all later ones are left unchanged. Each commit records its run, so an
interrupted run can determine which tables it has already committed.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Collection, Sequence
from dataclasses import replace

from cupel.plans import run_log
from cupel.plans.run_log import RowCounts, LayerLoadResult, LoadRun, TableLoadResult
from cupel.session import run_concurrently
from cupel.storage.table import StagedWrite, Table, commit_atomically
from cupel.storage.warehouse import Warehouse

PrepareDraft = Callable[[str, Table], tuple[StagedWrite, RowCounts]]

logger = logging.getLogger(__name__)


def refresh_layer(
    warehouse: Warehouse,
    layer: str,
    table_names: Sequence[str],
    stage_table: PrepareDraft,
    run: LoadRun,
    tables_to_keep: Collection[str] = (),
    all_or_nothing: bool = False,
    before_commits: Callable[[], object] = lambda: None,
) -> LayerLoadResult:
    """Overwrite the given tables, except ``tables_to_keep``, with the data staged by ``stage_table``.

    Staging failures are logged and returned in the result instead of being raised. With ``all_or_nothing``, either
    all tables are committed atomically or none are.
    """
    layer_start = time.perf_counter()
    tables = {name: warehouse.table(layer, name) for name in table_names}

    def try_stage_table(name: str) -> tuple[TableLoadResult, StagedWrite | None]:
        if name in tables_to_keep:
            return TableLoadResult(name, "kept"), None
        start_offset = time.perf_counter() - layer_start
        try:
            staged_write, counts = stage_table(name, tables[name])
        except Exception as error:
            logger.warning("%s.%s cannot be loaded: %s", layer, name, error)
            return (
                TableLoadResult(
                    name,
                    "failed",
                    RowCounts(),
                    start_offset,
                    time.perf_counter() - layer_start,
                    error,
                ),
                None,
            )
        counts = replace(
            counts, rows_out=staged_write.rows, rows_stored=staged_write.rows
        )
        return (
            TableLoadResult(
                name, "loaded", counts, start_offset, time.perf_counter() - layer_start
            ),
            staged_write,
        )

    def with_existing_row_count(result: TableLoadResult) -> TableLoadResult:
        table = tables[result.table]
        return replace(
            result,
            counts=RowCounts(rows_stored=table.read().count() if table.exists() else 0),
        )

    attempts = run_concurrently(warehouse.spark, try_stage_table, table_names)
    before_commits()
    first_failure_index = next(
        (index for index, (result, _) in enumerate(attempts) if result.error), None
    )
    table_results, staged_writes = [], {}
    for index, (result, staged_write) in enumerate(attempts):
        should_skip = first_failure_index not in (None, index) and (
            all_or_nothing or index > first_failure_index
        )
        if should_skip and result.status != "kept":
            result = replace(result, status="skipped", error=None)
        if staged_write and should_skip:
            staged_write.discard()
        elif staged_write:
            staged_writes[tables[result.table]] = staged_write.holding(run.batch)
        table_results.append(
            result if result.status == "loaded" else with_existing_row_count(result)
        )
    if all_or_nothing and staged_writes:
        commit_atomically(staged_writes)
    else:
        for table, staged_write in staged_writes.items():
            table.commit(staged_write)

    layer_result = LayerLoadResult(run, layer, table_results)
    run_log.record(warehouse, layer_result)
    return layer_result
