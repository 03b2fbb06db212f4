"""Streaming recovery tests: each stream is interrupted during a micro-batch, then restarted with more input files.

The final output must match the result of a batch job over all rows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from cupel import schemas
from cupel.plans import bronze
from cupel.plans.silver import clean_customers, clean_sales
from cupel.sql_definitions import build_statement
from cupel.streaming.customers import LatestCustomers
from cupel.streaming.extracts import ExtractStreams
from cupel.streaming.landing import LandingZone, await_all
from cupel.streaming.sales import (
    SalesChangesStream,
    DailySalesStream,
    HourlyQualityStream,
)
from tests.odd_snapshot import generate_edge_case_tables
from tests.support import (
    SNAPSHOT_TABLES,
    assert_same_result,
    to_multiset,
    raw,
    stopping_after,
    write_files,
    write_parquet,
)

FEED_TABLE = "crm_sales_feed"
TABLES = generate_edge_case_tables()


def run_until_stopped(stream, landing, commits):
    with stopping_after(commits), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        await_all(stream.start(landing))


def run_with_restart(stream, landing_dir, table_name, commits=2):
    """Stream a table's shuffled rows from three files, with one interruption and restart, and return the output.

    The first commit usually creates the empty target table.
    """
    rows = Random(0).sample(TABLES[table_name], len(TABLES[table_name]))
    landing = LandingZone(str(landing_dir), files_per_batch=1)
    for file_index in range(3):
        if file_index == 2:
            run_until_stopped(stream, landing, commits)
        write_parquet(
            landing_dir / f"{file_index}.parquet",
            rows[file_index::3],
            SNAPSHOT_TABLES[table_name],
        )
    await_all(stream.start(landing))
    return stream.read()


def test_each_change_is_stored_exactly_once(spark, warehouse, tmp_path):
    actual_df = run_with_restart(SalesChangesStream(warehouse), tmp_path, FEED_TABLE)
    assert to_multiset(actual_df) == to_multiset(
        clean_sales(raw(spark, FEED_TABLE, list(set(TABLES[FEED_TABLE]))))
    )


def test_deduplicates_changes_across_files_in_one_batch(warehouse, tmp_path):
    for file_name in ("sent", "sent again"):
        write_parquet(
            tmp_path / file_name, TABLES[FEED_TABLE], SNAPSHOT_TABLES[FEED_TABLE]
        )
    stream = SalesChangesStream(warehouse)
    await_all(stream.start(LandingZone(str(tmp_path))))
    assert stream.read().count() == len(set(TABLES[FEED_TABLE]))


def test_polling_stream_ingests_new_files_while_running(warehouse, tmp_path):
    stream = SalesChangesStream(warehouse)
    query = stream.start(LandingZone(str(tmp_path), poll_every="100 milliseconds"))
    try:
        write_parquet(
            tmp_path / "_arriving", TABLES[FEED_TABLE], SNAPSHOT_TABLES[FEED_TABLE]
        )
        (tmp_path / "_arriving").rename(tmp_path / "whole.parquet")
        # Wait twice: the first call may return after a poll that started before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert stream.read().count() == len(set(TABLES[FEED_TABLE]))


def test_keeps_latest_customer_record_regardless_of_arrival_order(
    spark, warehouse, tmp_path
):
    records = TABLES[schemas.CUSTOMERS]
    counts = Counter(record[0] for record in records)
    expected = [
        (*row, counts[row.cst_id])
        for row in clean_customers(raw(spark, schemas.CUSTOMERS, records)).collect()
    ]
    assert to_multiset(
        run_with_restart(LatestCustomers(warehouse), tmp_path, schemas.CUSTOMERS)
    ) == to_multiset(expected)


def test_daily_totals_retract_updated_and_deleted_lines(warehouse, tmp_path, odd_dir):
    totals_df = run_with_restart(
        DailySalesStream(warehouse), tmp_path, FEED_TABLE, commits=3
    )
    expected_sql = f"""
        SELECT sls_order_dt AS order_date, count(*) AS line_count,
            coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount, coalesce(sum(sls_quantity), 0)::BIGINT AS quantity
        FROM ({build_statement("merge_sales_changes")}) WHERE change_id IS NOT NULL GROUP BY ALL
    """
    assert_same_result(totals_df, odd_dir, expected_sql)


def test_daily_totals_handle_hot_key_without_python_state_operator(
    spark, warehouse, tmp_path
):
    def make_change(change_id, day, operation, order, amount):
        return (
            change_id,
            datetime(2025, 1, day),
            operation,
            order,
            "P",
            1,
            20240100 + day,
            0,
            0,
            amount,
            1,
            amount,
        )

    hot_key_changes = [
        make_change(change_id, 2, "U", "busy", change_id)
        for change_id in range(1, 2001)
    ]
    batches = [
        [
            *hot_key_changes,
            make_change(3000, 5, "D", "gone", None),
            make_change(3001, 1, "I", "moved", 7),
        ],
        [
            *hot_key_changes,
            make_change(3002, 4, "U", "gone", 9),
            make_change(3003, 3, "U", "moved", 8),
        ],
    ]
    stream = DailySalesStream(warehouse)
    for batch_number, rows in enumerate(batches):
        write_parquet(
            tmp_path / f"{batch_number}.parquet", rows, SNAPSHOT_TABLES[FEED_TABLE]
        )
        query = stream.start(LandingZone(str(tmp_path)))
        await_all(query)
    assert to_multiset(stream.read()) == to_multiset(
        [(date(2024, 1, 2), 1, 2000, 1), (date(2024, 1, 3), 1, 8, 1)]
    )
    assert [
        operator.operatorName for operator in query.lastProgress.stateOperators
    ] == ["stateStoreSave"]


def test_hourly_metrics_count_late_and_duplicate_changes_once_by_event_time(
    warehouse, tmp_path
):
    flags_by_hour = defaultdict(list)
    for (
        _,
        changed_at,
        operation,
        *_,
        order_dt,
        ship_dt,
        due_dt,
        amount,
        quantity,
        price,
    ) in set(TABLES[FEED_TABLE]):
        if operation in "IU":
            bad_measures = (
                any((value or 0) <= 0 for value in (amount, quantity, price))
                or amount != quantity * price
            )
            bad_date = order_dt is not None and not 10**7 <= order_dt < 10**8
            bad_date_order = order_dt is not None and any(
                dt is not None and dt < order_dt for dt in (ship_dt, due_dt)
            )
            flags_by_hour[changed_at.replace(minute=0, second=0, microsecond=0)].append(
                (bad_measures, bad_date, bad_date_order)
            )
    expected = [
        (hour, len(flags), *map(sum, zip(*flags)), sum(map(any, flags)) / len(flags))
        for hour, flags in flags_by_hour.items()
    ]
    assert to_multiset(
        run_with_restart(
            HourlyQualityStream(warehouse), tmp_path, FEED_TABLE, commits=3
        )
    ) == to_multiset(expected)


def test_each_extract_file_is_loaded_or_rejected_exactly_once(warehouse, tmp_path):
    # All CSV lines, including the malformed ones, are synthetic.
    streams = ExtractStreams(warehouse, max_rejected=1)
    landing = LandingZone(str(tmp_path), files_per_batch=1)
    await_all(streams.start(landing))
    write_files(tmp_path, {"erp_loc_a101/a.csv": "cid,cntry\nK1,DE\nK1,DE\nbad\n"})
    run_until_stopped(streams, landing, commits=1)
    write_files(
        tmp_path,
        {
            "erp_loc_a101/_b.csv": "cid,cntry\nK2,US\nbad\n\n",
            "crm_cust_info/.c.csv": "header\n",
        },
    )
    await_all(streams.start(landing))

    assert to_multiset(streams.read()) == to_multiset(
        [
            ("erp_loc_a101/a.csv", "erp_loc_a101", "loaded", 2, 1),
            ("erp_loc_a101/_b.csv", "erp_loc_a101", "refused", 0, 2),
            ("crm_cust_info/.c.csv", "crm_cust_info", "loaded", 0, 0),
        ]
    )
    assert to_multiset(warehouse.layer("bronze").locations) == to_multiset(
        [("K1", "DE")] * 2
    )
    assert to_multiset(
        bronze.read_quarantined_lines(warehouse).select("line_text")
    ) == to_multiset([("bad",), ("bad",), ("",)])
