"""Tests for loading CSV extracts into the bronze layer. All data, including malformed lines, is synthetic."""

from __future__ import annotations

import gzip
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cupel import schemas
from cupel.plans import bronze, run_log
from cupel.plans.run_log import LoadError
from tests.support import (
    Stopped,
    to_multiset,
    raw,
    settings,
    stopping_after,
    write_files,
)

VALID_PRODUCT_LINES = {
    '007,K,"Tent" ,-0,M ,2024-02-29,': (
        7,
        "K",
        '"Tent" ',
        0,
        "M ",
        date(2024, 2, 29),
        None,
    ),
    ",,,,,,": (None,) * 7,
    f"1,a\rb,{'𝒜' * 50},-2147483648,,,": (
        1,
        "a\rb",
        "𝒜" * 50,
        -(2**31),
        None,
        None,
        None,
    ),
}
INVALID_PRODUCT_LINES = {
    "": "field_count",
    '1,K,"Tent, red",5,M,,': "field_count",
    "+1,K,Tent,5,M,,": "bad_value",
    "1,K,Tent, 5,M,,": "bad_value",
    "1,K,Tent,2147483648,M,,": "bad_value",
    "1,K,Tent,5,M,2023-02-29,": "bad_value",
    "1,K,Tent,5,far too long,2023-2-1,": "bad_value",
    "1,K,Tent,5,M          ,,": "too_long",
}


def get_table_statuses(load_result):
    return [table.status for table in load_result.tables]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_loads_valid_lines_and_quarantines_invalid_lines_with_first_error(
    warehouse, tmp_path, line_end
):
    text = line_end.join(
        ["header", *VALID_PRODUCT_LINES, *INVALID_PRODUCT_LINES, *VALID_PRODUCT_LINES]
    )
    source_dir = write_files(
        tmp_path,
        {
            "crm_prd_info/a.csv": text,
            "crm_prd_info/b.csv": "header\n",
            "other/c.csv": "x",
        },
    )
    load_result = bronze.load_bronze(warehouse, source_dir)

    assert to_multiset(warehouse.layer("bronze").products) == to_multiset(
        list(VALID_PRODUCT_LINES.values()) * 2
    )
    assert to_multiset(
        bronze.read_quarantined_lines(warehouse).drop("batch")
    ) == to_multiset(
        [
            ("crm_prd_info", "crm_prd_info/a.csv", *rejected)
            for rejected in INVALID_PRODUCT_LINES.items()
        ]
    )
    report = to_multiset(
        bronze.build_load_report(warehouse, load_result)
        .where("seconds >= 0")
        .drop("seconds")
    )
    assert {
        ("crm_prd_info", "crm", "loaded", 6, 8),
        ("erp_loc_a101", "erp", "loaded", 0, 0),
    } < set(report)
    assert to_multiset(
        bronze.find_row_count_mismatches(warehouse, source_dir)
    ) == to_multiset([("crm_prd_info", 2, 14, 6)])


def test_skips_only_first_line_of_each_file_regardless_of_input_splits(
    spark, warehouse, tmp_path
):
    rows = [(f"K{i % 700}", "DE") for i in range(2000)]
    text = "".join(f"{key},{country}\n" for key, country in rows)
    files = {
        "erp_loc_a101/large.csv": text,
        "erp_loc_a101/day 2/a+%41.csv": "\nK,US\n",
        "erp_loc_a101/empty.csv": "",
    }
    source_dir = write_files(tmp_path / "odd %20 folder", files)
    with gzip.open(f"{source_dir}/erp_loc_a101/packed.csv.gz", "wt") as gzip_file:
        gzip_file.write("cid,cntry\ncid,cntry\n")
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        loaded_df = bronze.load_table(warehouse, source_dir, schemas.LOCATIONS)
    assert to_multiset(loaded_df) == to_multiset(
        [*rows[1:], ("K", "US"), ("cid", "cntry")]
    )


def test_failed_load_preserves_existing_rows_and_restarts_at_failed_table(
    spark, warehouse, tmp_path
):
    warehouse.table("bronze", schemas.LOCATIONS).replace(
        raw(spark, schemas.LOCATIONS, [("old", "DE")])
    )
    files = {
        "crm_cust_info/a.csv": "header\n1,K1,,,,,\n" + "bad\n" * 10,
        "erp_cust_az12/a.csv": "header\nK1,,F\n" + "bad\n" * 11,
        "erp_loc_a101/a.csv": "header\nnew,US\n",
    }
    failed_load = bronze.load_bronze(warehouse, write_files(tmp_path, files))
    assert get_table_statuses(failed_load) == ["loaded"] * 3 + [
        "failed",
        "skipped",
        "skipped",
    ]
    assert to_multiset(warehouse.layer("bronze").locations) == to_multiset(
        [("old", "DE")]
    )
    with pytest.raises(LoadError, match="erp_cust_az12/a.csv has 11 rejected lines"):
        failed_load.raise_if_failed()
    failures_df = run_log.read(warehouse).where(
        "status = 'failed' AND error_class = 'TooManyRejectedLines'"
    )
    assert to_multiset(failures_df.select("scope", "source_system")) == to_multiset(
        [("table", "erp"), ("source", "erp"), ("layer", None)]
    )

    corrected_files = {
        "erp_cust_az12/a.csv": "header\nK1,,F\n",
        "crm_cust_info/late.csv": "header\n2,K2,,,,,\n",
    }
    restarted_load = bronze.load_bronze(
        warehouse, write_files(tmp_path, corrected_files), restart=failed_load.run.id
    )
    assert (restarted_load.run.attempt, get_table_statuses(restarted_load)) == (
        2,
        ["kept"] * 3 + ["loaded"] * 3,
    )
    assert to_multiset(warehouse.layer("bronze").locations) == to_multiset(
        [("new", "US")]
    )
    assert warehouse.layer("bronze").customers.count() == 1
    with pytest.raises(LoadError, match="has no run"):
        bronze.load_bronze(warehouse, str(tmp_path), restart="no such run")


def test_missing_source_directory_does_not_truncate_tables(spark, warehouse, tmp_path):
    warehouse.table("bronze", schemas.LOCATIONS).replace(
        raw(spark, schemas.LOCATIONS, [("old", "DE")])
    )
    assert (
        get_table_statuses(bronze.load_bronze(warehouse, str(tmp_path / "missing")))
        == ["failed"] + ["skipped"] * 5
    )
    assert warehouse.layer("bronze").locations.count() == 1


def test_loads_hidden_files_and_writes_each_row_once(warehouse, tmp_path):
    file_names = ["a.csv", "_b.csv", ".c.csv", "_late/d.csv", "day=1/_e.csv"]
    files = {
        f"erp_loc_a101/{name}": f"CID,CNTRY\n{name},DE\ncid,cntry\nbad\n"
        for name in [*file_names, "_SUCCESS"]
    }
    source_dir = write_files(tmp_path, files)
    bronze.load_bronze(warehouse, source_dir).raise_if_failed()
    table = warehouse.table("bronze", schemas.LOCATIONS)
    assert to_multiset(table.read()) == to_multiset(
        [(name, "DE") for name in file_names] + [("cid", "cntry")] * 5
    )
    assert to_multiset(warehouse.spark.table(table.sql_name)) == to_multiset(
        table.read()
    )
    assert to_multiset(
        bronze.read_quarantined_lines(warehouse).select("file_name")
    ) == to_multiset([(f"erp_loc_a101/{n}",) for n in file_names])
    assert to_multiset(
        bronze.find_row_count_mismatches(warehouse, source_dir)
    ) == to_multiset([("erp_loc_a101", 5, 15, 10)])
    table_dir = Path(table.folder.location.removeprefix("file:"))
    arrow_tables = [
        pq.ParquetFile(path).read() for path in table_dir.rglob("*.parquet")
    ]
    assert (
        sum(
            arrow_table["cntry"].to_pylist().count("DE") for arrow_table in arrow_tables
        )
        == 5
    )


def test_interrupted_load_restarts_from_run_log_without_duplicating_quarantined_lines(
    warehouse, tmp_path
):
    source_dir = write_files(
        tmp_path, {f"{name}/a.csv": "header\nbad\nbad\n" for name in schemas.TABLES}
    )
    # The run log and quarantine table are committed before the bronze tables.
    with stopping_after(5), pytest.raises(Stopped):
        bronze.load_bronze(warehouse, source_dir)
    restarted_load = bronze.load_bronze(
        warehouse, source_dir, restart=run_log.read(warehouse).first().run_id
    )
    assert get_table_statuses(restarted_load) == ["kept"] * 3 + ["loaded"] * 3
    assert bronze.read_quarantined_lines(warehouse).count() == 12


def test_accepts_per_table_source_paths_and_fails_on_missing_path(warehouse, tmp_path):
    write_files(
        tmp_path,
        {
            "crm/people.csv": "header\n1,K1,,,,,\nbad\n",
            "erp/places/a.csv": "cid,cntry\nK1,DE\n",
        },
    )
    assert (
        get_table_statuses(bronze.load_bronze(warehouse, str(tmp_path)))[0] == "failed"
    )

    paths = dict.fromkeys(schemas.TABLES, write_files(tmp_path / "none", {}))
    paths |= {
        schemas.CUSTOMERS: f"{tmp_path}/crm/people.csv",
        schemas.LOCATIONS: f"{tmp_path}/erp/places",
    }
    bronze.load_bronze(warehouse, paths).raise_if_failed()
    run = bronze.load_bronze(
        warehouse, paths | {schemas.PRODUCTS: f"{tmp_path}/moved"}
    ).run
    outcomes_df = run_log.read_run_outcomes(warehouse, "bronze").where(
        f"run_id = '{run.id}'"
    )
    actual = to_multiset(
        outcomes_df.selectExpr(
            *outcomes_df.columns[1:6], "seconds >= 0", "message LIKE '%/moved'"
        )
    )
    assert len(actual) == 9 and set(actual) > {
        ("crm_cust_info", "loaded", 1, 1, 1, True, None),
        ("crm_prd_info", "failed", None, None, 0, True, True),
        ("erp_loc_a101", "skipped", None, None, 1, None, None),
        ("erp", "skipped", 0, 0, 1, None, None),
        ("bronze", "failed", 1, 1, 2, True, True),
    }
