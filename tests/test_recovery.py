"""Test that salted operators return the same rows when only some of their tasks are retried."""

from __future__ import annotations

from datetime import date

from cupel.operators.history import derive_end_dates
from cupel.operators.joins import join
from tests.support import (
    to_multiset,
    recompute_after_shuffle_loss,
    get_physical_plan,
    make_multi_file_df,
)


def test_salted_join_recovers_from_lost_shuffle_output(spark, no_broadcasts):
    left_df = make_multi_file_df(
        spark, [(i if i % 3 else 0, i) for i in range(3000)], "key int, number int"
    )
    right_df = make_multi_file_df(
        spark,
        [(key if key % 3 else 1, key) for key in range(900)] + [(0, -1)],
        "key int, label int",
    )
    joined_df = join(left_df, right_df, ["key"])
    assert "_row_piece" in get_physical_plan(joined_df)
    assert recompute_after_shuffle_loss(joined_df) == to_multiset(
        left_df.join(right_df, "key", "left")
    )


def test_derive_end_dates_recovers_from_lost_shuffle_output(spark):
    versions = [(i % 2, date(2024, 1, 1 + i % 20), None) for i in range(600)]
    end_dated_df = derive_end_dates(
        make_multi_file_df(spark, versions, "key int, start date, until date"),
        ["key"],
        "start",
        "until",
    )
    assert recompute_after_shuffle_loss(end_dated_df) == to_multiset(
        end_dated_df.select("*")
    )
