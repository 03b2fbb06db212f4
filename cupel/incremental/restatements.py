"""Daily restatements of each order month's revenue, derived from the sales change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, expr, lead, trunc

from cupel import schemas
from cupel.functions.measures import total
from cupel.incremental.feed import (
    get_latest_changes,
    is_valid_change,
    filter_out_deletes,
)
from cupel.operators.joins import join
from cupel.plans.silver import clean_sales

_KEY_COLUMNS = list(schemas.SALES_LINE_KEY)


def compute_restatements(base_sales: DataFrame, feed: DataFrame) -> DataFrame:
    """Return each order month's line count and revenue, with their deltas, as of every date on which either changed.

    Each line version has a validity period: a base row until its first change, a changed row until the next one.
    The cleaned ``base_sales`` are therefore scanned only once, regardless of the number of dates.
    """
    changes = feed.where(is_valid_change()).withColumn(
        "known_from", col("changed_at").cast("date")
    )
    first_change_dates = changes.groupBy(_KEY_COLUMNS).agg(
        F.min("known_from").alias("known_until")
    )
    daily_changes = get_latest_changes(changes, "known_from")
    changed_versions = daily_changes.withColumn(
        "known_until",
        lead("known_from").over(Window.partitionBy(_KEY_COLUMNS).orderBy("known_from")),
    )
    base_versions = join(base_sales, first_change_dates, _KEY_COLUMNS, reduced=True)
    versions = base_versions.unionByName(
        filter_out_deletes(clean_sales(changed_versions)), allowMissingColumns=True
    )

    periods = versions.groupBy(
        trunc("sls_order_dt", "month").alias("order_month"), "known_from", "known_until"
    )
    boundary_events = periods.agg(
        count("*").alias("lines"), total("sls_sales").alias("amount")
    ).selectExpr("*", "stack(2, known_from, 1, known_until, -1) AS (known_on, sign)")
    daily_deltas = (
        boundary_events.where("sign > 0 OR known_on IS NOT NULL")
        .groupBy("known_on", "order_month")
        .agg(
            expr("sum(sign * lines) AS line_change"),
            expr("sum(sign * amount) AS amount_change"),
        )
    )
    cumulative_window = Window.partitionBy("order_month").orderBy(
        asc_nulls_first("known_on")
    )
    return daily_deltas.select(
        "known_on",
        "order_month",
        F.sum("line_change").over(cumulative_window).alias("line_count"),
        F.sum("amount_change").over(cumulative_window).alias("sales_amount"),
        "line_change",
        "amount_change",
    ).where("known_on IS NOT NULL AND (line_change != 0 OR amount_change != 0)")
