"""Logistic regression for the probability that a buyer orders again within six months.

Training examples are built at two earlier cutoffs: six months before the cutoff, and a year before it to match
the season. Features use orders before each training cutoff and labels use those that follow, so no data on or after
the final cutoff leaks in. A short history is split at its midpoint instead, with the odds scaled to six months.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    exp,
    expr,
    greatest,
    lit,
    percentile,
    when,
)

from cupel.layer import Layer
from cupel.session import create_local_dataframe
from cupel.storage.scratch import materialize
from cupel.storage.warehouse import Warehouse

HORIZON_MONTHS = 6

_HORIZON_DAYS = 182
_SEASON_MONTHS = 12
_RECENT_MONTHS = (3, 6, 12)
_INTERCEPT = "intercept"
_FEATURES = {
    "recency_years": "recency_days / 365",
    "log_recency": "log1p(recency_days)",
    "log_tenure": "log1p(tenure_days)",
    # Counts over long periods are annualised so that they are comparable across cutoffs.
    "log_repeats_per_year": "log1p((order_days - 1) * 365 / history_days)",
    "log_repeats_12m": "log1p(greatest(order_days_12m - 1, 0) * greatest(1, 365 / history_days))",
    **{
        f"log_order_days_{months}m": f"log1p(order_days_{months}m)" for months in (3, 6)
    },
    # Expected number of orders since the last one, at the buyer's historical rate. The active period is
    # padded by 90 days so that a single order does not inflate the rate.
    "log_missed_orders": "log1p(recency_days * order_days / (tenure_days - recency_days + 90))",
}


def order_days(silver: Layer) -> DataFrame:
    """Return the distinct order dates of each known customer."""
    order_dates = (
        silver.sales.selectExpr("sls_cust_id AS customer_id", "sls_order_dt AS day")
        .distinct()
        .dropna()
    )
    # Spark would push a semi join below the distinct, sending all order lines of a catch-all account to one task.
    return order_dates.join(
        silver.customers.selectExpr("cst_id AS customer_id").distinct(), "customer_id"
    )


def history_days(order_dates: DataFrame, cutoff: date) -> int:
    """Return the days of order history before ``cutoff``, using the 99th percentile to ignore outlier dates."""
    age_days = datediff(lit(cutoff), "day")
    return math.ceil(
        order_dates.where(age_days > 0).agg(percentile(age_days, 0.99)).first()[0] or 1
    )


def build_buyer_features(
    order_dates: DataFrame, cutoff: Column, history_start: Column
) -> DataFrame:
    """Build features for buyers who ordered before ``cutoff``, with the ``bought_again`` label for the horizon."""
    day = col("day")
    past_day = when(day < cutoff, day)
    recent_counts = [
        count_if(past_day >= add_months(cutoff, -n)).alias(f"order_days_{n}m")
        for n in _RECENT_MONTHS
    ]
    features = order_dates.groupBy("customer_id").agg(
        datediff(cutoff, F.max(past_day)).alias("recency_days"),
        datediff(cutoff, F.min(past_day)).alias("tenure_days"),
        count(past_day).alias("order_days"),
        *recent_counts,
        bool_or((day >= cutoff) & (day < add_months(cutoff, HORIZON_MONTHS))).alias(
            "bought_again"
        ),
    )
    observation_days = greatest(datediff(cutoff, history_start), lit(30))
    return features.where("order_days > 0").withColumn("history_days", observation_days)


class RepeatPurchaseModel:
    """A logistic regression persisted in ``gold.repeat_purchase_model`` as one weight per feature, queryable in SQL."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("gold", "repeat_purchase_model")

    def fit(self, order_dates: DataFrame, cutoff: date) -> None:
        """Fit and save the weights. With fewer than two distinct order dates, all weights are 0 (probability 0.5)."""
        history = order_dates.where(col("day") < cutoff)
        span_days = history_days(order_dates, cutoff)
        end = lit(cutoff)
        start = date_sub(end, span_days)
        label_window_days = max(min(_HORIZON_DAYS, span_days // 2), 1)
        train_cutoffs = [
            add_months(end, -_SEASON_MONTHS),
            date_sub(end, label_window_days),
        ]
        train_sets = [
            build_buyer_features(history, day, start).withColumn("off_season", lit(i))
            for i, day in enumerate(train_cutoffs)
        ]
        train_df = materialize(train_sets[0].union(train_sets[1]))
        weights = [0.0] * (len(_FEATURES) + 1)
        if not train_df.isEmpty():
            features = array_to_vector(
                array(*map(expr, _FEATURES.values()), "off_season")
            ).alias("features")
            regression = GeneralizedLinearRegression(
                family="binomial", regParam=1e-2, tol=1e-3
            )
            model = regression.fit(
                train_df.select(
                    features, col("bought_again").cast("double").alias("label")
                )
            )
            weights = [
                model.intercept + math.log(_HORIZON_DAYS / label_window_days),
                *model.coefficients.tolist()[:-1],
            ]
        rows = zip([_INTERCEPT, *_FEATURES], weights, strict=True)
        self.table.replace(
            create_local_dataframe(
                order_dates.sparkSession, rows, "feature string, weight double"
            ).coalesce(1)
        )

    def score(self, order_dates: DataFrame, cutoff: date) -> DataFrame:
        """Return each buyer's ``probability`` from the saved model, with the outcome observed so far."""
        weights = dict(self.table.read().collect())
        log_odds = sum(
            (expr(sql) * weights[name] for name, sql in _FEATURES.items()),
            lit(weights[_INTERCEPT]),
        )
        return build_buyer_features(
            order_dates,
            lit(cutoff),
            date_sub(lit(cutoff), history_days(order_dates, cutoff)),
        ).select(
            "customer_id",
            "recency_days",
            "bought_again",
            (1 / (1 + exp(-log_odds))).alias("probability"),
        )
