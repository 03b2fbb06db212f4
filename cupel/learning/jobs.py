"""Machine learning jobs that run on a snapshot folder or a loaded warehouse.

Jobs train on data before their ``cutoff``. The default cutoff holds out the latest months for evaluation;
pass the current day or month to train on all data.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cupel.functions.dates import get_month_start_before
from cupel.learning import demand, recommendations, repeat_purchase, segments
from cupel.learning.product_categories import CategoryModel
from cupel.plans.inputs import Source, open_inputs
from cupel.reports.customers import summarize_customer_activity
from cupel.storage.scratch import materialize

HELD_OUT_ORDER_MONTHS = 6
HELD_OUT_PRODUCT_MONTHS = 18


def customer_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Fit and save a five-segment model, then assign each buyer to the nearest segment."""
    inputs = open_inputs(spark, source)
    activity = summarize_customer_activity(inputs.silver, inputs.today)
    buyers = materialize(
        activity.where("order_count > 0").select("customer_id", *segments.MEASURES)
    )
    model = segments.CustomerSegmentModel(inputs.warehouse)
    model.fit(buyers)
    return model.assign(buyers)


def predict_repeat_purchase(
    spark: SparkSession, source: Source, cutoff: date | None = None
) -> DataFrame:
    """Return each buyer's probability of ordering in the six months from ``cutoff``, with the actual outcome."""
    inputs = open_inputs(spark, source)
    cutoff = cutoff or get_month_start_before(inputs.today, HELD_OUT_ORDER_MONTHS)
    order_dates = materialize(repeat_purchase.order_days(inputs.silver))
    model = repeat_purchase.RepeatPurchaseModel(inputs.warehouse)
    model.fit(order_dates, cutoff)
    return model.score(order_dates, cutoff)


def recommend_products(
    spark: SparkSession, source: Source, cutoff: date | None = None
) -> DataFrame:
    """Save each customer's top ten recommendations, excluding products they bought before ``cutoff``."""
    inputs = open_inputs(spark, source)
    cutoff = cutoff or get_month_start_before(inputs.today, HELD_OUT_ORDER_MONTHS)
    offers = recommendations.recommend(
        recommendations.get_purchase_history(inputs.silver, cutoff)
    )
    return inputs.store("gold", "product_offers", offers)


def forecast_category_demand(
    spark: SparkSession, source: Source, cutoff: date | None = None
) -> DataFrame:
    """Save forecast and actual units per category for the six months from ``cutoff``."""
    inputs = open_inputs(spark, source)
    cutoff = cutoff or get_month_start_before(inputs.today, HELD_OUT_ORDER_MONTHS)
    forecasts = demand.forecast_demand(inputs.sales("category"), cutoff)
    return inputs.store("gold", "demand_forecasts", forecasts)


def predict_product_category(
    spark: SparkSession, source: Source, cutoff: date | None = None
) -> DataFrame:
    """Train on labelled products with a start date before ``cutoff`` and predict categories for the rest."""
    inputs = open_inputs(spark, source)
    cutoff = cutoff or get_month_start_before(inputs.today, HELD_OUT_PRODUCT_MONTHS)
    products = inputs.dim_products()
    is_training_row = col("category").isNotNull() & (
        col("start_date") < cutoff
    ).eqNullSafe(True)
    model = CategoryModel(inputs.warehouse)
    model.fit(products.where(is_training_row))
    predictions = model.predict(products.where(~is_training_row))
    return predictions.select(
        "product_key", "product_number", "category", "predicted_category"
    )
