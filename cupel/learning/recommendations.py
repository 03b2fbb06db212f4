"""Product recommendations based on each customer's category affinity.

The model is a Dirichlet-multinomial. A category's probability comes from the customer's purchases, smoothed with
a global prior, and a product's probability within it is proportional to its buyer count. The prior concentration
is estimated from how often two products bought by the same customer share a category.

Products rank the same within a category for all customers. A customer's top-k products are therefore near the
top of either the categories they bought from or the global ranking. Scanning a bounded prefix of those lists
gives the exact result without scoring each customer against the whole catalogue.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    every,
    explode,
    least,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from cupel.layer import Layer
from cupel.operators.columns import union_all
from cupel.operators.joins import Lookup, join, join_all
from cupel.operators.numbering import add_row_numbers
from cupel.storage.scratch import materialize

NUM_RECOMMENDATIONS = 10

# Sentinel key for the global product list. It is too long to collide with a category id.
_ALL_PRODUCTS = "all products"
# Bounds on the prior concentration, as product pseudo-counts. At the upper bound, category affinity is negligible.
_LEAST_WEIGHT, _GREATEST_WEIGHT = 0.1, 1000.0
# A catch-all account needs nearly every list in full, so lists are split into pages of this size to limit skew.
_PAGE_SIZE = 1000


def get_purchase_history(silver: Layer, cutoff: date) -> DataFrame:
    """Return the distinct known products each known customer bought before ``cutoff``, with their category."""
    purchases = silver.sales.where(
        (col("sls_order_dt") < cutoff) & (col("sls_quantity") > 0)
    )
    pairs = purchases.selectExpr(
        "sls_cust_id AS customer_id", "sls_prd_key AS product_number"
    )
    products = (
        silver.products.groupBy("prd_key")
        .agg(F.min("cat_id"))
        .toDF("product_number", "category")
    )
    customers = silver.customers.selectExpr("cst_id AS customer_id")
    joined = join_all(
        pairs,
        Lookup(products, ["product_number"], "inner"),
        Lookup(customers, ["customer_id"], "inner"),
    )
    return joined.distinct()


def recommend(history: DataFrame, offers: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Rank the top ``offers`` products for each customer in ``history``, among those only other customers bought.

    For a given customer, ``score`` is proportional to the probability that the product is their next purchase.
    """
    history = materialize(history)
    exploded = history.withColumn(
        "list", explode(array("category", lit(_ALL_PRODUCTS)))
    )
    purchase_counts = materialize(
        exploded.groupBy("customer_id", "list").agg(count("*").alias("owned"))
    )
    popularity = exploded.groupBy("list", "product_number").agg(
        count("*").alias("buyers")
    )
    ranking = add_row_numbers(
        popularity, ["list", desc("buyers"), "product_number"], "slot"
    )
    list_stats = ranking.groupBy("list").agg(
        F.min("slot").alias("top"),
        F.max("slot").alias("bottom"),
        F.max("buyers").alias("top_buyers"),
        F.sum("buyers").alias("list_buyers"),
    )
    concentration, total_purchases = _estimate_prior_concentration(
        purchase_counts, list_stats
    )

    affinity = when(
        col("list") != _ALL_PRODUCTS, col("owned") / col("list_buyers")
    ).otherwise(0.0)
    slot_ranges = join(
        purchase_counts, list_stats, ["list"], "inner", reduced=True
    ).select(
        "customer_id",
        "top",
        "bottom",
        "top_buyers",
        (col("top") + col("owned") + (offers - 1)).alias("deep_enough"),
        (affinity + concentration / max(total_purchases, 1)).alias("score_per_buyer"),
    )
    slots = _explode_slots(
        _prune_by_score_lower_bound(slot_ranges, ranking).withColumn(
            "bottom", least("bottom", "deep_enough")
        )
    )
    scored = join(slots, ranking.drop("list"), ["slot"], "inner").withColumn(
        "score", _score()
    )
    candidates = scored.where("score >= floor").select(
        "customer_id", "product_number", "score"
    )
    purchased = history.select("customer_id", "product_number")
    grouped = union_all([candidates, purchased]).groupBy(*purchased.columns)
    deduped = grouped.agg(
        F.max("score").alias("score"), every(col("score").isNotNull()).alias("is_new")
    )

    position = row_number().over(
        Window.partitionBy("customer_id").orderBy(desc("score"), "product_number")
    )
    ranked = deduped.where("is_new").select(
        "customer_id", position.alias("position"), "product_number", "score"
    )
    return ranked.where(col("position") <= offers)


def _estimate_prior_concentration(
    purchase_counts: DataFrame, list_stats: DataFrame
) -> tuple[float, int]:
    """Return the method-of-moments estimate of the Dirichlet concentration and the total purchase count."""

    def count_pairs(count_col: str, same_category: bool) -> Column:
        is_counted = (col("list") != _ALL_PRODUCTS) == same_category
        return F.sum(
            when(is_counted, col(count_col).cast("double") * (col(count_col) - 1))
        )

    def compute_agreement(count_col: str) -> Column:
        return try_divide(
            count_pairs(count_col, True), count_pairs(count_col, False)
        ).alias("agreement")

    (observed,) = (
        purchase_counts.groupBy("customer_id")
        .agg(compute_agreement("owned"))
        .agg(avg("agreement"))
        .first()
    )
    expected, total_purchases = list_stats.agg(
        compute_agreement("list_buyers"), zeroifnull(F.max("list_buyers"))
    ).first()
    if observed is None or observed <= expected:
        return _GREATEST_WEIGHT, total_purchases
    # Three significant digits are enough, and keep floating-point summation order from affecting the scores.
    return (
        min(
            max(float(f"{(1 - observed) / (observed - expected):.3g}"), _LEAST_WEIGHT),
            _GREATEST_WEIGHT,
        ),
        total_purchases,
    )


def _score() -> Column:
    return col("score_per_buyer") * col("buyers")


def _prune_by_score_lower_bound(
    slot_ranges: DataFrame, ranking: DataFrame
) -> DataFrame:
    """Add ``floor``, a lower bound on each customer's top-k scores, and drop lists whose best score is below it.

    A list has at least k unpurchased products up to slot ``deep_enough``, so that slot's score is a lower bound.
    """
    with_slot = slot_ranges.withColumn(
        "slot", when(col("deep_enough") <= col("bottom"), col("deep_enough"))
    )
    lower_bound = F.max(zeroifnull(_score())).over(Window.partitionBy("customer_id"))
    with_bound = join(with_slot, ranking.select("slot", "buyers"), ["slot"]).withColumn(
        "floor", lower_bound
    )
    return with_bound.where("score_per_buyer * top_buyers >= floor").drop(
        "slot", "buyers", "top_buyers"
    )


def _explode_slots(slot_ranges: DataFrame) -> DataFrame:
    """Explode to one row per slot from ``top`` to ``bottom``, distributing long ranges across partitions."""
    pages = slot_ranges.withColumn(
        "top", explode(sequence("top", "bottom", lit(_PAGE_SIZE)))
    )
    page_end = least("bottom", col("top") + (_PAGE_SIZE - 1))
    # Set the partition count explicitly, because AQE would size partitions before the explode multiplies the rows.
    num_partitions = int(
        slot_ranges.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned = pages.repartition(num_partitions, "customer_id", "top")
    return repartitioned.withColumn("slot", explode(sequence("top", page_end))).drop(
        "top", "bottom"
    )
