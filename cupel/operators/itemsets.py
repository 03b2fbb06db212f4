"""Join-based Apriori mining of frequent itemsets up to a maximum size (Agrawal and Srikant, 1994).

MLlib's FP-growth cannot limit the itemset size, so twenty identical orders of forty products would produce
2 ** 40 itemsets. It also needs each basket as a single array, whereas here a basket stays a group of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    row_number,
    try_divide,
    zeroifnull,
)

from cupel.operators.columns import union_all
from cupel.operators.joins import Lookup, join, join_all
from cupel.storage.scratch import materialize

# Baskets with more items than this are worth excluding from the candidate-generation joins.
LARGE_BASKET = 128


def find_frequent_itemsets(
    basket_items: DataFrame, min_support: int, max_size: int
) -> DataFrame:
    """Find all itemsets of 2 to ``max_size`` items that occur in at least ``min_support`` baskets.

    ``basket_items`` has non-null ``basket`` and ``item`` columns. The result has ``item_1``, ``item_2``, etc.
    (ascending and padded with nulls), the support count ``baskets``, and the ``lift`` over independent items.

    An itemset is extended only by items that are already frequent with its prefix. Each item's occurrences in its
    largest baskets (fewer than ``min_support`` of them) are also deferred. No frequent itemset is lost, because none
    of its items is deferred in the smallest basket that contains it. Deferred occurrences are counted afterwards,
    and only for candidates that could still reach ``min_support``.
    """
    basket_items = materialize(basket_items.select("basket", "item").distinct())
    sizes = materialize(basket_items.groupBy("basket").agg(count("*").alias("size")))
    large_baskets = join(
        basket_items,
        sizes.where(col("size") > LARGE_BASKET),
        ["basket"],
        "inner",
        reduced=True,
    )
    size_rank = row_number().over(
        Window.partitionBy("item").orderBy(desc("size"), "basket")
    )
    deferred = materialize(
        large_baskets.withColumn("place", size_rank).where(col("place") < min_support)
    )
    basket_count = sizes.count()
    has_deferred = not deferred.isEmpty()

    items = basket_items.groupBy("item").count().where(col("count") >= min_support)
    items = items.join(
        deferred.groupBy("item").agg(count("*").alias("held")), "item", "left"
    ).select(
        "item",
        zeroifnull("held").alias("held"),
        try_divide("count", lit(basket_count)).alias("chance"),
    )
    non_deferred = join(
        basket_items, deferred, ["basket", "item"], "left_anti", stored=True
    )
    occurrences = join(non_deferred, items, ["item"], "inner", reduced=True)
    occurrences = occurrences.selectExpr(
        "basket", "item AS item_1", "held", "chance", "chance AS last_chance"
    )

    levels = []
    for size in range(2, max_size + 1):
        members = [f"item_{i}" for i in range(1, size + 1)]
        candidates = _extend(occurrences, members)
        support_counts = candidates.groupBy(*members).agg(
            count("*").alias("baskets"),
            F.max("held").alias("held"),
            F.min("chance").alias("chance"),
        )
        if has_deferred:
            viable_itemsets = materialize(
                support_counts.where(col("baskets") + col("held") >= min_support)
            )
            support_counts = _add_deferred_support(
                viable_itemsets, members, deferred, large_baskets
            )
        levels.append(materialize(support_counts.where(col("baskets") >= min_support)))
        if size < max_size:
            occurrences = materialize(
                join(
                    candidates,
                    levels[-1].select(*members),
                    members,
                    "inner",
                    stored=True,
                )
            )

    lift = try_divide("baskets", col("chance") * basket_count)
    return union_all(levels).select(*members, "baskets", lift.alias("lift"))


def _extend(occurrences: DataFrame, members: list[str]) -> DataFrame:
    """Generate candidates by joining frequent itemsets in the same basket that differ only in their last item."""
    *prefix_cols, last_col, new_col = members
    extensions = occurrences.selectExpr(
        "basket",
        *prefix_cols,
        f"{last_col} AS {new_col}",
        "held AS added_held",
        "last_chance AS added_chance",
    )
    joined = join_all(
        occurrences,
        Lookup(
            extensions, ["basket", *prefix_cols], "inner", col(last_col) < col(new_col)
        ),
    )
    return joined.select(
        "basket",
        *members,
        greatest("held", "added_held").alias("held"),
        (col("chance") * col("added_chance")).alias("chance"),
        col("added_chance").alias("last_chance"),
    )


def _add_deferred_support(
    itemsets: DataFrame,
    members: list[str],
    deferred: DataFrame,
    large_baskets: DataFrame,
) -> DataFrame:
    """Add to each itemset's support the baskets that contain it but in which one of its items was deferred."""
    exploded = itemsets.select(*members, explode(array(*members)).alias("item"))
    matches = (
        join(exploded, deferred, ["item"], "inner", stored=True)
        .select(*members, "basket")
        .distinct()
    )
    for member in members:
        member_baskets = large_baskets.selectExpr("basket", f"item AS {member}")
        matches = join(
            matches, member_baskets, ["basket", member], "left_semi", stored=True
        )
    joined = itemsets.join(matches.groupBy(*members).count(), members, "left")
    return joined.withColumn("baskets", col("baskets") + zeroifnull("count")).drop(
        "count"
    )
