"""Single-pass estimates of heavy hitters in a table and key overlap between sources."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    expr,
    inline,
    least,
    lit,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    transform,
    xxhash64,
)

from cupel.operators.columns import union_all

HEAVY_HITTER_THRESHOLD = 0.01

# The frequent-items sketch's error is below 3.5 * rows / tracked items, so under 1/25 of the heavy-hitter threshold.
_TRACKED_ITEMS_PER_HEAVY_HITTER = 100
# Report keys that reach this fraction of the threshold, to allow for sketch error in either direction.
_REPORT_THRESHOLD_FACTOR = 0.75
# Theta sketches of 2 ** 16 hashes: 512 KB each and a standard error of 0.4%.
_THETA_LG_NOM_ENTRIES = 16


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], threshold: float = HEAVY_HITTER_THRESHOLD
) -> DataFrame:
    """Find each column's values with a relative frequency of at least ``threshold``, and none below half of it.

    Each partition emits one sketch per column instead of a count per key.
    """
    top_k = math.ceil(1 / (threshold * _REPORT_THRESHOLD_FACTOR)) + 1
    max_items_tracked = math.ceil(_TRACKED_ITEMS_PER_HEAVY_HITTER / threshold)
    top_items = df.agg(
        count("*").alias("_rows"),
        *(
            expr(f"approx_top_k(`{name}`, {top_k}, {max_items_tracked})").alias(name)
            for name in columns
        ),
    )

    def tag_with_column_name(name: str) -> Column:
        return transform(
            name,
            lambda entry: struct(
                lit(name).alias("column_name"),
                entry["item"].cast("string").alias("key_value"),
                entry["count"].alias("estimated_rows"),
            ),
        )

    candidates = top_items.select(
        "_rows", inline(concat(*map(tag_with_column_name, columns)))
    )
    is_heavy_hitter = col("estimated_rows") >= col("_rows") * (
        threshold * _REPORT_THRESHOLD_FACTOR
    )
    return candidates.where(col("key_value").isNotNull() & is_heavy_hitter).drop(
        "_rows"
    )


def estimate_key_overlap(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate the distinct key counts and intersection size for each pair of single-column ``sources``."""
    # Hash the keys first because the Theta sketch ignores empty strings.
    key_hashes = union_all(
        df.dropna().select(xxhash64(*df.columns).alias(name))
        for name, df in sources.items()
    )
    sketches = key_hashes.agg(
        *(theta_sketch_agg(name, _THETA_LG_NOM_ENTRIES).alias(name) for name in sources)
    )

    def estimate_pair_overlap(source_a: str, source_b: str) -> Column:
        key_counts = theta_sketch_estimate(source_a), theta_sketch_estimate(source_b)
        shared_count = theta_sketch_estimate(theta_intersection(source_a, source_b))
        return struct(
            lit(source_a).alias("source_a"),
            lit(source_b).alias("source_b"),
            key_counts[0].alias("keys_a"),
            key_counts[1].alias("keys_b"),
            least(shared_count, *key_counts).alias("shared_keys"),
        )

    return sketches.select(
        inline(
            array(
                *(
                    estimate_pair_overlap(*pair)
                    for pair in combinations(sorted(sources), 2)
                )
            )
        )
    )
