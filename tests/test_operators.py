"""Test the distributed operators against brute-force reference implementations in plain Python."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, timedelta
from fractions import Fraction
from itertools import accumulate, combinations, pairwise, product
from random import Random

import pytest
from pyspark.sql.functions import desc, lit, spark_partition_id
from pyspark.sql.types import StructType

from cupel.operators import history, itemsets
from cupel.operators.blocking import BlockingRule, generate_candidate_pairs
from cupel.operators.changes import compute_changes
from cupel.operators.columns import conform_to_schema
from cupel.operators.graph import connected_components
from cupel.operators.itemsets import LARGE_BASKET, find_frequent_itemsets
from cupel.operators.numbering import (
    add_row_numbers,
    rank_with_running_total,
    sort_rows,
)
from cupel.operators.quantiles import exact_quantiles, value_counts
from cupel.operators.similar_text import find_one_edit_pairs
from cupel.session import create_local_dataframe
from tests.support import to_multiset, make_multi_file_df, settings


@pytest.fixture
def random():
    return Random(0)


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so small inputs keep as many shuffle partitions as large ones."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def nulls_first(row):
    return [(value is not None, value) for value in row]


def day(number):
    return date(2020, 1, 1) + timedelta(number)


def get_deletion_variants(text):
    return {text[:i] + text[i + 1 :] for i in range(len(text))}


def test_row_numbers_are_consecutive_with_skewed_sort_keys(spark, random, many_ranges):
    rows = [
        (random.choice([None, *range(50)]), random.choice("aBé𝒜")) for _ in range(600)
    ] + [(7, "a")] * 300
    numbered_df = add_row_numbers(
        make_multi_file_df(spark, rows, "id int, text string"),
        ["id", "text"],
        "key",
        first=10,
    )
    expected = [
        (key, *row) for key, row in enumerate(sorted(rows, key=nulls_first), start=10)
    ]
    assert to_multiset(numbered_df) == to_multiset(expected)


def test_sort_distributes_duplicate_rows_across_partitions(spark, many_ranges):
    values = [None] * 600 + list(range(300))
    sorted_df = sort_rows(
        make_multi_file_df(spark, list(zip(values)), "value int"), ["value"]
    )
    partition_assignments = sorted_df.select("value", spark_partition_id()).collect()
    assert [value for value, _ in partition_assignments] == values
    assert (
        max(Counter(partition for _, partition in partition_assignments).values())
        <= 300
    )


def test_running_totals_continue_across_range_partitions(spark, random, many_ranges):
    amounts = sorted((random.randrange(-50, 10**12) for _ in range(500)), reverse=True)
    ranked_df = rank_with_running_total(
        make_multi_file_df(spark, list(zip(amounts)), "amount long"),
        [desc("amount")],
        "amount",
    )
    assert to_multiset(ranked_df) == to_multiset(
        list(zip(amounts, range(1, 501), accumulate(amounts), [sum(amounts)] * 500))
    )


def test_keeps_latest_record_per_key_and_breaks_ties_by_value(spark):
    rows = [
        (1, "a", day(0)),
        (1, "c", day(1)),
        (1, "b", day(1)),
        (1, "", None),
        (2, "x", None),
        (None, "y", day(5)),
    ]
    latest_df = history.latest_per_key(
        make_multi_file_df(spark, rows, "id int, name string, saved date"),
        "id",
        "saved",
    )
    assert to_multiset(latest_df) == to_multiset([(1, "b", day(1)), (2, "x", None)])


def test_end_date_is_day_before_next_version_starts(spark, random):
    start_dates = [None, *map(day, range(0, 60, 5))]
    rows = [
        (
            random.choice([None, "hot", "hot", "b"]),
            random.choice(start_dates),
            random.randrange(4),
        )
        for _ in range(400)
    ]
    expected = []
    for row, next_row in pairwise([*sorted(rows, key=nulls_first), None]):
        has_end_date = next_row and next_row[0] == row[0] and next_row[1]
        expected.append((*row, next_row[1] - timedelta(1) if has_end_date else None))
    versions_df = make_multi_file_df(spark, rows, "key string, start date, tie int")
    assert to_multiset(
        history.derive_end_dates(versions_df, ["key"], "start", "end", ["tie"])
    ) == to_multiset(expected)


def test_as_of_join_finds_effective_version_in_long_history(spark, random):
    versions = [("long", day(random.randrange(300)), i) for i in range(400)]
    versions += [("short", day(100), 1), ("short", None, 2), (None, day(0), 3)]
    rows = list(
        product(["long", "short", "unknown", None], [None, *map(day, range(-2, 303))])
    )

    def get_effective_version(key, as_of_date):
        candidates = [
            version[1:]
            for version in versions
            if key and as_of_date and version[0] == key and version[1]
        ]
        return max(
            (version for version in candidates if version[0] <= as_of_date),
            default=(None, None),
        )

    joined_df = history.join_as_of(
        make_multi_file_df(spark, rows, "key string, day date"),
        make_multi_file_df(spark, versions, "key string, start date, number int"),
        *("key", "day", "start", [desc("number")]),
    )
    assert to_multiset(joined_df) == to_multiset(
        [(*row, *get_effective_version(*row)) for row in rows]
    )


def test_quantiles_are_exact_across_buckets(spark, random):
    values_by_group = {
        "wide": [random.randrange(-(10**6), 10**6) for _ in range(501)],
        "tied": [5] * 40 + [2**62] * 40,
        "single": [-1],
    }
    rows = [
        (group, value)
        for group, values in values_by_group.items()
        for value in [*values, None]
    ]
    probabilities = {
        "low": Fraction(1, 100),
        "median": Fraction(1, 2),
        "top": Fraction(1),
    }
    counts_df = value_counts(
        make_multi_file_df(spark, rows, "group string, value long"), ["group"], "value"
    )
    expected = [
        (
            group,
            *(
                sorted(values)[math.ceil(probability * len(values)) - 1]
                for probability in probabilities.values()
            ),
        )
        for group, values in values_by_group.items()
    ]
    assert to_multiset(
        exact_quantiles(counts_df, ["group"], "value", probabilities)
    ) == to_multiset(expected)


def test_connected_components_of_long_chain_star_and_cycle(spark, random):
    chain = random.sample(range(150), 150)
    star = range(200, 400)
    cycle = [-3, 2**62, 500]
    edges = [
        *pairwise(chain),
        *((399, node) for node in star),
        *pairwise(cycle * 2),
        (900, 900),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert to_multiset(
        connected_components(make_multi_file_df(spark, edges, "a long, b long"))
    ) == to_multiset(expected)


def test_itemset_counts_are_exact_with_large_baskets(spark, random):
    common_items, min_support = list("abcdefg"), 4
    baskets = [
        set(random.sample(common_items, random.randrange(1, 6))) for _ in range(40)
    ]
    baskets += [
        {*common_items[offset:], *(f"rare{n}" for n in range(LARGE_BASKET))}
        for offset in (0, 2)
    ]
    counts = Counter(
        items
        for basket, size in product(baskets, range(1, 5))
        for items in combinations(sorted(basket & set(common_items)), size)
    )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ] * 2
    actual = find_frequent_itemsets(
        make_multi_file_df(spark, basket_items, "basket int, item string"),
        min_support,
        4,
    ).collect()

    expected = {
        items: count
        for items, count in counts.items()
        if count >= min_support and len(items) > 1
    }
    assert to_multiset(
        [(tuple(filter(None, row[:4])), row.baskets) for row in actual]
    ) == to_multiset(list(expected.items()))
    for row in actual:
        support_if_independent = math.prod(
            counts[(item,)] / len(baskets) for item in row[:4] if item
        )
        assert row.lift == pytest.approx(
            row.baskets / len(baskets) / support_if_independent
        )


def test_finds_itemsets_that_need_large_baskets_to_reach_min_support(
    spark, random, monkeypatch
):
    monkeypatch.setattr(itemsets, "LARGE_BASKET", 4)
    baskets = [
        sorted(random.sample(range(1, 16), random.randrange(1, 11))) for _ in range(40)
    ]
    counts = Counter(
        items
        for basket, size in product(baskets, (2, 3))
        for items in combinations(basket, size)
    )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    actual = find_frequent_itemsets(
        make_multi_file_df(spark, basket_items, "basket int, item int"), 6, 3
    ).collect()
    expected = [(items, count) for items, count in counts.items() if count >= 6]
    assert to_multiset(
        [(tuple(filter(None, row[:3])), row.baskets) for row in actual]
    ) == to_multiset(expected)


def test_many_large_baskets_are_not_expanded_into_pairs(spark, monkeypatch):
    large_baskets_df = spark.range(40 * 4000).selectExpr(
        "-1 - id div 4000 AS basket", "id AS item"
    )
    single_item_baskets_df = spark.range(40 * 4000).selectExpr(
        "id AS basket", "id AS item"
    )
    original_extend, pair_dfs = itemsets._extend, []
    monkeypatch.setattr(
        itemsets,
        "_extend",
        lambda *args: pair_dfs.append(original_extend(*args)) or pair_dfs[-1],
    )
    assert find_frequent_itemsets(
        large_baskets_df.union(single_item_baskets_df), 2, 2
    ).isEmpty()
    assert pair_dfs[0].isEmpty()


def test_finds_exactly_the_pairs_with_edit_distance_one(spark):
    texts = sorted(
        "".join(letters)
        for length in range(1, 5)
        for letters in product("aé𝒜", repeat=length)
    )

    def is_one_edit_apart(left, right):
        if len(left) == len(right):
            return sum(a != b for a, b in zip(left, right)) == 1
        return left in get_deletion_variants(right) or right in get_deletion_variants(
            left
        )

    df = make_multi_file_df(
        spark, [(1, text) for text in texts] + [(2, "a")], "block int, text string"
    )
    expected = [
        (1, *pair) for pair in combinations(texts, 2) if is_one_edit_apart(*pair)
    ]
    assert to_multiset(find_one_edit_pairs(df, ["block"], "text")) == to_multiset(
        expected
    )


def test_blocking_pairs_similar_profiles_and_links_duplicates_only_to_first_record(
    spark, random
):
    names = [None, "anna", "ann", "nana", "änna", "bob", "rob"]
    rows = [
        (record_id, random.choice([None, 1, 2, 3]), random.choice(names))
        for record_id in range(200)
    ]
    first_ids = {
        (town, name): record_id for record_id, town, name in reversed(rows) if name
    }
    expected = [
        (first_ids[town, name], record_id)
        for record_id, town, name in rows
        if name and first_ids[town, name] < record_id
    ]
    for (town, name), (other_town, other_name) in combinations(first_ids, 2):
        is_fuzzy_match = not {name, *get_deletion_variants(name)}.isdisjoint(
            {other_name, *get_deletion_variants(other_name)}
        )
        if (town and town == other_town and is_fuzzy_match) or (
            name == other_name and None in (town, other_town)
        ):
            expected.append(
                sorted((first_ids[town, name], first_ids[other_town, other_name]))
            )

    records_df = make_multi_file_df(spark, rows, "id long, town int, name string")
    blocking_rules = [
        BlockingRule(["name"], unless_known="town"),
        BlockingRule(["town"], ["name"]),
    ]
    assert to_multiset(
        generate_candidate_pairs(records_df, ["town", "name"], blocking_rules)
    ) == to_multiset(expected)


def test_compute_changes_lists_changed_columns_using_null_safe_comparison(spark):
    old_df = create_local_dataframe(
        spark,
        [(1, "a", None), (2, None, 5), (3, "c", 3)],
        "id int, name string, size int",
    )
    new_df = create_local_dataframe(
        spark, [(1, "a", None), (2, "b", None), (4, None, None)], old_df.schema
    )
    assert to_multiset(compute_changes(old_df, new_df, "id")) == to_multiset(
        [
            (2, "b", None, "update", "name,size"),
            (3, "c", 3, "delete", None),
            (4, None, None, "insert", None),
        ]
    )


def test_conform_to_schema_fills_defaults_and_rejects_unknown_columns(spark):
    df = create_local_dataframe(spark, [("x", 1)], "name string, id int")
    target_ddl = "id long, name string, size int, mark int"
    assert to_multiset(
        conform_to_schema(df, StructType.fromDDL(target_ddl), {"mark": lit(7)})
    ) == to_multiset([(1, "x", None, 7)])
    with pytest.raises(ValueError, match="name"):
        conform_to_schema(df, StructType.fromDDL("id long"))
