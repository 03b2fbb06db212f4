"""Test the metric-space Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from cupel.llm.jaccard_join import find_jaccard_components
from cupel.llm.regions import JaccardSpace
from cupel.llm.shards import ShardLayout
from tests.llm.corpus import (
    documents,
    edited,
    generate_overlapping_documents,
    generate_words,
    split_words,
)
from tests.support import to_multiset


def brute_force_components(rows, size=5, percent=75):
    shingle_sets = {}
    for doc_id, text in rows:
        words = [word.encode().lower() for word in split_words(text)]
        shingle_sets[doc_id] = {
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, bool(words)))
        }
    return components(shingle_sets, percent)


def components(shingle_sets, percent):
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    link_counts = dict.fromkeys(shingle_sets, 0)
    for left, right in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            link_counts[left] += 1
            link_counts[right] += 1
            if groups[left] is not groups[right]:
                merged = groups[left] | groups[right]
                groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(groups[doc_id]), link_counts[doc_id])
        for doc_id in shingle_sets
    ]


def make_near_duplicate_clusters():
    """Return the standard test corpus plus a dense cluster, a sparse cluster, a long chain and numbered copies."""
    rng = Random(1)
    dense_base, sparse_base, chain_base, template = (
        generate_words(rng, count) for count in (300, 100, 700, 60)
    )
    texts = [edited(rng, dense_base, 1) for _ in range(70)] + [
        edited(rng, sparse_base, 2) for _ in range(70)
    ]
    texts += [chain_base[start : start + 100] for start in range(0, 600, 4)] + [
        [*template, str(i)] for i in range(30)
    ]
    return generate_overlapping_documents(0) + [
        (10**7 - i, " ".join(words)) for i, words in enumerate(texts)
    ]


def make_members_table(shingle_sets):
    shingles = list(map(sorted, shingle_sets.values()))
    columns = {
        "doc_id": list(shingle_sets),
        "size": list(map(len, shingles)),
        "shingles": shingles,
    }
    constant_columns = {
        name: [1] * len(shingle_sets) for name in ("copies", "load", "region")
    }
    return pa.table(
        columns
        | constant_columns
        | {"met": pa.array([[]] * len(shingle_sets), pa.list_(pa.int64()))}
    )


@pytest.mark.parametrize(
    "options", [{}, {"region_load": 16, "layout": ShardLayout(20_000, 3)}]
)
def test_components_and_link_counts_match_brute_force(spark, options):
    assert to_multiset(
        find_jaccard_components(
            documents(spark, make_near_duplicate_clusters()), **options
        )
    ) == to_multiset(brute_force_components(make_near_duplicate_clusters()))


def test_components_match_brute_force_without_link_counts(spark):
    actual = find_jaccard_components(
        documents(spark, make_near_duplicate_clusters()),
        3,
        85,
        count_links=False,
        region_load=40,
    )
    assert to_multiset(actual) == to_multiset(
        [
            row[:3]
            for row in brute_force_components(make_near_duplicate_clusters(), 3, 85)
        ]
    )


def test_threshold_is_inclusive_and_null_and_duplicate_ids_are_handled(spark):
    rows = [
        (1, "a b c d e f g"),
        (2, "A b c d e f g h"),
        (3, "p q r s t u"),
        (4, "p q r s t u v"),
    ]
    rows += [(5, "z"), (5, "z"), (5, "zz"), (6, "Z"), (None, "z"), (7, None), (8, "")]
    expected = [
        (1, 3, 1, 1),
        (2, 4, 1, 1),
        (3, 2, 3, 0),
        (4, 3, 4, 0),
        (5, 1, 5, 1),
        (6, 1, 5, 1),
    ]
    actual = find_jaccard_components(
        documents(spark, rows).selectExpr("*", "1 AS shard", "2 AS size")
    )
    assert to_multiset(actual) == to_multiset([*expected, (7, 0, 7, 0), (8, 0, 8, 0)])


@pytest.mark.parametrize("percent", [20, 50, 75, 90, 100])
@pytest.mark.parametrize("seed", range(4))
def test_windows_preserve_links_across_cell_boundaries(percent, seed):
    rng = Random(seed)
    starts = [rng.randrange(400) for _ in range(250)]
    shingle_sets = {
        doc_id: set(range(start, start + rng.randint(20, 40)))
        for doc_id, start in enumerate(starts)
    }
    actual = [
        tuple(row.values())
        for row in JaccardSpace(percent, True)
        .join(make_members_table(shingle_sets))
        .to_pylist()
    ]
    assert actual == [
        (doc_id, root, count)
        for doc_id, _, root, count in components(shingle_sets, percent)
        if count
    ]


def test_dense_cluster_is_resolved_by_pivot_without_pairwise_comparisons():
    cluster = make_members_table(
        {doc_id: set(range(200)) - {doc_id % 200, doc_id % 7} for doc_id in range(500)}
    )
    cells = JaccardSpace(75, True).split(cluster, cluster[:16])
    assert cells["core"].to_pylist() == [True] * 500
