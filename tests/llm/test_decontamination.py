"""Test pigeonhole search and bit-parallel edit distance against the full DP table. Benchmark items are synthetic."""

from __future__ import annotations

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cupel.llm.decontamination import best_match, find_benchmark_leaks
from cupel.session import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, SCHEMAS, documents, edited, generate_words
from tests.support import get_physical_plan


def reference_best_match(pattern, text):
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, text_token in enumerate(text, start=1):
        previous, column = column, [0]
        for row, pattern_token in enumerate(pattern):
            column.append(
                min(
                    previous[row] + (pattern_token != text_token),
                    previous[row + 1] + 1,
                    column[row] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=100))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert best_match(pattern, text) == reference_best_match(pattern, text)


@pytest.mark.parametrize("block_bytes", [1 << 20, 900])
def test_finds_exactly_the_matches_within_max_edit_distance(spark, block_bytes):
    rng = Random(0)
    items = [generate_words(rng, size) for size in (5, 9, 10, 14, 15, 23, 40, 70)] + [
        ["ka", "lo"] * 6
    ]
    edited_items = [
        edited(rng, item, rng.randint(0, len(item) // 3))
        for item in rng.choices(items, k=120)
    ]
    texts = [
        generate_words(rng, rng.choice([0, 7]))
        + words
        + generate_words(rng, rng.choice([0, 9]))
        for words in edited_items
    ]
    texts += [items[5][:12], items[5][12:], items[0] + items[1] + items[0]]
    benchmark = create_local_dataframe(
        spark, list(enumerate(map(" ".join, items))), SCHEMAS["benchmark"]
    )
    docs = documents(spark, list(enumerate(map(" ".join, texts))))
    actual = find_benchmark_leaks(docs, benchmark, block_bytes=block_bytes).collect()
    for row in actual:
        matches = [
            (item_id, *reference_best_match(item, texts[row.doc_id]))
            for item_id, item in enumerate(items)
        ]
        assert row.leaks == [
            match for match in matches if match[1] <= len(items[match[0]]) // 5
        ]
    assert 40 < sum(bool(row.leaks) for row in actual) < len(texts) == len(actual)


@pytest.mark.parametrize("template_words", [4, 12, 17, 28])
def test_finds_all_items_sharing_a_template(spark, monkeypatch, template_words):
    monkeypatch.setattr("cupel.llm.decontamination._HITS_AT_ONCE", 7)
    rng = Random(template_words)
    template = generate_words(rng, template_words)
    items = [template + generate_words(rng, 30 - template_words) for _ in range(20)]
    texts = [template + edited(rng, item, rng.randint(0, 8)) for item in items * 2]
    benchmark = create_local_dataframe(
        spark, list(enumerate(map(" ".join, items))), SCHEMAS["benchmark"]
    )
    actual = find_benchmark_leaks(
        documents(spark, list(enumerate(map(" ".join, texts)))), benchmark
    ).collect()
    for row in actual:
        matches = [
            (item_id, *reference_best_match(item, texts[row.doc_id]))
            for item_id, item in enumerate(items)
        ]
        assert row.leaks == [match for match in matches if match[1] <= 6]
    assert sum(bool(row.leaks) for row in actual) > 20


def test_template_only_documents_trigger_no_comparisons(spark, monkeypatch):
    comparisons = spark.sparkContext.accumulator(0)
    rng = Random(0)

    def count_comparison(pattern, text):
        comparisons.add(1)
        return 0, 0

    monkeypatch.setattr("cupel.llm.decontamination.best_match", count_comparison)
    template = " ".join(generate_words(rng, 15))
    items = [
        (
            item_id,
            " ".join([template, *(f"w{item_id}x{position}" for position in range(15))]),
        )
        for item_id in range(2000)
    ]
    docs = documents(spark, [*((doc_id, template) for doc_id in range(200)), items[7]])
    find_benchmark_leaks(
        docs, create_local_dataframe(spark, items, SCHEMAS["benchmark"])
    ).collect()
    assert comparisons.value == 1


def test_ignores_case_and_punctuation_and_handles_edge_case_rows(spark):
    question = "Which öld river runs past the mill?"
    benchmark = create_local_dataframe(
        spark,
        [(1, question), (1, question), (2, None), (3, "one")],
        SCHEMAS["benchmark"],
    )
    contaminated_text = "word " * 300_000 + "WHICH ÖLD river, runs\npast the mill"
    actual = find_benchmark_leaks(
        documents(
            spark, [(None, text) for text in [*EDGE_CASE_TEXTS, contaminated_text]]
        ),
        benchmark,
    )
    assert "Exchange" not in get_physical_plan(actual)
    assert [row.leaks for row in actual.collect()] == [[]] * len(EDGE_CASE_TEXTS) + [
        [(1, 0, 300_007)]
    ]
