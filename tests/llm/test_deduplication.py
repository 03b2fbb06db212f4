"""Test byte and passage deduplication against a brute-force sliding-window scan."""

from __future__ import annotations

from itertools import groupby
from random import Random

import pytest

from cupel.llm.shards import ShardLayout
from cupel.llm.substring_dedup import remove_repeated_passages
from cupel.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import (
    documents,
    edited,
    generate_overlapping_documents,
    generate_words,
    split_words,
)
from tests.support import to_multiset, recompute_after_shuffle_loss, make_multi_file_df

SMALL_SHARDS = ShardLayout(shard_bytes=8_000, fan_out=4)


def brute_force_deduplicate(sequences, window, within_document):
    """Return the retained elements and removed spans of each sequence, keyed by document ID."""
    seen, results = set(), {}
    for doc_id, sequence in sorted(sequences.items()):
        removed, doc_windows = [False] * len(sequence), (
            seen if within_document else set()
        )
        for start in range(len(sequence) - window + 1):
            if sequence[start : start + window] in seen:
                removed[start : start + window] = [True] * window
            doc_windows.add(sequence[start : start + window])
        seen |= doc_windows
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(sequence)), removed.__getitem__)
            if is_removed
        ]
        results[doc_id] = [
            element for element, is_removed in zip(sequence, removed) if not is_removed
        ], [(r[0], r[-1] + 1) for r in runs]
    return results


def make_corpus(seed):
    long_doc = generate_words(Random(seed), 15_000)
    return [
        *generate_overlapping_documents(seed),
        (-100, " ".join(long_doc)),
        (-99, " ".join(edited(Random(seed), long_doc, 300))),
    ]


@pytest.mark.parametrize(
    ("window", "layout", "screen"),
    [
        (50, ShardLayout(), True),
        (50, ShardLayout(), False),
        (21, SMALL_SHARDS, True),
        (128, ShardLayout(), True),
    ],
)
def test_byte_deduplication_matches_brute_force(
    spark, monkeypatch, window, layout, screen
):
    monkeypatch.setattr(
        "cupel.llm.suffix_dedup._RERANKED_AT_ONCE", layout.shard_bytes // 100
    )
    rows = make_corpus(window)
    expected = brute_force_deduplicate(
        {doc_id: (text or "").encode() for doc_id, text in rows},
        window,
        within_document=False,
    )
    actual = remove_repeated_bytes(
        documents(spark, rows), window, layout, screen
    ).collect()
    assert {
        row.doc_id: (list(row.kept), row.removed_spans) for row in actual
    } == expected
    assert all(row.n_bytes == len(row.kept) + row.n_removed for row in actual)


@pytest.mark.parametrize(
    ("window", "layout"),
    [(20, ShardLayout()), (20, SMALL_SHARDS), (7, ShardLayout()), (1, ShardLayout())],
)
def test_passage_deduplication_matches_brute_force(spark, window, layout):
    rows = make_corpus(window + layout.fan_out)
    expected = brute_force_deduplicate(
        {doc_id: tuple(split_words(text)) for doc_id, text in rows},
        window,
        within_document=True,
    )
    actual = remove_repeated_passages(documents(spark, rows), window, layout).collect()
    assert {
        row.doc_id: (split_words(row.text), row.removed_spans) for row in actual
    } == expected
    assert all(
        row.n_words == len(split_words(row.text)) + row.n_removed for row in actual
    )
    assert all(
        row.text == (dict(rows)[row.doc_id] or "")
        for row in actual
        if not row.n_removed
    )


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_handles_null_and_duplicate_ids_and_column_name_collisions(spark, remove):
    text = " ".join(generate_words(Random(0), 30))
    docs = documents(
        spark, [(1, text), (1, text), (2, text), (None, text), (None, None)]
    )
    deduplicated = remove(
        docs.selectExpr(
            "*", "'s' AS shard", "'o' AS others", "'d' AS `a.b`", "-1 AS N_REMOVED"
        )
    )
    actual = deduplicated.selectExpr(
        "doc_id", "n_removed > 0", "concat(shard, others, `a.b`)"
    )
    expected = [(1, False), (1, False), (2, True), (None, True), (None, False)]
    assert to_multiset(actual) == to_multiset([(*row, "sod") for row in expected])


def test_passage_deduplication_is_correct_after_shuffle_output_loss(spark):
    rows = generate_overlapping_documents(5)
    expected = brute_force_deduplicate(
        {doc_id: tuple(split_words(text)) for doc_id, text in rows},
        20,
        within_document=True,
    )
    deduplicated = remove_repeated_passages(
        make_multi_file_df(spark, rows, "doc_id long, text string"), layout=SMALL_SHARDS
    )
    actual = recompute_after_shuffle_loss(deduplicated.select("doc_id", "text"))
    assert sorted(
        (doc_id, split_words(text)) for doc_id, text in actual.elements()
    ) == [(doc_id, words) for doc_id, (words, _) in expected.items()]
