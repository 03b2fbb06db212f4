"""Test byte-level BPE encoding against tiktoken, and the encode/decode round trip."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cupel.llm.byte_bpe import Vocabulary, decode, encode_texts
from cupel.llm.jobs import read_vocabulary
from cupel.llm.word_split import SPLIT_PATTERN, build_character_classes, split_words
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import to_multiset, get_physical_plan

BYTE_VOCAB = {bytes([value]): value for value in range(256)}
CHARACTER_CLASSES = build_character_classes()


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


def encoded(spark, texts, vocabulary, **options):
    encoded_df = encode_texts(
        documents(spark, list(enumerate(texts))).coalesce(1), vocabulary, **options
    )
    rows = encoded_df.select(
        "doc_id", "token_ids", decode("token_ids", vocabulary.tokens).alias("bytes")
    ).collect()
    return [row[1:] for row in sorted(rows)]


def expected(texts, vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return [
        (reference_encoding.encode_ordinary(text or ""), (text or "").encode())
        for text in texts
    ]


def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary):
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "It's  they'll\n\n\n 12345 <|endoftext|>   ",
        " " * 1001,
        "ab" * 20_001,
        "=" * 77 + "-" * 130,
    ]
    texts += ["".join(rng.choices("aaab e\n'sß中文.1٣́", k=200)) for _ in range(60)]
    texts += [" ".join(generate_words(rng, 500)), "".join(generate_words(rng, 200))]
    assert encoded(spark, texts, vocabulary) == expected(texts, vocabulary)


def test_matches_tiktoken_with_multiple_batches_and_few_common_words(spark, vocabulary):
    rng = Random(1)
    texts = [
        " ".join(rng.choices(generate_words(rng, 50), range(50), k=200_000))
        for _ in range(5)
    ]
    assert encoded(spark, texts, vocabulary, common_words=20) == expected(
        texts, vocabulary
    )


@settings(deadline=None, database=None, max_examples=1000)
@given(
    st.lists(
        st.none() | st.text(" ''\n\x1c\x85\u3000slrevé中😀1٣.") | st.text(), max_size=4
    )
)
def test_split_words_matches_regex_pretokenization(texts):
    words, counts = split_words(pa.array(texts, pa.string()), CHARACTER_CLASSES)
    matches = [regex.findall(SPLIT_PATTERN, text or "") for text in texts]
    assert words.to_pylist() == [
        word.encode() for text_matches in matches for word in text_matches
    ]
    assert counts.tolist() == list(map(len, matches))


def test_merges_leftmost_pair_first_and_preserves_null_and_duplicate_ids(spark):
    docs = documents(
        spark, [(1, "aaaaa"), (1, "aaaaa"), (None, "aaab"), (2, None)]
    ).selectExpr("*", "0 AS token_ids")
    encoded_df = encode_texts(
        docs, Vocabulary.of(BYTE_VOCAB | {b"aa": 256, b"ab": 257})
    )
    assert "Exchange" not in get_physical_plan(encoded_df)
    actual = encoded_df.selectExpr("doc_id", "array_join(token_ids, ' ')")
    assert to_multiset(actual) == to_multiset(
        [(1, "256 256 97"), (1, "256 256 97"), (None, "256 257"), (2, "")]
    )


@pytest.mark.parametrize("ranks", [{b"a": 0}, BYTE_VOCAB | {b"abc": 256}])
def test_rejects_invalid_merge_ranks(ranks):
    with pytest.raises(ValueError):
        Vocabulary.of(ranks)
