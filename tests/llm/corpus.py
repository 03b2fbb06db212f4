"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import re
from pathlib import Path
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cupel.session import create_local_dataframe
from tests.support import write_parquet

SYLLABLES = ("ka", "lo", "mi", "ren", "tas", "vu", "ön", "pé", "zi", "dor", "ech", "ul")
SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Ünë two three",
    "nul\x00inside \x1c \x85 😀 日本語のテキスト",
    "a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a a",
    "x" * 3000,
    "x" * 2999 + "y",
    "line\r\nline\r\nline\n\n \n \nline",
]


def generate_words(
    rng: Random, count: int, syllables: tuple[str, ...] = SYLLABLES
) -> list[str]:
    """Generate ``count`` random words of one to four syllables."""
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def edited(rng: Random, words: list[str], num_edits: int) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random insertions, deletions or substitutions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        num_deleted, num_inserted = rng.choice([(0, 1), (1, 0), (1, 1)])
        words[position : position + num_deleted] = generate_words(rng, num_inserted)
    return words


def generate_overlapping_documents(seed: int, count: int = 120) -> list[tuple]:
    """Generate documents with random IDs, including exact and near duplicates, shared passages and edge cases."""
    rng, word_lists = Random(seed), []
    for _ in range(count):
        source = rng.choice(word_lists) if word_lists else generate_words(rng, 80)
        start = rng.randrange(len(source))
        passage = source[start : start + rng.choice([9, 19, 20, 21, 45])]
        new_words = generate_words(rng, rng.randint(10, 150))
        variants = [
            new_words,
            source,
            edited(rng, source, 2),
            new_words + passage,
            passage + new_words + passage,
        ]
        word_lists.append(rng.choice(variants))
    texts = [
        rng.choice([" ", " ", " ", " \n"]).join(words) for words in word_lists
    ] + EDGE_CASE_TEXTS * 2
    return list(zip(rng.sample(range(-50, 10**6), len(texts)), texts, strict=True))


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return create_local_dataframe(spark, rows, "doc_id long, text string")


def write_corpus(directory: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables to ``directory`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(
            directory / f"{name}.parquet",
            tables.get(name, []),
            StructType.fromDDL(schema),
        )
    return str(directory)
