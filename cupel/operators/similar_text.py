"""Fuzzy matching of strings at edit distance 1, without an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    length,
    levenshtein,
    lit,
    sequence,
    shiftright,
    substr,
    xxhash64,
)

from cupel.operators.checks import find_duplicate_keys
from cupel.operators.joins import join


def find_one_edit_pairs(
    df: DataFrame, block_keys: Sequence[str], text_col: str
) -> DataFrame:
    """Pair rows with the same blocking key whose ``text_col`` differs by one insertion, deletion or substitution.

    ``df`` must be unique on ``block_keys`` and ``text_col``. Each pair is returned once, with the non-blocking
    columns suffixed ``_a`` and ``_b``.

    Each string is split at every position, with and without the character there, and each split is hashed into
    a signature. Two strings are one edit apart exactly when they share a split, so the join produces only matches.
    However skewed a block is, the number of strings that share a split is bounded by the alphabet size.
    """
    block_keys = list(block_keys)
    candidates = join(
        df,
        find_duplicate_keys(df, block_keys).select(*block_keys),
        block_keys,
        "inner",
        reduced=True,
    )
    split_id = col("_cut")
    position = shiftright(split_id, 1)
    skip_chars = split_id % 2
    signatures = candidates.withColumn(
        "_cut", explode(sequence(lit(0), length(text_col) * 2))
    ).withColumn(
        "_cut",
        xxhash64(
            F.left(text_col, position), substr(text_col, position + skip_chars + 1)
        ),
    )
    other_cols = [name for name in df.columns if name not in block_keys]
    left, right = (
        signatures.withColumnsRenamed({name: f"{name}_{side}" for name in other_cols})
        for side in "ab"
    )
    text_a = col(f"{text_col}_a")
    text_b = col(f"{text_col}_b")
    pairs = left.join(right, [*block_keys, "_cut"]).where(
        (text_a < text_b) & (levenshtein(text_a, text_b) == 1)
    )
    return pairs.drop("_cut").distinct()
