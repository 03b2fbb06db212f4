"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share their hash functions and are stored slot by slot,
so ANDing an n-gram's slots yields a bitmask of all matching languages. Each text's hits are counted per language and
corrected for the filter's false positive rate. The language with the highest match rate is predicted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    expr,
    greatest,
    lit,
    shiftright,
)

from cupel.llm.arrays import GroupIndex, segment_sum
from cupel.llm.steps import store
from cupel.llm.texts import TextBatch, annotate, iter_chunk_slices

UNDETERMINED = "und"
# The model uses 4 MB per eight languages, so at most 128 MB.
MAX_LANGUAGES = 256

# Measured in UTF-8 bytes.
_NGRAM_SIZES = (2, 4)
_SLOT_BITS = 22
# Odd multipliers, one per hash function.
_HASH_CONSTANTS = (0x2545F491, 0x6C8E9CF5)
# An n-gram is added to a language's filter if its relative frequency is at least one in a million and at least a
# quarter of that in any other language. This excludes noise from foreign-language quotes and mislabelled rows.
_MIN_SHARE, _MIN_RATIO = 1e-6, 0.25
_NON_LETTER_TO_SPACE = bytes(
    value if value > 127 or bytes([value]).isalpha() else ord(" ")
    for value in range(256)
)


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters, most common language first. Bit ``n % 8`` of ``masks[n // 8]`` belongs to ``languages[n]``."""

    languages: list[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, column: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams found in each language, as a (language, text) array."""
        ngrams, offsets = _extract_ngrams(column)
        hits = np.zeros((len(self.languages), len(column)))
        for values in ngrams:
            slots = [
                (values * np.uint32(multiplier)) >> 32 - _SLOT_BITS
                for multiplier in _HASH_CONSTANTS
            ]
            for plane, masks in enumerate(self.masks):
                matches = np.bitwise_and.reduce(
                    [masks.take(indices) for indices in slots]
                )
                for bit, counts in enumerate(hits[8 * plane : 8 * plane + 8]):
                    counts += segment_sum(matches >> bit & 1, offsets, np.int32)
        fp_rates = self.false_positive_rates[:, None]
        return (
            (hits / (len(ngrams) * np.diff(offsets)) - fp_rates) / (1 - fp_rates)
        ).clip(0, 1)


def train_language_filters(docs: DataFrame) -> LanguageFilters:
    """Build the filters from the n-grams of all rows with non-null ``text`` and ``lang``."""
    labelled = (
        docs.select(col("lang").cast("string"), col("text").cast("string"))
        .toDF("lang", "text")
        .dropna()
    )
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, ngram long, uses long"
    )
    counts = store(
        partial_counts.groupBy("lang", "ngram").agg(F.sum("uses").alias("uses"))
    )
    totals = counts.groupBy("lang").agg(F.sum("uses").alias("all_uses"))
    totals = totals.orderBy(desc("all_uses"), "lang").limit(MAX_LANGUAGES + 1).toArrow()
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"the filters hold at most {MAX_LANGUAGES} languages")
    lang_index = docs.sparkSession.createDataFrame(
        totals.append_column("number", [np.arange(len(totals), dtype="i4")])
    )

    freq = col("uses") / col("all_uses")
    min_freq = greatest(
        lit(_MIN_SHARE), _MIN_RATIO * F.max(freq).over(Window.partitionBy("ngram"))
    )
    ngrams = (
        counts.join(broadcast(lang_index), "lang")
        .withColumn("belongs", freq >= min_freq)
        .where("belongs")
    )
    slots = [
        shiftright(col("ngram") * multiplier % (1 << 32), 32 - _SLOT_BITS)
        for multiplier in _HASH_CONSTANTS
    ]
    bits = ngrams.withColumn("slot", explode(array(*slots))).groupBy(
        expr("number div 8").alias("plane"), "slot"
    )
    slot_masks = bits.agg(
        expr("bit_or(shiftleft(1, number % 8))").alias("mask")
    ).toArrow()

    masks = np.zeros((math.ceil(len(totals) / 8), 1 << _SLOT_BITS), np.uint8)
    masks[slot_masks["plane"].to_numpy(), slot_masks["slot"].to_numpy()] = slot_masks[
        "mask"
    ].to_numpy()
    fill_ratios = np.array(
        [
            np.mean(masks[lang_idx // 8] >> lang_idx % 8 & 1)
            for lang_idx in range(len(totals))
        ]
    )
    return LanguageFilters(
        totals["lang"].to_pylist(), masks, fill_ratios ** len(_HASH_CONSTANTS)
    )


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``, the fraction of the text's n-grams found in the predicted language.

    Each row is classified on its text alone, and ties go to the more common language. Texts that are null or contain
    no letters get ``und`` with score 0, as do all texts if the model has no languages.
    """

    def predict_batch(column: pa.Array) -> list:
        if not filters.languages:
            return [[UNDETERMINED] * len(column), np.zeros(len(column))]
        scores = filters.shares(column)
        has_letters = pc.match_substring_regex(column, r"\pL").fill_null(False)
        predictions = pa.array(filters.languages).take(scores.argmax(axis=0))
        return [
            pc.if_else(has_letters, predictions, UNDETERMINED),
            pc.if_else(has_letters, scores.max(axis=0), 0.0),
        ]

    return annotate(docs, predict_batch, "lang_pred string, lang_score double")


def _extract_ngrams(column: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-grams of each size at every byte position, and the per-text offsets.

    Texts are lowercased and ASCII non-letters become spaces. Each text is prefixed with three spaces, so no n-gram
    mixes content from two texts.
    """
    texts = TextBatch(
        pc.utf8_replace_slice(pc.utf8_lower(column.fill_null("")), 0, 0, "   ")
    )
    texts.data = texts.data.translate(_NON_LETTER_TO_SPACE)
    four_grams = texts.numbers("<u4", padding=b" ").copy()
    return [
        four_grams & np.uint32(256**size - 1) for size in _NGRAM_SIZES
    ], texts.offsets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            column = batch["text"].filter(pc.equal(batch["lang"], language))
            arrays = (
                values
                for chunk in iter_chunk_slices(column)
                for values in _extract_ngrams(column[chunk])[0]
            )
            ngrams, counts = np.concatenate(
                [np.unique(values, return_counts=True) for values in arrays], axis=1
            )
            groups = GroupIndex(ngrams)
            columns = [
                pa.repeat(language, len(groups.starts)),
                groups.pick(ngrams),
                groups.reduce(np.add, counts),
            ]
            yield pa.record_batch(columns, ["lang", "ngram", "uses"])
