"""Detect benchmark contamination with approximate string matching based on the pigeonhole principle.

An item that allows ``k`` edits is split into ``k + 1`` seeds, so any match contains at least one seed unchanged.
Rolling hashes find these exact hits, and Myers' bit-parallel algorithm (1999) computes the edit distance around each.
No match within the edit budget is missed, and the corpus is not shuffled.

Any ``k + 1`` non-overlapping seeds work, so seeds are chosen to avoid wording that many items share, such as a
question template. A single hit on such wording would require a comparison with each of those items.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from cupel.llm.arrays import (
    GroupIndex,
    merge_spans,
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
)
from cupel.llm.steps import store
from cupel.llm.texts import ALPHANUMERIC, TextBatch, WordSpans, annotate

ERROR_PERCENT = 20
MIN_ITEM_WORDS = 5
# Approximate text size of each benchmark block sent to the tasks. Each block takes one pass over the corpus.
BLOCK_BYTES = 32 << 20

_PREFILTER_BITS = 22
# A seed is too frequent if it occurs more than this many times in a block of items.
_SEED_FREQUENCY_THRESHOLD = 8
# Seed lengths to try, as percentages of the longest possible for the item.
_SEED_LENGTH_PERCENTS = (100, 75, 50)
_HITS_AT_ONCE = 1 << 18
_LEAKS_TYPE = "array<struct<item_id: long, distance: int, end_word: long>>"


def find_benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = ERROR_PERCENT,
    min_item_words: int = MIN_ITEM_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a ``leaks`` column listing the ``benchmark`` items (``item_id``, ``text``) found in each text, sorted by id.

    Texts are compared word by word, lowercased and without ASCII punctuation. An item matches if inserting, deleting
    or substituting at most ``error_percent`` of its words yields a passage of the text. Each leak records the minimum
    edit ``distance`` and the word offset at which the first passage with that distance ends.

    Null items and items shorter than ``min_item_words`` are skipped, as they would match by chance. Duplicate items
    count once. Each row is searched by its text alone, and null text has no leaks.
    """
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be from 0 to 99")
    items = benchmark.select(
        col("item_id").cast("long"), col("text").cast("string")
    ).toDF("item_id", "text")
    n_blocks = math.ceil(
        (items.agg(F.sum(octet_length("text"))).first()[0] or 1) / block_bytes
    )
    result = docs.withColumn("leaks", array().cast(_LEAKS_TYPE))
    for block in range(n_blocks):
        block_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        ).distinct()
        index = _SeedIndex(block_items.toArrow(), error_percent, max(min_item_words, 1))
        annotated = annotate(
            store(result) if block else result,
            index.search,
            f"_block_leaks {_LEAKS_TYPE}",
        )
        result = annotated.withColumn(
            "leaks", sort_array(concat("leaks", "_block_leaks"))
        ).drop("_block_leaks")
    return result


def best_match(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of a non-empty ``pattern`` in ``text``."""
    symbol_masks: dict = defaultdict(int)
    for idx, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << idx
    full_mask = (1 << len(pattern)) - 1
    last_bit = 1 << len(pattern) - 1
    # Vertical deltas: bit i marks a distance change of +1 or -1 from row i to the next in the current column.
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, start=1):
        match_or_neg = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = (((match_or_neg & vert_pos) + vert_pos) ^ vert_pos) | match_or_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_bit) - bool(horiz_neg & last_bit)
        vert_neg = (horiz_pos << 1) & diag_zero & full_mask
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        best = min(best, (distance, end))
    return best


def _words(column: pa.Array | pa.ChunkedArray) -> WordSpans:
    return WordSpans(TextBatch(pc.utf8_lower(column)), ALPHANUMERIC)


def _find_rarest_seeds(
    words: WordSpans, n_seeds: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Split each item into seeds of the given size; return the start, hash and frequency of its ``n_seeds`` rarest."""
    n_candidates = np.where(n_seeds > 0, words.counts // np.maximum(sizes, 1), 0)
    item_idx = np.repeat(np.arange(len(n_candidates)), n_candidates)
    starts = words.offsets[item_idx] + concat_ranges(0, n_candidates) * sizes[item_idx]
    seeds = np.array([starts, starts, starts])
    for size in np.unique(sizes[item_idx]).tolist():
        hashes = words.window_hashes(size)
        size_mask = sizes[item_idx] == size
        hash_groups = GroupIndex(hashes)
        seeds[1:, size_mask] = (
            hashes.view(np.int64)[starts[size_mask]],
            hash_groups.spread(hash_groups.sizes)[starts[size_mask]],
        )
    return seeds[
        :,
        np.lexsort((seeds[2], item_idx))[
            concat_ranges(sizes_to_offsets(n_candidates)[:-1], n_seeds)
        ],
    ]


def _select_seeds(
    words: WordSpans, n_seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select ``n_seeds`` seeds per item and return their start offsets, hashes and sizes.

    Each item uses the longest size at which none of its seeds is too frequent, falling back to the maximum size.
    """
    item_idx = np.repeat(np.arange(len(n_seeds)), n_seeds)
    max_sizes = words.counts // np.maximum(n_seeds, 1)
    seeds = np.zeros((3, len(item_idx)), np.int64)
    pending = n_seeds > 0
    for percent in _SEED_LENGTH_PERCENTS:
        sizes = np.maximum(max_sizes * percent // 100, np.minimum(max_sizes, 2))
        seed_idx = np.flatnonzero(pending[item_idx])
        starts, hashes, frequencies = _find_rarest_seeds(
            words, n_seeds * pending, sizes
        )
        pending = (
            np.bincount(
                item_idx[seed_idx][frequencies > _SEED_FREQUENCY_THRESHOLD],
                minlength=len(n_seeds),
            )
            > 0
        )
        accepted = ~pending[item_idx[seed_idx]] | (percent == 100)
        seeds[:, seed_idx[accepted]] = (
            starts[accepted],
            hashes[accepted],
            sizes[item_idx[seed_idx[accepted]]],
        )
    return seeds[0], seeds[1].view(np.uint64), seeds[2]


class _SeedIndex:
    """The seeds of one block of benchmark items, sorted by hash, with a prefilter that rejects most lookups."""

    def __init__(self, items: pa.Table, error_percent: int, min_words: int):
        words = _words(items["text"])
        self.ids = items["item_id"].to_pylist()
        self.symbols = words.hashes
        self.offsets = words.offsets
        self.lengths = words.counts
        self.budgets = words.counts * error_percent // 100
        starts, hashes, sizes = _select_seeds(
            words, np.where(words.counts >= min_words, self.budgets + 1, 0)
        )
        self.piece_sizes = np.unique(sizes).tolist()
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.items = words.owners[starts[order]]
        self.places = starts[order] - words.offsets[self.items]
        self.sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self.sieve[hashes >> 64 - _PREFILTER_BITS] = True

    def search(self, column: pa.Array) -> list[list]:
        """Return the leaks found in each text."""
        words = _words(column)
        best_leaks: list[dict] = [{} for _ in range(len(column))]
        candidate_spans = (
            span
            for hits in self._hits(words)
            for span in self._surroundings(words, *hits)
        )
        for item_idx, text_idx, start, end in candidate_spans:
            pattern = self.symbols[
                self.offsets[item_idx] : self.offsets[item_idx + 1]
            ].tolist()
            distance, match_end = best_match(pattern, words.hashes[start:end].tolist())
            if distance <= self.budgets[item_idx]:
                leak = (distance, start + match_end - words.offsets[text_idx])
                best_leaks[text_idx][item_idx] = min(
                    leak, best_leaks[text_idx].get(item_idx, leak)
                )
        return [
            [
                [(self.ids[item_idx], *leak) for item_idx, leak in leaks.items()]
                for leaks in best_leaks
            ]
        ]

    def _hits(self, words: WordSpans) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start offset and seed index of each exact hit, in batches of bounded size."""
        for size in self.piece_sizes:
            hashes = words.window_hashes(size)
            starts = np.flatnonzero(
                self.sieve.take((hashes >> 64 - _PREFILTER_BITS).view(np.int64))
            )
            left, right = (
                np.searchsorted(self.hashes, hashes[starts], side)
                for side in ("left", "right")
            )
            counts = right - left
            for low, high in pairwise(
                [
                    *find_run_starts(sizes_to_offsets(counts)[:-1] // _HITS_AT_ONCE),
                    len(counts),
                ]
            ):
                yield np.repeat(starts[low:high], counts[low:high]), concat_ranges(
                    left[low:high], counts[low:high]
                )

    def _surroundings(
        self, words: WordSpans, hit_starts: np.ndarray, seed_idx: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Return the item index, text index and word range of each candidate span, merging overlapping spans."""
        item_idx = self.items[seed_idx]
        text_idx = words.owners[hit_starts]
        aligned_starts = hit_starts - self.places[seed_idx]
        starts = np.maximum(
            aligned_starts - self.budgets[item_idx], words.offsets[text_idx]
        )
        ends = np.minimum(
            aligned_starts + self.lengths[item_idx] + self.budgets[item_idx],
            words.offsets[text_idx + 1],
        )
        pair_offsets = (item_idx * len(words.counts) + text_idx) * (len(words) + 1)
        (pair_keys, _), (starts, ends) = np.divmod(
            merge_spans(pair_offsets + starts, pair_offsets + ends), len(words) + 1
        )
        return zip(*np.divmod(pair_keys, len(words.counts)), starts, ends, strict=True)
