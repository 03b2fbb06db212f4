"""Word-level substring deduplication using fixed-block anchors.

Each text is split into blocks of half a window, so every window contains a complete block. The blocks form an index
that is probed with the half-window at every position. Each match is extended in both directions to all full windows
containing it. A window is a duplicate if the same word sequence starts earlier in the corpus, and overlapping
duplicates are merged into maximal spans.

Matches are never joined pairwise. Each one only looks up its first occurrence, so a passage shared by a third of
the corpus costs no more than any other.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cupel.llm.arrays import (
    to_list_array,
    covered,
    group_hashes_by_parent,
    segment_sum,
    merge_spans,
    mix64,
    sizes_to_offsets,
)
from cupel.llm.shards import (
    Items,
    ShardLayout,
    ShardedCorpus,
    get_doc_ids,
    restore_passthrough_columns,
)
from cupel.llm.texts import TextBatch, WordSpans

WINDOW_WORDS = 20

# Weight of an indexed block. A probe has weight 1, so a sum above this value means that a block was matched.
_BLOCK_WEIGHT = 1 << 20
_OUTPUT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, layout: ShardLayout = ShardLayout()
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared exactly. Earlier means in a document with a smaller ``doc_id``,
    or at a lower position in the same text. Windows are matched against the original input. Whitespace following a
    removed span is also removed; all other whitespace is preserved. Adds ``n_words``, ``n_removed`` and
    ``removed_spans``, the half-open ranges of removed word indices.

    Null texts become empty. Null ids sort last, and rows with equal ids are not deduplicated against each other.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    indexed = ShardedCorpus.of(
        docs, partial(_ShardPassages, window=window), layout
    ).total(_ShardPassages.probe, np.add)
    extended = indexed.total(_ShardPassages.extend, np.minimum)
    return restore_passthrough_columns(
        extended.apply(_ShardPassages.cut, extended.with_others(_OUTPUT_SCHEMA))
    )


class _ShardPassages:
    """Tokenized texts and block hashes for one shard."""

    def __init__(self, rows: pa.Table, window: int):
        self.rows = rows
        self.window = window
        self.block = (window + 1) // 2
        self.texts = TextBatch(rows["text"])
        self.words = WordSpans(self.texts)
        self.probes = self.words.window_starts(self.block)
        self.block_hashes = self.words.window_hashes(self.block)

    def probe(self) -> Items:
        """Emit the hash and weight of every half-window. Block-aligned half-windows are also index entries."""
        word_positions = (
            self.probes - self.words.offsets[self.words.owners[self.probes]]
        )
        return [self.block_hashes[self.probes]], np.where(
            word_positions % self.block == 0, _BLOCK_WEIGHT, 1
        )

    def extend(self, weights: np.ndarray) -> Items:
        """Emit the hashes and document id of every full window that contains a block match."""
        starts = self._around_hits(weights)
        head = self.block_hashes[starts]
        tail = self.block_hashes[starts + self.window - self.block]
        return [mix64(head) + tail, head + mix64(~tail)], get_doc_ids(self.rows)[
            self.words.owners[starts]
        ]

    def cut(self, weights: np.ndarray, min_doc_ids: np.ndarray) -> list:
        """Remove every window that duplicates an earlier occurrence."""
        words = self.words
        starts = self._around_hits(weights)
        (hashes, _), doc_ids = self.extend(weights)
        duplicate_starts = starts[
            (min_doc_ids < doc_ids)
            | ~group_hashes_by_parent(words.owners[starts], hashes).is_first()
        ]

        # A removed span stops at the next word or the end of its text, so spans from different texts never merge.
        next_word_starts = np.append(words.starts, len(self.texts.data))[
            duplicate_starts + self.window
        ]
        text_ends = self.texts.offsets[words.owners[duplicate_starts] + 1] - 1
        byte_spans = merge_spans(
            words.starts[duplicate_starts], np.minimum(next_word_starts, text_ends)
        )
        span_starts, span_ends = np.searchsorted(words.starts, byte_spans)
        text_indices = words.owners[span_starts]
        span_counts = np.bincount(text_indices, minlength=len(self.texts))
        spans = pa.StructArray.from_arrays(
            list([span_starts, span_ends] - words.offsets[text_indices]),
            ["start", "end"],
        )
        removed_counts = segment_sum(
            span_ends - span_starts, sizes_to_offsets(span_counts)
        )
        return [
            self.rows["others"],
            self.texts.without(*byte_spans),
            words.counts,
            removed_counts,
            to_list_array(spans, span_counts),
        ]

    def _around_hits(self, weights: np.ndarray) -> np.ndarray:
        matches = self.probes[weights > _BLOCK_WEIGHT]
        starts = self.words.window_starts(self.window)
        return starts[
            covered(matches + self.block - self.window, matches + 1, len(self.words))[
                starts
            ]
        ]
