"""Byte-level substring deduplication across documents using distributed prefix doubling.

Each suffix is first ranked by its leading eight bytes. Spark then sorts the pairs (rank at a position, rank at a
growing offset from it), and the sort order yields new ranks for prefixes up to twice as long. A suffix is pruned once
it is unique to its document. Doubling stops at the length threshold, where equal ranks mean equal substrings.

Ranking every byte would shuffle the corpus dozens of times over, so an exact prefilter resolves the easy cases first.
Texts are split into runs of substrings with the same minimizer, the minimum hash over a substring's shorter
substrings. Equal substrings have equal minimizers, so:

* A run whose minimizer occurs in no other document is unique.
* A run that occurs in full in an earlier document is removed immediately; only its first occurrence stays a candidate.
* A second pass over the first occurrences uses longer minimizer seeds to prune more unique substrings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cupel.llm.arrays import (
    GOLDEN,
    GroupIndex,
    to_list_array,
    flatten_list_array,
    group_hashes_by_parent,
    segment_sum,
    merge_spans,
    mix64,
    sizes_to_offsets,
    offsets_to_parent_indices,
    compress_columns,
    concat_ranges,
    find_run_starts,
    decompress_columns,
)
from cupel.llm.shards import (
    NULL_ID_SENTINEL,
    Items,
    ShardLayout,
    ShardedCorpus,
    get_doc_ids,
    sort_shard_rows,
    apply_per_shard,
    restore_passthrough_columns,
    get_shard_id,
)
from cupel.llm.steps import store
from cupel.llm.texts import TextBatch
from cupel.storage.scratch import new_scratch_folder

MIN_BYTES = 50

_INITIAL_PREFIX_LENGTH = 8
_HASHED_AT_ONCE = 1 << 15
_RERANKED_AT_ONCE = 1 << 19
# One row per shard. ``texts`` holds each text's start offset and document id. ``copied`` holds the start positions of
# confirmed duplicates, ``open`` those of unresolved candidates, and ``repeats`` the candidates whose parts all occur
# in an earlier document. ``ranks`` covers the positions read by the next doubling step.
_STATE_SCHEMA = "shard long, texts binary, copied binary, n_open long, open binary, repeats binary, ranks binary"
_RANK_PAIRS_SCHEMA = (
    "rank long, next_rank long, shard long, first_id long, shared boolean"
)
_NEW_RANKS_SCHEMA = "shard long, ranks array<long>, first_ids array<long>"
_OUTPUT_SCHEMA = "kept binary, n_bytes long, n_removed long, removed_spans array<struct<start: long, end: long>>"


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    layout: ShardLayout = ShardLayout(),
    screen: bool = True,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs in a document with a smaller ``doc_id``.

    Texts are treated as UTF-8 bytes. Substrings never cross documents and are matched against the original input.
    ``text`` is replaced by ``kept``, the remaining bytes, which may contain partial characters. Adds ``n_bytes``,
    ``n_removed`` and ``removed_spans``, the maximal half-open ranges of removed bytes.

    ``screen=False`` disables the prefilter: every position is ranked without relying on hashes, at many times the
    shuffle volume.

    Null texts count as empty. Null ids sort last, and rows with equal ids are not deduplicated against each other.
    """
    if min_bytes < 2 * _INITIAL_PREFIX_LENGTH:
        raise ValueError(
            f"strings must have at least {2 * _INITIAL_PREFIX_LENGTH} bytes"
        )
    steps = _plan_doubling_steps(min_bytes)
    shards = ShardedCorpus.of(docs, partial(_ShardSubstrings, length=min_bytes), layout)
    if screen:
        shards = shards.total(_ShardSubstrings.minimizers, np.add).total(
            _ShardSubstrings.shared_runs, np.minimum
        )
        shards = shards.total(_ShardSubstrings.minimizers_left, np.add)
    rank_fn = partial(
        _ShardSubstrings.rank_undecided if screen else _ShardSubstrings.rank_all,
        first=steps[0],
    )

    folder = new_scratch_folder(docs.sparkSession, "suffix-ranks")
    state = store(shards.apply(rank_fn, _STATE_SCHEMA), folder)
    for step in steps:
        if state.where("n_open > 0").isEmpty():
            break
        previous_folder = folder
        folder = new_scratch_folder(docs.sparkSession, "suffix-ranks")
        state = store(_apply_doubling_step(state, step), folder)
        previous_folder.remove()
    return restore_passthrough_columns(
        apply_per_shard(
            shards.rows,
            state,
            partial(_cut, min_bytes),
            shards.with_others(_OUTPUT_SCHEMA),
        )
    )


class _PositionSpans:
    """Sorted positions in a shard, stored as half-open spans because most are contiguous."""

    def __init__(self, starts: np.ndarray, ends: np.ndarray):
        self.begins, self.ends = merge_spans(starts, ends)
        self.sizes = self.ends - self.begins

    def listed(self) -> np.ndarray:
        """Expand the spans into an array of positions."""
        return concat_ranges(self.begins, self.sizes)

    def where(self, mask: np.ndarray) -> _PositionSpans:
        """Filter the positions by ``mask``."""
        positions = self.listed()[mask]
        run_starts = find_run_starts(positions - np.arange(len(positions)))
        return _PositionSpans(
            positions[run_starts],
            positions[run_starts] + np.diff(run_starts, append=len(positions)),
        )

    def shifted(self, shifts: tuple[int, ...]) -> _PositionSpans:
        """Return the union of the positions offset by each of ``shifts``."""
        return _PositionSpans(
            np.add.outer(shifts, self.begins).ravel(),
            np.add.outer(shifts, self.ends).ravel(),
        )

    def places_of(self, other: _PositionSpans, shift: int) -> np.ndarray:
        """Return the indices into ``listed()`` of the positions in ``other``, each offset by ``shift``."""
        span_indices = (
            np.searchsorted(self.begins, other.begins + shift, side="right") - 1
        )
        return concat_ranges(
            sizes_to_offsets(self.sizes)[span_indices]
            + other.begins
            + shift
            - self.begins[span_indices],
            other.sizes,
        )


@dataclass(frozen=True)
class _DoublingStep:
    """A prefix-doubling step that pairs each rank with the rank ``offset`` bytes later.

    ``parts`` holds the offsets within a substring at which new ranks are required.
    """

    offset: int
    parts: tuple[int, ...]

    def ranked(self, starts: _PositionSpans) -> _PositionSpans:
        """Return the positions that this step assigns a new rank to."""
        return starts.shifted(self.parts)

    def read(self, starts: _PositionSpans) -> _PositionSpans:
        """Return the positions whose current rank this step reads."""
        return self.ranked(starts).shifted((0, self.offset))


def _plan_doubling_steps(
    length: int, part_offsets: tuple[int, ...] = (0,)
) -> list[_DoublingStep]:
    """Plan the doubling steps from eight bytes up to ``length``. In the last step the two halves may overlap."""
    if length == _INITIAL_PREFIX_LENGTH:
        return []
    half_length = 1 << (length - 1).bit_length() - 1
    half_offsets = tuple(
        {
            offset + shift
            for offset in part_offsets
            for shift in (0, length - half_length)
        }
    )
    return [
        *_plan_doubling_steps(half_length, half_offsets),
        _DoublingStep(length - half_length, part_offsets),
    ]


class _MinimizerRuns(NamedTuple):
    """Runs of consecutive substring start positions that share a minimizer, each with the index of its text."""

    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    minimizers: np.ndarray

    @classmethod
    def of(
        cls, prefixes: np.ndarray, offsets: np.ndarray, length: int, seed: int
    ) -> _MinimizerRuns:
        """Split texts into runs by the minimum hash of ``seed`` bytes within each substring of ``length`` bytes.

        ``prefixes`` holds the eight bytes starting at each position. Each text must be followed by one extra byte.
        """
        change_positions, min_hashes = _find_minimizer_changes(prefixes, length, seed)
        starts = np.sort(
            np.concatenate((change_positions, offsets[:-1])), kind="stable"
        )
        text_indices = offsets_to_parent_indices(np.searchsorted(starts, offsets))
        ends = np.minimum(
            np.append(starts[1:], offsets[-1]), offsets[text_indices + 1] - length
        )
        non_empty = starts < ends
        minimizers = mix64(
            min_hashes[
                np.searchsorted(change_positions, starts[non_empty], side="right") - 1
            ]
        )
        return cls(
            starts[non_empty], ends[non_empty], text_indices[non_empty], minimizers
        )

    def where(self, mask: np.ndarray) -> _MinimizerRuns:
        """Filter the runs by ``mask``."""
        indices = np.flatnonzero(mask)
        return _MinimizerRuns(*(column[indices] for column in self))

    def holders(self) -> Items:
        """Emit the minimizers, counting each once per document so that the counts sum to its document frequency."""
        return [self.minimizers], lambda: group_hashes_by_parent(
            self.owners, self.minimizers
        ).is_first().astype(np.int64)


class _ShardSubstrings:
    """Prefiltering and initial ranking of the substrings in one shard."""

    def __init__(self, rows: pa.Table, length: int):
        self.shard = get_shard_id(rows)
        self.length = length
        self.ids = get_doc_ids(rows)
        self.texts = TextBatch(rows["text"])
        self.runs = _MinimizerRuns.of(
            self.texts.numbers(),
            self.texts.offsets,
            length,
            seed=length * 2 // 3 // 8 * 8,
        )
        self._finer_runs = None

    def minimizers(self) -> Items:
        """Emit the minimizers of all runs for document frequency counting."""
        return self.runs.holders()

    def shared_runs(self, doc_freqs: np.ndarray) -> Items:
        """Emit the content hashes and document id of each run whose minimizer occurs in multiple documents."""
        runs = self.runs.where(doc_freqs > 1)
        content_hashes = self.texts.hash_spans(runs.starts, runs.ends - 1 + self.length)
        return [content_hashes + runs.minimizers, content_hashes], self.ids[runs.owners]

    def minimizers_left(self, doc_freqs: np.ndarray, min_doc_ids: np.ndarray) -> Items:
        """Emit the longer-seed minimizers of the first occurrences."""
        return self._left(doc_freqs, min_doc_ids).holders()

    def rank_all(self, first: _DoublingStep) -> list:
        """Rank the positions of all substrings by their eight-byte prefix."""
        return self._first_state(self.runs.where([]), self.runs, first)

    def rank_undecided(
        self,
        doc_freqs: np.ndarray,
        min_doc_ids: np.ndarray,
        refined_doc_freqs: np.ndarray,
        first: _DoublingStep,
    ) -> list:
        """Resolve known duplicate and unique substrings, and rank the remaining positions by eight-byte prefix."""
        duplicate_runs = self._copies(doc_freqs, min_doc_ids)[1]
        candidate_runs = self._left(doc_freqs, min_doc_ids).where(refined_doc_freqs > 1)
        return self._first_state(duplicate_runs, candidate_runs, first)

    def _first_state(
        self,
        duplicate_runs: _MinimizerRuns,
        candidate_runs: _MinimizerRuns,
        first: _DoublingStep,
    ) -> list:
        candidates = _PositionSpans(candidate_runs.starts, candidate_runs.ends)
        no_repeats = _PositionSpans(*np.empty((2, 0), np.int64))
        prefixes = self.texts.numbers(">u8")[first.read(candidates).listed()].astype(
            np.uint64
        )
        static_columns = (
            self.shard,
            compress_columns([self.texts.offsets[:-1], self.ids]),
            compress_columns(merge_spans(duplicate_runs.starts, duplicate_runs.ends)),
        )
        return _build_shard_state(
            static_columns,
            candidates,
            no_repeats,
            (prefixes ^ np.uint64(1 << 63)).view(np.int64),
        )

    def _copies(
        self, doc_freqs: np.ndarray, min_doc_ids: np.ndarray
    ) -> tuple[_MinimizerRuns, _MinimizerRuns]:
        """Split the shared runs into first occurrences and duplicates."""
        runs = self.runs.where(doc_freqs > 1)
        is_duplicate = min_doc_ids < self.ids[runs.owners]
        return runs.where(~is_duplicate), runs.where(is_duplicate)

    def _left(self, doc_freqs: np.ndarray, min_doc_ids: np.ndarray) -> _MinimizerRuns:
        """Re-split the first occurrences with a longer seed, treating each contiguous span as a separate text."""
        if self._finer_runs is None:
            span_starts, ends = merge_spans(
                *self._copies(doc_freqs, min_doc_ids)[0][:2]
            )
            sizes = ends - span_starts + self.length
            prefixes = self.texts.numbers()[concat_ranges(span_starts, sizes)]
            offsets = sizes_to_offsets(sizes)
            runs = _MinimizerRuns.of(
                prefixes, offsets, self.length, seed=self.length - self.length // 12
            )
            starts, ends = np.add(runs[:2], (span_starts - offsets[:-1])[runs.owners])
            self._finer_runs = _MinimizerRuns(
                starts, ends, self.texts.owners(starts), runs.minimizers
            )
        return self._finer_runs


def _find_minimizer_changes(
    prefixes: np.ndarray, length: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions where the minimizer of the next ``length`` bytes changes, and its new values."""
    starts = [np.empty(0, np.int64)]
    min_hashes = [np.empty(0, np.uint64)]
    for chunk_start in range(0, len(prefixes) - length + 1, _HASHED_AT_ONCE):
        hashes = prefixes[
            chunk_start : chunk_start + _HASHED_AT_ONCE + length - 8
        ].copy() * np.uint64(GOLDEN)
        hashes, width = hashes ^ (hashes >> 32), 8
        while width < seed:
            step = min(width, seed - width)
            hashes = hashes[:-step] * np.uint64(GOLDEN + width) + hashes[step:]
            width = width + step
        while width < length:
            step = min(width - seed + 1, length - width)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            width = width + step
        changes = find_run_starts(hashes)
        starts.append(chunk_start + changes)
        min_hashes.append(hashes[changes])
    starts = np.concatenate(starts)
    min_hashes = np.concatenate(min_hashes)
    changes = find_run_starts(min_hashes)
    return starts[changes], min_hashes[changes]


def _build_shard_state(
    static_columns: tuple[int, bytes, bytes],
    candidates: _PositionSpans,
    repeats: _PositionSpans,
    ranks: np.ndarray,
) -> list:
    """Build a shard's state row. The leading ``static_columns`` are constant across doubling steps."""
    spans = [
        compress_columns([positions.begins, positions.ends])
        for positions in (candidates, repeats)
    ]
    return [
        [value]
        for value in (
            *static_columns,
            candidates.sizes.sum(),
            *spans,
            compress_columns([ranks]),
        )
    ]


def _apply_doubling_step(state: DataFrame, step: _DoublingStep) -> DataFrame:
    """Sort the rank pairs globally and update each shard's state with its new ranks.

    Pairs are deduplicated within each shard before the shuffle, which limits skew from very frequent substrings.
    """

    def emit_rank_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _RankPairs(batch[row : row + 1], step).distinct()
            for batch in batches
            for row in range(len(batch))
        )

    pairs = state.mapInArrow(emit_rank_pairs, _RANK_PAIRS_SCHEMA)
    sorted_pairs = pairs.repartitionByRange("rank", "next_rank").sortWithinPartitions(
        "rank", "next_rank"
    )
    ranks = sorted_pairs.selectExpr("*", "spark_partition_id() AS part").mapInArrow(
        _rerank, _NEW_RANKS_SCHEMA
    )
    return apply_per_shard(
        state,
        ranks,
        lambda shard_state, new_ranks: _RankPairs(shard_state, step).reranked(
            new_ranks
        ),
        _STATE_SCHEMA,
    )


class _RankPairs:
    """The rank pairs of one shard in one doubling step."""

    def __init__(self, state: pa.Table | pa.RecordBatch, step: _DoublingStep):
        (self.state,), self.doubling = state.to_pylist(), step
        self.starts, (self.text_starts, self.ids) = _PositionSpans(
            *decompress_columns(self.state["open"])
        ), decompress_columns(self.state["texts"])
        self.positions = step.ranked(self.starts)
        (ranks,), input_positions = decompress_columns(self.state["ranks"]), step.read(
            self.starts
        )
        self.pair = [
            ranks[input_positions.places_of(self.positions, shift)]
            for shift in (0, step.offset)
        ]
        self.groups = GroupIndex(*self.pair)

    def distinct(self) -> pa.RecordBatch:
        """Return the shard's distinct pairs, each with its minimum document id and whether other ids share it."""
        doc_ids = self._ids_at(self.positions)
        min_doc_ids = self.groups.reduce(np.minimum, doc_ids)
        max_doc_ids = self.groups.reduce(np.maximum, doc_ids)
        columns = [
            *map(self.groups.pick, self.pair),
            np.full(len(min_doc_ids), self.state["shard"]),
            min_doc_ids,
            min_doc_ids < max_doc_ids,
        ]
        return pa.record_batch(
            columns, ["rank", "next_rank", "shard", "first_id", "shared"]
        )

    def reranked(self, new_ranks: pa.Table) -> list:
        """Apply the new ranks, which sort in the same order as the pairs, and prune candidates with a unique part."""
        (ranks, _), (min_doc_ids, _) = flatten_list_array(
            new_ranks["ranks"]
        ), flatten_list_array(new_ranks["first_ids"])
        order = np.argsort(ranks, kind="stable")
        ranks, min_doc_ids = self.groups.spread(ranks[order]), self.groups.spread(
            min_doc_ids[order]
        )
        min_ids_by_part = (
            min_doc_ids[self.positions.places_of(self.starts, offset)]
            for offset in self.doubling.parts
        )
        doc_id_lower_bounds = reduce(np.maximum, min_ids_by_part)
        candidates = self.starts.where(doc_id_lower_bounds < NULL_ID_SENTINEL)
        repeats = self.starts.where(doc_id_lower_bounds < self._ids_at(self.starts))
        static_columns = self.state["shard"], self.state["texts"], self.state["copied"]
        return _build_shard_state(
            static_columns,
            candidates,
            repeats,
            ranks[self.positions.places_of(self.doubling.ranked(candidates), 0)],
        )

    def _ids_at(self, positions: _PositionSpans) -> np.ndarray:
        text_indices = (
            np.searchsorted(self.text_starts, positions.begins, side="right") - 1
        )
        return np.repeat(self.ids[text_indices], positions.sizes)


def _rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Dense-rank the pairs in a sorted partition. Pairs unique to one document get ``NULL_ID_SENTINEL`` as first id."""
    rank_offset = 0
    for pairs, starts in _rebatch_on_run_boundaries(batches):
        shard_ids, shard_min_ids, is_shared = (
            pairs[name].to_numpy() for name in ("shard", "first_id", "shared")
        )
        sizes = np.diff(starts, append=len(pairs))
        ranks = (pairs["part"][0].as_py() << 36) + rank_offset + np.arange(len(starts))
        min_doc_ids = np.where(
            (sizes > 1) | is_shared[starts],
            np.minimum.reduceat(shard_min_ids, starts),
            NULL_ID_SENTINEL,
        )
        rank_offset += len(starts)
        shard_groups = GroupIndex(shard_ids)
        list_columns = [
            to_list_array(
                np.repeat(values, sizes)[shard_groups.order], shard_groups.sizes
            )
            for values in (ranks, min_doc_ids)
        ]
        yield pa.record_batch(
            [shard_groups.pick(shard_ids), *list_columns],
            ["shard", "ranks", "first_ids"],
        )


def _rebatch_on_run_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Coalesce sorted batches without splitting runs of equal pairs, and yield each table with its run starts."""

    def combine_buffered_batches() -> tuple[pa.Table, np.ndarray]:
        pairs = pa.Table.from_batches(buffer)
        return pairs, find_run_starts(
            pairs["rank"].to_numpy(), pairs["next_rank"].to_numpy()
        )

    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _RERANKED_AT_ONCE:
            pairs, starts = combine_buffered_batches()
            buffer = pairs[starts[-1] :].to_batches()
            if len(starts) > 1:
                yield pairs[: starts[-1]], starts[:-1]
    if buffer:
        yield combine_buffered_batches()


def _cut(length: int, rows: pa.Table, state: pa.Table) -> list:
    rows = sort_shard_rows(rows)
    texts = TextBatch(rows["text"])
    run_starts, run_ends = np.hstack(
        [decompress_columns(state[name][0].as_py()) for name in ("copied", "repeats")]
    )
    span_starts, span_ends = merge_spans(run_starts, run_ends - 1 + length)
    text_indices = texts.owners(span_starts)
    span_counts = np.bincount(text_indices, minlength=len(texts))
    spans = pa.StructArray.from_arrays(
        list([span_starts, span_ends] - texts.offsets[text_indices]), ["start", "end"]
    )
    removed_counts = segment_sum(span_ends - span_starts, sizes_to_offsets(span_counts))
    return [
        rows["others"],
        texts.without(span_starts, span_ends),
        texts.sizes,
        removed_counts,
        to_list_array(spans, span_counts),
    ]
