"""Per-task operations on a region of the Jaccard metric space: pivot-based partitioning and exact similarity joins.

A member is a row with a ``doc_id``, its set ``size``, the ``shingles`` it shares with other documents, its number of
``copies`` and ``met``, the earlier regions that also contain it. Regions overlap, and each pair is assigned to the
first region that contains both members, so members that share an entry in ``met`` are not compared again.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cupel.llm.arrays import (
    GroupIndex,
    to_list_array,
    flatten_list_array,
    segment_sum,
    mix64,
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)

PIVOT_SAMPLE_SIZE = 16
# A region that retains more than this fraction of its parent's members is too dense to be worth splitting again.
SPLIT_PROGRESS_RATIO = 0.8

_LEAF_MEMBERS = 8
_COLUMN_BATCH_SIZE = 4096
_EPSILON = 1e-9


class _RaggedArray(NamedTuple):
    """Variable-length lists of distinct integers, stored as flat values and offsets."""

    values: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> _RaggedArray:
        sizes = np.diff(self.offsets)[indices]
        return _RaggedArray(
            self.values[concat_ranges(self.offsets[indices], sizes)],
            sizes_to_offsets(sizes),
        )

    def overlaps(self, other: _RaggedArray) -> np.ndarray:
        """Compute pairwise intersection sizes with the lists in ``other``, as a product of incidence matrices."""
        all_values = np.concatenate((self.values, other.values))
        groups = GroupIndex(all_values)
        is_other = np.arange(len(all_values)) >= len(self.values)
        is_shared = groups.reduce(np.logical_or, is_other) & ~groups.reduce(
            np.logical_and, is_other
        )
        columns = np.split(
            groups.spread(np.where(is_shared, np.cumsum(is_shared) - 1, -1)),
            [len(self.values)],
        )
        counts = np.zeros((len(self.offsets) - 1, len(other.offsets) - 1), np.int64)
        n_shared = is_shared.sum()
        for start in range(0, n_shared, _COLUMN_BATCH_SIZE):
            width = min(_COLUMN_BATCH_SIZE, n_shared - start)
            left, right = (
                side._incidence(col_idx - start, width)
                for side, col_idx in zip((self, other), columns)
            )
            counts += (left @ right.T).astype(np.int64)
        return counts

    def _incidence(self, columns: np.ndarray, width: int) -> np.ndarray:
        positions = np.flatnonzero((columns >= 0) & (columns < width))
        matrix = np.zeros((len(self.offsets) - 1, width), np.float32)
        matrix[
            np.searchsorted(self.offsets, positions, side="right") - 1,
            columns[positions],
        ] = 1
        return matrix


class _ShingleSets(NamedTuple):
    """Shingle sets, represented by their full sizes and the shingles they may share."""

    sizes: np.ndarray
    shingles: _RaggedArray

    @classmethod
    def of(cls, members: pa.Table) -> _ShingleSets:
        return cls(
            members["size"].to_numpy(),
            _RaggedArray(*flatten_list_array(members["shingles"])),
        )

    def take(self, indices: np.ndarray) -> _ShingleSets:
        return _ShingleSets(self.sizes[indices], self.shingles.take(indices))

    def distances(self, other: _ShingleSets) -> np.ndarray:
        intersection = self.shingles.overlaps(other.shingles)
        return 1 - intersection / (np.add.outer(self.sizes, other.sizes) - intersection)

    def links(self, other: _ShingleSets, percent: int) -> np.ndarray:
        intersection = self.shingles.overlaps(other.shingles)
        return 100 * intersection >= percent * (
            np.add.outer(self.sizes, other.sizes) - intersection
        )


@dataclass(frozen=True)
class JaccardSpace:
    """A Jaccard metric space in which two sets match if their similarity is at least ``percent``."""

    percent: int
    count_links: bool

    @property
    def radius(self) -> float:
        """The maximum distance between two matching sets."""
        return 1 - self.percent / 100

    def join(self, members: pa.Table) -> pa.Table:
        """Find all matching pairs within a region that fits in one task."""
        members = members.sort_by("doc_id")
        seen = _RaggedArray(*flatten_list_array(members["met"]))
        matches = self._join(
            _ShingleSets.of(members), np.triu(seen.overlaps(seen) == 0, 1)
        )
        return _summarise_links(members, *np.nonzero(matches))

    def join_tile(self, members: pa.Table) -> pa.Table:
        """Find all matching pairs between the ``low`` and ``high`` blocks of a region."""
        members = members.sort_by("doc_id")
        block, low, high = (
            members[name].to_numpy() for name in ("block", "low", "high")
        )
        left = np.flatnonzero(block == low)
        right = np.flatnonzero(block == high)
        sets = _ShingleSets.of(members)
        seen = _RaggedArray(*flatten_list_array(members["met"]))
        matches = sets.take(left).links(sets.take(right), self.percent) & (
            seen.take(left).overlaps(seen.take(right)) == 0
        )
        src, dst = np.nonzero(np.triu(matches, 1) if low[0] == high[0] else matches)
        return _summarise_links(members, left[src], right[dst])

    def split(self, members: pa.Table, sample: pa.Table) -> pa.Table:
        """Partition a batch of members into subregions, using pivots from a ``sample`` of the whole region.

        Pairs of ``settled`` members in a subregion need no comparison. Either they share an earlier region, or they
        form its ``core``: close enough to the pivot that the triangle inequality guarantees they are all connected.
        """
        sample = sample.sort_by("doc_id")
        pivots = sample.take(self._pivots(_ShingleSets.of(sample)))
        distances = _ShingleSets.of(members).distances(_ShingleSets.of(pivots))
        in_cell = self._cells(distances)
        parent_hash = mix64(members["region"].to_numpy()[:1] + 1)
        regions = mix64(
            ~parent_hash - np.arange(in_cell.shape[1], dtype=np.uint64)
        ).view(np.int64)
        seen = _RaggedArray(*flatten_list_array(members["met"]))
        markers = [prior_regions[:1] for prior_regions in pivots["met"].to_pylist()]
        core_radius = (self.radius / 2 if self.count_links else self.radius) - _EPSILON

        subregions = []
        for cell, marker in enumerate([*markers, markers[0] or [regions[0]]]):
            indices = np.flatnonzero(in_cell[:, cell])
            inherited, (rows, prior_cells) = seen.take(indices), np.nonzero(
                in_cell[indices, :cell]
            )
            member_idx = np.concatenate(
                (offsets_to_parent_indices(inherited.offsets), rows)
            )
            values = np.concatenate((inherited.values, regions[prior_cells]))[
                np.argsort(member_idx, kind="stable")
            ]
            counts = np.bincount(member_idx, minlength=len(indices))
            is_core = (
                np.zeros(len(indices), bool)
                if marker
                else (counts == 0) & (distances[indices, cell] <= core_radius)
            )
            is_settled = is_core | (
                segment_sum(np.isin(values, marker), sizes_to_offsets(counts)) > 0
            )
            base_cols = {
                name: members[name].take(indices)
                for name in ("doc_id", "size", "copies", "shingles", "load")
            }
            region_cols = {
                "region": np.full(len(indices), regions[cell]),
                "met": to_list_array(values, counts),
            }
            subregions.append(
                pa.table(
                    base_cols | region_cols | {"settled": is_settled, "core": is_core}
                )
            )
        return pa.concat_tables(subregions)

    def _pivots(self, sample: _ShingleSets) -> np.ndarray:
        """Greedily select central sets as pivots, far enough apart to be outside each other's boundary windows."""
        distances, pivots = sample.distances(sample), []
        for candidate in np.argsort(distances.sum(axis=1), kind="stable"):
            if (distances[candidate, pivots] > 2 * self.radius + _EPSILON).all():
                pivots.append(candidate)
        return np.array(pivots)

    def _cells(self, distances: np.ndarray) -> np.ndarray:
        """Return a mask of the sets in each Voronoi cell or its boundary window, with a final cell for outliers.

        If ``x`` matches a set in the cell of pivot ``p``, the triangle inequality puts it at most one radius beyond
        that cell's distance cutoff, and at most two radii further from ``p`` than from its own nearest pivot.
        Replicating ``x`` only to earlier cells is enough to find every match.
        """
        cutoff = 2 / 3 * (1 - self.radius)
        nearest = distances.min(axis=1, keepdims=True)
        n_cells = distances.shape[1]
        primary_cell = np.where(
            nearest <= cutoff, distances.argmin(axis=1, keepdims=True), n_cells
        )
        in_window = (
            distances
            <= np.minimum(cutoff + self.radius, nearest + 2 * self.radius) + _EPSILON
        )
        in_cell = primary_cell == np.arange(n_cells + 1)
        in_cell[:, :n_cells] |= in_window & (np.arange(n_cells) < primary_cell)
        return in_cell

    def _join(self, sets: _ShingleSets, pending: np.ndarray) -> np.ndarray:
        """Return a mask of the ``pending`` pairs that match, recursively partitioning the sets into small cells."""
        n_sets = len(sets.sizes)
        matches = np.zeros_like(pending)
        sample = sets.take(
            np.linspace(
                0, n_sets - 1, min(int(n_sets**0.5), PIVOT_SAMPLE_SIZE), dtype=int
            )
        )
        for in_cell in self._cells(sets.distances(sample.take(self._pivots(sample)))).T:
            indices = np.flatnonzero(in_cell)
            cell = np.ix_(indices, indices)
            pairs, pending[cell] = pending[cell], False
            if pairs.any():
                subset = sets.take(indices)
                can_split = (
                    _LEAF_MEMBERS < len(indices) <= SPLIT_PROGRESS_RATIO * n_sets
                )
                matches[cell] |= (
                    self._join(subset, pairs)
                    if can_split
                    else pairs & subset.links(subset, self.percent)
                )
        return matches


def _summarise_links(members: pa.Table, src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Return one row per matched member, with the first member of its connected component and its match count."""
    ids = members["doc_id"].to_numpy()
    copies = members["copies"].to_numpy()
    degrees = (
        np.bincount(src, copies[dst], len(ids))
        + np.bincount(dst, copies[src], len(ids))
    ).astype(np.int64)
    roots = np.arange(len(ids))
    while (unmerged := roots[src] != roots[dst]).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return pa.table({"doc_id": ids, "root": ids[roots], "partners": degrees}).filter(
        degrees > 0
    )
