"""Exact Jaccard similarity self-join on word shingles, implemented as a metric-space join on Jaccard distance.

Pivots partition a region into Voronoi cells. Documents near a boundary are replicated to the neighbouring cell's
window, as required by the triangle inequality, and the cells are joined recursively: across tasks while a region is
large, then within one task. A region too dense to split is joined in tiles, skipping pairs that its pivot resolves.

Unrelated texts are all at distance 1 from each other, so random pivots cannot partition a whole corpus. The initial
regions come from prefix filtering instead: two linked sets must share one of their rarest shingles, and all documents
containing such a shingle start in the region of the one with the smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cupel.llm.arrays import (
    to_list_array,
    group_hashes_by_parent,
    segment_sum,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
)
from cupel.llm.regions import PIVOT_SAMPLE_SIZE, SPLIT_PROGRESS_RATIO, JaccardSpace
from cupel.llm.shards import Items, ShardLayout, ShardedCorpus, get_doc_ids
from cupel.llm.steps import store, add_group_aggregates
from cupel.llm.texts import TextBatch, WordSpans
from cupel.llm.workers import MemoryReleasingTask
from cupel.operators.columns import union_all
from cupel.operators.graph import connected_components

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
# Maximum load that a single task joins. Each document adds 1, plus 1 per thousand shingles.
MAX_REGION_LOAD = 1024

_PROFILE_SCHEMA = (
    "doc_id long, size long, twin_key array<long>, shingles array<long>, n_rare int"
)
_SUBREGION_SCHEMA = """
    doc_id long, size long, copies long, shingles array<long>, load long,
    region long, met array<long>, settled boolean, core boolean
"""
_LINK_SCHEMA = "doc_id long, root long, partners long"


def find_jaccard_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    count_links: bool = True,
    region_load: int = MAX_REGION_LOAD,
    layout: ShardLayout = ShardLayout(),
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``n_links`` (the number of direct matches) for each ``doc_id``.

    Text is split on ASCII whitespace, with A to Z lowercased. Each document is represented as a set of 64-bit shingle
    hashes; a text shorter than ``shingle_words`` is a single shingle. Two documents are linked if their Jaccard
    similarity is at least ``percent``, and each connected component is identified by its smallest document id.

    If ``count_links`` is false, ``n_links`` is omitted. This makes large groups of near duplicates much cheaper,
    because two documents linked to the same pivot do not need to be compared.

    Texts that are null or contain no words have no links. Rows with a null id are dropped, and rows that share an id
    are deduplicated, keeping the text that sorts first.
    """
    if not (0 < percent <= 100 and shingle_words > 0):
        raise ValueError("percent must be from 1 to 100, and a shingle needs a word")
    valid_docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    shards = ShardedCorpus.of(
        valid_docs, partial(_ShardShingles, size=shingle_words), layout
    ).total(_ShardShingles.listed, np.add)
    profiles = store(
        shards.apply(partial(_ShardShingles.profile, percent=percent), _PROFILE_SCHEMA)
    )

    candidates = profiles.where("n_rare > 0").withColumn("one", lit(1))
    duplicate_groups = add_group_aggregates(
        candidates,
        ["twin_key"],
        "doc_id",
        leader=(F.min, "doc_id"),
        copies=(F.sum, "one"),
    )
    duplicate_groups = store(
        duplicate_groups.withColumn(
            "shingles", expr("IF(doc_id = leader, shingles, NULL)")
        ).drop("twin_key", "one")
    )
    members = _assign_initial_regions(duplicate_groups.where("doc_id = leader"))
    links = store(
        union_all(
            _join_regions(members, JaccardSpace(percent, count_links), region_load)
        )
    )

    roots = connected_components(links.selectExpr("doc_id AS a", "root AS b"))
    links_and_roots = links.selectExpr(
        "doc_id AS node", "root", "partners"
    ).unionByName(roots, allowMissingColumns=True)
    by_leader = links_and_roots.groupBy(col("node").alias("leader"))
    leader_stats = store(
        by_leader.agg(F.min("root").alias("root"), F.sum("partners").alias("partners"))
    )
    candidate_components = duplicate_groups.join(
        leader_stats, "leader", "left"
    ).selectExpr(
        "doc_id", "size", "coalesce(root, leader)", "copies - 1 + zeroifnull(partners)"
    )
    singletons = profiles.where("n_rare = 0").selectExpr(
        "doc_id", "size", "doc_id", "0L"
    )
    result = candidate_components.union(singletons).toDF(
        "doc_id", "n_shingles", "component_id", "n_links"
    )
    return result if count_links else result.drop("n_links")


class _ShardShingles:
    """The distinct shingles of each document in a shard."""

    def __init__(self, rows: pa.Table, size: int):
        self.rows = rows.take(find_run_starts(get_doc_ids(rows)))
        words = WordSpans(TextBatch(self.rows["text"], lower=True))
        hashes = words.window_hashes(size)
        for n_words in range(1, size):
            if len(doc_starts := words.offsets[:-1][words.counts == n_words]):
                hashes[doc_starts] = words.window_hashes(n_words)[doc_starts]
        starts = concat_ranges(
            words.offsets[:-1],
            np.maximum(words.counts - size + 1, np.minimum(words.counts, 1)),
        )
        starts = starts[
            group_hashes_by_parent(words.owners[starts], hashes[starts]).is_first()
        ]
        self.owners = words.owners[starts]
        self.hashes = hashes[starts]

    def listed(self) -> Items:
        """Return each shingle hash with a count of 1, to be summed into document frequencies."""
        return [self.hashes], np.ones(len(self.hashes), np.int64)

    def profile(self, doc_freqs: np.ndarray, percent: int) -> list:
        """Build each document's profile, keeping its shared shingles (rarest first) if there are enough for a link.

        Any match must contain one of the first ``n_rare`` shingles. Documents with the same ``twin_key`` have the same
        size and shared shingles and are linked to each other, so one can represent the whole group.
        """
        sizes = np.bincount(self.owners, minlength=len(self.rows))
        offsets = sizes_to_offsets(sizes)
        is_shared = doc_freqs > 1
        n_shared = segment_sum(is_shared, offsets)
        n_rare = np.where(
            sizes > 0, np.maximum(n_shared - (percent * sizes + 99) // 100 + 1, 0), 0
        )
        shared_idx = np.flatnonzero(is_shared & (n_rare > 0)[self.owners])
        shared_idx = shared_idx[
            np.lexsort(
                (
                    self.hashes[shared_idx],
                    doc_freqs[shared_idx],
                    self.owners[shared_idx],
                )
            )
        ]

        meets_threshold = 100 * n_shared >= percent * (2 * sizes - n_shared)
        key_hashes = np.where(is_shared | ~meets_threshold[self.owners], self.hashes, 0)
        checksums = [
            segment_sum(values, offsets, np.uint64).view(np.int64)
            for values in (mix64(key_hashes), mix64(mix64(key_hashes)))
        ]
        dedup_key = to_list_array(
            np.column_stack((sizes, *checksums)).ravel(), np.full(len(sizes), 3)
        )
        shingles = to_list_array(
            self.hashes[shared_idx].view(np.int64), n_shared * (n_rare > 0)
        )
        return [self.rows["doc_id"], sizes, dedup_key, shingles, n_rare]


def _assign_initial_regions(profiles: DataFrame) -> DataFrame:
    """Assign each document to a region per rare shingle, keyed by the smallest id with that rare shingle."""
    rare_shingles = profiles.selectExpr(
        "doc_id", "explode(slice(shingles, 1, n_rare)) AS shingle"
    )
    with_id_range = add_group_aggregates(
        rare_shingles,
        ["shingle"],
        "doc_id",
        first=(F.min, "doc_id"),
        last=(F.max, "doc_id"),
    )
    regions = (
        with_id_range.where("first < last")
        .groupBy("doc_id")
        .agg(sort_array(collect_set("first")).alias("regions"))
    )
    members = profiles.join(regions, "doc_id").selectExpr(
        "*", "posexplode(regions) AS (earlier, region)"
    )
    return members.selectExpr(
        "doc_id",
        "size",
        "copies",
        "shingles",
        "region",
        "slice(regions, 1, earlier) AS met",
    )


def _join_regions(
    members: DataFrame, space: JaccardSpace, region_load: int
) -> Iterator[DataFrame]:
    """Join the regions that fit in a single task and split or tile the rest, one level at a time."""
    members = members.selectExpr(
        "*", "CAST(NULL AS long) AS parent_load", "false AS settled", "false AS core"
    )
    join = MemoryReleasingTask(space.join)
    while True:
        with_load = members.selectExpr(
            "*", "1 + size(shingles) div 1000 AS own", "IF(settled, 0, own) AS own_open"
        )
        aggregates = {"load": (F.sum, "own"), "open_load": (F.sum, "own_open")}
        members = store(
            add_group_aggregates(with_load, ["region"], "doc_id", **aggregates)
        )
        fits_in_task = col("load") <= region_load
        yield members.where(fits_in_task).groupBy("region").applyInArrow(
            lambda region: join(region), _LINK_SCHEMA
        )

        is_dense = expr(f"load > {SPLIT_PROGRESS_RATIO} * parent_load").eqNullSafe(True)
        dense = members.where(~fits_in_task & is_dense)
        splittable = members.where(~fits_in_task & ~is_dense)
        if not dense.isEmpty():
            yield _join_core(dense.where("core"))
            yield _join_tiles(dense, space, region_load)
        if splittable.isEmpty():
            return
        members = store(
            _split_regions(splittable, space, region_load)
        ).withColumnRenamed("load", "parent_load")


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id", "region"), n_blocks)


def _split_regions(
    members: DataFrame, space: JaccardSpace, region_load: int
) -> DataFrame:
    """Split each region, replicating a small sample to all of its blocks so that they select the same pivots."""
    n_blocks = ceil(col("load") / region_load)
    sampled = members.groupBy("region", _assign_block(lit(PIVOT_SAMPLE_SIZE))).agg(
        min_by(
            struct("doc_id", "size", "shingles", "met", "load"), xxhash64("doc_id")
        ).alias("drawn")
    )
    replicated = sampled.select("region", "drawn.*").withColumn(
        "block", explode(sequence(lit(0), n_blocks - 1))
    )
    by_block = members.withColumn("block", _assign_block(n_blocks)).groupBy(
        "region", "block"
    )
    cogrouped = by_block.cogroup(replicated.groupBy("region", "block"))
    split = MemoryReleasingTask(space.split)
    return cogrouped.applyInArrow(
        lambda block, sample: split(block, sample), _SUBREGION_SCHEMA
    )


def _join_core(core: DataFrame) -> DataFrame:
    """Link all members of each region's core without pairwise comparisons."""
    ids = core.select("region", "doc_id", "copies")
    with_totals = add_group_aggregates(
        ids, ["region"], "doc_id", root=(F.min, "doc_id"), total=(F.sum, "copies")
    )
    return with_totals.selectExpr("doc_id", "root", "total - copies AS partners")


def _join_tiles(members: DataFrame, space: JaccardSpace, region_load: int) -> DataFrame:
    """Compare each block of unresolved members with all later blocks.

    Blocks of ``settled`` members are ordered last and are never compared with each other.
    """
    n_open, n_settled = (
        ceil(expr(load) / region_load) for load in ("open_load", "load - open_load")
    )
    block = when(col("settled"), n_open + _assign_block(n_settled)).otherwise(
        _assign_block(n_open)
    )
    n_replicas = when(col("settled"), n_open).otherwise(n_open + n_settled)
    with_block = members.where("open_load > 0").withColumn("block", block)
    replicated = with_block.withColumn(
        "other", explode(sequence(lit(0), n_replicas - 1))
    )
    tiles = replicated.selectExpr(
        "*", "least(block, other) AS low", "greatest(block, other) AS high"
    )
    join = MemoryReleasingTask(space.join_tile)
    return tiles.groupBy("region", "low", "high").applyInArrow(
        lambda tile: join(tile), _LINK_SCHEMA
    )
