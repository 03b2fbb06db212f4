"""Corpus-wide aggregation of items too numerous to be Spark rows, such as every shingle of every text.

Documents are hash-partitioned by id into shards of a few megabytes. Each shard pre-aggregates its items and sends each
distinct key once, in packed arrays, to the reducer that owns its key range. Totals are returned in request order, so
responses need neither positions nor keys: the shard recomputes its items and aligns the totals with them. The texts
are shuffled once, regardless of the number of aggregations.

With more shards than ``fan_out``, keys pass through additional levels of reducers, as in a tree aggregation. This keeps
the arrays large and limits each reducer to about one shard's worth of keys, even with key skew. A shard depends only
on the documents themselves, so a retried task produces the same arrays.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import count
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cupel.llm.arrays import (
    GroupIndex,
    sizes_to_offsets,
    compress_columns,
    find_run_starts,
    decompress_columns,
)
from cupel.llm.workers import MemoryReleasingTask

# Placeholder for a null id, which sorts after all other ids.
NULL_ID_SENTINEL = np.iinfo(np.int64).max

_KEYS_PER_GROUP = 1 << 32
_MESSAGE_SCHEMA = "shard long, sender long, records binary"

# Hash columns that identify items, and one value per item. The first hash column is truncated for the shuffle, so
# about one item in 5,000 collides, which is acceptable for filters. A second column is kept in full and prevents this.
# Expensive values can be passed as a callable, since they are only needed when building requests.
Items = tuple[Sequence[np.ndarray], np.ndarray | Callable[[], np.ndarray]]


@dataclass(frozen=True)
class ShardLayout:
    """The target shard size and the maximum number of reducers a shard sends to. Neither affects results."""

    shard_bytes: int = 4 << 20
    fan_out: int = 256


@dataclass(frozen=True)
class _AggregationTree:
    """A tree of reducers. Each level merges ``width`` senders and splits their key range into ``width`` partitions."""

    width: int
    levels: int

    def keys(self, hashes: Sequence[np.ndarray]) -> list[np.ndarray]:
        truncated = hashes[0] % np.uint64(self.width**self.levels * _KEYS_PER_GROUP)
        return [column.view(np.int64) for column in (truncated, *hashes[1:])]

    def send(
        self,
        sender: int,
        level: int,
        keys: Sequence[np.ndarray],
        values: np.ndarray,
        agg_func: np.ufunc,
    ):
        groups = GroupIndex(*keys)
        records = np.array(
            [*map(groups.pick, keys), groups.reduce(agg_func, values)], np.int64
        )
        partitions = records[0] // (
            self.width ** (self.levels - level) * _KEYS_PER_GROUP
        )
        starts = find_run_starts(partitions)
        return _encode_messages(
            sender,
            sender - sender % self.width**level + partitions[starts],
            records,
            starts,
        )


@dataclass(frozen=True)
class ShardedCorpus:
    """Sharded documents and the aggregations defined on them so far.

    ``view`` converts a shard's rows to the operator's input representation. Functions passed to ``total`` and
    ``apply`` receive that view, followed by the results of all earlier aggregations, one value per item.
    """

    rows: DataFrame
    view: Callable[[pa.Table], Any]
    tree: _AggregationTree
    questions: tuple[Callable[..., Items], ...] = ()
    answers: DataFrame | None = None

    @classmethod
    def of(
        cls, docs: DataFrame, view: Callable[[pa.Table], Any], layout: ShardLayout
    ) -> ShardedCorpus:
        """Hash-partition documents into shards. All columns except ``text`` pass through in the ``others`` struct."""
        passthrough_cols = [
            f"`{name.replace('`', '``')}`"
            for name in docs.drop("doc_id", "text").columns
        ]
        rows = docs.select(
            col("doc_id").cast("long").alias("doc_id"),
            col("text").cast("string").alias("text"),
            F.struct("doc_id", *passthrough_cols).alias("others"),
        )
        total_bytes = (
            rows.agg(F.sum(zeroifnull(octet_length("text")) + 16)).first()[0] or 0
        )
        n_shards = max(
            math.ceil(total_bytes / layout.shard_bytes),
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        levels = next(
            levels for levels in count(1) if layout.fan_out**levels >= n_shards
        )
        width = next(width for width in count(1) if width**levels >= n_shards)
        shard_hash = xxhash64(coalesce("doc_id", xxhash64("text")))
        sharded = rows.withColumn("shard", pmod(shard_hash, lit(n_shards))).repartition(
            "shard"
        )
        return cls(sharded, view, _AggregationTree(width, levels))

    def total(
        self, extractor: Callable[..., Items], agg_func: np.ufunc
    ) -> ShardedCorpus:
        """Add an aggregation that computes, for each item from ``extractor``, the corpus-wide total for its key."""
        extract_items = self._replay(extractor)
        tree = self.tree

        def build_requests(rows: pa.Table, responses: pa.Table | None) -> pa.Table:
            hashes, values = extract_items(rows, responses)
            return tree.send(
                get_shard_id(rows),
                1,
                tree.keys(hashes),
                values() if callable(values) else values,
                agg_func,
            )

        requests = _cogroup_by_shard(
            self.rows, self.answers, build_requests, _MESSAGE_SCHEMA
        )
        # Every later step also reads these responses. A dedicated shuffle lets Spark compute them only once.
        responses = _resolve_requests(requests, tree, agg_func, 1).withColumn(
            "question", lit(len(self.questions))
        )
        responses = responses.repartition("shard")
        responses = (
            responses if self.answers is None else self.answers.unionByName(responses)
        )
        return replace(self, questions=(*self.questions, extractor), answers=responses)

    def apply(
        self, func: Callable[..., Sequence], schema: str | StructType
    ) -> DataFrame:
        """Apply ``func`` to each shard. It must return one array per column of ``schema``."""
        return apply_per_shard(self.rows, self.answers, self._replay(func), schema)

    def with_others(self, schema: str) -> StructType:
        """Return ``schema`` with the ``others`` passthrough column prepended."""
        return StructType([self.rows.schema["others"], *StructType.fromDDL(schema)])

    def _replay(self, func: Callable) -> Callable:
        view = self.view
        tree = self.tree
        extractors = self.questions

        def run_with_totals(rows: pa.Table, responses: pa.Table | None):
            shard = view(sort_shard_rows(rows))
            prior_totals = []
            for idx, extractor in enumerate(extractors):
                hashes, _ = extractor(shard, *prior_totals)
                totals = _decode_totals(
                    responses.filter(pc.equal(responses["question"], idx))
                )
                prior_totals.append(GroupIndex(*tree.keys(hashes)).spread(totals))
            return func(shard, *prior_totals)

        return run_with_totals


def sort_shard_rows(rows: pa.Table) -> pa.Table:
    """Sort a shard's rows, which may arrive in any order."""
    return rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def get_shard_id(rows: pa.Table) -> int:
    """Return the id of the shard that the rows belong to."""
    return rows["shard"][0].as_py()


def get_doc_ids(rows: pa.Table) -> np.ndarray:
    """Return a shard's document ids, with nulls replaced by ``NULL_ID_SENTINEL``."""
    return rows["doc_id"].fill_null(NULL_ID_SENTINEL).to_numpy()


def restore_passthrough_columns(result: DataFrame) -> DataFrame:
    """Flatten the ``others`` struct, skipping fields whose names collide with a result column."""
    result_cols = result.drop("others").columns
    existing_names = {name.lower() for name in result_cols}
    passthrough_cols = [
        name
        for name in result.schema["others"].dataType.names
        if name.lower() not in existing_names
    ]
    return result.select(
        *(col("others")[name].alias(name) for name in passthrough_cols), *result_cols
    )


def apply_per_shard(
    df: DataFrame, side_df: DataFrame | None, func: Callable, schema: str | StructType
) -> DataFrame:
    """Apply ``func`` to each shard of ``df``, cogrouped with ``side_df``. It must return one array per column."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(struct)
    return _cogroup_by_shard(
        df,
        side_df,
        lambda left, right: pa.table(list(func(left, right)), schema=arrow_schema),
        struct,
    )


def _cogroup_by_shard(
    df: DataFrame, side_df: DataFrame | None, func: Callable, schema: str | StructType
) -> DataFrame:
    shards = df.groupBy("shard")
    task = MemoryReleasingTask(func)
    if side_df is None:
        return shards.applyInArrow(lambda left: task(left, None), schema)
    return shards.cogroup(side_df.groupBy("shard")).applyInArrow(
        lambda left, right: task(left, right), schema
    )


def _resolve_requests(
    requests: DataFrame, tree: _AggregationTree, agg_func: np.ufunc, level: int
) -> DataFrame:
    """Resolve the requests sent to one level of reducers. Only the last level sees a key's corpus-wide total."""

    def forward(messages: pa.Table, _: None) -> pa.Table:
        (*keys, values), _ = _decode_messages(messages)
        return tree.send(get_shard_id(messages), level + 1, keys, values, agg_func)

    def respond(messages: pa.Table, responses: pa.Table | None) -> pa.Table:
        (*keys, values), starts = _decode_messages(messages)
        groups = GroupIndex(*keys)
        totals = (
            groups.reduce(agg_func, values)
            if responses is None
            else _decode_totals(responses)
        )
        return _encode_messages(
            get_shard_id(messages),
            messages["sender"].to_numpy(),
            groups.spread(totals)[None],
            starts,
        )

    if level == tree.levels:
        return _cogroup_by_shard(requests, None, respond, _MESSAGE_SCHEMA)
    forwarded = _cogroup_by_shard(requests, None, forward, _MESSAGE_SCHEMA)
    return _cogroup_by_shard(
        requests,
        _resolve_requests(forwarded, tree, agg_func, level + 1),
        respond,
        _MESSAGE_SCHEMA,
    )


def _encode_messages(
    sender: int, receivers: np.ndarray, records: np.ndarray, starts: np.ndarray
) -> pa.Table:
    payloads = pa.array(
        [compress_columns(part) for part in np.split(records, starts, axis=1)[1:]],
        pa.binary(),
    )
    return pa.table(
        {
            "shard": receivers,
            "sender": np.full(len(receivers), sender),
            "records": payloads,
        }
    )


def _decode_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    parts = [decompress_columns(payload) for payload in messages["records"].to_pylist()]
    return (
        np.concatenate(parts, axis=1),
        sizes_to_offsets([part.shape[1] for part in parts])[:-1],
    )


def _decode_totals(responses: pa.Table) -> np.ndarray:
    """Decode totals in key order. Sorting by sender is enough because reducers own ascending key ranges."""
    return (
        _decode_messages(responses.sort_by("sender"))[0][0]
        if responses.num_rows
        else np.empty(0, np.int64)
    )
