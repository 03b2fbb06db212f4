"""Blocking for record linkage: generate the candidate pairs that satisfy at least one blocking rule."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    expr,
    inline,
    length,
    lit,
    overlay,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from cupel.operators.checks import any_of
from cupel.operators.graph import build_group_edges
from cupel.operators.joins import Lookup, join_all
from cupel.storage.scratch import materialize


@dataclass(frozen=True)
class BlockingRule:
    """A rule that requires an exact match on the ``equal`` fields and a fuzzy match on the ``near`` fields.

    The ``near`` fields are concatenated, and match if they are equal after deleting at most one character per side,
    which covers any single edit or adjacent transposition. Null fields never match. With ``unless_known``, the
    rule is a fallback that applies only to pairs where that field is null in at least one record.
    """

    equal: Sequence[str]
    near: Sequence[str] = ()
    unless_known: str | None = None


def generate_candidate_pairs(
    records: DataFrame, fields: Sequence[str], rules: Sequence[BlockingRule]
) -> DataFrame:
    """Return the distinct ``id`` pairs ``(a, b)``, with ``a < b``, whose records satisfy a blocking rule.

    Records that are equal in all ``fields`` are deduplicated into one profile. Its lowest id is paired with each of
    its other ids, and represents them in pairs with other profiles. Every pair of matching profiles is returned.
    """
    eligible = records.where(any_of(map(_is_complete, rules)))
    with_profile = eligible.withColumn("profile", to_json(struct(*fields)))
    duplicate_pairs = materialize(
        build_group_edges(with_profile, ["profile"], "id").selectExpr(
            "b AS a", "a AS b"
        )
    )
    profiles = eligible.join(duplicate_pairs.selectExpr("b AS id"), "id", "left_anti")

    rule_keys = profiles.select(
        "id", inline(array(*(_blocking_key(*entry) for entry in enumerate(rules))))
    ).where("complete")
    variants = rule_keys.withColumn(
        "lost", explode(sequence(lit(1), length("text") + 1))
    )
    block_key = xxhash64("exact", overlay("text", lit(""), "lost", 1))
    # Materialize to prevent a broadcast: Spark's size estimates do not account for exploded rows.
    blocks = materialize(variants.select("id", "seeks", block_key.alias("block")))
    probes = blocks.where("seeks").selectExpr("block", "id AS seeker")
    candidates = join_all(
        blocks, Lookup(probes, ["block"], "inner", expr("seeker < id OR NOT seeks"))
    )
    return (
        candidates.selectExpr("least(id, seeker) AS a", "greatest(id, seeker) AS b")
        .distinct()
        .union(duplicate_pairs)
    )


def _is_complete(likeness: BlockingRule) -> Column:
    return reduce(
        and_, (col(name).isNotNull() for name in (*likeness.equal, *likeness.near))
    )


def _blocking_key(rule_index: int, likeness: BlockingRule) -> Column:
    return struct(
        _is_complete(likeness).alias("complete"),
        (
            col(likeness.unless_known).isNull() if likeness.unless_known else lit(True)
        ).alias("seeks"),
        xxhash64(lit(rule_index), *likeness.equal).alias("exact"),
        concat_ws(" ", *likeness.near).alias("text"),
    )
