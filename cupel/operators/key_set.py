"""Semi and anti joins against a selective set of keys, without shuffling most of the non-matching rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from cupel.operators.joins import join
from cupel.session import get_broadcast_threshold
from cupel.storage.scratch import materialize

# Approximate size of one key column value in Parquet.
_KEY_COLUMN_BYTES = 16
# Sized for a false positive rate of about 1%. The Bloom filter is capped at 16 MB, beyond which the rate rises.
_KEYS_PER_WORD = 5
_BITS_PER_KEY = 4
_MOST_WORDS = 1 << 21


class KeySet:
    """The materialized, distinct ``keys`` of a table. Keys that contain a null never match.

    If there are too many keys to broadcast, a Bloom filter is broadcast instead, as a table of 64-bit words. Only
    rows that pass the filter are shuffled and checked against the actual keys, so the result is exact.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        self._members = materialize(table.select(*keys).dropna().distinct())
        member_count = self._members.count()
        self._words = min(member_count // _KEYS_PER_WORD + 1, _MOST_WORDS)
        self._filter = None
        if member_count * len(keys) * _KEY_COLUMN_BYTES > get_broadcast_threshold(
            table.sparkSession
        ):
            word, mask = self._place()
            self._filter = materialize(
                self._members.groupBy(word.alias("_word")).agg(
                    bit_or(mask).alias("_bits")
                )
            )

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (semi join)."""
        if self._filter is None:
            return join(df, self._members, self._keys, "left_semi", stored=True)
        candidates, _ = self._sifted(df)
        return self._compared(candidates, is_member=True)

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (anti join). ``df`` may be scanned twice."""
        if self._filter is None:
            return join(df, self._members, self._keys, "left_anti", stored=True)
        candidates, non_members = self._sifted(df)
        return non_members.union(self._compared(candidates, is_member=False))

    def _place(self) -> tuple[Column, Column]:
        """Return a key's word index in the Bloom filter and its bit mask within that word."""
        key_hash = xxhash64(
            *(
                col(key).try_cast(self._members.schema[key].dataType)
                for key in self._keys
            )
        )
        offsets = (
            shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(_BITS_PER_KEY)
        )
        bits = (
            call_function("shiftleft", lit(1).cast("long"), offset)
            for offset in offsets
        )
        return pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), self._words), reduce(
            Column.bitwiseOR, bits
        )

    def _sifted(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        word, mask = self._place()
        probed = df.join(broadcast(self._filter), word == col("_word"), "left")
        might_contain = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        return probed.where(might_contain).select(df.columns), probed.where(
            ~might_contain
        ).select(df.columns)

    def _compared(self, candidates: DataFrame, is_member: bool) -> DataFrame:
        """Check exact membership with an outer join, as Spark would push a semi or anti join below the Bloom filter."""
        joined = join(
            candidates,
            self._members.withColumn("_is_member", lit(True)),
            self._keys,
            stored=True,
        )
        return joined.where(col("_is_member").isNotNull() == is_member).drop(
            "_is_member"
        )
