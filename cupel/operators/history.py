"""Operators on versioned records: deduplication, validity periods, and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    desc_nulls_last,
    floor,
    lag,
    lead,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from cupel.operators.joins import Lookup, join_all

SortOrder = Sequence[Column | str]

# Number of salt buckets per key in the first window pass of derive_end_dates.
_VERSION_SALT_BUCKETS = 1024
# Block size for as-of joins: an order line is compared with at most this many versions of its key at a time.
_VERSIONS_PER_BLOCK = 48


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``. Null is treated as a regular key.

    Spark also applies the limit within each input partition, so a hot key shuffles only one row per
    partition.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).where(col("_rank") == 1).drop("_rank")


def latest_per_key(df: DataFrame, key: str, date_col: str) -> DataFrame:
    """Return the latest record for each non-null key. Records with a null date rank last.

    Ties are broken by the remaining columns in schema order, so the result never depends on row order.
    """
    tiebreakers = [name for name in df.columns if name not in (key, date_col)]
    return first_per_key(
        df.where(col(key).isNotNull()), [key], [desc_nulls_last(date_col), *tiebreakers]
    )


def derive_end_dates(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    tiebreakers: SortOrder = (),
) -> DataFrame:
    """Set ``end`` to the day before the key's next version starts, or null for the last version.

    A single window per key would send a hot key to one task. Instead, a salted window first resolves every
    version followed by another with the same start date, since its next start date is already known. Only
    the remaining versions, at most one per salt bucket and day, share the key's unsalted window.
    """
    order_by = [start, *tiebreakers]
    salted_window = Window.partitionBy(*keys, "_salt").orderBy(*order_by)
    is_superseded = lead(struct(start)).over(salted_window).eqNullSafe(struct(start))
    salted = df.withColumn(
        "_salt", pmod(F.hash(start, spark_partition_id()), _VERSION_SALT_BUCKETS)
    )
    partially_salted = salted.withColumn("_salt", when(is_superseded, col("_salt")))
    next_start = when(col("_salt").isNull(), lead(start).over(salted_window)).otherwise(
        col(start)
    )
    return partially_salted.withColumn(end, date_sub(next_start, 1)).drop("_salt")


def filter_current_versions(df: DataFrame, end: str) -> DataFrame:
    """Return the current versions, i.e. those with a null end date."""
    return df.where(col(end).isNull())


def build_version_history(
    df: DataFrame, key: str, date_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history from daily records, with one numbered version per change in ``tracked_cols``.

    ``df`` must have at most one record per key and day, so each window is bounded by the number of days.
    """
    window = Window.partitionBy(key).orderBy(date_col)
    values = struct(*tracked_cols)
    changes = df.withColumn(
        "_opens", ~lag(values).over(window).eqNullSafe(values)
    ).where("_opens")
    return changes.select(
        key,
        row_number().over(window).alias("version"),
        *tracked_cols,
        col(date_col).alias("valid_from"),
        date_sub(lead(date_col).over(window), 1).alias("valid_to"),
    )


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    as_of: str,
    start: str,
    tiebreakers: SortOrder,
) -> DataFrame:
    """Left join each row to the latest version of its key that starts on or before its ``as_of`` date.

    Versions with the same start date are deduplicated, keeping the first by ``tiebreakers``. The resulting
    periods do not overlap, so a range join finds at most one match and ``df`` needs no window. Long histories
    are split into blocks, and each row looks up its block first to avoid a comparison with every version.
    """
    window = Window.partitionBy(key).orderBy(start)
    daily_versions = first_per_key(
        versions.dropna(subset=[key, start]), [key, start], tiebreakers
    )
    version_index = row_number().over(window) - 1
    timeline = daily_versions.withColumns(
        {
            "_until": lead(start).over(window),
            "_block": floor(version_index / _VERSIONS_PER_BLOCK),
            "_opens_block": version_index % _VERSIONS_PER_BLOCK == 0,
            "_block_until": lead(start, _VERSIONS_PER_BLOCK).over(window),
        }
    )
    later_blocks = timeline.where("_opens_block AND _block > 0").select(
        key,
        col("_block").alias("_found_block"),
        col(start).alias("_block_from"),
        "_block_until",
    )

    def in_range(from_col: str, until_col: str) -> Column:
        return (col(from_col) <= col(as_of)) & (
            col(until_col).isNull() | (col(as_of) < col(until_col))
        )

    in_block = zeroifnull("_found_block") == col("_block")
    joined = join_all(
        df,
        Lookup(
            later_blocks,
            [key],
            where=in_range("_block_from", "_block_until"),
            reduced=True,
        ),
        Lookup(
            timeline.drop("_opens_block", "_block_until"),
            [key],
            where=in_block & in_range(start, "_until"),
        ),
    )
    return joined.drop(
        "_found_block", "_block_from", "_block_until", "_until", "_block"
    )
