"""Hot key detection and skew-resistant joins using broadcasting and salting."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shockframe.workspace import get_shuffle_partitions

BROADCAST_BYTES = 32 * 2**20
MIN_HOT_ROWS = 20_000
MIN_HOT_SUBSCRIBERS = 25


class HotKey(NamedTuple):
    """Row count and target number of partitions for a hot key."""

    rows: int
    parts: int


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns. With no keys the hash is constant, so all rows form one group."""
    return xxhash64(lit(0), *keys)


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], min_rows: int | None = None
) -> dict[int, HotKey]:
    """Find keys whose row count exceeds both ``min_rows`` and half the average shuffle partition size.

    Results are indexed by ``key_hash``. There are at most two hot keys per shuffle partition, and
    their ``parts`` sum to at most four times the partition count.
    """
    max_hot_keys = 2 * get_shuffle_partitions(rows.sparkSession)
    min_rows = min_rows or MIN_HOT_ROWS
    key_counts = rows.select(key_hash(keys).alias("key")).rollup("key").count()
    top_counts = dict(
        key_counts.where(col("count") > min_rows)
        .orderBy(desc("count"))
        .limit(max_hot_keys + 1)
        .collect()
    )
    target_size = max(top_counts.pop(None, 0) / max_hot_keys, min_rows)
    return {
        key: HotKey(size, math.ceil(size / target_size))
        for key, size in top_counts.items()
        if size > target_size
    }


def fits_broadcast(rows: DataFrame) -> bool:
    """Scan a DataFrame with a flat schema to check whether it is small enough to broadcast."""
    row_bytes = lit(8 * (len(rows.columns) + 1))
    for name, dtype in rows.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += coalesce(octet_length(name), lit(0))
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` is small enough. The shuffle fallback assumes no hot join keys."""
    return broadcast(rows) if fits_broadcast(rows) else rows


def join_salted(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    min_rows: int | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting the hot keys in ``rows`` to spread them across partitions.

    Only the ``other`` rows for those keys are replicated. The salt is a hash of the row,
    so it is deterministic across task retries.
    """
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    join_keys = list(on)
    if hot_keys := find_hot_keys(rows, on, min_rows):
        salt_counts = expr(
            f"map({', '.join(f'{key}L, {stats.parts}' for key, stats in hot_keys.items())})"
        )
        n_salts = when(
            key_hash(on).isin(*hot_keys), salt_counts[key_hash(on)]
        ).otherwise(1)
        rows = rows.withColumn(
            "_salt", pmod(xxhash64(*rows.columns), n_salts).cast("int")
        )
        other = other.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
        join_keys.append("_salt")
    # An explicit partition count stops small inputs with a large join output from being coalesced into one task.
    return (
        rows.repartition(n_partitions, *join_keys)
        .join(other.repartition(n_partitions, *join_keys), join_keys, how)
        .drop("_salt")
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join to a lookup table, using a broadcast join if it fits and a salted join otherwise."""
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(on), how)
    return join_salted(rows, lookup, on, how)


def fan_out(history: DataFrame, subscribers: DataFrame, on: Sequence[str]) -> DataFrame:
    """Join each subscriber to all history rows for its key.

    History per key must be bounded, for example by a date range. Subscribers per key may be unbounded.
    """
    return join_salted(subscribers, history, on, min_rows=MIN_HOT_SUBSCRIBERS)
