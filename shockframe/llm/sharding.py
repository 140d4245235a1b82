"""Assign rows to shards using jump consistent hashing.

A row's shard depends only on its key and the shard count, so no hash ring or lookup table is needed.
Going from n to n + 1 shards moves 1/(n + 1) of the rows, all of them to the new shard. See Lamping and
Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014).
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    lit,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from shockframe.llm.corpus import DOC_ID
from shockframe.llm.expressions import unique_column_name
from shockframe.operators.skew import broadcast_if_small
from shockframe.workspace import materialize, get_shuffle_partitions

# The multiplier of the algorithm's linear congruential generator.
JUMP_HASH_MULTIPLIER = 2862933555777941757
LOW_32_MASK = 2**32 - 1
# A key needs ln(num_shards) jumps on average. Even with 2^31 shards, the chance of exceeding this is below 2^-100.
MAX_JUMPS = 100
CELLS_PER_TASK = 8
UNHASHABLE_TYPE_PATTERN = re.compile(r"\bmap<|\bvariant\b(?!:)")


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the zero-based shard for a 64-bit key, matching the published algorithm exactly."""
    if not 0 < num_shards < 2**31:
        raise ValueError("The number of shards must be a positive 32-bit integer")
    # Spark raises on integer overflow in ANSI mode, so the generator operates on 32-bit halves.
    # Treating the multiplier's low half as signed keeps every product within 63 bits.
    high_factor = (JUMP_HASH_MULTIPLIER + 2**31) >> 32
    low_factor = JUMP_HASH_MULTIPLIER - (high_factor << 32)

    def make_state(high: Column, low: Column, shard: Column, target: Column) -> Column:
        fields = {"high": high, "low": low, "shard": shard, "target": target}
        return struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    def jump(acc: Column, _: Column) -> Column:
        low = acc.low * low_factor + 1
        cross_terms = (acc.low * high_factor).bitwiseAND(LOW_32_MASK) + (
            acc.high * low_factor
        ).bitwiseAND(LOW_32_MASK)
        high = (cross_terms + shiftright(low, 32)).bitwiseAND(LOW_32_MASK)
        target = (acc.target + 1) * (float(2**31) / (shiftright(high, 1) + 1))
        return when(
            acc.target < num_shards,
            make_state(high, low.bitwiseAND(LOW_32_MASK), acc.target, target),
        ).otherwise(acc)

    initial = make_state(
        shiftrightunsigned(key, 32), key.bitwiseAND(LOW_32_MASK), lit(0), lit(0)
    )
    return aggregate(
        sequence(lit(1), lit(min(num_shards, MAX_JUMPS))), initial, jump
    ).shard.cast("int")


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Return the shard for a key of any type. Null is treated as a regular key."""
    return jump_hash(xxhash64(key), num_shards)


def assign_shards(
    df: DataFrame, num_shards: int, key: str = DOC_ID, order_by: Sequence[str] = ()
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, the row's zero-based position within its shard.

    Slots are ordered by a hash of ``order_by`` (default: all hashable columns), which also randomizes the row
    order within each shard. To handle skew, each shard is split into buckets by hash range. Buckets are numbered
    independently and offset by the sizes of the preceding ones, so even a hot key is spread across many tasks.
    Only rows that are equal on all those columns must share a task; they get consecutive slots in arbitrary order.
    """
    bucket_col = unique_column_name(df, "cell")
    offset_col = unique_column_name(df, "before")
    dtypes = {
        "`" + name.replace("`", "``") + "`": dtype
        for name, dtype in df.drop("shard", "slot").dtypes
    }
    hashable_cols = [
        name
        for name, dtype in dtypes.items()
        if not UNHASHABLE_TYPE_PATTERN.search(dtype)
    ]
    sort_key = xxhash64(lit("slot"), *(order_by or hashable_cols))
    bucket_bits = (
        CELLS_PER_TASK * get_shuffle_partitions(df.sparkSession) // num_shards + 1
    ).bit_length()
    bucketed = df.withColumns(
        {
            "shard": shard_for_key(key, num_shards),
            bucket_col: shiftright(sort_key, 64 - bucket_bits),
        }
    )

    bucket_sizes = bucketed.groupBy("shard", bucket_col).count()
    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy(bucket_col))
    offsets = materialize(
        bucket_sizes.select(
            "shard", bucket_col, (running_total - col("count")).alias(offset_col)
        )
    )
    numbered = bucketed.withColumn(
        "slot",
        row_number().over(Window.partitionBy("shard", bucket_col).orderBy(sort_key))
        - 1,
    )
    with_offsets = numbered.join(broadcast_if_small(offsets), ["shard", bucket_col])
    return with_offsets.select(
        *dtypes, "shard", (col(offset_col) + col("slot")).alias("slot")
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write ``assign_shards`` output to a new directory partitioned by ``shard``, with files and rows in slot order."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)
