"""Exact set membership as a column expression, using a Bloom filter cascade.

The first level stores the members. The second stores the first level's false positives, the third
stores the members that are false positives of the second, and so on until a level has none. A key is a
member if it passes an odd number of consecutive levels. The result is exact for every key in the universe
the cascade was built for, and takes a few bytes per member regardless of the universe's size.

See Larisch et al., "CRLite: A Scalable System for Pushing All TLS Revocations to All Browsers" (2017).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from shockframe.llm.expressions import long_array
from shockframe.workspace import materialize

KEY = "key"
LATER_ERROR_RATE = 1 / 32
# Levels are embedded in the query plan, so each is capped at 32 MB. A capped level has more
# false positives, which subsequent levels correct.
MAX_LEVEL_BITS = 2**28
MAX_LEVELS = 64


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as 64-bit ``cells``. ``salt`` makes its hashes independent of other filters'."""

    cells: Sequence[int]
    n_hashes: int
    salt: int

    @classmethod
    def build(
        cls, keys: DataFrame, n_keys: int, error_rate: float, salt: int
    ) -> "BloomFilter":
        n_cells = math.ceil(
            min(-n_keys * math.log(error_rate) / math.log(2) ** 2, MAX_LEVEL_BITS) / 64
        )
        n_hashes = max(
            1, round(min(64 * n_cells / n_keys * math.log(2), -math.log2(error_rate)))
        )
        hash_inputs_df = keys.select(
            KEY, explode(sequence(lit(1), lit(n_hashes))).alias("attempt")
        )
        cell_index, bit_mask = _position(col(KEY), col("attempt"), salt, n_cells)
        bits_by_cell = dict(
            hash_inputs_df.groupBy(cell_index).agg(bit_or(bit_mask)).collect()
        )
        return cls([bits_by_cell.get(i, 0) for i in range(n_cells)], n_hashes, salt)

    def may_contain(self, key: Column) -> Column:
        def is_bit_set(hash_index: Column) -> Column:
            cell_index, bit_mask = _position(
                key, hash_index, self.salt, len(self.cells)
            )
            return long_array(self.cells)[cell_index].bitwiseAND(bit_mask) != 0

        return forall(sequence(lit(1), lit(self.n_hashes)), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters that alternately store members and false positives."""

    levels: Sequence[BloomFilter]

    @classmethod
    def build(cls, members_df: DataFrame, universe_df: DataFrame) -> "BloomCascade":
        """Build a cascade from two DataFrames with a non-null ``key`` column. Duplicate keys are allowed.

        The universe is scanned twice and never shuffled: the first level is sized to produce about as
        many false positives as there are members.
        """
        include_df = materialize(members_df.select(KEY).distinct())
        n_included = include_df.count()
        n_universe = universe_df.agg(approx_count_distinct(KEY)).first()[0]
        error_rate = min(n_included / max(n_universe, 1), 0.5)
        levels, exclude_df = [], None
        while n_included:
            if len(levels) == MAX_LEVELS:
                raise ValueError(
                    f"{MAX_LEVELS} levels don't separate these keys; the list is too long for a cascade"
                )
            levels.append(
                BloomFilter.build(include_df, n_included, error_rate, salt=len(levels))
            )
            is_match = levels[-1].may_contain(col(KEY))
            false_positives_df = (
                universe_df.select(KEY).where(is_match).subtract(include_df)
                if exclude_df is None
                else exclude_df.where(is_match)
            )
            include_df, exclude_df, error_rate = (
                materialize(false_positives_df),
                include_df,
                LATER_ERROR_RATE,
            )
            n_included = include_df.count()
        return cls(levels)

    def contains(self, key: Column) -> Column:
        """Test membership. Exact for members and keys in the universe; other keys may be false positives."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.may_contain(key) & ~is_member
        return is_member


def _position(
    key: Column, hash_index: Column, salt: int, n_cells: int
) -> tuple[Column, Column]:
    """Return the cell index and bit mask for one of a key's hashes."""
    key_hash = xxhash64(lit(salt), hash_index, key)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    return pmod(shiftright(key_hash, 6), lit(n_cells)).cast("int"), bit_mask
