"""Link 64-bit fingerprints within a Hamming distance using the generalised pigeonhole principle.

The bits are split into m partitions with thresholds that sum to ``distance - m + 1``, where -1 skips a
partition. Any two fingerprints within the distance are then within the threshold on at least one
partition, so probing each partition up to its threshold finds every match. All such thresholds give exact
results; dynamic programming picks those with the lowest estimated cost. Correlated bits are grouped so that
a skewed partition can get a low threshold. The same cost model chooses m: many narrow partitions need few
probes, while a few wide ones keep buckets small with billions of fingerprints. The matches don't depend on m.

See Qin et al., "GPH: Similarity Search in Hamming Space" (2018).
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from shockframe.llm.batches import slice_by_size
from shockframe.llm.components import EDGES_DDL, to_star_edges
from shockframe.llm.expressions import long_array
from shockframe.operators.skew import join_lookup
from shockframe.workspace import materialize

FINGERPRINT = "fingerprint"
FINGERPRINT_BITS = 64
PARTITION_COUNTS = (2, 3, 4, 5)
HISTOGRAM_BITS = 11
# Shuffling one fingerprint or probe costs about as much as verifying this many candidates.
SHUFFLE_COST = 50
BLOCK_SIZE = 512
PAIRS_AT_ONCE = 2**19
LINKS_AT_ONCE = 2**19


class BitPartition(NamedTuple):
    """A set of bit positions and the maximum Hamming distance a candidate may have on them."""

    bits: Sequence[int]
    threshold: int

    def flips(self) -> list[int]:
        """Return every XOR mask that flips at most ``threshold`` of these bits."""
        return [
            _mask(bits)
            for count in range(self.threshold + 1)
            for bits in combinations(self.bits, count)
        ]


class BitGroup(NamedTuple):
    """A set of bit positions and the estimated fraction of fingerprint pairs at each Hamming distance on them."""

    bits: Sequence[int]
    shares: np.ndarray

    def costs(self, n_fingerprints: int, max_distance: int) -> list[float]:
        """Estimate the cost of probing these bits for each threshold from -1 to ``max_distance``."""
        n_flips = np.array(
            [
                math.comb(len(self.bits), distance)
                for distance in range(len(self.shares))
            ],
            float,
        )
        n_candidates = self.shares * float(n_fingerprints) ** 2
        n_probes = min(n_fingerprints, 2 ** len(self.bits)) * n_flips
        cumulative_costs = (
            np.cumsum(n_candidates + SHUFFLE_COST * n_probes)
            + SHUFFLE_COST * n_fingerprints
        )
        return [0.0, *cumulative_costs.take(np.arange(max_distance + 1), mode="clip")]


def plan_bit_partitions(
    fingerprints: DataFrame, max_distance: int, counts: Sequence[int] = PARTITION_COUNTS
) -> list[BitPartition]:
    """Choose a partition count from ``counts`` and the thresholds, using statistics of all distinct ``fingerprints``."""
    n_fingerprints = fingerprints.count()
    correlations = _bit_correlations(fingerprints, n_fingerprints)
    layouts = [group_correlated_bits(correlations, count) for count in counts]
    distributions = iter(
        _estimate_distance_distributions(
            fingerprints, [bits for layout in layouts for bits in layout]
        )
    )
    profiled_layouts = [
        [BitGroup(bits, next(distributions)) for bits in layout] for layout in layouts
    ]
    return select_cheapest_partitions(profiled_layouts, n_fingerprints, max_distance)


def select_cheapest_partitions(
    layouts: Sequence[Sequence[BitGroup]], n_fingerprints: int, max_distance: int
) -> list[BitPartition]:
    """Return the partitions of the layout with the lowest cost under its optimal thresholds."""

    def evaluate_layout(layout: Sequence[BitGroup]) -> tuple[float, list[BitPartition]]:
        costs = [group.costs(n_fingerprints, max_distance) for group in layout]
        thresholds = allocate_thresholds(costs, max_distance)
        total_cost = sum(
            partition_costs[threshold + 1]
            for partition_costs, threshold in zip(costs, thresholds)
        )
        return total_cost, [
            BitPartition(group.bits, threshold)
            for group, threshold in zip(layout, thresholds)
        ]

    return min(map(evaluate_layout, layouts))[1]


def group_correlated_bits(correlations: np.ndarray, count: int) -> list[list[int]]:
    """Build ``count`` groups of similar size by greedily adding the unassigned bit most correlated with the group."""
    abs_correlations = np.abs(correlations) * (1 - np.eye(len(correlations)))
    unassigned = list(range(len(correlations)))
    groups = []
    for remaining in range(count, 0, -1):
        size = math.ceil(len(unassigned) / remaining)
        group = [
            unassigned.pop(
                abs_correlations[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < size:
            group.append(
                unassigned.pop(
                    abs_correlations[np.ix_(unassigned, group)].sum(axis=1).argmax()
                )
            )
        groups.append(group)
    return groups


def allocate_thresholds(
    costs: Sequence[Sequence[float]], max_distance: int
) -> list[int]:
    """Return the cheapest thresholds for an exact search. ``costs[i][t + 1]`` is partition i's cost at threshold t."""
    # Maps the running sum of (threshold + 1) to the minimum cost and the thresholds that achieve it.
    best = {0: (0.0, [])}
    for partition_costs in costs:
        best = {
            budget: min(
                (
                    cost + partition_costs[budget - prev_budget],
                    [*thresholds, budget - prev_budget - 1],
                )
                for prev_budget, (cost, thresholds) in best.items()
                if prev_budget <= budget
            )
            for budget in range(max_distance + 2)
        }
    return best[max_distance + 1][1]


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, partitions: Sequence[BitPartition]
) -> DataFrame:
    """Return ``(high, low)`` edges with the same connected components as all pairs within ``max_distance``.

    Expects distinct ``fingerprints``. Those that match on a partition form a bucket, and probing is done
    per bucket rather than per fingerprint. Large buckets are split into blocks, and block pairs are verified
    in separate tasks. Each task returns only a spanning forest of its matches, so a dense cluster never
    produces an edge for every pair.
    """
    active_partitions = [
        partition for partition in partitions if partition.threshold >= 0
    ]
    bucket_keys = array(
        *(
            col(FINGERPRINT).bitwiseAND(_mask(partition.bits))
            for partition in active_partitions
        )
    )
    entries = fingerprints.select(
        FINGERPRINT, posexplode(bucket_keys).alias("part", "key")
    )
    n_blocks = ceil(F.count("*") / BLOCK_SIZE).alias("n_blocks")
    buckets = materialize(
        entries.groupBy("part", "key").agg(F.count("*").alias("size"), n_blocks)
    )
    entries_with_counts = join_lookup(
        entries, buckets.where("n_blocks > 1"), ["part", "key"], "left"
    )
    block_id = pmod(xxhash64(FINGERPRINT), coalesce("n_blocks", lit(1))).alias("block")
    blocks = materialize(
        entries_with_counts.groupBy("part", "key", block_id).agg(
            collect_list(FINGERPRINT).alias("members")
        )
    )

    flip_masks = array(
        *(long_array(partition.flips()) for partition in active_partitions)
    )[col("part")]
    probes = buckets.select("*", explode(flip_masks).alias("flip")).where(
        "(key ^ flip) > key OR flip = 0 AND size > 1"
    )
    bucket_pairs = probes.selectExpr(
        "part", "key", "n_blocks", "key ^ flip AS other_key"
    ).join(
        buckets.selectExpr("part", "key AS other_key", "n_blocks AS other_blocks"),
        ["part", "other_key"],
    )
    candidates = (
        bucket_pairs.selectExpr("*", "explode(sequence(0, n_blocks - 1)) AS block")
        .join(blocks, ["part", "key", "block"])
        .selectExpr(
            "*",
            "explode(sequence(IF(key = other_key, block, 0), other_blocks - 1)) AS other_block",
        )
        .join(
            blocks.toDF("part", "other_key", "other_block", "others"),
            ["part", "other_key", "other_block"],
        )
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_buffer, n_edges = [], 0
        for batch in batches:
            for pairs in _find_close_pairs(*batch.columns, max_distance):
                edge_buffer.append(to_star_edges(pairs))
                n_edges += edge_buffer[-1].shape[1]
                if n_edges > LINKS_AT_ONCE:
                    yield _to_edge_batch(edge_buffer)
                    edge_buffer, n_edges = [], 0
        if n_edges:
            yield _to_edge_batch(edge_buffer)

    return candidates.select("members", "others").mapInArrow(
        verify_candidates, EDGES_DDL
    )


def _find_close_pairs(
    left_blocks: pa.ListArray, right_blocks: pa.ListArray, max_distance: int
) -> Iterator[np.ndarray]:
    """Compare each row's left and right blocks in bounded batches, yielding the pairs within ``max_distance``."""
    n_left, n_right = (
        blocks.value_lengths().to_numpy().astype(np.int64)
        for blocks in (left_blocks, right_blocks)
    )
    for rows in slice_by_size(n_left * n_right, PAIRS_AT_ONCE):
        pair_counts = n_right[rows].repeat(n_left[rows])
        index_offsets = np.cumsum(pair_counts) - np.cumsum(n_right[rows]).repeat(
            n_left[rows]
        )
        left = left_blocks[rows].flatten().to_numpy().repeat(pair_counts)
        right = (
            right_blocks[rows]
            .flatten()
            .to_numpy()[np.arange(len(left)) - index_offsets.repeat(pair_counts)]
        )
        is_match = (
            np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        ) & (left != right)
        if is_match.any():
            yield np.stack([left[is_match], right[is_match]])


def _to_edge_batch(edge_arrays: Sequence[np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        list(to_star_edges(np.hstack(edge_arrays))), names=["high", "low"]
    )


def _mask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with only the given bits set."""
    return sum(
        -(1 << int(bit)) if bit == FINGERPRINT_BITS - 1 else 1 << int(bit)
        for bit in bits
    )


def _bit_correlations(fingerprints: DataFrame, n_fingerprints: int) -> np.ndarray:
    """Compute the bit correlation matrix over all fingerprints. Entries for constant bits are 0."""

    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cooccurrences = np.zeros((FINGERPRINT_BITS, FINGERPRINT_BITS))
        for batch in batches:
            bits = (
                (batch[0].to_numpy()[:, None] >> np.arange(FINGERPRINT_BITS)) & 1
            ).astype(float)
            cooccurrences += bits.T @ bits
        yield pa.record_batch(
            {
                "cell": np.arange(cooccurrences.size),
                "count": cooccurrences.ravel().astype(np.int64),
            }
        )

    counts = fingerprints.select(FINGERPRINT).mapInArrow(
        count_cooccurrences, "cell bigint, count bigint"
    )
    joint_probs = np.zeros((FINGERPRINT_BITS, FINGERPRINT_BITS))
    for flat_index, count in counts.groupBy("cell").sum("count").collect():
        joint_probs.flat[flat_index] = count
    joint_probs /= max(n_fingerprints, 1)
    covariances = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    std_products = np.sqrt(np.outer(covariances.diagonal(), covariances.diagonal()))
    return np.divide(
        covariances,
        std_products,
        out=np.zeros_like(joint_probs),
        where=std_products > 0,
    )


def _estimate_distance_distributions(
    fingerprints: DataFrame, groups: Sequence[Sequence[int]]
) -> list[np.ndarray]:
    """Estimate the distribution of pairwise Hamming distances for each group of bits.

    Each group is split into chunks small enough for exact histograms. The chunks are assumed to be independent.
    """
    chunks = [
        np.array_split(bits, math.ceil(len(bits) / HISTOGRAM_BITS)) for bits in groups
    ]
    masks = long_array({_mask(chunk) for group in chunks for chunk in group})
    masked = fingerprints.select(FINGERPRINT, explode(masks).alias("mask"))
    histogram = masked.groupBy("mask", expr(f"{FINGERPRINT} & mask")).count().toArrow()
    row_masks, values, counts = (column.to_numpy() for column in histogram.columns)

    def compute_distribution(chunk: Sequence[int]) -> np.ndarray:
        in_chunk = row_masks == _mask(chunk)
        chunk_values = values[in_chunk].view(np.uint64)
        weights = counts[in_chunk] / max(counts[in_chunk].sum(), 1)
        distances = np.bitwise_count(chunk_values[:, None] ^ chunk_values)
        return np.bincount(
            distances.ravel(), np.outer(weights, weights).ravel(), len(chunk) + 1
        )

    return [reduce(np.convolve, map(compute_distribution, group)) for group in chunks]
