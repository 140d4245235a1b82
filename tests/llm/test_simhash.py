import itertools
import math
import random
from unittest.mock import patch

import numpy as np
import pytest
import xxhash

from shockframe.llm import pigeonhole
from shockframe.llm.components import EDGES_DDL, find_connected_components
from shockframe.llm.pigeonhole import (
    BitGroup,
    BitPartition,
    allocate_thresholds,
    plan_bit_partitions,
    find_spanning_edges,
)
from shockframe.llm.queries import near_duplicate_groups, read_table
from shockframe.llm.simhash import drop_near_duplicates, find_near_duplicates
from shockframe.workspace import create_small_df
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    sort_rows,
    generate_text,
    split_words,
)
from tests.support import get_sample_dir, collect_sorted_tuples


def reference_fingerprint(text: str | None) -> int:
    words = [
        "".join(c.lower() if c.isascii() else c for c in word)
        for word in split_words(text)
    ]
    shingles = (
        [" ".join(words[at : at + 4]) for at in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int(((hashes >> bit) & 1).sum()) > len(hashes)
    )


def reference_connected_components(prints: np.ndarray, max_distance: int) -> np.ndarray:
    """For each fingerprint, the lowest position that it reaches when all pairs are compared."""
    linked = (
        np.bitwise_count(prints.view(np.uint64)[:, None] ^ prints.view(np.uint64))
        <= max_distance
    )
    lowest = np.arange(len(prints))
    while not np.array_equal(
        lower := np.where(linked, lowest, len(prints)).min(axis=1), lowest
    ):
        lowest = lower
    return lowest


def create_fingerprints_df(spark, values: np.ndarray):
    return create_small_df(
        spark, zip(values.tolist()), "fingerprint bigint"
    ).repartition(4)


def generate_clustered_fingerprints(max_distance: int) -> np.ndarray:
    """Chains whose steps lie around the distance, and one dense cloud."""
    draw = random.Random(max_distance)
    values = {0, 2**64 - 1, 2**63}
    for _ in range(60):
        value = draw.getrandbits(64)
        for _ in range(12):
            value ^= sum(
                1 << bit
                for bit in draw.sample(
                    range(64), max_distance + draw.choice([0, 0, 0, 1])
                )
            )
            values.add(value)
    values |= {
        value ^ sum(1 << bit for bit in draw.sample(range(64), 3)) for _ in range(300)
    }
    return np.sort(np.array(list(values), np.uint64).view(np.int64))


@pytest.mark.parametrize(
    ("max_distance", "counts", "thresholds"),
    [
        *((4, [count], None) for count in pigeonhole.PARTITION_COUNTS),
        (4, [3], (3, -1, 0)),
        (1, pigeonhole.PARTITION_COUNTS, None),
        (7, pigeonhole.PARTITION_COUNTS, None),
    ],
)
def test_links_connect_what_all_pairs_do(spark, max_distance, counts, thresholds):
    values = generate_clustered_fingerprints(max_distance)
    prints = create_fingerprints_df(spark, values)
    partitions = plan_bit_partitions(prints, max_distance, counts)
    assert sorted(bit for partition in partitions for bit in partition.bits) == list(
        range(64)
    )
    assert sum(partition.threshold + 1 for partition in partitions) == max_distance + 1
    if thresholds:
        partitions = [
            BitPartition(partition.bits, threshold)
            for partition, threshold in zip(partitions, thresholds)
        ]
    with patch.multiple(pigeonhole, BLOCK_SIZE=16, PAIRS_AT_ONCE=500, LINKS_AT_ONCE=50):
        roots = collect_sorted_tuples(
            find_connected_components(
                find_spanning_edges(prints, max_distance, partitions)
            )
        )
    expected = zip(
        values.tolist(),
        values[reference_connected_components(values, max_distance)].tolist(),
    )
    assert roots == [(node, root) for node, root in expected if node != root]


def test_a_dense_group_yields_a_forest_rather_than_its_pairs(spark):
    values = np.array(
        [
            1 << first | 1 << second
            for first, second in itertools.combinations(range(60), 2)
        ]
    )
    prints = create_fingerprints_df(spark, values)
    assert (
        len(values) - 1
        <= find_spanning_edges(prints, 4, plan_bit_partitions(prints, 4)).count()
        <= 8 * len(values)
    )


def test_correlated_bits_share_a_partition_that_is_not_probed(spark):
    tied = sum(1 << bit for bit in range(0, 64, 3))
    draw = random.Random(4)
    values = [
        draw.getrandbits(64) & ~tied | tied * draw.getrandbits(1) for _ in range(60_000)
    ]
    partitions = plan_bit_partitions(
        create_fingerprints_df(spark, np.array(values, np.uint64).view(np.int64)),
        4,
        counts=[3],
    )
    assert sorted(partitions[0].bits) == list(range(0, 64, 3))
    assert (
        sorted(partition.threshold for partition in partitions) == [-1, 1, 2]
        and partitions[0].threshold == -1
    )


def test_thresholds_are_the_cheapest_exact_ones():
    for seed in range(30):
        costs = np.pad(
            np.random.default_rng(seed).exponential(size=(4, 6)).cumsum(axis=1),
            [(0, 0), (1, 0)],
        )
        exact = [
            choice
            for choice in itertools.product(range(-1, 6), repeat=4)
            if sum(choice) == 5 - 4 + 1
        ]
        cheapest = min(
            exact, key=lambda choice: costs[range(4), np.add(choice, 1)].sum()
        )
        assert allocate_thresholds(costs, 5) == list(cheapest)


@pytest.mark.parametrize(
    ("n_prints", "thresholds"),
    [(10**5, [0, 0, 0, 0, 0]), (10**8, [0, 1, 1]), (10**10, [1, 2])],
)
def test_partitions_widen_as_the_corpus_grows(n_prints, thresholds):
    def uniform(bits: list[int]) -> BitGroup:
        return BitGroup(
            bits,
            np.array(
                [math.comb(len(bits), d) / 2 ** len(bits) for d in range(len(bits) + 1)]
            ),
        )

    cuts = [
        pigeonhole.group_correlated_bits(np.eye(64), count)
        for count in pigeonhole.PARTITION_COUNTS
    ]
    chosen = pigeonhole.select_cheapest_partitions(
        [list(map(uniform, cut)) for cut in cuts], n_prints, 4
    )
    assert sorted(partition.threshold for partition in chosen) == thresholds


def test_components_of_a_long_path_and_a_hub(spark, either_scale):
    path = random.Random(5).sample(range(-60, 60), 120)
    links = [(max(pair), min(pair)) for pair in itertools.pairwise(path)] + [
        (900, n) for n in range(100, 200)
    ]
    expected = [(n, -60) for n in range(-59, 60)] + [
        (n, 100) for n in (*range(101, 200), 900)
    ]
    assert (
        collect_sorted_tuples(
            find_connected_components(create_small_df(spark, links, EDGES_DDL))
        )
        == expected
    )


def test_odd_rows_get_their_fingerprint_and_group(spark):
    found = find_near_duplicates(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS, "fingerprint", "component_id")
    ).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in found]
    expected = [
        (doc_id, reference_fingerprint(text), doc_id if split_words(text) else 1001)
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert find_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_exactly_one_row_of_each_group_stays(spark, either_scale):
    original = generate_text(1, 3000)
    copies = [(n, f"{original} copy{n}") for n in range(2, 30)] + [
        (None, original),
        (1, original),
        (1, original),
    ]
    docs = create_documents_df(
        spark, copies + EDGE_CASE_DOCUMENTS, "text_hash", "is_first", "count"
    )
    survivors = {
        (1, original),
        (1001, None),
        *(row for row in EDGE_CASE_DOCUMENTS if split_words(row[1])),
    }
    assert collect_sorted_tuples(drop_near_duplicates(docs)) == sort_rows(
        [(*row, "extra", "extra", "extra") for row in survivors]
    )


def test_sample_groups_equal_those_of_all_pairs(spark):
    folder = get_sample_dir("sf0.01")
    docs = read_table(spark, folder, "documents").orderBy("doc_id").collect()
    prints = [reference_fingerprint(row.text) for row in docs]
    groups = reference_connected_components(np.array(prints, np.uint64), 4)
    expected = [
        (row.doc_id, f"{value:016x}", docs[first].doc_id)
        for row, value, first in zip(docs, prints, groups)
    ]
    assert collect_sorted_tuples(near_duplicate_groups(spark, folder)) == expected
