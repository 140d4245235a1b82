import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from shockframe.llm.queries import document_shards
from shockframe.llm.sharding import assign_shards, jump_hash, write_shards
from shockframe.workspace import create_small_df
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_no_python_udfs,
    create_documents_df,
    sort_rows,
)
from tests.support import get_sample_dir, collect_sorted_tuples


def reference_jump_hash(key: int, n_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2.0**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows) -> None:
    shard_sizes = Counter(row.shard for row in rows)
    assert sorted((r.shard, r.slot) for r in rows) == [
        (s, slot) for s in sorted(shard_sizes) for slot in range(shard_sizes[s])
    ]


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(7)
    shard_counts = (1, 2, 40, 41, 1000, 2**31 - 1)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        2**32 - 1,
        *(rng.getrandbits(64) - 2**63 for _ in range(2000)),
    ]
    shards_df = create_small_df(spark, zip(keys), "key bigint").select(
        "key", *(jump_hash(col("key"), n) for n in shard_counts)
    )
    assert collect_sorted_tuples(shards_df) == sorted(
        (key, *(reference_jump_hash(key, n) for n in shard_counts)) for key in keys
    )


def test_adding_shard_moves_proportional_share_of_rows_to_new_shard_only(spark):
    sharded_df = document_shards(spark, get_sample_dir("sf0.1"))
    rows = sharded_df.collect()
    destination_shards = [
        row.grown_shard for row in rows if row.grown_shard != row.shard
    ]
    shard_sizes = Counter(row.shard for row in rows)
    assert (
        set(destination_shards) == {40}
        and 0.8 < len(destination_shards) / len(rows) * 41 < 1.2
    )
    assert sorted(shard_sizes) == list(range(40)) and all(
        0.75 < size / len(rows) * 40 < 1.25 for size in shard_sizes.values()
    )
    assert_contiguous_slots(rows)
    assert_no_python_udfs(sharded_df)


def test_assigns_slots_to_edge_case_rows_independently_of_partitioning(
    spark, either_scale
):
    rows = EDGE_CASE_DOCUMENTS + [(n, "copy") for n in range(200)]
    docs_df = create_documents_df(
        spark, rows, "shard", "slot", "cell", "before", "count", "a.b"
    )
    first_df, second_df = (assign_shards(docs_df.repartition(n), 3) for n in (1, 5))
    assert_contiguous_slots(first_df.collect())
    assert collect_sorted_tuples(
        first_df.select("doc_id", "text", "cell")
    ) == sort_rows([(*row, "extra") for row in rows])
    assert collect_sorted_tuples(
        first_df.select("doc_id", "shard", "slot")
    ) == collect_sorted_tuples(second_df.select("doc_id", "shard", "slot"))
    assert assign_shards(create_documents_df(spark, []), 3).count() == 0


def test_colocates_rows_by_key_and_writes_files_in_slot_order(spark, tmp_path):
    sharded_df = assign_shards(
        spark.range(900).selectExpr("id AS doc_id", "least(id, 600) AS source"),
        4,
        key="source",
    )
    assert sharded_df.where("source = 600").select("shard").distinct().count() == 1
    write_shards(sharded_df, f"{tmp_path}/shards")
    files_by_shard = [
        sorted(shard_dir.glob("*.parquet"))
        for shard_dir in (tmp_path / "shards").glob("shard=*")
    ]
    slots_by_shard = [
        [slot for file in shard for slot in pq.read_table(file)["slot"].to_pylist()]
        for shard in files_by_shard
    ]
    assert sum(map(len, slots_by_shard)) == 900 and all(
        shard == list(range(len(shard))) for shard in slots_by_shard
    )


def test_slot_assignment_for_skewed_id_is_distributed_and_deterministic(spark):
    def shard_skewed_rows(n_partitions: int):
        columns = (
            "7L AS doc_id",
            "string(id) AS text",
            "map(1, id) AS tags",
            "0 AS `a``b`",
        )
        return assign_shards(
            spark.range(2000, numPartitions=n_partitions).selectExpr(*columns), 2
        )

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        slots_pdf = (
            shard_skewed_rows(2)
            .selectExpr("text", "slot", "spark_partition_id() AS task")
            .toPandas()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(slots_pdf.slot) == list(range(2000))
    assert slots_pdf.task.value_counts().max() < 2000 / 3
    assert collect_sorted_tuples(shard_skewed_rows(5).select("text", "slot")) == sorted(
        zip(slots_pdf.text, slots_pdf.slot)
    )
