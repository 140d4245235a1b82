"""Pack documents into training sequences using bulk-synchronous best-fit bin packing.

Only documents longer than a sequence are split. The chunks are then assigned in a few supersteps:

1. Open new sequences, using a lower bound on how many the pending chunks still need.
2. Range-sort the pending chunks together with the gaps (each sequence's free space), largest first.
3. Sweep: assign each chunk to its successor, the smallest free gap that fits it. If chunks compete for
   a gap, the first by rank is assigned to it and the rest go to the next larger gaps.
4. Subtract the assigned lengths from the gaps and repeat with the unassigned chunks.

Chunks and gaps stay distributed. The driver collects only their histograms, whose size is bounded by the capacity.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lag,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)

from shockframe.llm.corpus import DOC_ID
from shockframe.llm.expressions import unique_column_name
from shockframe.llm.tokens import ID_BYTES, Vocabulary, encode_documents, count_tokens
from shockframe.operators.reshape import union_all
from shockframe.operators.skew import broadcast_if_small
from shockframe.workspace import materialize

MAX_SEQUENCE_LENGTH = 4096
SEQUENCE_ID = "sequence_id"


def chunk_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_token_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each row's full text, append ``eos_token_id``, and split it every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (offset in the document), ``length``, and
    ``ids`` (binary-encoded 32-bit integers). Null or empty text yields only the EOS token. Every row is
    treated as a document, even if its id is null or duplicated.
    """
    encoded = encode_documents(docs, vocabulary, eos_token_id)
    starts = sequence(lit(0), count_tokens(encoded.ids) - 1, lit(capacity))
    chunks = encoded.select("*", posexplode(starts).alias("piece", "start"))
    token_ids = substring(
        chunks.ids, (chunks.start * ID_BYTES + 1).cast("int"), capacity * ID_BYTES
    )
    return chunks.withColumn("ids", token_ids).select(
        DOC_ID, "piece", "start", count_tokens(col("ids")).alias("length"), "ids"
    )


def pack_sequences(
    chunks: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    tiebreak_cols: Sequence[str] = (DOC_ID, "piece"),
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, both contiguous from 0.

    Existing columns with those names are replaced. Every row is assigned, including duplicates. Raises
    ``ValueError`` unless every ``length`` is between 1 and ``capacity``. Ties in length are broken by a hash
    of ``tiebreak_cols``, so the result doesn't depend on partitioning.
    """
    row_id_col = unique_column_name(chunks, "row_id")
    indexed = materialize(
        chunks.drop(SEQUENCE_ID, "offset").withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    items = indexed.select(
        col(row_id_col).alias("id"),
        xxhash64(*tiebreak_cols).alias("tie"),
        indexed["length"].alias("size"),
    )
    assigned = _pack_best_fit(
        items.withColumn("size", col("size").cast("long")), capacity
    )
    # A sequence has at most ``capacity`` chunks, so each window partition is bounded.
    cumulative_size = F.sum("size").over(
        Window.partitionBy(SEQUENCE_ID).orderBy(desc("size"), "tie", "id")
    )
    positions = materialize(
        assigned.select(
            col("id").alias(row_id_col),
            SEQUENCE_ID,
            (cumulative_size - col("size")).alias("offset"),
        )
    )
    return indexed.join(broadcast_if_small(positions), row_id_col).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed ``chunk_documents`` output into one row per sequence with ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_chunks = sort_array(collect_list(struct("offset", DOC_ID, "length", "ids")))
    return (
        packed.groupBy(SEQUENCE_ID)
        .agg(sorted_chunks.alias("pieces"))
        .select(
            SEQUENCE_ID,
            aggregate(
                "pieces", lit(b""), lambda acc, chunk: concat(acc, chunk.ids)
            ).alias("ids"),
            col(f"pieces.{DOC_ID}").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def min_sequences_needed(chunk_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences, given size histograms of pending chunks and gaps.

    Chunks of at least a given size fit only in gaps of at least that size. Any excess, measured in
    tokens or in chunks, must go into new sequences.
    """
    capacity = len(chunk_counts) - 1
    sizes = np.arange(len(chunk_counts))
    n_chunks, n_gaps, excess_tokens = (
        n[::-1].cumsum()[::-1]
        for n in (chunk_counts, gap_counts, (chunk_counts - gap_counts) * sizes)
    )
    count_bounds = (
        (n_chunks[size] - n_gaps[size::size].sum()) / (capacity // size)
        for size in chunk_counts.nonzero()[0]
    )
    return math.ceil(max(0, excess_tokens.max() / capacity, *count_bounds))


def _pack_best_fit(pending: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` to ``(id, tie, size)`` rows. Each superstep assigns at least the longest pending chunk."""
    spark = pending.sparkSession

    def create_empty_sequences(first_id: int, count: int) -> DataFrame:
        return spark.range(first_id, first_id + count).selectExpr(
            "id", f"{capacity}L AS size"
        )

    gaps = create_empty_sequences(0, 0)
    n_sequences = 0
    assignments = [pending.limit(0).withColumn(SEQUENCE_ID, lit(0).cast("long"))]
    while True:
        chunk_counts, gap_counts = _compute_size_histograms(pending, gaps, capacity)
        if not chunk_counts.any():
            return union_all(assignments)
        min_size, max_size = chunk_counts.nonzero()[0][[0, -1]].tolist()
        n_new = min_sequences_needed(chunk_counts, gap_counts)
        gaps = gaps.where(col("size") >= min_size).union(
            create_empty_sequences(n_sequences, n_new)
        )
        n_sequences = n_sequences + n_new

        # Explode a gap that fits several of the longest chunks into that many slots, each ``max_size`` smaller than the last.
        slot_sizes = (
            f"explode(sequence(size, least(size, {max_size}), -{max_size})) AS size"
        )
        matched = materialize(
            _match_chunks_to_gaps(
                pending, gaps.selectExpr("id", "id AS tie", slot_sizes)
            )
        )
        assignments.append(matched.where(col(SEQUENCE_ID).isNotNull()))
        pending = matched.where(col(SEQUENCE_ID).isNull()).drop(SEQUENCE_ID)
        gap_updates = gaps.union(assignments[-1].selectExpr(SEQUENCE_ID, "-size"))
        gaps = materialize(gap_updates.groupBy("id").agg(F.sum("size").alias("size")))


def _compute_size_histograms(
    pending: DataFrame, gaps: DataFrame, capacity: int
) -> np.ndarray:
    """Count the pending chunks and the gaps of each size."""
    valid_size = when(col("size").between(1, capacity), col("size"))
    sizes = pending.select(lit(0).alias("kind"), valid_size.alias("size")).union(
        gaps.select(lit(1), "size")
    )
    counts = np.zeros((2, capacity + 1), np.int64)
    for kind, size, count in sizes.groupBy("kind", "size").count().collect():
        if size is None:
            raise ValueError(f"{count} pieces have no length from 1 to {capacity}")
        counts[kind, size] = count
    return counts


def _match_chunks_to_gaps(pending: DataFrame, slots: DataFrame) -> DataFrame:
    """Assign each chunk, longest first, the ``sequence_id`` of the smallest free slot that fits it, or null.

    In descending size order, each slot is pushed onto a stack and each chunk pops one. The stack depth is
    a running sum, which needs only the totals of earlier runs of equal rows. A chunk's slot is then the
    previous row at the same depth, and each depth occurs at most twice per size.
    """
    events = slots.withColumn("step", lit(1)).unionByName(
        pending.withColumn("step", lit(-1))
    )
    position_cols = {
        "range": spark_partition_id(),
        "rank": monotonically_increasing_id(),
    }
    ranked = materialize(
        events.orderBy(desc("size"), desc("step"), "tie", "id").withColumns(
            position_cols
        )
    )

    # There are at most two runs per size plus one per range partition, so they can be summed in one task and broadcast.
    run_keys = ["range", "size", "step"]
    runs = ranked.groupBy(*run_keys).agg(
        F.min("rank").alias("first"), F.sum("step").alias("change")
    )
    run_offsets = runs.withColumn(
        "before", F.sum("change").over(Window.orderBy("first")) - col("change")
    )
    stack_depth = expr("before + step * (rank - first) + greatest(step, 0)")
    previous_id = lag("id").over(Window.partitionBy(stack_depth).orderBy("rank"))
    matched = ranked.join(broadcast(run_offsets), run_keys).withColumn(
        SEQUENCE_ID, previous_id
    )
    return matched.where("step < 0").select(*pending.columns, SEQUENCE_ID)
