"""SimHash near-deduplication: fingerprint documents, find connected components, and keep one document from each.

Identical fingerprints are deduplicated before the search, so exact copies add no search cost.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, struct

from shockframe.llm import corpus
from shockframe.llm.batches import configure_arrow_batch_size
from shockframe.llm.components import find_connected_components
from shockframe.llm.corpus import DOC_ID, DOC_KEY, TEXT, TEXT_HASH
from shockframe.llm.pigeonhole import (
    FINGERPRINT_BITS,
    FINGERPRINT,
    plan_bit_partitions,
    find_spanning_edges,
)
from shockframe.operators.skew import join_lookup
from shockframe.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
SHINGLE_BATCH_SIZE = 2**16 - 1


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash as a signed 64-bit integer, by strict majority vote on each bit of the shingles' XXH64.

    The text is lowercased (A-Z only) and split on ASCII whitespace, and a shingle's words are joined by single spaces.
    Text shorter than ``shingle_words`` forms a single shingle. Null or blank text returns 0.
    """

    def hash_text(content: bytes) -> bytes:
        words = content.lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        )
        hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(SEED))
        bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
        n_shingles = 0
        while digests := b"".join(islice(hashes, SHINGLE_BATCH_SIZE)):
            bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
                -1, FINGERPRINT_BITS
            )
            bit_counts = bit_counts + bits.sum(axis=0, dtype=np.uint16)
            n_shingles = n_shingles + len(bits)
        return np.packbits(2 * bit_counts > n_shingles).tobytes()

    @arrow_udf("bigint")
    def simhash(contents: pa.Array) -> pa.Array:
        fingerprints = b"".join(
            hash_text(content.as_py() or b"") for content in contents
        )
        return pa.array(np.frombuffer(fingerprints, ">i8").astype(np.int64))

    return simhash(text.cast("binary"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's document key, ``fingerprint``, ``component_id`` and ``is_first``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component is a group.
    Blank texts are linked like any others. ``component_id`` is the group's lowest ``doc_id`` and is null only
    if all its ids are null. ``is_first`` marks the document key that represents the group. Duplicate rows are
    preserved, and other input columns are ignored.
    """
    configure_arrow_batch_size(docs.sparkSession)
    hashed = materialize(
        docs.select(
            *corpus.doc_key_columns(),
            fingerprint(col(TEXT), shingle_words).alias(FINGERPRINT),
        )
    )
    sort_key = struct(col(DOC_ID).isNull().alias("unnamed"), *DOC_KEY)
    fingerprints = materialize(
        hashed.groupBy(FINGERPRINT).agg(
            F.min(sort_key).alias("first"), count("*").alias("n_rows")
        )
    )

    edges = find_spanning_edges(
        fingerprints, max_distance, plan_bit_partitions(fingerprints, max_distance)
    )
    with_roots = fingerprints.join(
        find_connected_components(edges).withColumnRenamed("node", FINGERPRINT),
        FINGERPRINT,
        "left",
    )
    members = with_roots.withColumn("root", coalesce("root", FINGERPRINT))
    groups = members.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("n_rows").alias("n_rows")
    )
    # Most documents are singletons and need no lookup entry.
    representatives = materialize(
        groups.where("n_rows > 1").selectExpr(
            "root", f"first.{DOC_ID} AS first_id", f"first.{TEXT_HASH} AS first_hash"
        )
    )
    lookup = materialize(
        join_lookup(
            members.select(FINGERPRINT, "root"), representatives, ["root"]
        ).drop("root")
    )
    return join_lookup(hashed, lookup, [FINGERPRINT], "left").selectExpr(
        *DOC_KEY,
        FINGERPRINT,
        f"coalesce(first_id, {DOC_ID}) AS component_id",
        f"first_hash IS NULL OR first_id <=> {DOC_ID} AND first_hash = {TEXT_HASH} AS is_first",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the lowest-id row of each group unchanged, keeping a single copy if that row is duplicated."""
    key_counts = (
        find_near_duplicates(docs, shingle_words, max_distance)
        .groupBy(*DOC_KEY, "is_first")
        .count()
    )
    duplicate_keys = materialize(key_counts.where("NOT is_first OR count > 1"))
    unique_docs = corpus.anti_join_docs(docs, duplicate_keys)
    repeated_representatives = duplicate_keys.where("is_first")
    if repeated_representatives.isEmpty():
        return unique_docs
    return unique_docs.union(
        corpus.semi_join_docs(docs, repeated_representatives).dropDuplicates(
            [DOC_ID, TEXT]
        )
    )
