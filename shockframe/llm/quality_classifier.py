"""Text quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Features are L2-normalised counts of hashed n-grams. Tokens are case-sensitive and punctuation runs
count as tokens, because both help distinguish prose from low-quality text. A token that repeats a recent
one is replaced by a shared placeholder, so repetition is detected regardless of which token is repeated.

Training uses iterative parameter mixing. Examples are hash-partitioned into small shards. In each
epoch, every shard runs follow-the-regularised-leader updates from the shared state, and the updates
are averaged. See McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
"""

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, pmod, xxhash64

from shockframe.llm.batches import (
    WORD_AND_PUNCT_BYTE_CLASSES,
    configure_arrow_batch_size,
    hash_tokens,
    mix_bits,
    slice_texts,
)
from shockframe.llm.corpus import DOC_ID, TEXT, text_or_empty
from shockframe.ml.forest import sigmoid
from shockframe.workspace import cached

THRESHOLD = 0.7
SHARD_ROWS = 4000
REPEAT_WINDOW = 3
REPEAT_FEATURE_HASH = np.uint64(2**63 + 1)


class SparseRows(NamedTuple):
    """A sparse feature matrix in COO format with one row per text, sorted by row index (``owners``)."""

    owners: np.ndarray
    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class FtrlSettings:
    """Feature hashing settings and FTRL hyperparameters.

    ``max_train_rows`` caps the number of labels used for training. Above the cap, those with the lowest
    id hashes are sampled. Scoring always covers every document.
    """

    max_ngram: int = 2
    hash_bits: int = 18
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3
    max_train_rows: int = 50_000

    @property
    def n_features(self) -> int:
        return 1 << self.hash_bits

    def featurize(self, texts: pa.Array) -> SparseRows:
        """Extract hashed n-gram features. Feature 0 is the intercept and has value 1 for every text."""
        token_hashes, row_indices = hash_tokens(texts, WORD_AND_PUNCT_BYTE_CLASSES)
        unigrams = token_hashes.copy()
        for lag in range(1, REPEAT_WINDOW + 1):
            unigrams[lag:][
                (token_hashes[lag:] == token_hashes[:-lag])
                & (row_indices[lag:] == row_indices[:-lag])
            ] = REPEAT_FEATURE_HASH
        flat_indices = [np.arange(len(texts)) << self.hash_bits]
        ngrams = unigrams
        for n in range(1, self.max_ngram + 1):
            features = (ngrams >> (64 - self.hash_bits)).view(np.int64).clip(min=1)
            start_rows = row_indices[: len(ngrams)]
            flat_indices.append(
                (start_rows << self.hash_bits | features)[
                    start_rows == row_indices[n - 1 :]
                ]
            )
            if n < self.max_ngram:
                ngrams = mix_bits(ngrams[:-1] * 3 + unigrams[n:])
        flat_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        row_indices = flat_indices >> self.hash_bits
        features = flat_indices & (self.n_features - 1)
        norms = np.sqrt(np.bincount(row_indices, counts * counts))
        return SparseRows(
            row_indices,
            features,
            np.where(features == 0, 1.0, counts / norms[row_indices]),
        )

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute FTRL weights from the accumulated adjusted gradients ``z`` and squared gradients ``n``."""
        soft_thresholded = np.sign(z) * (np.abs(z) - self.l1).clip(min=0)
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


@dataclass(frozen=True, eq=False)
class QualityClassifier:
    """A fitted quality model. With no training examples, all weights are 0 and every text scores 0.5."""

    settings: FtrlSettings
    weights: np.ndarray
    n_examples: int

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, settings: FtrlSettings = FtrlSettings()
    ) -> "QualityClassifier":
        """Train on the texts in ``docs`` that have a ``label`` of 0 or 1 in ``labels``, joined on ``doc_id``.

        Other labels and null ids are ignored. Each id yields one example, using the mean of its labels and
        its first text in sort order. The result is independent of row order and partitioning.
        """
        valid_labels = labels.where(col(DOC_ID).isNotNull() & col("label").isin(0, 1))
        targets = valid_labels.groupBy(DOC_ID).agg(avg("label").alias("label"))
        sampled_targets = targets.orderBy(xxhash64(DOC_ID), DOC_ID).limit(
            settings.max_train_rows
        )
        n_shards = max(1, math.ceil(sampled_targets.count() / SHARD_ROWS))
        labelled = docs.select(DOC_ID, text_or_empty().alias(TEXT)).join(
            broadcast(sampled_targets), DOC_ID
        )
        examples = labelled.groupBy(DOC_ID, "label").agg(F.min(TEXT).alias(TEXT))
        row_hash = xxhash64(DOC_ID, TEXT)
        sharded_examples = examples.select(
            TEXT,
            "label",
            row_hash.alias("order"),
            pmod(row_hash, n_shards).cast("int").alias("shard"),
        )
        state = np.zeros((2, settings.n_features))
        with cached(sharded_examples.repartitionById(n_shards, "shard")) as shards:
            shard_sizes = [
                row["count"] for row in shards.groupBy("shard").count().collect()
            ]
            for _ in range(settings.epochs if shard_sizes else 0):
                state = state + _compute_epoch_deltas(shards, state, settings) / len(
                    shard_sizes
                )
        return cls(settings, settings.weights(*state), sum(shard_sizes))

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``) without a shuffle.

        Existing columns with those names are replaced. Null or empty text is scored using only the intercept.
        """
        scored = docs.withColumn("score", self._chance(docs.sparkSession))
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def keep_accepted(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows scoring at least ``threshold``, unchanged. With no training examples, all rows are kept."""
        return (
            docs.where(self._chance(docs.sparkSession) >= threshold)
            if self.n_examples
            else docs
        )

    def _chance(self, spark: SparkSession) -> Column:
        configure_arrow_batch_size(spark)
        settings = self.settings
        broadcast_weights = spark.sparkContext.broadcast(self.weights)

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            margins = np.zeros(len(texts))
            for rows in slice_texts(texts):
                row_indices, features, values = settings.featurize(texts[rows])
                margins[rows] = np.bincount(
                    row_indices, broadcast_weights.value[features] * values
                )
            return pa.array(sigmoid(margins))

        return quality_score(text_or_empty())


def _compute_epoch_deltas(
    shards: DataFrame, state: np.ndarray, settings: FtrlSettings
) -> np.ndarray:
    """Train each shard for one epoch starting from ``state`` and return the sum of the state deltas."""
    broadcast_state = shards.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard, (z, n) = shard.sort_by("order"), broadcast_state.value.copy()
        texts = shard[TEXT].combine_chunks()
        labels = shard["label"].to_numpy()
        for rows in slice_texts(texts):
            row_indices, features, values = settings.featurize(texts[rows])
            row_offsets = np.searchsorted(row_indices, np.arange(len(labels[rows]) + 1))
            for (start, stop), label in zip(pairwise(row_offsets), labels[rows]):
                indices = features[start:stop]
                x = values[start:stop]
                old_z, old_n = z[indices], n[indices]
                weights = settings.weights(old_z, old_n)
                gradient = (sigmoid(weights @ x) - label) * x
                n[indices] = new_n = old_n + gradient * gradient
                z[indices] = (
                    old_z
                    + gradient
                    - (np.sqrt(new_n) - np.sqrt(old_n)) / settings.alpha * weights
                )
        z = z - broadcast_state.value[0]
        n = n - broadcast_state.value[1]
        updated_features = np.flatnonzero(z)
        return pa.table(
            {
                "feature": updated_features,
                "z": z[updated_features],
                "n": n[updated_features],
            }
        )

    shard_deltas = shards.groupBy("shard").applyInArrow(
        train_shard, "feature bigint, z double, n double"
    )
    sums = (
        shard_deltas.groupBy("feature")
        .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
        .toArrow()
    )
    broadcast_state.unpersist()
    total_delta = np.zeros_like(state)
    total_delta[:, sums["feature"].to_numpy()] = (
        sums["z"].to_numpy(),
        sums["n"].to_numpy(),
    )
    return total_delta
