import math
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import when, xxhash64

from shockframe.llm import quality_classifier
from shockframe.llm.quality_classifier import FtrlSettings, QualityClassifier
from shockframe.llm.queries import is_held_out, quality_scores, read_table
from shockframe.workspace import create_small_df
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    sort_rows,
    generate_text,
)
from tests.support import (
    assert_same_rows,
    pairwise_auc,
    get_sample_dir,
    collect_sorted_tuples,
)

# Every third text is deliberately corrupted to make it a low-quality example.
TEXTS = [
    (
        n,
        (
            generate_text(n, 40).replace(" ", " | ")
            if n % 3 == 0
            else generate_text(n, 40)
        ),
    )
    for n in range(90)
]
LABELS = [(n, int(n % 3 > 0)) for n in range(60)]


def create_labels_df(spark, rows=LABELS):
    return create_small_df(spark, rows, "doc_id bigint, label int")


def test_features_are_normalized_unigram_and_bigram_counts():
    texts = ["a b c d, a b", "", "a"]
    doc_indices, features, values = FtrlSettings(hash_bits=24).featurize(
        pa.array(texts)
    )
    words = ["a", "b", "c", "d", ",", "a", "b"]
    counts = np.array(sorted(Counter([*words, *zip(words, words[1:])]).values()))
    assert sorted(values[(doc_indices == 0) & (features > 0)]) == pytest.approx(
        counts / math.sqrt(counts @ counts + 1)
    )
    assert values[features == 0].tolist() == [1, 1, 1] and np.bincount(doc_indices)[
        1:
    ].tolist() == [1, 2]
    assert set(features[doc_indices == 2]) < set(features[doc_indices == 0])


def test_single_shard_weights_match_reference_ftrl(spark):
    settings = FtrlSettings(hash_bits=8, epochs=2)
    docs_df = create_documents_df(spark, TEXTS)
    examples = (
        docs_df.join(create_labels_df(spark), "doc_id")
        .orderBy(xxhash64("doc_id", "text"))
        .collect()
    )
    z, n = [0.0] * 256, [0.0] * 256

    def compute_weight(i: int) -> float:
        denominator = (settings.beta + n[i] ** 0.5) / settings.alpha + settings.l2
        return (
            0.0
            if abs(z[i]) <= settings.l1
            else (math.copysign(settings.l1, z[i]) - z[i]) / denominator
        )

    for example in examples * settings.epochs:
        x = dict(zip(*settings.featurize(pa.array([example.text]))[1:]))
        probability = 1 / (
            1 + math.exp(-sum(compute_weight(i) * value for i, value in x.items()))
        )
        for i, value in x.items():
            gradient = (probability - example.label) * value
            z[i] += gradient - (
                (n[i] + gradient**2) ** 0.5 - n[i] ** 0.5
            ) / settings.alpha * compute_weight(i)
            n[i] += gradient**2
    assert QualityClassifier.fit(
        docs_df, create_labels_df(spark), settings
    ).weights == pytest.approx(list(map(compute_weight, range(256))))


def test_multi_shard_model_generalizes_and_is_independent_of_partitioning(spark):
    docs_df = create_documents_df(spark, TEXTS)
    with patch.object(quality_classifier, "SHARD_ROWS", 15):
        first_model, second_model = (
            QualityClassifier.fit(docs_df.repartition(n), create_labels_df(spark))
            for n in (1, 7)
        )
    np.testing.assert_allclose(first_model.weights, second_model.weights, atol=1e-12)
    assert collect_sorted_tuples(
        first_model.score(docs_df).select("doc_id", "predicted")
    ) == [(n, int(n % 3 > 0)) for n in range(90)]
    assert collect_sorted_tuples(first_model.keep_accepted(docs_df)) == [
        row for row in TEXTS if row[0] % 3
    ]


def test_max_train_rows_limits_training_but_not_scoring(spark):
    docs_df = create_documents_df(spark, TEXTS)
    model = QualityClassifier.fit(
        docs_df, create_labels_df(spark), FtrlSettings(max_train_rows=25)
    )
    assert (
        model.n_examples == 25
        and model.score(docs_df).where("score BETWEEN 0 AND 1").count() == 90
    )


def test_handles_edge_case_documents_and_labels(spark):
    edge_case_labels = [
        (1001, 1),
        (1002, 0),
        (1006, 1),
        (1008, 0),
        (1008, 1),
        (1009, None),
        (None, 1),
        (1004, 7),
        (4000, 1),
    ]
    docs_df = create_documents_df(
        spark, TEXTS + EDGE_CASE_DOCUMENTS, "label", "score", "shard"
    )
    model = QualityClassifier.fit(
        docs_df, create_labels_df(spark, LABELS + edge_case_labels)
    )
    scored_df = model.score(docs_df)
    assert model.n_examples == 64
    assert collect_sorted_tuples(
        scored_df.where("score BETWEEN 0 AND 1").select("doc_id", "text")
    ) == sort_rows(TEXTS + EDGE_CASE_DOCUMENTS)
    blank_text_scores = {
        row.score for row in scored_df.where("doc_id IN (1001, 1002, 1003)").collect()
    }
    assert list(blank_text_scores) == pytest.approx(
        [1 / (1 + math.exp(-model.weights[0]))]
    )


def test_accepts_all_documents_without_training_examples(spark):
    docs_df = create_documents_df(spark, TEXTS)
    model = QualityClassifier.fit(docs_df, create_labels_df(spark, []))
    assert (
        collect_sorted_tuples(model.score(docs_df).select("score").distinct())
        == [(0.5,)]
        and model.keep_accepted(docs_df).count() == 90
    )


def test_held_out_accuracy_without_label_leakage(spark, tmp_path):
    sample_dir = get_sample_dir("sf0.01")
    labels_df = read_table(spark, sample_dir, "labels")
    scores_df = quality_scores(spark, sample_dir)
    held_out_pdf = scores_df.where("held_out").join(labels_df, "doc_id").toPandas()
    assert (
        held_out_pdf.predicted == held_out_pdf.quality
    ).mean() > 0.98 and pairwise_auc(held_out_pdf.quality, held_out_pdf.score) > 0.995

    read_table(spark, sample_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = when(is_held_out(), 1 - labels_df.quality).otherwise(
        labels_df.quality
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_same_rows(quality_scores(spark, str(tmp_path)), scores_df)
