import json

import numpy as np
import pandas as pd
import pytest

from shockframe.columns import BASE_FEATURES
from shockframe.operators.reshape import numeric_columns
from shockframe.queries import panels_sql, preparation, preparation_sql
from shockframe.workspace import create_small_df
from tests.brute_force import assert_valid_clustering, compute_pca_scores
from tests.support import to_daily_pandas, run_sql, collect_sorted_tuples

FEATURES = list(BASE_FEATURES)


@pytest.fixture(scope="module")
def inputs(odd_dir):
    return to_daily_pandas(run_sql(odd_dir, preparation_sql.COMPONENT_INPUTS))


@pytest.fixture(scope="module")
def feature_rows(odd_dir):
    return to_daily_pandas(run_sql(odd_dir, panels_sql.FEATURE_ROWS))


def test_numeric_columns_selects_by_type_and_excludes_key_and_label(spark):
    df = create_small_df(
        spark,
        [],
        "id bigint, day date, a float, name string, b decimal(9, 2), c int, target int",
    )
    assert numeric_columns(df, exclude=["id", "target"]) == ["a", "b", "c"]


def test_explained_variance_ratios_match_svd(spark, odd_dir, inputs):
    scores, variance_ratios = compute_pca_scores(inputs)
    report = preparation.pca_variance(spark, odd_dir).orderBy("component").toPandas()
    np.testing.assert_allclose(report.variance_share, variance_ratios, atol=1e-12)
    np.testing.assert_allclose(
        report.cumulative_share, variance_ratios.cumsum(), atol=1e-12
    )
    assert report.kept.tolist() == [i < scores.shape[1] for i in range(10)]


def test_pca_scores_align_with_input_rows(spark, odd_dir, inputs):
    actual = to_daily_pandas(preparation.features_with_components(spark, odd_dir))
    pd.testing.assert_frame_equal(actual[FEATURES], inputs)
    np.testing.assert_allclose(
        np.stack(actual.components), compute_pca_scores(inputs)[0], atol=1e-10
    )


def test_pca_fits_on_training_set_and_projects_all_rows(spark, odd_dir, inputs):
    projected = to_daily_pandas(preparation.pca_project(spark, odd_dir))
    train_mask = inputs.reset_index().obs_date.rank(method="max").to_numpy() <= int(
        0.8 * len(inputs)
    )
    assert (projected.subset == "train").tolist() == train_mask.tolist()
    np.testing.assert_allclose(
        np.stack(projected.components),
        compute_pca_scores(inputs, inputs[train_mask])[0],
        atol=1e-10,
    )


def test_kmeans_returns_valid_clusters_and_squared_centroid_distances(
    spark, odd_dir, inputs
):
    actual = to_daily_pandas(preparation.kmeans_cluster(spark, odd_dir))
    scores = compute_pca_scores(inputs)[0]
    assert_valid_clustering(scores, actual.cluster.to_numpy())
    centroids = (
        pd.DataFrame(scores)
        .groupby(actual.cluster.to_numpy())
        .transform("mean")
        .to_numpy()
    )
    np.testing.assert_allclose(
        actual.distance, np.square(scores - centroids).sum(axis=1)
    )


@pytest.mark.parametrize(
    "query",
    [preparation.pca_variance, preparation.pca_project, preparation.kmeans_cluster],
)
def test_empty_input_returns_empty_result(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
