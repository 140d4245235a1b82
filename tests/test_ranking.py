import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from shockframe.operators import ranking
from shockframe.operators.ordered import Pieces
from shockframe.workspace import create_small_df
from tests.support import collect_column, pairwise_auc

TIED_SCORE_ROWS = [
    (0.9, 1),
    (0.8, 1),
    (0.8, 0),
    (0.6, 1),
    (0.4, 0),
    (0.3, 1),
    (0.2, 0),
    (0.1, 0),
]


def create_scores_df(spark, rows):
    return create_small_df(spark, rows, "score double, label int")


def collect_ranking_report(spark, rows):
    return tuple(
        ranking.ranking_report(create_scores_df(spark, rows))
        .select(*ranking.REPORT_COLUMNS)
        .first()
    )


def test_report_gives_ties_half_credit_and_selects_highest_optimal_threshold(
    spark, either_scale
):
    assert collect_ranking_report(spark, TIED_SCORE_ROWS) == (
        0.78125,
        0.5625,
        0.6,
        3,
        1,
        1,
        3,
        0.75,
        0.75,
        0.75,
        0.75,
    )


def test_roc_curve_starts_at_infinite_threshold_and_drops_redundant_points(
    spark, either_scale
):
    roc_df = ranking.roc_points(create_scores_df(spark, TIED_SCORE_ROWS))
    assert collect_column(roc_df, "threshold", "point_no") == [
        math.inf,
        0.9,
        0.8,
        0.6,
        0.4,
        0.3,
        0.1,
    ]


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([(0.5, 0), (0.5, 1)], (0.5, 0, math.inf, 1, 0, 1, 0, 0, 0, 0, 0.5)),
        ([(0.9, 0), (0.1, 1)], (0, -1, math.inf, 1, 0, 1, 0, 0, 0, 0, 0.5)),
        ([(0.9, 1)], (None, None, math.inf, 0, 0, 1, 0, 0, 0, 0, 0)),
        ([], (None, None, math.inf, 0, 0, 0, 0, 0, 0, 0, 0)),
    ],
    ids=["all equal", "reversed", "one class", "no rows"],
)
def test_predicts_no_shocks_when_no_threshold_beats_chance(spark, rows, expected):
    assert collect_ranking_report(spark, rows) == expected


def test_count_products_beyond_64_bits_stay_exact(spark):
    trillion = 10**12
    counts = [
        (0.9, 2 * trillion, trillion),
        (0.5, 2, 1),
        (0.1, trillion - 2, 2 * trillion - 1),
    ]
    counts_df = create_small_df(
        spark, counts, "score double, positives bigint, negatives bigint"
    )
    summary = ranking.summarize_counts(counts_df, Pieces([], -col("score"))).first()
    assert (summary.threshold, summary.auc) == (0.5, pytest.approx(2 / 3))


def test_approx_report_is_within_error_bounds_across_score_distributions(spark):
    rng = np.random.default_rng(5)
    distributions = {
        "smooth": (12_000, 0.3, lambda noise: noise),
        "narrow": (6_000, 0.3, lambda noise: 0.5 + noise * 1e-12),
        "tied": (6_000, 0.5, np.round),
        "rare": (9_000, 0.001, np.exp),
        "tiny": (7, 0.5, lambda noise: noise),
        "constant": (50, 0.5, np.zeros_like),
        "one class": (50, 0.0, lambda noise: noise),
    }
    runs = {}
    for run, (size, positive_rate, transform) in distributions.items():
        labels = (np.arange(size) < positive_rate * size).astype(np.int32)
        runs[run] = pd.DataFrame(
            {"run": run, "label": labels, "score": transform(rng.normal(labels))}
        )
    report_df = ranking.approx_ranking_report(
        spark.createDataFrame(pd.concat(runs.values())).repartition(7), ["run"]
    )
    report_by_run = {row.run: row for row in report_df.collect()}
    assert tuple(report_by_run.pop("one class")) == (
        "one class",
        0,
        50,
        None,
        None,
        None,
    )
    assert len(report_by_run) == 6
    for run, row in report_by_run.items():
        labels = runs[run].label.to_numpy()
        scores = runs[run].score.to_numpy()
        thresholds = np.array([row.threshold, math.inf, *scores])[:, None]
        youden_j = (scores[labels == 1] >= thresholds).mean(axis=1) - (
            scores[labels == 0] >= thresholds
        ).mean(axis=1)
        assert (row.n_positive, row.n_negative) == (labels.sum(), (1 - labels).sum())
        assert row.auc == pytest.approx(pairwise_auc(labels, scores), abs=0.003)
        assert youden_j[0] >= youden_j.max() - 0.006
