"""Ranking metrics for binary classification: ROC curves, AUC, Gini and the optimal threshold.

Input rows must have a ``label`` of 0 or 1 and a finite ``score``, and are grouped by ``keys``.
Counts are aggregated by score before the shuffle, and large groups are split across tasks.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    lit,
    percentile_approx,
    posexplode,
    struct,
    try_divide,
    when,
)

from shockframe.functions import metrics
from shockframe.functions.numbers import double_array, is_finite
from shockframe.operators.ordered import (
    Pieces,
    with_running_totals,
    with_bounded_window,
)
from shockframe.operators.skew import join_lookup
from shockframe.workspace import materialize

CLASS_COUNTS = ("positives", "negatives")
REPORT_COLUMNS = ("auc", "gini", "threshold", *metrics.OUTCOMES, *metrics.RATIOS)

# These bound each class's CDF error by 1/1000 + 1/2000. The AUC error is then at most twice that
# bound, and Youden's index at the chosen threshold is within four times that bound of the optimum.
SKETCH_POINTS = 500
SKETCH_ACCURACY = 2_000


def filter_evaluable_rows(df: DataFrame) -> DataFrame:
    """Keep rows with a label of 0 or 1 and a finite score."""
    return df.where(col("label").isin(0, 1) & is_finite(col("score")))


def ranking_report(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute class counts, exact AUC and Gini, the optimal threshold and its confusion matrix metrics.

    The optimal threshold maximises the true-positive rate minus the false-positive rate (Youden's index).
    Ties resolve to the highest threshold, so it is infinite if none is better than random. Tied scores
    get half credit in the AUC, which is null if either class is absent.
    """
    return summarize_counts(
        _count_classes_by_score(df, keys), _bucket_by_score_desc(df, keys)
    )


def summarize_counts(counts: DataFrame, buckets: Pieces) -> DataFrame:
    """Build a ``ranking_report`` from counts of ``positives`` and ``negatives`` per distinct score."""
    cumulative_df = with_running_totals(counts, buckets, CLASS_COUNTS)
    tp = cumulative_df.positives_so_far
    fp = cumulative_df.negatives_so_far
    scaled_youden = _exact_product(tp, cumulative_df.negatives_total) - _exact_product(
        fp, cumulative_df.positives_total
    )
    candidate = struct(
        scaled_youden, cumulative_df.score, tp.alias("tp"), fp.alias("fp")
    )
    totals = cumulative_df.groupBy(*buckets.keys).agg(
        coalesce(F.sum("positives"), lit(0)).alias("n_positive"),
        coalesce(F.sum("negatives"), lit(0)).alias("n_negative"),
        F.sum(_exact_product(cumulative_df.negatives, 2 * tp - cumulative_df.positives))
        .cast("double")
        .alias("half_wins"),
        F.max(when(scaled_youden > 0, candidate)).alias("best"),
    )
    report = totals.selectExpr(
        *buckets.keys,
        "n_positive",
        "n_negative",
        "n_positive + n_negative AS n_rows",
        "try_divide(half_wins, 2D * n_positive * n_negative) AS auc",
        "coalesce(best.score, double('inf')) AS threshold",
        "n_negative - coalesce(best.fp, 0) AS tn",
        "coalesce(best.fp, 0) AS fp",
        "n_positive - coalesce(best.tp, 0) AS fn",
        "coalesce(best.tp, 0) AS tp",
    )
    return report.withColumns(
        {"gini": metrics.gini(col("auc")), **metrics.outcome_ratios()}
    )


def approx_ranking_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact class counts and an approximate AUC and threshold in a single pass.

    Each class's scores within a group are approximated by evenly spaced quantiles. The AUC error is
    at most 0.003, and Youden's index at the threshold is within 0.006 of the optimum.
    """
    probabilities = double_array(
        (i + 0.5) / SKETCH_POINTS for i in range(SKETCH_POINTS)
    )
    label, score = col("label"), col("score")
    class_sizes = struct(
        count_if(label == 1).alias("n_positive"),
        count_if(label == 0).alias("n_negative"),
    )
    sketches = array(
        *(
            percentile_approx(when(label == n, score), probabilities, SKETCH_ACCURACY)
            for n in (0, 1)
        )
    )
    sketches_df = df.groupBy(*keys).agg(
        class_sizes.alias("sizes"), sketches.alias("sketches")
    )
    group_cols = [*keys, "sizes"]
    class_quantiles = sketches_df.select(
        *group_cols, posexplode("sketches").alias("label", "points")
    )
    points = class_quantiles.withColumn("score", explode("points"))
    report = summarize_counts(
        _count_classes_by_score(points, group_cols), Pieces(group_cols, -score)
    )
    threshold = when(col("auc").isNotNull(), col("threshold"))
    return report.select(*keys, "sizes.*", "auc", "gini", threshold.alias("threshold"))


def roc_points(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC curve from (0, 0), dropping intermediate points between identical steps."""

    def flag_points_to_keep(counts: DataFrame, window: WindowSpec) -> DataFrame:
        step = struct(*CLASS_COUNTS)
        is_first = lag("score").over(window).isNull()
        return counts.withColumn(
            "kept", (is_first | ~step.eqNullSafe(lead(step).over(window))).cast("int")
        )

    buckets = _bucket_by_score_desc(df, keys)
    flagged_df = with_bounded_window(
        _count_classes_by_score(df, keys),
        buckets,
        buckets.position,
        flag_points_to_keep,
        behind=1,
        ahead=1,
    )
    cumulative_df = with_running_totals(
        flagged_df, buckets, [*CLASS_COUNTS, "kept"]
    ).where("kept = 1")
    origin = "struct(0L AS point_no, double('inf') AS threshold, 0L AS tp, 0L AS fp)"
    point = "struct(kept_so_far AS point_no, score AS threshold, positives_so_far AS tp, negatives_so_far AS fp)"
    points = cumulative_df.selectExpr(
        "*", f"inline(IF(kept_so_far = 1, array({origin}, {point}), array({point})))"
    )
    return points.select(
        *keys,
        "point_no",
        "threshold",
        "tp",
        "fp",
        try_divide("tp", "positives_total").alias("tpr"),
        try_divide("fp", "negatives_total").alias("fpr"),
    )


def with_predictions(
    df: DataFrame, tuning_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add each group's optimal ``threshold``, selected on ``tuning_df``, and the resulting ``prediction``.

    A group without tuning rows gets an infinite threshold.
    """
    thresholds = materialize(ranking_report(tuning_df, keys).select(*keys, "threshold"))
    joined_df = join_lookup(df, thresholds, keys, "left").fillna(
        {"threshold": math.inf}
    )
    return joined_df.withColumn(
        "prediction", metrics.predict_label(col("score"), col("threshold"))
    )


def confusion(
    df: DataFrame, group_cols: Sequence[Column | str], prediction: Column
) -> DataFrame:
    """Compute confusion matrix counts and derived metrics per group. Supports streaming DataFrames."""
    counts = df.groupBy(*group_cols).agg(
        *metrics.outcome_counts(col("label"), prediction)
    )
    return counts.withColumns(metrics.outcome_ratios())


def calibration_curve(
    df: DataFrame, keys: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute the mean score and observed shock rate in equal-width, left-inclusive bins over [0, 1]."""
    bin_no = sum(
        (col("score") >= edge / n_bins).cast("int") for edge in range(1, n_bins)
    )
    return df.groupBy(*keys, bin_no.alias("bin_no")).agg(
        count("*").alias("n_rows"),
        F.sum("label").alias("n_shocks"),
        avg("score").alias("mean_score"),
        avg("label").alias("shock_rate"),
    )


def _bucket_by_score_desc(df: DataFrame, keys: Sequence[str]) -> Pieces:
    return Pieces.find(df, keys, -col("score"))


def _count_classes_by_score(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    label = col("label")
    return df.groupBy(*keys, "score").agg(
        count_if(label == 1).alias("positives"), count_if(label == 0).alias("negatives")
    )


def _exact_product(left: Column, right: Column) -> Column:
    """Multiply counts as decimals, since the product can exceed 64 bits and must be exact to detect ties."""
    return left.cast("decimal(18,0)") * right.cast("decimal(18,0)")
