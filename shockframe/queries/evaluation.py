"""Queries that evaluate logged predictions per run, with single-feature baselines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shockframe.columns import DATE, INDICATOR, MODEL_FEATURES, TARGET, VALUE
from shockframe.functions.dates import period_start
from shockframe.functions.metrics import OUTCOMES, RATIOS, outcome
from shockframe.operators import ranking
from shockframe.operators.profile import fill_missing_indicators
from shockframe.operators.reshape import to_long
from shockframe.queries.preparation import model_inputs
from shockframe.sources.feeds import SCORES
from shockframe.workspace import materialize

RUN_ID = "run_id"
AUC_COLUMNS = ("n_positive", "n_negative", "auc", "gini")


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.filter_evaluable_rows(SCORES.read(spark, data_dir))


def _build_ranking_report(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return ranking.ranking_report(_read_valid_scores(spark, data_dir), [RUN_ID]).select(
        RUN_ID, *columns
    )


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's AUC, Gini and optimal threshold, with the confusion matrix and metrics at that threshold."""
    return _build_ranking_report(spark, data_dir, "n_rows", *ranking.REPORT_COLUMNS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's class counts and exact ROC AUC."""
    return _build_ranking_report(spark, data_dir, "n_positive", "n_negative", "auc")


def gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's Gini coefficient, from -1 (reversed ranking) to 1 (perfect ranking)."""
    return _build_ranking_report(spark, data_dir, "n_rows", "gini")


def youden_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's optimal threshold by Youden's J, with its true-positive and false-positive rates."""
    report = _build_ranking_report(spark, data_dir, "threshold", *OUTCOMES)
    return report.selectExpr(
        RUN_ID,
        "threshold",
        "try_divide(tp, tp + fn) AS tpr",
        "try_divide(fp, fp + tn) AS fpr",
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix at its optimal threshold."""
    return _build_ranking_report(spark, data_dir, *OUTCOMES)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's precision, recall, F1 and accuracy at its optimal threshold."""
    return _build_ranking_report(spark, data_dir, *RATIOS)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact ROC curve, dropping redundant points."""
    return ranking.roc_points(_read_valid_scores(spark, data_dir), [RUN_ID])


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each run's AUC and optimal threshold in one pass, for runs too large for an exact curve."""
    return ranking.approx_ranking_report(_read_valid_scores(spark, data_dir), [RUN_ID])


def auc_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's monthly AUC and Gini to track ranking performance over time."""
    monthly = _read_valid_scores(spark, data_dir).withColumn(
        "month_start", period_start(col(DATE), "month")
    )
    return ranking.ranking_report(monthly, [RUN_ID, "month_start"]).select(
        RUN_ID, "month_start", *AUC_COLUMNS
    )


def threshold_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binarize each score at its run's optimal threshold and add the outcome (tp, fp, tn or fn)."""
    scores = _read_valid_scores(spark, data_dir)
    predictions = ranking.with_predictions(scores, scores, [RUN_ID])
    outcome_col = outcome(col("label"), col("prediction")).alias("outcome")
    return predictions.select(
        "score_id", RUN_ID, "threshold", "prediction", outcome_col
    )


def threshold_out_of_time(
    spark: SparkSession, data_dir: str, test_start: str = "2021-10-01"
) -> DataFrame:
    """Tune each run's threshold on data before ``test_start`` and evaluate on the rest to avoid optimistic bias."""
    scores = _read_valid_scores(spark, data_dir)
    is_test = col(DATE) >= lit(test_start).cast("date")
    predictions = ranking.with_predictions(
        scores.where(is_test), scores.where(~is_test), [RUN_ID]
    )
    return ranking.confusion(predictions, [RUN_ID, "threshold"], col("prediction"))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's predicted and observed shock rates in ten bins.

    Upweighting the positive class inflates the predicted rate.
    """
    return ranking.calibration_curve(_read_valid_scores(spark, data_dir), [RUN_ID])


def indicator_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate AUC of each feature in the stored panel against the shock label."""
    feature_values = to_long(
        materialize(model_inputs(spark, data_dir)), [TARGET], MODEL_FEATURES
    )
    report = ranking.ranking_report(
        feature_values.withColumnsRenamed({TARGET: "label", VALUE: "score"}),
        [INDICATOR],
    )
    full_report = fill_missing_indicators(
        report.select(INDICATOR, *AUC_COLUMNS), MODEL_FEATURES, AUC_COLUMNS[:2]
    )
    return full_report.withColumnRenamed(INDICATOR, "feature")
