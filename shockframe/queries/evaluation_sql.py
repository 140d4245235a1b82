"""DuckDB reference SQL for the evaluation queries."""

from shockframe.columns import MODEL_FEATURES
from shockframe.queries.preparation_sql import MODEL_INPUTS
from shockframe.queries.stored_sql import LATEST_CELLS

VALID_SCORES = "SELECT * FROM holdout_scores WHERE label IN (0, 1) AND isfinite(score)"
INFINITY = "CAST('infinity' AS DOUBLE)"


def _build_auc_sql(scores_sql: str, keys: str) -> str:
    """Build SQL that computes AUC from the midranks of the positives, as in the Mann-Whitney U test."""
    return f"""
    SELECT {keys}, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
           (sum(label * place) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc,
           2 * auc - 1 AS gini
    FROM (SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS place
          FROM ({scores_sql}) WINDOW w AS (PARTITION BY {keys} ORDER BY score))
    GROUP BY {keys}
    """


def _build_predictions_sql(scores_sql: str, tuning_sql: str) -> str:
    return f"""
    WITH advantages AS (
        SELECT run_id, score,
               sum(label) OVER above * sum(1 - label) OVER run - sum(1 - label) OVER above * sum(label) OVER run
                   AS advantage
        FROM ({tuning_sql}) WINDOW run AS (PARTITION BY run_id), above AS (PARTITION BY run_id ORDER BY score DESC)
    ), best AS (
        SELECT run_id, first(score ORDER BY advantage DESC, score DESC) AS cut_off
        FROM advantages WHERE advantage > 0 GROUP BY run_id
    )
    SELECT *, coalesce(cut_off, {INFINITY}) AS threshold, CAST(score >= threshold AS INTEGER) AS prediction
    FROM ({scores_sql}) LEFT JOIN best USING (run_id)
    """


def build_confusion_metrics_sql(predictions_sql: str, keys: str) -> str:
    """Build SQL for the confusion matrix and classification metrics of ``predictions_sql``, grouped by ``keys``."""
    return f"""
    SELECT {keys},
           count(*) FILTER (label = 0 AND prediction = 0) AS tn, count(*) FILTER (label < prediction) AS fp,
           count(*) FILTER (label > prediction) AS fn, count(*) FILTER (label = 1 AND prediction = 1) AS tp,
           coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1, (tp + tn) / count(*) AS accuracy
    FROM ({predictions_sql}) GROUP BY {keys}
    """


AUC_BY_RUN = _build_auc_sql(VALID_SCORES, "run_id")
PREDICTIONS = _build_predictions_sql(VALID_SCORES, VALID_SCORES)

EVALUATION_REPORT = f"""
SELECT run_id, n_positive + n_negative AS n_rows, auc, gini, outcomes.* EXCLUDE (run_id)
FROM ({AUC_BY_RUN}) JOIN ({build_confusion_metrics_sql(PREDICTIONS, "run_id, threshold")}) outcomes USING (run_id)
"""

ROC_AUC = f"SELECT run_id, n_positive, n_negative, auc FROM ({AUC_BY_RUN})"
GINI = f"SELECT run_id, n_rows, gini FROM ({EVALUATION_REPORT})"
YOUDEN_THRESHOLD = f"""
SELECT run_id, threshold, tp / nullif(tp + fn, 0) AS tpr, fp / nullif(fp + tn, 0) AS fpr
FROM ({EVALUATION_REPORT})
"""
CONFUSION_MATRIX = f"SELECT run_id, tn, fp, fn, tp FROM ({EVALUATION_REPORT})"
CLASSIFICATION_METRICS = (
    f'SELECT run_id, "precision", recall, f1, accuracy FROM ({EVALUATION_REPORT})'
)

ROC_CURVE = f"""
WITH steps AS (
    SELECT run_id, score, [sum(label), sum(1 - label)] AS step FROM ({VALID_SCORES}) GROUP BY run_id, score
), kept AS (
    SELECT run_id, score AS threshold, sum(step[1]) OVER w AS tp, sum(step[2]) OVER w AS fp
    FROM steps WINDOW w AS (PARTITION BY run_id ORDER BY score DESC)
    QUALIFY row_number() OVER w = 1 OR step IS DISTINCT FROM lead(step) OVER w
    UNION ALL
    SELECT DISTINCT run_id, {INFINITY}, 0, 0 FROM steps
)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY threshold DESC) - 1 AS point_no, threshold,
       CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       kept.tp / nullif(max(kept.tp) OVER (PARTITION BY run_id), 0) AS tpr,
       kept.fp / nullif(max(kept.fp) OVER (PARTITION BY run_id), 0) AS fpr
FROM kept
"""

AUC_BY_MONTH = _build_auc_sql(
    f"SELECT *, CAST(date_trunc('month', obs_date) AS DATE) AS month_start FROM ({VALID_SCORES})",
    "run_id, month_start",
)

THRESHOLD_PREDICT = f"""
SELECT score_id, run_id, threshold, prediction,
       IF(label = prediction, 't', 'f') || IF(prediction = 1, 'p', 'n') AS outcome
FROM ({PREDICTIONS})
"""

THRESHOLD_OUT_OF_TIME = build_confusion_metrics_sql(
    _build_predictions_sql(
        f"{VALID_SCORES} AND obs_date >= DATE '2021-10-01'",
        f"{VALID_SCORES} AND obs_date < DATE '2021-10-01'",
    ),
    "run_id, threshold",
)

SCORE_CALIBRATION = f"""
SELECT run_id, CAST(len([edge FOR edge IN range(1, 10) IF score >= edge / 10]) AS INTEGER) AS bin_no,
       count(*) AS n_rows, count(*) FILTER (label = 1) AS n_shocks, avg(score) AS mean_score,
       avg(label) AS shock_rate
FROM ({VALID_SCORES}) GROUP BY ALL
"""

FEATURE_SCORES = f"""
SELECT indicator AS feature, target AS label, obs_value AS score
FROM ({LATEST_CELLS}) JOIN ({MODEL_INPUTS}) USING (series_id, obs_date)
"""
INDICATOR_AUC = f"""
SELECT feature, coalesce(n_positive, 0) AS n_positive, coalesce(n_negative, 0) AS n_negative, auc, gini
FROM (SELECT unnest({list(MODEL_FEATURES)}) AS feature)
LEFT JOIN ({_build_auc_sql(FEATURE_SCORES, "feature")}) USING (feature)
"""
