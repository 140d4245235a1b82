"""Confusion matrix and derived metrics for binary classification."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, get, lit

from shockframe.functions.numbers import ratio_or_zero

OUTCOMES = ("tn", "fp", "fn", "tp")
RATIOS = ("precision", "recall", "f1", "accuracy")


def predict_label(score: Column, threshold: Column | float) -> Column:
    """Return 1 if the score is at least the threshold, otherwise 0."""
    return (score >= threshold).cast("int")


def outcome(label: Column, prediction: Column) -> Column:
    """Return the row's confusion matrix outcome: ``tn``, ``fp``, ``fn`` or ``tp``."""
    return get(lit(list(OUTCOMES)), 2 * label + prediction)


def outcome_counts(label: Column, prediction: Column) -> list[Column]:
    """Return aggregate expressions that count the four confusion matrix outcomes."""
    outcome_index = 2 * label + prediction
    return [count_if(outcome_index == i).alias(name) for i, name in enumerate(OUTCOMES)]


def outcome_ratios() -> dict[str, Column]:
    """Compute precision, recall, F1 and accuracy from the outcome counts; each is 0 if its denominator is zero."""
    tn, fp, fn, tp = map(col, OUTCOMES)
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        "accuracy": ratio_or_zero(tp + tn, tn + fp + fn + tp),
    }


def gini(auc: Column) -> Column:
    """Convert AUC to the Gini coefficient: 0 for a random ranking, 1 for a perfect one."""
    return 2 * auc - 1
