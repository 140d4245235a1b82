"""Distributed training and evaluation of one shock classifier per daily series."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from shockframe.columns import DATE, DAY_KEY, SERIES, TARGET
from shockframe.ml.boosting import TrainingSet, boost, exact_auc
from shockframe.ml.forest import ForestSettings
from shockframe.operators.splits import TRAIN_FRACTION
from shockframe.workspace import get_shuffle_partitions

REPORT_SCHEMA = pa.schema(
    {
        SERIES: pa.int64(),
        "n_train": pa.int64(),
        "n_test": pa.int64(),
        "fitted": pa.bool_(),
        "positive_weight": pa.float64(),
        "train_auc": pa.float64(),
        "test_auc": pa.float64(),
    }
)


def evaluate_each_series(
    df: DataFrame,
    feature_cols: Sequence[str],
    settings: ForestSettings = ForestSettings(),
    train_fraction: float = TRAIN_FRACTION,
) -> DataFrame:
    """Train on each series' earliest labelled rows and test on the rest.

    Missing feature values are imputed with per-series medians. If either class is absent from a
    series' training rows, it is reported with ``fitted`` set to false.
    """
    feature_cols = list(feature_cols)

    def evaluate(series: pa.Table) -> pa.Table:
        series = series.sort_by(DATE)
        labels = np.asarray(series[TARGET])
        n_train = int(train_fraction * len(labels))
        n_positive = int(labels[:n_train].sum())
        has_both_classes = 0 < n_positive < n_train
        report = {
            SERIES: series[SERIES][0],
            "n_train": n_train,
            "n_test": len(labels) - n_train,
            "fitted": has_both_classes,
        }
        if has_both_classes:
            positive_weight = (n_train - n_positive) / n_positive
            features = _fill_with_medians(
                np.column_stack([series[name] for name in feature_cols])
            )
            forest = boost(
                TrainingSet.of(features[:n_train], labels[:n_train]),
                settings,
                positive_weight,
            )
            probabilities = forest.probabilities(features)
            report.update(
                positive_weight=positive_weight,
                train_auc=exact_auc(labels[:n_train], probabilities[:n_train]),
                test_auc=exact_auc(labels[n_train:], probabilities[n_train:]),
            )
        return pa.Table.from_pylist([report], REPORT_SCHEMA)

    partitioned_df = df.select(*DAY_KEY, TARGET, *feature_cols).repartition(
        get_shuffle_partitions(df.sparkSession), SERIES
    )
    return partitioned_df.groupBy(SERIES).applyInArrow(
        evaluate, from_arrow_schema(REPORT_SCHEMA)
    )


def _fill_with_medians(features: np.ndarray) -> np.ndarray:
    """Impute NaNs with column medians and drop all-NaN columns. Return one zero column if none remain."""
    valid_features = features[:, ~np.isnan(features).all(axis=0)]
    if not valid_features.size:
        return np.zeros((len(features), 1))
    return np.where(
        np.isnan(valid_features), np.nanmedian(valid_features, axis=0), valid_features
    )
