"""Feature distribution drift between the training and test sets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr

from shockframe.columns import INDICATOR, VALUE
from shockframe.operators.ordered import Pieces, with_running_totals
from shockframe.operators.reshape import to_long
from shockframe.workspace import create_small_df


def compute_drift(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compare the non-null values of each column between the rows whose ``subset`` is 'train' and 'test'.

    ``ks_distance`` is the exact Kolmogorov-Smirnov distance, and ``outside_share`` is the fraction of test
    values outside the training range. Both are null if either subset has no values. Counts are aggregated
    by value before the shuffle, and each column's sorted values are distributed across tasks.
    """
    long_df = to_long(df, ["subset"], columns)
    counts = long_df.groupBy(INDICATOR, VALUE).agg(
        *(count_if(long_df.subset == s).alias(s) for s in ("train", "test"))
    )
    cumulative_df = with_running_totals(
        counts, Pieces.find(long_df, [INDICATOR], col(VALUE)), ["train", "test"]
    )
    out_of_range = "train = 0 AND train_so_far IN (0, train_total)"
    drift_df = cumulative_df.groupBy(col(INDICATOR).alias("feature")).agg(
        expr("sum(train) AS n_train"),
        expr("sum(test) AS n_test"),
        expr(f"try_divide(sum(train * {VALUE}), sum(train)) AS train_mean"),
        expr(f"try_divide(sum(test * {VALUE}), sum(test)) AS test_mean"),
        expr(
            "max(abs(try_divide(train_so_far, train_total) - try_divide(test_so_far, test_total))) AS ks_distance"
        ),
        expr(
            f"IF(sum(train) > 0, try_divide(sum(IF({out_of_range}, test, 0)), sum(test)), NULL) AS outside_share"
        ),
    )
    feature_names_df = create_small_df(df.sparkSession, zip(columns), "feature string")
    return feature_names_df.join(drift_df, "feature", "left").fillna(
        0, ["n_train", "n_test"]
    )
