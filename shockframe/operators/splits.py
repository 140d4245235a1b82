"""Chronological splits. All series share one split point, and rows with the same date stay on the same side."""

import datetime
import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_sub, lead, lit, when

from shockframe.columns import DATE
from shockframe.operators.timeline import date_window

TRAIN_FRACTION = 0.8


@dataclass(frozen=True)
class SplitPoint:
    """The last observed date before a split and the first one after it. Either may be None."""

    last_before: datetime.date | None
    first_after: datetime.date | None

    def is_before(self, gap_days: int = 0) -> Column:
        """Return a predicate for rows dated more than ``gap_days`` days before ``first_after``."""
        if self.first_after is None:
            return lit(True)
        return col(DATE) < date_sub(lit(self.first_after), gap_days)


def find_split_points(df: DataFrame, fractions: Sequence[float]) -> list[SplitPoint]:
    """For each fraction, find the latest split point with at most that fraction of the rows before it."""
    daily_counts = sorted(df.groupBy(DATE).count().collect())
    dates = [None, *(day for day, _ in daily_counts), None]
    cumulative_counts = list(accumulate(count for _, count in daily_counts))
    split_points = []
    for fraction in fractions:
        max_rows = math.floor(
            Fraction(str(fraction)) * max(cumulative_counts, default=0)
        )
        n_dates = sum(count <= max_rows for count in cumulative_counts)
        split_points.append(SplitPoint(dates[n_dates], dates[n_dates + 1]))
    return split_points


def split_by_time(
    df: DataFrame, train_fraction: float = TRAIN_FRACTION, lookahead: int = 0
) -> DataFrame:
    """Add a ``subset`` column: 'train' for the earliest dates and 'test' for the rest.

    To prevent leakage when labels look ``lookahead`` rows ahead, a row before the split is marked
    'gap' instead if the row its label depends on is in the test set or doesn't exist.
    """
    (split_point,) = find_split_points(df, [train_fraction])
    is_before_split = split_point.is_before()
    is_train = (
        lead(is_before_split, lookahead).over(date_window())
        if lookahead
        else is_before_split
    )
    return df.withColumn(
        "subset", when(is_train, "train").when(is_before_split, "gap").otherwise("test")
    )
