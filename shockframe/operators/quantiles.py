"""Distributed exact quantiles and median imputation.

Spark's exact ``percentile`` collects a column's distinct values in one task. This module first uses a
sketch to bracket each target rank. Values outside the brackets are clamped to their edges, preserving
the ranks inside. The few remaining distinct values are counted and ranked with distributed running totals.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    percentile_approx,
    when,
)

from shockframe.columns import INDICATOR, VALUE
from shockframe.operators.ordered import Pieces, with_running_totals
from shockframe.operators.reshape import to_long
from shockframe.workspace import materialize

# A sketch with accuracy A has a relative rank error of at most 1/A.
APPROX_ACCURACY = 5_000
BRACKET_ACCURACY = 1_000
BRACKET_MARGIN = 3 / BRACKET_ACCURACY
# With at least this many values, the margin also covers both neighbours used for interpolation.
MIN_BRACKETED = 5 * BRACKET_ACCURACY


def approx_quantiles(column: Column | str, probabilities: Sequence[float]) -> Column:
    """Return an aggregate that estimates quantiles in one pass, with at most 0.02% rank error."""
    return percentile_approx(column, list(probabilities), APPROX_ACCURACY)


def exact_quantiles(
    long_df: DataFrame, indicators: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Compute exact ``quantiles`` per indicator, interpolating linearly at sorted index p * (n - 1)."""
    values_df = long_df.where(col(INDICATOR).isin(*indicators)).select(INDICATOR, VALUE)
    counts = materialize(
        _collapse_outside_brackets(values_df, probabilities)
        .groupBy(INDICATOR, VALUE)
        .count()
    )
    cumulative_df = with_running_totals(
        counts, Pieces.find(counts, [INDICATOR], col(VALUE)), ["count"]
    )
    quantiles = [expr(_interpolation_sql(p)) for p in probabilities]
    return cumulative_df.groupBy(INDICATOR).agg(array(*quantiles).alias("quantiles"))


def _collapse_outside_brackets(
    df: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    bounds = [
        min(max(p + sign * BRACKET_MARGIN, 0.0), 1.0)
        for p in sorted(probabilities)
        for sign in (-1, 1)
    ]
    sketch = when(
        count("*") >= MIN_BRACKETED, percentile_approx(VALUE, bounds, BRACKET_ACCURACY)
    )
    brackets = df.groupBy(INDICATOR).agg(sketch.alias("edges"))
    value, edges = col(VALUE), col("edges")
    capped = [
        when(value >= edges[i], least(value, edges[i + 1]))
        for i in range(0, len(bounds), 2)
    ]
    clamped = coalesce(greatest(edges[0], *capped), value)
    # Safe to broadcast: there is only one bracket row per requested indicator.
    return df.join(broadcast(brackets), INDICATOR).select(
        INDICATOR, clamped.alias(VALUE)
    )


def _interpolation_sql(probability: float) -> str:
    position = f"{probability}D * (count_total - 1)"
    lower = f"min(IF(count_so_far > floor({position}), {VALUE}, NULL))"
    upper = f"min(IF(count_so_far > ceil({position}), {VALUE}, NULL))"
    return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return exact medians in ``columns`` order, omitting columns with no non-null values."""
    quantiles = dict(
        exact_quantiles(to_long(df, [], columns), columns, [0.5]).collect()
    )
    return {name: quantiles[name][0] for name in columns if name in quantiles}


def approx_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Approximate ``exact_medians`` in a single pass using quantile sketches."""
    estimates = df.agg(*(approx_quantiles(name, [0.5]) for name in columns)).first()
    return {name: estimate[0] for name, estimate in zip(columns, estimates) if estimate}


def impute(df: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Fill missing values in the columns listed in ``fill_values``, leaving other columns unchanged."""
    return df.fillna(dict(fill_values)) if fill_values else df
