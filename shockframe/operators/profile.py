"""Data profiling: summary statistics, null counts and label distributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, row_number, stddev_samp

from shockframe.columns import INDICATOR, TARGET, VALUE
from shockframe.operators.quantiles import approx_quantiles, exact_quantiles
from shockframe.workspace import create_small_df

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def fill_missing_indicators(
    summary: DataFrame, indicators: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Add summary rows for indicators with no data, filling ``count_cols`` with 0."""
    indicators_df = create_small_df(
        summary.sparkSession, zip(indicators), f"{INDICATOR} string"
    )
    return indicators_df.join(summary, INDICATOR, "left").fillna(0, list(count_cols))


def describe(
    long_df: DataFrame, indicators: Sequence[str], exact: bool = True
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and quartiles per indicator.

    Exact quartiles scan ``long_df`` several times; approximate quartiles need a single pass.
    """
    probabilities = list(QUARTILES.values())
    grouped = long_df.where(col(INDICATOR).isin(*indicators)).groupBy(INDICATOR)
    aggs = [
        count(VALUE).alias("n_values"),
        avg(VALUE).alias("mean"),
        stddev_samp(VALUE).alias("std"),
        F.min(VALUE).alias("min_value"),
        F.max(VALUE).alias("max_value"),
    ]
    if exact:
        summary = grouped.agg(*aggs).join(
            exact_quantiles(long_df, indicators, probabilities), INDICATOR
        )
    else:
        summary = grouped.agg(
            *aggs, approx_quantiles(VALUE, probabilities).alias("quantiles")
        )
    quartiles = [col("quantiles")[i].alias(name) for i, name in enumerate(QUARTILES)]
    result_df = summary.select(
        INDICATOR, "n_values", "mean", "std", "min_value", *quartiles, "max_value"
    )
    return fill_missing_indicators(result_df, indicators, ["n_values"])


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_rows`` and ``n_missing`` for each column in a single pass."""
    non_null_counts = df.agg(
        count("*").alias("n_rows"), *(count(name).alias(name) for name in columns)
    )
    unpivoted_df = non_null_counts.unpivot(
        "n_rows", list(columns), INDICATOR, "n_present"
    )
    return unpivoted_df.selectExpr(
        INDICATOR, "n_rows", "n_rows - n_present AS n_missing"
    )


def count_classes(df: DataFrame) -> DataFrame:
    """Return each class's row count, proportion (``share``) and rank by descending frequency (``place``)."""
    counts = df.groupBy(TARGET).agg(count("*").alias("n_rows"))
    return counts.withColumns(
        {
            "share": counts.n_rows / F.sum("n_rows").over(Window.partitionBy()),
            "place": row_number().over(Window.orderBy(desc("n_rows"), TARGET)),
        }
    )


def shock_rates(
    df: DataFrame, group_cols: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``n_rows``, ``n_shocks`` and ``shock_rate`` per group, followed by any ``extra_aggs``."""
    return df.groupBy(*group_cols).agg(
        count("*").alias("n_rows"),
        F.sum(TARGET).alias("n_shocks"),
        avg(TARGET).alias("shock_rate"),
        *extra_aggs,
    )
