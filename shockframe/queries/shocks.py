"""Queries for the shock label, shock frequency and the signals that precede shocks."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from shockframe.columns import DAY_KEY, SERIES, TARGET
from shockframe.functions import indicators
from shockframe.operators.profile import count_classes, shock_rates
from shockframe.operators.quantiles import approx_quantiles
from shockframe.operators.timeline import date_window
from shockframe.plans import prices
from shockframe.queries.news import sentiment_join
from shockframe.queries.prices import read_closes


def _read_labelled_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.build_labelled_prices(read_closes(spark, data_dir))


def forward_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 10-period forward log return, which is null for the last ten rows of each series."""
    return _read_labelled_prices(spark, data_dir).select(
        *DAY_KEY, "close", "forward_return"
    )


def shock_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each close's volatility and the resulting shock threshold for the 10-period log return."""
    return _read_labelled_prices(spark, data_dir).select(
        *DAY_KEY, "volatility_30", "threshold"
    )


def shock_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label whether each absolute forward return reaches its threshold. ``known_target`` is null if unknown."""
    return _read_labelled_prices(spark, data_dir).select(
        *DAY_KEY, "forward_return", "threshold", TARGET, "known_target"
    )


def shock_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of rows per series whose absolute 10-period forward return reaches the shock threshold."""
    return shock_rates(_read_labelled_prices(spark, data_dir), [SERIES])


def shock_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive shock days in the same direction into episodes, since overlapping labels overcount events."""
    return prices.merge_into_episodes(_read_labelled_prices(spark, data_dir))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shock and non-shock days across all series, ranking the majority class first."""
    return count_classes(_read_labelled_prices(spark, data_dir))


def shock_multiplier_sweep(
    spark: SparkSession,
    data_dir: str,
    horizons: Sequence[int] = (5, 10, 20),
    multipliers: Sequence[int] = (1, 2),
) -> DataFrame:
    """Compute the shock rate for every combination of horizon and volatility multiplier in one pass."""
    returns_df = prices.with_indicators(read_closes(spark, data_dir)).withColumns(
        {
            f"move_{periods}": indicators.forward_return(
                col("close"), date_window(), periods
            )
            for periods in horizons
        }
    )
    agg_exprs = []
    for horizon, multiplier in product(horizons, multipliers):
        threshold = indicators.shock_threshold(
            returns_df.volatility_30, horizon, multiplier
        )
        is_shock = indicators.is_shock(returns_df[f"move_{horizon}"], threshold)
        agg_exprs.append(
            struct(
                lit(horizon).alias("horizon"),
                lit(multiplier).alias("multiplier"),
                count(is_shock).alias("n_known"),
                count_if(is_shock).alias("n_shocks"),
            )
        )
    counts_df = returns_df.agg(array(*agg_exprs).alias("definitions")).select(
        inline("definitions")
    )
    return counts_df.withColumn("shock_rate", try_divide("n_shocks", "n_known"))


def move_quantiles_approx(
    spark: SparkSession, data_dir: str, shock_percents: Sequence[int] = (30, 10, 5, 1)
) -> DataFrame:
    """Estimate the volatility multiplier that would produce each shock rate in ``shock_percents``."""
    moves_df = _read_labelled_prices(spark, data_dir).select(
        try_divide(F.abs("forward_return"), "threshold").alias("move")
    )
    quantiles_df = moves_df.agg(
        count("move").alias("n_moves"),
        approx_quantiles(
            "move", [1 - percent / 100 for percent in shock_percents]
        ).alias("multipliers"),
    )
    exploded_df = quantiles_df.select(
        "*", posexplode(lit(list(shock_percents))).alias("place", "shock_percent")
    )
    return exploded_df.selectExpr(
        "shock_percent", "n_moves", "multipliers[place] AS multiplier"
    )


def chart_signal_shock_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shock rates grouped by Bollinger Band zone and RSI zone."""
    df = _read_labelled_prices(spark, data_dir).dropna(
        subset=["known_target", "rsi_14"]
    )
    rsi = F.round("rsi_14", 6)
    band_zone = when(df.close > df.band_upper, "above").when(
        df.close < df.band_lower, "below"
    )
    rsi_zone = when(rsi > 70, "high").when(rsi < 30, "low")
    return shock_rates(
        df,
        [
            band_zone.otherwise("inside").alias("band_zone"),
            rsi_zone.otherwise("middle").alias("rsi_zone"),
        ],
    )


def sentiment_shock_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shock rate and mean absolute forward return for days with negative, neutral, positive or no news."""
    df = prices.build_labelled_prices(sentiment_join(spark, data_dir)).dropna(
        subset=["known_target"]
    )
    sentiment = F.round("sentiment", 9)
    tone = (
        when(df.n_articles == 0, "none")
        .when(sentiment < 0, "negative")
        .when(sentiment > 0, "positive")
    )
    mean_abs_return = avg(F.abs("forward_return")).alias("mean_move")
    return shock_rates(df, [tone.otherwise("neutral").alias("tone")], mean_abs_return)
