"""Queries that replay full archived feeds through the streaming jobs and return the final output tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shockframe.columns import DAY_KEY
from shockframe.ml.classifier import ShockModel
from shockframe.ml.forest import ForestSettings
from shockframe.queries.models import stored_holdout
from shockframe.sources.feeds import (
    ARTICLES,
    LEXICON,
    OBSERVATIONS,
    PAIRS,
    PANEL_LOADS,
    QUOTES,
    SCORES,
)
from shockframe.streaming import macro, models, news, prices
from shockframe.streaming.replay import replay
from shockframe.workspace import scratch_path


def _read_pairs_and_lexicon(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "pairs": PAIRS.read(spark, data_dir),
        "lexicon": LEXICON.read(spark, data_dir),
    }


def stream_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily closes from the quote stream, including corrections and late-arriving quotes."""
    return replay(spark, data_dir, [QUOTES], prices.maintain_closes)


def stream_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update returns, volatility, moving averages, Bollinger Bands and RSI from the quote stream."""
    return replay(spark, data_dir, [QUOTES], prices.maintain_price_features)


def stream_shock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shocks confirmed by the quote stream, excluding those retracted by a correction."""
    return replay(spark, data_dir, [QUOTES], prices.maintain_shock_alerts)


def stream_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily news sentiment per series from the article stream."""
    job = partial(
        news.maintain_daily_sentiment, **_read_pairs_and_lexicon(spark, data_dir)
    )
    return replay(spark, data_dir, [ARTICLES], job).select(
        *DAY_KEY, "sentiment", "n_articles"
    )


def stream_sentiment_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally join closes with same-day sentiment from the quote and article streams."""
    job = partial(
        news.maintain_closes_with_sentiment, **_read_pairs_and_lexicon(spark, data_dir)
    )
    return news.filter_trading_days(replay(spark, data_dir, [QUOTES, ARTICLES], job))


def stream_macro_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each macro code's latest value and year-over-year growth from releases and revisions."""
    return replay(spark, data_dir, [OBSERVATIONS], macro.maintain_latest_readings).drop(
        "past_year"
    )


def stream_shock_scoring(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Fit and save a classifier, then use it to score each panel row as its feature values arrive."""
    model_path = scratch_path(spark, "model")
    stored_holdout(spark, data_dir).fit(settings).save(spark, model_path)
    job = partial(
        models.maintain_shock_scores, model=ShockModel.load(spark, model_path)
    )
    return replay(spark, data_dir, [PANEL_LOADS], job)


def stream_model_monitor(
    spark: SparkSession, data_dir: str, cut_off: float = models.DEFAULT_THRESHOLD
) -> DataFrame:
    """Incrementally update each model run's weekly confusion matrix and derived metrics from the score stream."""
    return replay(
        spark,
        data_dir,
        [SCORES],
        partial(models.maintain_weekly_metrics, cut_off=cut_off),
    )
