"""Maintain daily sentiment from an article stream, optionally combined with closes from a quote stream.

The tables store ``points``, the exact sum behind each mean, so late-arriving articles can be added incrementally.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import DataStreamWriter

from shockframe.columns import DAY_KEY
from shockframe.operators.reshape import union_all
from shockframe.operators.versions import keep_latest
from shockframe.plans import news, prices
from shockframe.sources.store import Table
from shockframe.streaming.sink import (
    build_foreach_batch_writer,
    merge_batch_idempotently,
)

TOTAL_COLUMNS = ("points", "n_articles")


def maintain_daily_sentiment(
    articles: DataFrame, destination: str, pairs: DataFrame, lexicon: DataFrame
) -> DataStreamWriter:
    """Maintain the mean title sentiment across all articles for each series and day."""
    sentiment_table = Table(articles.sparkSession, destination, deltas=True)

    def merge_totals(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        totals_df = (
            union_all([existing_df, incoming_df])
            .groupBy(*DAY_KEY)
            .agg(*(F.sum(name).alias(name) for name in TOTAL_COLUMNS))
        )
        return totals_df.select("*", news.mean_sentiment())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch_idempotently(
            sentiment_table,
            batch_id,
            news.aggregate_daily_sentiment(pairs, batch_df, lexicon),
            merge_totals,
        )

    return build_foreach_batch_writer(articles, sentiment_table, process_batch)


def maintain_closes_with_sentiment(
    quotes: DataFrame,
    articles: DataFrame,
    destination: str,
    pairs: DataFrame,
    lexicon: DataFrame,
) -> DataStreamWriter:
    """Maintain a single table of daily closes and sentiment, regardless of which arrives first.

    A day with only news is stored with a null close in case a quote arrives later;
    ``filter_trading_days`` excludes those days.
    """
    daily_table = Table(quotes.sparkSession, destination, deltas=True)

    def merge_daily_rows(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        sum_exprs = {name: coalesce(F.sum(name), lit(0)) for name in TOTAL_COLUMNS}
        combined_df = existing_df.drop("sentiment").unionByName(incoming_df)
        return keep_latest(
            combined_df, DAY_KEY, prices.QUOTE_ORDER, **sum_exprs
        ).select("*", news.mean_sentiment())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Each aggregation ignores the other stream's rows, where its input columns are null.
        incoming_df = union_all(
            [
                prices.compute_daily_closes(batch_df),
                news.aggregate_daily_sentiment(pairs, batch_df, lexicon),
            ]
        )
        merge_batch_idempotently(daily_table, batch_id, incoming_df, merge_daily_rows)

    # One query reads both streams, so the table has a single writer and a single checkpoint.
    return build_foreach_batch_writer(
        union_all([quotes, articles]), daily_table, process_batch
    )


def filter_trading_days(daily_df: DataFrame) -> DataFrame:
    """Filter the table written by ``maintain_closes_with_sentiment`` to rows with a non-null close."""
    return daily_df.where(col("close").isNotNull()).select(
        *DAY_KEY, "close", "sentiment", "n_articles"
    )
