"""Maintain closes, indicators and shock alerts from a stream of quotes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from shockframe.columns import PRICE_FEATURES
from shockframe.functions.indicators import is_shock
from shockframe.plans.refresh import merge_quotes, refresh_indicators
from shockframe.sources.store import Table
from shockframe.streaming.sink import build_foreach_batch_writer

ALERT_COLUMNS = ("confirmed_on", "forward_return", "threshold")


def maintain_closes(quotes: DataFrame, destination: str) -> DataStreamWriter:
    """Maintain each day's latest quote by event time. A late-arriving older quote never overwrites it."""
    closes_table = Table(quotes.sparkSession, destination, deltas=True)
    return build_foreach_batch_writer(
        quotes, closes_table, lambda batch_df, _: merge_quotes(closes_table, batch_df)
    )


def maintain_price_features(quotes: DataFrame, destination: str) -> DataStreamWriter:
    """Maintain indicators for each close, recomputing subsequent rows affected by a late or corrected quote."""
    features_table = Table(quotes.sparkSession, destination, deltas=True)
    return build_foreach_batch_writer(
        quotes,
        features_table,
        lambda batch_df, _: refresh_indicators(
            features_table, batch_df, PRICE_FEATURES
        ),
    )


def maintain_shock_alerts(quotes: DataFrame, destination: str) -> DataStreamWriter:
    """Insert an alert when a shock's outcome arrives, and update or delete it if a correction changes that outcome."""
    alerts_table = Table(quotes.sparkSession, destination, deltas=True)
    shock_condition = is_shock(col("forward_return"), col("threshold"))
    return build_foreach_batch_writer(
        quotes,
        alerts_table,
        lambda batch_df, _: refresh_indicators(
            alerts_table, batch_df, ALERT_COLUMNS, shock_condition
        ),
    )
