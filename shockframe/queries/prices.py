"""Queries for closing prices, technical indicators and their incremental updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shockframe.columns import DATE, DAY_KEY, PRICE_FEATURES, SERIES, TARGET
from shockframe.functions.numbers import reciprocal
from shockframe.ml.scaling import standardize_within
from shockframe.operators.profile import describe
from shockframe.operators.reshape import to_long, with_cell_numbers
from shockframe.operators.timeline import (
    get_period_end_records,
    get_date_ranges,
    head_and_tail,
)
from shockframe.operators.versions import with_merge_action, with_previous_value
from shockframe.plans import prices, refresh
from shockframe.sources.feeds import PAIRS, QUOTES
from shockframe.sources.store import Table
from shockframe.workspace import scratch_path, estimate_num_partitions

REFRESH_FROM = "2021-12-01"
# Sorting the ten long-format rows of one close takes about as much memory as this many wide rows.
LONG_FORM_WEIGHT = 3


def read_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full quote feed and return its daily closes."""
    return prices.compute_daily_closes(QUOTES.read(spark, data_dir)).select(
        *DAY_KEY, "close"
    )


def _select_indicators(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return prices.with_indicators(read_closes(spark, data_dir)).select(
        *DAY_KEY, *columns
    )


def invert_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the valid quotes and add ``price``, the reciprocal of the quoted rate."""
    quotes_df = prices.filter_valid_quotes(QUOTES.read(spark, data_dir)).distinct()
    return quotes_df.withColumn("price", reciprocal(col("rate")))


def price_ingest(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Overwrite the daily closes table from the raw feed and return its contents."""
    closes_table = Table(spark, destination or scratch_path(spark, "closes"))
    closes_table.replace(prices.compute_daily_closes(QUOTES.read(spark, data_dir)))
    return closes_table.read().drop("quoted_at")


def closes_upsert(
    spark: SparkSession,
    data_dir: str,
    since: str = REFRESH_FROM,
    destination: str | None = None,
) -> DataFrame:
    """Write the closes as of ``since``, upsert later quotes, and return each row with its merge action."""
    quotes_df = QUOTES.read(spark, data_dir)
    before_cutoff = QUOTES.arrived_before(since)
    closes_table = Table(spark, destination or scratch_path(spark, "closes"))
    closes_table.replace(prices.compute_daily_closes(quotes_df.where(before_cutoff)))
    previous_df = closes_table.read()
    refresh.merge_quotes(closes_table, quotes_df.where(~before_cutoff))
    return with_merge_action(
        previous_df, closes_table.read(), DAY_KEY, "quote_id"
    ).drop("quoted_at")


def series_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and number of closes for every series that is in the pairs table or has a close."""
    listed_df = PAIRS.read(spark, data_dir).select(SERIES, lit(True).alias("listed"))
    date_ranges_df = get_date_ranges(read_closes(spark, data_dir)).withColumnRenamed(
        "n_rows", "n_closes"
    )
    return listed_df.join(date_ranges_df, SERIES, "full").fillna(
        {"listed": False, "n_closes": 0}
    )


def head_tail(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the first and last ``count`` closes of each series."""
    return head_and_tail(read_closes(spark, data_dir), count)


def resample_end_of_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series by day, week and month, returning the last rate and quote count per period."""
    raw_df = QUOTES.read(spark, data_dir)
    n_partitions = estimate_num_partitions(spark, raw_df.count())
    # Nearly all quotes are distinct, so deduplicating before the shuffle would hold a whole input split in memory.
    quotes_df = (
        prices.filter_valid_quotes(raw_df)
        .repartition(n_partitions, SERIES, *prices.QUOTE_ORDER)
        .distinct()
    )
    periods_df = get_period_end_records(
        quotes_df, [SERIES], prices.QUOTE_ORDER, ["day", "week", "month"], n_partitions
    )
    return periods_df.selectExpr(
        SERIES, "grain", "period_start", "quoted_at", "rate", "n_rows AS n_quotes"
    )


def log_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log return between consecutive closes."""
    return _select_indicators(spark, data_dir, "close", "log_return")


def trailing_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 10-period log return for each close."""
    return _select_indicators(spark, data_dir, "close", "log_return_10")


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-period rolling sample standard deviation of log returns."""
    return _select_indicators(spark, data_dir, "volatility_30")


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 7- and 21-period simple moving averages (SMA) of the close."""
    return _select_indicators(spark, data_dir, "close", "sma_7", "sma_21")


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands: the 20-period SMA plus and minus two sample standard deviations."""
    return _select_indicators(spark, data_dir, "close", "band_upper", "band_lower")


def gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the change between consecutive closes into gain and loss columns."""
    return _select_indicators(spark, data_dir, "close", "gain", "loss")


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-period relative strength index (RSI), with the gains, losses and their simple averages."""
    return _select_indicators(
        spark, data_dir, "gain", "loss", "mean_gain", "mean_loss", "rsi_14"
    )


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all price indicators and the shock label for each series and day."""
    return prices.compute_price_features(read_closes(spark, data_dir))


def price_features_refresh(
    spark: SparkSession,
    data_dir: str,
    since: str = REFRESH_FROM,
    destination: str | None = None,
) -> DataFrame:
    """Write the price features as of ``since``, then refresh incrementally. ``old_target`` is the previous label."""
    quotes_df = QUOTES.read(spark, data_dir)
    before_cutoff = QUOTES.arrived_before(since)
    features_table = Table(spark, destination or scratch_path(spark, "price_features"))
    refresh.refresh_indicators(
        features_table, quotes_df.where(before_cutoff), [*PRICE_FEATURES, TARGET]
    )
    previous_df = features_table.read()
    refresh.refresh_indicators(
        features_table, quotes_df.where(~before_cutoff), [*PRICE_FEATURES, TARGET]
    )
    return with_previous_value(
        previous_df, features_table.read(), DAY_KEY, TARGET, "old_target"
    )


def complete_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price features, dropping rows with nulls (caused by window warm-up or constant prices)."""
    return price_features(spark, data_dir).dropna()


def intraday_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price indicators and the shock label at tick rather than daily granularity."""
    return prices.compute_tick_features(QUOTES.read(spark, data_dir))


def wide_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the price features to long format, dropping nulls and numbering rows within each series."""
    n_partitions = estimate_num_partitions(
        spark, LONG_FORM_WEIGHT * QUOTES.read(spark, data_dir).count()
    )
    features_df = prices.compute_price_features(
        read_closes(spark, data_dir).repartition(n_partitions, SERIES)
    )
    return with_cell_numbers(to_long(features_df, DAY_KEY), [SERIES], DATE)


def standardize_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the price indicators to z-scores within each series so that price levels are comparable."""
    return standardize_within(
        complete_price_features(spark, data_dir).drop(TARGET), PRICE_FEATURES, [SERIES]
    )


def describe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the price features in one pass, using approximate quartiles."""
    return describe(
        to_long(price_features(spark, data_dir), [], PRICE_FEATURES),
        PRICE_FEATURES,
        exact=False,
    )
