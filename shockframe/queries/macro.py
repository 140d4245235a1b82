"""Queries that clean and resample price indices and interest rates, and join them to price series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from shockframe.columns import DATE, SERIES
from shockframe.functions.dates import parse_iso_date, parse_timestamp_ntz
from shockframe.operators.timeline import (
    extend_calendar,
    get_date_ranges,
    upsample_daily,
    with_yearly_growth,
)
from shockframe.plans import macro, prices
from shockframe.queries.prices import read_closes
from shockframe.sources.feeds import OBSERVATIONS, PAIRS, QUOTES
from shockframe.sources.store import Table
from shockframe.workspace import materialize, scratch_path


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each observation's date and local timestamp, dropping any time zone. Malformed values become null."""
    raw_times = (
        OBSERVATIONS.read(spark, data_dir).select("obs_id", "obs_time").distinct()
    )
    obs_date = parse_iso_date(raw_times.obs_time)
    return raw_times.select(
        "obs_id",
        obs_date.alias(DATE),
        obs_date.cast("string").alias("date_text"),
        parse_timestamp_ntz(raw_times.obs_time).alias("wall_time"),
    )


def macro_ingest(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Overwrite the readings table with the latest version per code and date, and return its rows."""
    readings = Table(
        spark,
        destination or scratch_path(spark, "readings"),
        macro.READING_KEY,
        f"year({DATE})",
    )
    readings.replace(
        macro.get_current_readings(
            OBSERVATIONS.read(spark, data_dir), count_versions=True
        )
    )
    return readings.read()


def series_scan(
    spark: SparkSession, data_dir: str, start_date: str = prices.START_DATE
) -> DataFrame:
    """Return readings from ``start_date`` onward for codes referenced by pairs, with the series count per code."""
    series_codes = macro.map_series_to_codes(
        PAIRS.read(spark, data_dir), macro.READING_SOURCES
    )
    series_counts = series_codes.groupBy("code").agg(
        count_distinct(SERIES).alias("n_series")
    )
    return (
        macro.get_readings_since(OBSERVATIONS.read(spark, data_dir), start_date)
        .drop("obs_id")
        .join(series_counts, "code")
    )


def growth_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each price index reading's year-over-year growth against the reading exactly 12 months earlier."""
    price_indices = OBSERVATIONS.read(spark, data_dir).where(
        col("code").startswith(macro.PRICE_INDEX_PREFIX)
    )
    return with_yearly_growth(
        macro.get_current_readings(price_indices).drop("obs_id"), ["code"]
    )


def resample_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsample each code to calendar days, forward-filling between its first and last reading."""
    return upsample_daily(
        macro.get_current_readings(OBSERVATIONS.read(spark, data_dir)).drop("obs_id"),
        ["code"],
    )


def align_series(
    spark: SparkSession, data_dir: str, start_date: str = prices.START_DATE
) -> DataFrame:
    """Pivot each pair's four macro series into columns, aligned on the union of their dates."""
    readings = macro.get_readings_since(OBSERVATIONS.read(spark, data_dir), start_date)
    return macro.align_readings(PAIRS.read(spark, data_dir), readings)


def calendar_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill a pair's aligned macro series daily through its last close if they end before that date."""
    end_dates = prices.get_price_date_ranges(QUOTES.read(spark, data_dir)).select(
        SERIES, "last_date"
    )
    return extend_calendar(
        align_series(spark, data_dir).join(end_dates, SERIES), "last_date"
    )


def macro_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each series' daily inflation and interest rates, starting at its first complete price feature row."""
    # If these two are non-null, so are the shorter-window features, which therefore needn't be computed.
    complete_rows = prices.with_indicators(read_closes(spark, data_dir)).dropna(
        subset=["volatility_30", "rsi_14"]
    )
    pairs = PAIRS.read(spark, data_dir)
    observations = OBSERVATIONS.read(spark, data_dir)
    return macro.build_daily_macro(
        pairs, observations, materialize(get_date_ranges(complete_rows))
    )


def trading_day_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join the latest inflation and interest rates to each close, without adding weekend rows."""
    pairs = PAIRS.read(spark, data_dir)
    observations = OBSERVATIONS.read(spark, data_dir)
    return macro.with_latest_macro(read_closes(spark, data_dir), pairs, observations)


def macro_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time macro values as published by each close date, avoiding look-ahead bias in backtests."""
    pairs = PAIRS.read(spark, data_dir)
    observations = OBSERVATIONS.read(spark, data_dir)
    return macro.with_point_in_time_macro(
        read_closes(spark, data_dir).drop("close"), pairs, observations
    )
