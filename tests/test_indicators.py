import math
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, col, lit, nullif

from shockframe.columns import PRICE_FEATURES
from shockframe.functions.indicators import moving_average, moving_stddev
from shockframe.operators.timeline import date_window
from shockframe.plans import prices
from shockframe.sources.feeds import QUOTES
from shockframe.workspace import create_small_df
from tests.support import assert_same_rows, collect_column, day


def create_close_prices_df(spark, values, series_id=1):
    rows = [
        (series_id, day(offset), float(value)) for offset, value in enumerate(values)
    ]
    return create_small_df(spark, rows, "series_id bigint, obs_date date, close double")


def generate_random_walk(length, seed=0):
    return np.exp(np.random.default_rng(seed).normal(0, 0.01, length).cumsum())


def compute_features_in_pandas(values):
    close = pd.Series(values)
    log_close = np.log(close)
    change = close.diff().fillna(0)
    volatility = log_close.diff().rolling(30).std()
    band_window = close.rolling(20)
    return pd.DataFrame(
        {
            "close": close,
            "log_return": log_close.diff(),
            "volatility_30": volatility,
            "log_return_10": log_close.diff(10),
            "sma_7": close.rolling(7).mean(),
            "sma_21": close.rolling(21).mean(),
            "band_upper": band_window.mean() + 2 * band_window.std(),
            "band_lower": band_window.mean() - 2 * band_window.std(),
            "rsi_14": 100
            * change.clip(lower=0).rolling(14).sum()
            / change.abs().rolling(14).sum(),
            "target": log_close.diff(-10).abs() >= volatility * math.sqrt(10),
        }
    ).astype(float)


def test_daily_features_match_pandas(spark):
    closes = generate_random_walk(120)
    actual = (
        prices.compute_price_features(create_close_prices_df(spark, closes))
        .orderBy("obs_date")
        .toPandas()
    )
    expected = compute_features_in_pandas(closes)
    np.testing.assert_allclose(actual[expected.columns], expected, rtol=1e-9)


def test_tick_features_match_pandas_with_skewed_timestamps(spark, either_scale):
    closes = generate_random_walk(900)
    start = datetime(2021, 3, 1)
    offsets = np.where(np.arange(900) % 300 < 250, 1e-6, 3600).cumsum()
    rows = [
        (i, 1, start + timedelta(seconds=offset), 1 / close, start)
        for i, (offset, close) in enumerate(zip(offsets, closes))
    ]
    other_series_rows = [
        (1000 + i, 2, start + timedelta(i), 2.0, start) for i in range(3)
    ]
    features_df = prices.compute_tick_features(
        create_small_df(spark, rows + rows[:50] + other_series_rows, QUOTES.ddl)
    )
    actual = features_df.orderBy("series_id", "quoted_at").toPandas()
    expected = pd.concat(
        [compute_features_in_pandas(closes), compute_features_in_pandas([0.5] * 3)]
    )
    np.testing.assert_allclose(
        actual[expected.columns], expected, rtol=1e-9, atol=1e-14
    )


def test_constant_series_is_labelled_as_shock_where_target_is_known(spark):
    labelled_df = prices.build_labelled_prices(
        create_close_prices_df(spark, [1.1] * 45)
    )
    assert collect_column(labelled_df, "target") == [0] * 30 + [1] * 5 + [0] * 10
    assert (
        collect_column(labelled_df, "known_target")
        == [None] * 30 + [1] * 5 + [None] * 10
    )


def test_rsi_boundary_values(spark):
    values = [*range(1, 15), *range(13, -1, -1), *[0] * 14]
    rsi = collect_column(
        prices.with_indicators(
            create_close_prices_df(spark, [value + 1 for value in values])
        ),
        "rsi_14",
    )
    assert (rsi[12], rsi[13], rsi[27], rsi[-1]) == (None, 100, 0, None)


def test_moving_average_is_null_when_window_contains_null(spark):
    df = create_close_prices_df(spark, [1, 2, 0, 4, 6, 8]).withColumn(
        "close", nullif("close", lit(0.0))
    )
    result_df = df.withColumn("mean", moving_average(col("close"), date_window(), 2))
    assert collect_column(result_df, "mean") == [None, 1.5, None, None, 5, 7]


@pytest.mark.parametrize("span", [3, 13, 24, 50])
def test_moving_statistics_match_numpy_for_large_values(spark, span):
    values = 1e6 + generate_random_walk(70)
    stats_col = array(
        *(
            stat_fn(col("close"), date_window(), span)
            for stat_fn in (moving_average, moving_stddev)
        )
    )
    actual = collect_column(
        create_close_prices_df(spark, values).withColumn("both", stats_col), "both"
    )
    windows = np.lib.stride_tricks.sliding_window_view(values, span)
    assert actual[: span - 1] == [[None, None]] * (span - 1)
    np.testing.assert_allclose(
        actual[span - 1 :],
        np.c_[windows.mean(axis=1), windows.std(axis=1, ddof=1)],
        rtol=1e-6,
    )


def test_indicators_ignore_future_closes_and_other_series(spark):
    closes = generate_random_walk(60)
    expected_df = prices.with_indicators(create_close_prices_df(spark, closes[:50]))
    combined_df = prices.with_indicators(
        create_close_prices_df(spark, generate_random_walk(70, seed=1), 2).union(
            create_close_prices_df(spark, closes)
        )
    )
    assert_same_rows(
        combined_df.where(col("obs_date") < day(50)).where("series_id = 1"),
        expected_df,
        tolerance=0,
    )


@pytest.mark.parametrize("multiplier, shocks", [(1, 1), (50, 0)])
def test_shock_label_respects_horizon_and_multiplier(spark, multiplier, shocks):
    closes = list(generate_random_walk(31))
    indicators_df = prices.with_indicators(
        create_close_prices_df(spark, [*closes, closes[-1], closes[-1] * 1.2])
    )
    labelled_df = prices.with_shock_label(
        indicators_df, horizon=2, multiplier=multiplier
    )
    assert sum(collect_column(labelled_df, "target")) == shocks


def test_price_features_exclude_forward_return(spark):
    assert prices.compute_price_features(
        create_close_prices_df(spark, [1])
    ).columns == ["series_id", "obs_date", *PRICE_FEATURES, "target"]
