"""Tests on small synthetic tables. Expected results are hand-computed so they do not depend on other code or SQL."""

import math
from datetime import datetime, time

import pytest
from shockframe.queries import evaluation, macro, news, preparation, shocks
from shockframe.sources.feeds import (
    ARTICLES,
    OBSERVATIONS,
    PAIRS,
    PANEL_LOADS,
    QUOTES,
    SCORES,
)
from tests.support import day, collect_sorted_tuples, write_feeds

PAIR_ROW = (1, "FX/A/B", "AAA", "eng", "CPI/A", "CPI/NONE", "RATE/A", None)


def at(offset: int) -> datetime:
    return datetime.combine(day(offset), time(17))


def make_quote_rows(rates: dict[int, float]) -> list[tuple]:
    return [
        (offset, 1, at(offset), float(rate), at(offset))
        for offset, rate in rates.items()
    ]


def make_panel_load_rows(*records: tuple) -> list[tuple]:
    return [
        (i, series_id, day(offset), name, float(value), at(0))
        for i, (series_id, offset, name, value) in enumerate(records)
    ]


@pytest.fixture
def macro_dir(spark, tmp_path):
    """Write feeds with closes on days 0-31 and 34. Day 28 is 1 February; day 30 is the first with complete features."""
    releases = [
        ("CPI/A", "2020-02-01", 100.0, -300),
        ("CPI/A", "2021-02-01", 125.0, 29),
        ("CPI/A", "2021-02-01", 150.0, 33),
        ("RATE/A", "2020-06-01", 1.0, -200),
        ("RATE/A", "2021-02-04T23:30:00-05:00", 2.0, 20),
    ]
    observations = [
        (i, code, obs_date, value, at(received_offset))
        for i, (code, obs_date, value, received_offset) in enumerate(releases)
    ]
    quotes = make_quote_rows({offset: 1 + offset % 2 for offset in (*range(32), 34)})
    return write_feeds(
        tmp_path, {PAIRS: [PAIR_ROW], QUOTES: quotes, OBSERVATIONS: observations}
    )


def collect_values_from_day(df, start_offset: int) -> list[tuple]:
    assert df.where(
        "inflation_quote IS NOT NULL OR interest_rate_quote IS NOT NULL"
    ).isEmpty()
    rows = collect_sorted_tuples(
        df.select("obs_date", "inflation_base", "interest_rate_base")
    )
    return [
        ((obs_date - day(0)).days, *values)
        for obs_date, *values in rows
        if obs_date >= day(start_offset)
    ]


def test_macro_table_forward_fills_only_columns_that_extend_to_its_start_date(
    spark, macro_dir
):
    expected = [
        (30, None, 1),
        (31, None, 2),
        (32, None, 2),
        (33, None, 2),
        (34, None, 2),
    ]
    assert collect_values_from_day(macro.macro_table(spark, macro_dir), 0) == expected


def test_trading_day_macro_uses_latest_revision(spark, macro_dir):
    expected = [
        (27, None, 1),
        (28, 50, 1),
        (29, 50, 1),
        (30, 50, 1),
        (31, 50, 2),
        (34, 50, 2),
    ]
    assert (
        collect_values_from_day(macro.trading_day_macro(spark, macro_dir), 27)
        == expected
    )


def test_macro_as_known_is_point_in_time_correct(spark, macro_dir):
    expected = [
        (27, None, 1),
        (28, None, 1),
        (29, 25, 1),
        (30, 25, 1),
        (31, 25, 2),
        (34, 50, 2),
    ]
    assert (
        collect_values_from_day(macro.macro_as_known(spark, macro_dir), 27) == expected
    )


def test_news_coverage_accounts_for_every_article(spark, tmp_path):
    seen_offsets = [-1] + [0] * 100 + [1] * 140 + [2] * 30 + [3] * 5 + [31] * 2 + [33]
    articles = [
        (i, 0, "u", "AAA", f"{day(offset):%Y%m%d}", None, "eng", None, at(0))
        for i, offset in enumerate(seen_offsets)
    ]
    rows_by_feed = {
        PAIRS: [PAIR_ROW],
        QUOTES: make_quote_rows(dict.fromkeys([0, 2, 3, 31, 32], 1)),
        ARTICLES: articles,
    }
    assert collect_sorted_tuples(
        news.news_coverage(spark, write_feeds(tmp_path, rows_by_feed))
    ) == [(1, 277, 25, 140, 112, 5, 2)]


def test_calibration_assigns_edges_to_upper_bin_and_outliers_to_outer_bins(
    spark, tmp_path
):
    labelled_scores = [
        (0, -1.0),
        (1, 0.0625),
        (1, 0.3),
        (0, 0.9),
        (1, 2.1),
        (None, 0.5),
        (1, math.nan),
    ]
    data_dir = write_feeds(
        tmp_path,
        {SCORES: [(i, 1, day(0), *row) for i, row in enumerate(labelled_scores)]},
    )
    expected = [
        (1, 0, 2, 1, -0.46875, 0.5),
        (1, 3, 1, 1, 0.3, 1),
        (1, 9, 2, 1, 1.5, 0.5),
    ]
    assert (
        collect_sorted_tuples(evaluation.score_calibration(spark, data_dir)) == expected
    )


def test_feature_drift_compares_train_and_test_distributions(spark, tmp_path):
    closes = {0: 1, 1: 2, 2: 2, 3: 3, 8: 2, 9: 4}
    records = [(1, offset, "target", 0) for offset in range(10)] + [
        (1, offset, "close", value) for offset, value in closes.items()
    ]
    data_dir = write_feeds(
        tmp_path, {PANEL_LOADS: make_panel_load_rows(*records, (1, 9, "sma_7", 5))}
    )
    report = {
        name: values
        for name, *values in preparation.feature_drift(spark, data_dir).collect()
    }
    assert len(report) == 20 and report["close"] == [4, 2, 2, 3, 0.5, 0.5]
    assert report["sma_7"] == [0, 1, None, 5, None, None] and report["pc_1"] == [
        0,
        0,
        None,
        None,
        None,
        None,
    ]


def test_shock_labels_are_grouped_into_one_episode_per_price_jump(spark, tmp_path):
    # The price doubles for days 45 to 69 and otherwise oscillates by about 1%.
    rates = {
        offset: (1 + offset % 2 / 100) / (2 if 45 <= offset < 70 else 1)
        for offset in range(90)
    }
    assert collect_sorted_tuples(
        shocks.shock_episodes(
            spark, write_feeds(tmp_path, {QUOTES: make_quote_rows(rates)})
        )
    ) == [
        (1, day(35), day(44), "up", 10, pytest.approx(math.log(2)), None),
        (1, day(60), day(69), "down", 10, pytest.approx(-math.log(2)), 15),
    ]
