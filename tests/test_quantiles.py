import math

import numpy as np
import pandas as pd
import pytest

from shockframe.columns import MODEL_FEATURES, PRICE_FEATURES
from shockframe.operators import quantiles
from shockframe.operators.profile import describe
from shockframe.operators.reshape import to_long
from shockframe.queries import preparation, preparation_sql, prices, prices_sql, shocks
from shockframe.sources.store import Table
from shockframe.workspace import create_small_df
from tests.support import (
    to_daily_pandas,
    run_sql,
    get_sample_dir,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def long_columns():
    rng, size = np.random.default_rng(3), 30_002
    return pd.DataFrame(
        {
            "smooth": rng.normal(size=size),
            "mostly_zero": rng.normal(size=size) * (rng.random(size) < 0.1),
            "two_halves": np.arange(size) % 2 * 1e9,
            "narrow": 1 + rng.permutation(size) * 2.0**-52,
        }
    )


def assert_near_rank(estimate, values, quantile):
    values = np.sort(values[~np.isnan(values)])
    low = math.floor((quantile - 0.001) * (len(values) - 1))
    high = math.ceil((quantile + 0.001) * (len(values) - 1))
    assert values[low] - 1e-9 <= estimate <= values[high] + 1e-9


def test_describe_interpolates_quartiles_and_includes_all_null_columns(spark):
    df = create_small_df(
        spark, [(value, None) for value in (1, 2, 3, 10, None)], "a double, b double"
    )
    assert collect_sorted_tuples(describe(to_long(df, []), ["a", "b"]).drop("std")) == [
        ("a", 4, 4, 1, 1.75, 2.5, 4.75, 10),
        ("b", 0, None, None, None, None, None, None),
    ]


def test_impute_uses_interpolated_median_and_skips_all_null_columns(spark):
    df = create_small_df(
        spark, [(value, None) for value in (1, 2, 3, 10, None)], "a double, b double"
    )
    imputed_df = quantiles.impute(df, quantiles.exact_medians(df, ["a", "b"]))
    assert collect_sorted_tuples(imputed_df) == [
        (value, None) for value in (1, 2, 2.5, 3, 10)
    ]


def test_exact_quantiles_match_numpy(spark, long_columns, either_scale):
    probabilities = [0.75, 0.0, 0.5, 0.501, 1.0]
    long_df = to_long(spark.createDataFrame(long_columns).repartition(5), [])
    for name, actual in quantiles.exact_quantiles(
        long_df, list(long_columns), probabilities
    ).collect():
        np.testing.assert_allclose(
            actual,
            np.quantile(long_columns[name], probabilities),
            rtol=3e-16,
            atol=1e-15,
        )


@pytest.fixture(params=["odd", "sample"])
def data_dir(request, odd_dir):
    return odd_dir if request.param == "odd" else get_sample_dir("sf0.01")


def test_approx_quartiles_are_within_rank_tolerance(spark, data_dir):
    features = run_sql(data_dir, prices_sql.PRICE_FEATURES).to_pandas()
    summary_rows = prices.describe_approx(spark, data_dir).collect()
    assert {row.indicator for row in summary_rows} == set(PRICE_FEATURES)
    for row in summary_rows:
        values = features[row.indicator]
        expected = (
            values.count(),
            values.mean(),
            values.std(),
            values.min(),
            values.max(),
        )
        assert (
            row.n_values,
            row.mean,
            row.std,
            row.min_value,
            row.max_value,
        ) == pytest.approx(expected)
        for estimate, quantile in ((row.q25, 0.25), (row.q50, 0.5), (row.q75, 0.75)):
            assert_near_rank(estimate, values, quantile)


def test_approx_multipliers_are_within_rank_tolerance(spark, data_dir):
    sql = f"SELECT abs(forward_return) / threshold AS move FROM ({prices_sql.INDICATORS}) WHERE threshold > 0"
    moves = run_sql(data_dir, sql).to_pandas().move
    estimates = shocks.move_quantiles_approx(spark, data_dir).collect()
    assert [(row.shock_percent, row.n_moves) for row in estimates] == [
        (pct, moves.count()) for pct in (30, 10, 5, 1)
    ]
    for row in estimates:
        assert_near_rank(row.multiplier, moves, 1 - row.shock_percent / 100)


def test_median_impute_approx_writes_imputed_table(spark, odd_dir, tmp_path):
    inputs = to_daily_pandas(run_sql(odd_dir, preparation_sql.MODEL_INPUTS))
    report = (
        preparation.median_impute_approx(spark, odd_dir, str(tmp_path))
        .toPandas()
        .set_index("feature")
    )
    assert list(report.index) == list(MODEL_FEATURES)
    assert report.loc["pc_5", ["n_values", "n_filled"]].tolist() == [0, 0]
    for name, row in report.dropna().iterrows():
        assert (row.n_values, row.n_filled) == (
            inputs[name].count(),
            inputs[name].isna().sum(),
        )
        assert_near_rank(row.fill_value, inputs[name], 0.5)
    pd.testing.assert_frame_equal(
        to_daily_pandas(Table(spark, str(tmp_path)).read()),
        inputs.fillna(report.fill_value),
    )


def test_approx_quantiles_are_null_for_empty_input(spark, empty_dir):
    assert collect_sorted_tuples(shocks.move_quantiles_approx(spark, empty_dir)) == [
        (pct, 0, None) for pct in (1, 5, 10, 30)
    ]
    assert (
        collect_sorted_tuples(
            prices.describe_approx(spark, empty_dir).select("n_values", "q50")
        )
        == [(0, None)] * 9
    )
    assert (
        collect_sorted_tuples(
            preparation.median_impute_approx(spark, empty_dir).drop("feature")
        )
        == [(0, 0, None)] * 20
    )
