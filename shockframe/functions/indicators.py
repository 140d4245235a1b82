"""Technical indicators as window expressions.

``order`` is a window spec partitioned by series and ordered by time, with one row per series and timestamp.
``span`` counts rows, not calendar days. Rolling windows end at the current row and return null until full.
"""

import math
from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    lag,
    lead,
    lit,
    nanvl,
    row_number,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from shockframe.functions.numbers import log_ratio

BLOCK_SIZES = range(10, 4, -1)


def moving_average(value: Column, order: WindowSpec, span: int) -> Column:
    """Return the simple moving average over ``span`` rows, or null if any value is missing."""
    return _when_window_full(
        sum(_block_aggregates(F.sum, value, order, span)) / span, order, span
    )


def moving_stddev(value: Column, order: WindowSpec, span: int) -> Column:
    """Return the rolling sample standard deviation: null if any value is missing, exactly 0 if all are equal."""
    sums = _block_aggregates(F.sum, value, order, span)
    variances = _block_aggregates(var_pop, value, order, span)
    sum_sq_within = sum(variances) * (span / len(sums))
    sum_sq_between = sum((a - b) ** 2 for a, b in combinations(sums, 2)) / span
    return _when_window_full(
        sqrt((sum_sq_within + sum_sq_between) / (span - 1)), order, span
    )


def trailing_return(price: Column, order: WindowSpec, periods: int = 1) -> Column:
    """Compute the log return over the previous ``periods`` rows."""
    return log_ratio(price, lag(price, periods).over(order))


def forward_return(price: Column, order: WindowSpec, periods: int) -> Column:
    """Compute the log return over the next ``periods`` rows. Never use it as a feature: it leaks future data."""
    return log_ratio(lead(price, periods).over(order), price)


def gain(price: Column, order: WindowSpec) -> Column:
    """Return the price increase from the previous row, or 0 for a decrease or the first row."""
    return greatest(price - lag(price).over(order), lit(0.0))


def loss(price: Column, order: WindowSpec) -> Column:
    """Return the absolute price decrease from the previous row, or 0 for an increase or the first row."""
    return greatest(lag(price).over(order) - price, lit(0.0))


def relative_strength_index(mean_gain: Column, mean_loss: Column) -> Column:
    """Compute the RSI: 100 with only gains, 0 with only losses, null with neither."""
    return 100 * try_divide(mean_gain, mean_gain + mean_loss)


def shock_threshold(volatility: Column, horizon: int, multiplier: float = 1) -> Column:
    """Scale single-period volatility to the horizon to get the minimum absolute log return of a shock."""
    return multiplier * volatility * math.sqrt(horizon)


def is_shock(log_return: Column, threshold: Column) -> Column:
    """Check whether the absolute return is at least the threshold; null if either input is null."""
    return F.abs(log_return) >= threshold


def _block_aggregates(
    agg_func: Callable[[Column], Column], value: Column, order: WindowSpec, span: int
) -> list[Column]:
    """Split the window into consecutive, equal-sized blocks and aggregate each one.

    Spark recomputes a sliding frame for every row, so only the latest block is aggregated and earlier
    blocks are retrieved with ``lag``. Nulls are replaced with NaN so that they propagate to the result.
    """
    block_size = next((size for size in BLOCK_SIZES if span % size == 0), span)
    latest_block = agg_func(coalesce(value, lit(math.nan))).over(
        order.rowsBetween(1 - block_size, 0)
    )
    return [
        lag(latest_block, offset).over(order) for offset in range(0, span, block_size)
    ]


def _when_window_full(result: Column, order: WindowSpec, span: int) -> Column:
    return when(row_number().over(order) >= span, nanvl(result, lit(None)))
