"""Safe arithmetic: undefined results are null rather than an error or infinity."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, log, try_divide, when


def sql_double_literal(number: float) -> str:
    """Format a number as a SQL double literal that round-trips exactly."""
    return f"double('{float(number)!r}')"


def weighted_sum_sql(terms: Iterable[str], weights: Iterable[float]) -> str:
    """Build the SQL for a linear combination of expressions."""
    return " + ".join(
        f"{sql_double_literal(weight)} * {term}" for term, weight in zip(terms, weights)
    )


def double_array(values: Iterable[float]) -> Column:
    """Build an array literal with a single JVM call rather than one per element."""
    return expr(f"array({', '.join(map(sql_double_literal, values))})")


def is_finite(value: Column) -> Column:
    """Check whether the value is finite. Spark orders NaN above infinity, so the upper bound excludes it."""
    return (value > -math.inf) & (value < math.inf)


def is_positive(value: Column) -> Column:
    """Check whether the value is finite and greater than zero."""
    return (value > 0) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def binary_label(value: Column) -> Column:
    """Return the value as an integer if it is 0 or 1, otherwise null."""
    return when(value == 0, 0).when(value == 1, 1)


def reciprocal(rate: Column) -> Column:
    """Return the inverse rate, ``1 / rate``."""
    return try_divide(lit(1.0), rate)


def log_ratio(current: Column, previous: Column) -> Column:
    """Compute the log return from ``previous`` to ``current``."""
    return log(try_divide(current, previous))


def percent_growth(current: Column, previous: Column) -> Column:
    """Compute the percentage change from ``previous`` to ``current``."""
    return finite_or_null(100 * (try_divide(current, previous) - 1))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def increase_magnitude(value: Column, amount: Column | float) -> Column:
    """Increase the magnitude of ``value`` by ``amount``."""
    return when(value < 0, value - amount).otherwise(value + amount)
