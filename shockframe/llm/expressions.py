"""Small building blocks for column expressions."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit, sequence, split, transform, when


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    An ordinary column may be inlined into a lambda, which then computes it again for every element.
    """
    return transform(array(value), body)[0]


def long_array(values: Iterable[int]) -> Column:
    """A constant array that stays one literal in the plan, however long it is. It must not be empty."""
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")


def inclusive_range(first: int, last: Column) -> Column:
    """The integers from ``first`` to ``last``. Unlike ``sequence`` this is empty where ``last`` is smaller."""
    return when(last >= first, sequence(lit(first), last)).otherwise(
        array().cast("array<int>")
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A name for a working column that none of the caller's columns has."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name = f"_{name}"
    return name
