"""Reshape DataFrames between wide and long ``(indicator, obs_value)`` formats, and union batches."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import NumericType

from shockframe.columns import INDICATOR, VALUE


def to_long(
    wide_df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Unpivot ``columns`` (default: all non-key columns) to one row per non-null value, cast to double.

    Uses ``stack`` because it preserves the input's partitioning information, unlike ``unpivot``.
    """
    value_cols = sorted(
        columns or (name for name in wide_df.columns if name not in keys)
    )
    stack_args = ", ".join(f"'{name}', CAST(`{name}` AS DOUBLE)" for name in value_cols)
    long_df = wide_df.selectExpr(
        *keys, f"stack({len(value_cols)}, {stack_args}) AS ({INDICATOR}, {VALUE})"
    )
    return long_df.where(col(VALUE).isNotNull())


def to_wide(
    long_df: DataFrame,
    keys: Sequence[str],
    indicators: Sequence[str],
    version_col: str | None = None,
) -> DataFrame:
    """Pivot to one row per key, with a column for each of ``indicators``.

    Restated values are deduplicated by keeping the highest ``version_col``. This happens in the same
    aggregation, so only wide rows are shuffled.
    """
    aggs = [
        expr(
            f"max_by({VALUE}, IF({INDICATOR} = '{name}', {version_col or 0}, NULL)) AS `{name}`"
        )
        for name in indicators
    ]
    return long_df.groupBy(*keys).agg(*aggs)


def with_cell_numbers(
    long_df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add ``row_no``, the row number within each series, ordered by time and then indicator."""
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {time_col}, {INDICATOR})"
    return long_df.withColumn("row_no", expr(row_number_sql).cast("long"))


def union_all(batches: Sequence[DataFrame]) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the numeric column names, omitting those in ``exclude``, such as keys and labels."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]
