"""Incrementally refresh stored closes and derived tables from late-arriving or corrected quotes."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    date_sub,
    desc,
    expr,
    lag,
    lead,
    row_number,
    when,
)

from shockframe.columns import DATE, DAY_KEY, SERIES
from shockframe.operators.skew import broadcast_if_small
from shockframe.operators.timeline import date_window, get_date_ranges
from shockframe.plans import prices
from shockframe.plans.prices import HORIZON, VOLATILITY_SPAN
from shockframe.sources.store import Table, partition_by_hash
from shockframe.workspace import cached, materialize, estimate_num_partitions

# Recomputing the earliest label affected by a close requires a full volatility window before that label.
LOOKBACK_ROWS = HORIZON + VOLATILITY_SPAN
# Covers LOOKBACK_ROWS closes for most series; older closes are read only for the remaining series.
DEFAULT_LOOKBACK_DAYS = 70
CALENDAR_BUCKETS = 4


def merge_quotes(closes: Table, quotes: DataFrame) -> None:
    """Merge quotes for arbitrary dates into the closes table."""
    closes.merge(prices.compute_daily_closes(quotes), prices.merge_closes)


def refresh_indicators(
    table: Table,
    quotes: DataFrame,
    columns: Sequence[str],
    row_filter: Column | None = None,
) -> None:
    """Apply ``quotes`` to a table of ``columns`` from ``prices.build_labelled_prices``, creating it if needed.

    Only rows the quotes can affect are recomputed; those that then fail ``row_filter`` are deleted.
    The closes and a calendar of the months with closes per series are stored as separate tables under
    this table's path. The refresh is idempotent, even if a previous run was interrupted between table
    writes.
    """
    table = replace(table, gather=False)
    closes = Table(
        table.spark, f"{table.path}/closes", deltas=table.deltas, gather=False
    )
    by_series = partition_by_hash(SERIES, CALENDAR_BUCKETS)
    calendar = Table(
        table.spark,
        f"{table.path}/calendar",
        [SERIES, "month"],
        by_series,
        deltas=table.deltas,
    )

    def get_series_months(df: DataFrame) -> DataFrame:
        return df.select(SERIES, expr(closes.partitioning).alias("month")).distinct()

    merge_quotes(closes, quotes)
    calendar.upsert(
        get_series_months(
            prices.convert_quotes_to_prices(quotes)
            if calendar.exists()
            else closes.read()
        )
    )
    if not table.exists():
        stored = closes.read()
        repartitioned = stored.repartition(
            estimate_num_partitions(table.spark, stored.count()), SERIES
        )
        table.upsert(
            prices.build_labelled_prices(repartitioned).select(*DAY_KEY, *columns),
            row_filter,
        )
        return
    with cached(
        get_date_ranges(prices.convert_quotes_to_prices(quotes)).drop("n_rows")
    ) as updated_ranges:
        table.upsert(
            _filter_affected_rows(
                _read_close_history(closes, calendar, updated_ranges)
            ).select(*DAY_KEY, *columns),
            row_filter,
        )


def _read_close_history(
    closes: Table, calendar: Table, updated_ranges: DataFrame
) -> DataFrame:
    """Read each updated series' closes, starting at least ``LOOKBACK_ROWS`` rows before its ``first_date``."""
    close_date = col(DATE)
    first_date = col("first_date")
    is_recent = close_date >= date_sub(first_date, DEFAULT_LOOKBACK_DAYS)
    lookback_start = updated_ranges.agg(
        date_sub(F.min(first_date), DEFAULT_LOOKBACK_DAYS).alias(DATE)
    )
    (first_month,) = closes.partitions_of(lookback_start)
    recent_months = [
        month for month in closes.partitions() if first_month and month >= first_month
    ]
    recent = (
        closes.read(recent_months)
        .join(broadcast_if_small(updated_ranges), SERIES)
        .where(is_recent)
    )
    count_exprs = (
        count_if(close_date < first_date).alias("n_before"),
        count("*").alias("n_recent"),
    )
    row_counts = materialize(recent.groupBy(*updated_ranges.columns).agg(*count_exprs))
    incomplete_series = row_counts.where(row_counts.n_before < LOOKBACK_ROWS).select(
        *updated_ranges.columns
    )
    (estimated_rows,) = row_counts.agg(
        F.sum(row_counts.n_recent + LOOKBACK_ROWS)
    ).first()

    # Each calendar entry has at least one close, so LOOKBACK_ROWS months suffice. New series have no earlier months.
    series_months = (
        calendar.read()
        .join(incomplete_series, SERIES)
        .withColumn(DATE, date_sub(first_date, DEFAULT_LOOKBACK_DAYS))
    )
    months_back = (
        row_number().over(Window.partitionBy(SERIES).orderBy(desc("month"))) - 1
    )
    earlier_months = series_months.where(
        col("month") <= expr(closes.partitioning)
    ).withColumn("back", months_back)
    required_months = (
        earlier_months.where(earlier_months.back <= LOOKBACK_ROWS)
        .agg(collect_set("month"))
        .first()[0]
    )
    older = (
        closes.read(required_months)
        .join(broadcast_if_small(incomplete_series), SERIES)
        .where(~is_recent)
    )
    return recent.unionByName(older).repartition(
        estimate_num_partitions(closes.spark, estimated_rows or 0), SERIES
    )


def _filter_affected_rows(history: DataFrame) -> DataFrame:
    """Recompute indicators and labels, returning only the rows affected by the update.

    A close affects the labels of the 10 preceding rows and the indicators of the 30 following rows.
    """
    window = date_window()
    too_early = lead(DATE, HORIZON).over(window) < col("first_date")
    too_late = lag(DATE, VOLATILITY_SPAN).over(window) > col("last_date")
    flagged = history.withColumn(
        "affected", when(too_early | too_late, False).otherwise(True)
    )
    return prices.build_labelled_prices(flagged).where("affected")
