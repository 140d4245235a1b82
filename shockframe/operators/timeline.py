"""Time series alignment, resampling and forward filling.

These operators expect at most a few rows per key and date. Each window partition is therefore
bounded by the number of dates, regardless of the number of series.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    explode,
    inline,
    last,
    lead,
    least,
    lit,
    month,
    posexplode,
    struct,
    when,
    year,
)

from shockframe.columns import DATE, SERIES, VALUE
from shockframe.functions.dates import date_range, period_start, year_before
from shockframe.functions.numbers import percent_growth
from shockframe.operators.versions import keep_latest
from shockframe.workspace import estimate_num_partitions


def date_window(keys: Sequence[str] = (SERIES,)) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ascending date."""
    return Window.partitionBy(*keys).orderBy(DATE)


def get_date_ranges(df: DataFrame, keys: Sequence[str] = (SERIES,)) -> DataFrame:
    """Return ``first_date``, ``last_date`` and ``n_rows`` for each series."""
    return df.groupBy(*keys).agg(
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
        count("*").alias("n_rows"),
    )


def estimate_daily_partitions(
    date_ranges: DataFrame, start_col: str = "first_date"
) -> int:
    """Estimate the partitions needed for one row per series and day from ``start_col`` to ``last_date``."""
    (n_days,) = date_ranges.agg(F.sum(datediff("last_date", start_col) + 1)).first()
    return estimate_num_partitions(date_ranges.sparkSession, n_days or 0)


def head_and_tail(df: DataFrame, n: int, keys: Sequence[str] = (SERIES,)) -> DataFrame:
    """Return the first and last ``n`` rows of each series, with row numbers ``from_start`` and ``from_end``."""
    row_number = F.row_number().over(date_window(keys)).cast("long")
    row_count = count("*").over(Window.partitionBy(*keys))
    numbered_df = df.withColumns(
        {"from_start": row_number, "from_end": row_count - row_number + 1}
    )
    return numbered_df.where(least("from_start", "from_end") <= n)


def forward_fill(
    df: DataFrame, columns: Sequence[str], window: WindowSpec | None = None
) -> DataFrame:
    """Fill nulls with the column's last non-null value, with no lookback limit. Leading nulls remain."""
    expanding_window = (window or date_window()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return df.withColumns(
        {name: last(name, ignorenulls=True).over(expanding_window) for name in columns}
    )


def join_as_of(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str] = (SERIES,)
) -> DataFrame:
    """As-of join each left row to the last non-null value of each right column on or before its date.

    The two sides are unioned and forward-filled, which avoids joining each row to its key's full history.
    """
    value_cols = [name for name in right_df.columns if name not in (*keys, DATE)]
    combined_df = left_df.withColumn("_wanted", lit(True)).unionByName(
        right_df, allowMissingColumns=True
    )
    window = Window.partitionBy(*keys).orderBy(DATE, asc_nulls_first("_wanted"))
    return (
        forward_fill(combined_df, value_cols, window).where("_wanted").drop("_wanted")
    )


def merge_and_forward_fill(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str] = (SERIES,)
) -> DataFrame:
    """Return one row per key and date in either input, with all value columns forward-filled."""
    combined_df = left_df.unionByName(right_df, allowMissingColumns=True)
    window = date_window(keys)
    filled_df = forward_fill(
        combined_df.withColumn("_next", lead(DATE).over(window)),
        [name for name in combined_df.columns if name not in (*keys, DATE)],
        window,
    )
    return filled_df.where(~col("_next").eqNullSafe(col(DATE))).drop("_next")


def upsample_daily(df: DataFrame, keys: Sequence[str] = (SERIES,)) -> DataFrame:
    """Upsample to daily by repeating each row until the next one. ``source_date`` holds the original date."""
    fill_end_date = coalesce(date_sub(lead(DATE).over(date_window(keys)), 1), col(DATE))
    intervals = df.withColumns({"source_date": col(DATE), "_until": fill_end_date})
    return intervals.withColumn(
        DATE, explode(date_range(col(DATE), col("_until")))
    ).drop("_until")


def extend_calendar(
    df: DataFrame, end_col: str, keys: Sequence[str] = (SERIES,)
) -> DataFrame:
    """Upsample series that end before ``end_col`` to daily rows, forward-filled through that date.

    Series that already reach their end date are unchanged, including any gaps and nulls.
    """
    value_cols = [name for name in df.columns if name not in (*keys, DATE, end_col)]
    window = date_window(keys)
    ends_early = F.max(DATE).over(Window.partitionBy(*keys)) < col(end_col)
    fill_end_date = coalesce(date_sub(lead(DATE).over(window), 1), col(end_col))
    intervals = df.select(
        *keys,
        when(ends_early, date_range(col(DATE), fill_end_date))
        .otherwise(array(DATE))
        .alias(DATE),
        *(
            when(ends_early, last(name, ignorenulls=True).over(window))
            .otherwise(col(name))
            .alias(name)
            for name in value_cols
        ),
    )
    return intervals.withColumn(DATE, explode(DATE))


def with_yearly_growth(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``year_ago``, the value exactly twelve months earlier, and year-over-year ``growth`` in percent."""
    date = col(DATE)
    prior_year_day = dayofmonth(year_before(date))
    prior_year_window = (
        Window.partitionBy(*keys, month(date), prior_year_day)
        .orderBy(year(date))
        .rangeBetween(-1, -1)
    )
    # 29 February is compared with the previous 28 February, but is never used as a baseline itself.
    baseline_value = when(dayofmonth(date) == prior_year_day, col(VALUE))
    lagged_df = df.withColumn("year_ago", F.max(baseline_value).over(prior_year_window))
    return lagged_df.withColumn("growth", percent_growth(col(VALUE), col("year_ago")))


def get_period_end_records(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    grains: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Return the latest record and ``n_rows`` for each key, ``grain`` and ``period_start``.

    ``order_cols`` must start with the time column. The input may have any number of rows per day: it is
    aggregated by day once, then rolled up to longer periods, in ``num_partitions`` partitions if given.
    """
    dated_df = df.withColumn("_day", col(order_cols[0]).cast("date"))
    daily_df = keep_latest(dated_df, [*keys, "_day"], order_cols, n_rows=count("*"))
    periods = [
        struct(
            lit(grain).alias("grain"),
            period_start(col("_day"), grain).alias("period_start"),
        )
        for grain in grains
    ]
    repartitioned_df = (
        daily_df.repartition(num_partitions, *keys)
        if num_partitions
        else daily_df.repartition(*keys)
    )
    exploded_df = repartitioned_df.select("*", inline(array(*periods))).drop("_day")
    return keep_latest(
        exploded_df,
        [*keys, "grain", "period_start"],
        order_cols,
        n_rows=F.sum("n_rows"),
    )


def split_date_ranges(
    date_ranges: DataFrame, chunk_days: int, keys: Sequence[str] = (SERIES,)
) -> DataFrame:
    """Split ``first_date`` to ``last_date`` into numbered chunks of ``chunk_days`` days, with inclusive bounds."""
    first_date = col("first_date")
    last_date = col("last_date")
    chunk_start = col("chunk_start")
    exploded_starts = posexplode(date_range(first_date, last_date, chunk_days)).alias(
        "chunk_no", "chunk_start"
    )
    chunks = date_ranges.select(*keys, last_date, exploded_starts)
    return chunks.withColumn(
        "chunk_end", least(date_add(chunk_start, chunk_days - 1), last_date)
    ).drop("last_date")
