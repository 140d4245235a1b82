"""Derive each series' inflation and interest rate features from macroeconomic observations.

Most series share a few currencies, so the join keys are skewed. Each code is first reduced to the
dates on which its value changes, and only those rows are fanned out to series with a salted join.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    date_sub,
    explode,
    expr,
    greatest,
    lag,
    lead,
    max_by,
    struct,
    when,
)

from shockframe.columns import DATE, DAY_KEY, INDICATOR, MACRO_FEATURES, SERIES, VALUE
from shockframe.functions.dates import date_range, parse_iso_date, year_before
from shockframe.functions.numbers import finite_or_null, is_finite, percent_growth
from shockframe.operators.reshape import to_wide
from shockframe.operators.skew import fan_out
from shockframe.operators.timeline import (
    date_window,
    join_as_of,
    estimate_daily_partitions,
    with_yearly_growth,
)
from shockframe.operators.versions import keep_latest

PRICE_INDEX_PREFIX = "CPI/"
READING_KEY = ("code", DATE)
MEASURE_KEY = ("code", "measure")

# Maps each output column to the pairs column that holds its code and the measure to use (level or growth).
FEATURE_SOURCES = {
    "inflation_base": ("base_cpi_code", "growth"),
    "inflation_quote": ("quote_cpi_code", "growth"),
    "interest_rate_base": ("base_rate_code", "level"),
    "interest_rate_quote": ("quote_rate_code", "level"),
}
READING_SOURCES = {
    code_col.removesuffix("_code"): (code_col, "level")
    for code_col, _ in FEATURE_SOURCES.values()
}


def filter_valid_observations(observations: DataFrame) -> DataFrame:
    """Add the parsed ``obs_date`` and keep observations with a valid date and a finite value."""
    parsed_df = observations.withColumn(DATE, parse_iso_date(col("obs_time")))
    return parsed_df.where(col(DATE).isNotNull() & is_finite(col(VALUE)))


def get_current_readings(
    observations: DataFrame, count_versions: bool = False
) -> DataFrame:
    """Return the latest revision for each code and date, optionally with ``n_versions``."""
    versions = filter_valid_observations(observations).select(
        *READING_KEY, VALUE, "obs_id"
    )
    aggregations = {"n_versions": count_distinct("obs_id")} if count_versions else {}
    return keep_latest(versions, READING_KEY, ["obs_id"], **aggregations)


def get_readings_since(observations: DataFrame, start_date: str) -> DataFrame:
    """Return current readings dated ``start_date`` or later.

    ISO strings sort chronologically, so the filter can be pushed down to skip files.
    """
    return get_current_readings(observations.where(col("obs_time") >= start_date))


def map_series_to_codes(
    pairs: DataFrame, sources: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Return one row per series and output column (``indicator``) with its source ``code`` and ``measure``."""
    stack_args = ", ".join(
        f"'{name}', {code_col}, '{measure}'"
        for name, (code_col, measure) in sources.items()
    )
    stacked_df = pairs.selectExpr(
        SERIES, f"stack({len(sources)}, {stack_args}) AS ({INDICATOR}, code, measure)"
    )
    return stacked_df.where(col("code").isNotNull())


def align_readings(pairs: DataFrame, readings: DataFrame) -> DataFrame:
    """Pivot the readings for each series' four codes over the union of their dates, without filling nulls."""
    cells = fan_out(readings, map_series_to_codes(pairs, READING_SOURCES), ["code"])
    return to_wide(cells, DAY_KEY, list(READING_SOURCES))


def build_daily_macro(
    pairs: DataFrame,
    observations: DataFrame,
    date_ranges: DataFrame,
    num_partitions: int | None = None,
) -> DataFrame:
    """Build daily inflation and interest rates for each series in ``date_ranges``, from its ``first_date``.

    Each column ends at its last observation. Only if all four end before ``last_date`` are those with
    values forward-filled to that date. If ``date_ranges`` has a ``from_date``, earlier days are omitted,
    and that date also gets the last value of any column that ended during them. Series are repartitioned
    into ``num_partitions`` before being exploded to daily rows; the default is estimated from the day count.
    """
    from_date = greatest(
        "first_date",
        "from_date" if "from_date" in date_ranges.columns else "first_date",
    )
    date_ranges = date_ranges.select(
        SERIES, "first_date", "last_date", from_date.alias("from_date")
    )
    series_codes = map_series_to_codes(pairs, FEATURE_SOURCES).join(date_ranges, SERIES)
    intervals = fan_out(
        _build_validity_intervals(observations), series_codes, MEASURE_KEY
    ).where("held_until >= first_date")
    intervals = intervals.repartition(
        num_partitions or estimate_daily_partitions(date_ranges, "from_date"), SERIES
    )
    ends_early = F.max("held_until").over(Window.partitionBy(SERIES)) < col("last_date")
    final_interval_end = when(ends_early, col("last_date")).otherwise(
        greatest("held_until", "from_date")
    )
    interval_end = when(col("is_final"), final_interval_end).otherwise(
        col("held_until")
    )
    dates = date_range(greatest(DATE, "from_date"), col("held_until"))
    cells = intervals.withColumn("held_until", interval_end).select(
        SERIES, explode(dates).alias(DATE), INDICATOR, VALUE
    )
    return to_wide(cells, DAY_KEY, MACRO_FEATURES)


def find_first_changes(
    pairs: DataFrame, old_observations: DataFrame, new_observations: DataFrame
) -> DataFrame:
    """Find each series' ``changed_from``, the first date its values differ between two sets of observations.

    ``early_stops`` lists the dates on which a column ends before another starts. Whether ``build_daily_macro``
    emits rows for that gap depends on the end of the series, so any change can affect rows back to those dates.
    """
    intervals = (
        _build_validity_intervals(old_observations)
        .unionByName(_build_validity_intervals(new_observations))
        .groupBy(*MEASURE_KEY, DATE, VALUE)
        .agg(
            count("*").alias("n_sides"),
            F.min("held_until").alias("shorter"),
            F.max("held_until").alias("longer"),
        )
    )
    change_date = expr(
        f"CASE WHEN n_sides = 1 THEN {DATE} WHEN shorter < longer THEN shorter END"
    )
    measure_changes = intervals.groupBy(*MEASURE_KEY).agg(
        F.min(change_date).alias("changed_from"),
        F.min(DATE).alias("begins"),
        F.max("longer").alias("stops"),
    )
    return (
        fan_out(
            measure_changes, map_series_to_codes(pairs, FEATURE_SOURCES), MEASURE_KEY
        )
        .groupBy(SERIES)
        .agg(
            F.min("changed_from").alias("changed_from"),
            F.filter(
                collect_list("stops"), lambda end_date: end_date < F.max("begins")
            ).alias("early_stops"),
        )
    )


def with_latest_macro(
    df: DataFrame, pairs: DataFrame, observations: DataFrame
) -> DataFrame:
    """Add the most recent macro values as of each row's date, with all revisions applied."""
    return _join_macro_as_of(df, pairs, _build_validity_intervals(observations))


def with_point_in_time_macro(
    df: DataFrame, pairs: DataFrame, observations: DataFrame
) -> DataFrame:
    """Add the macro values known on each row's date, excluding later releases and revisions."""
    measures = _build_point_in_time_measures(observations)
    # Growth can go from known to unknown. Use NaN as a sentinel, because a null would be forward-filled.
    joined_df = _join_macro_as_of(
        df, pairs, _drop_unchanged_values(measures.fillna({VALUE: float("nan")}))
    )
    return joined_df.withColumns(
        {name: finite_or_null(col(name)) for name in MACRO_FEATURES}
    )


def _join_macro_as_of(
    df: DataFrame, pairs: DataFrame, measures: DataFrame
) -> DataFrame:
    cells = fan_out(measures, map_series_to_codes(pairs, FEATURE_SOURCES), MEASURE_KEY)
    feature_exprs = [
        f"IF({INDICATOR} = '{name}', {VALUE}, NULL) AS {name}"
        for name in MACRO_FEATURES
    ]
    return join_as_of(df, cells.selectExpr(*DAY_KEY, *feature_exprs))


def _unpivot_measures(readings: DataFrame) -> DataFrame:
    return readings.selectExpr(
        *READING_KEY,
        f"stack(2, 'level', {VALUE}, 'growth', growth) AS (measure, {VALUE})",
    )


def _drop_unchanged_values(measures: DataFrame) -> DataFrame:
    is_unchanged = col(VALUE).eqNullSafe(lag(VALUE).over(date_window(MEASURE_KEY)))
    return (
        measures.withColumn("_repeated", is_unchanged)
        .where("NOT _repeated")
        .drop("_repeated")
    )


def _build_validity_intervals(observations: DataFrame) -> DataFrame:
    """Build the intervals, from ``obs_date`` to ``held_until``, over which a code's level or growth is constant."""
    readings = with_yearly_growth(
        get_current_readings(observations).repartition("code"), ["code"]
    )
    measures = _unpivot_measures(readings).where(col(VALUE).isNotNull())
    changes = _drop_unchanged_values(
        measures.withColumn(
            "held_until", F.max(DATE).over(Window.partitionBy(*MEASURE_KEY))
        )
    )
    next_change_date = lead(DATE).over(date_window(MEASURE_KEY))
    return changes.withColumns(
        {
            "held_until": coalesce(date_sub(next_change_date, 1), "held_until"),
            "is_final": next_change_date.isNull(),
        }
    )


def _build_point_in_time_measures(observations: DataFrame) -> DataFrame:
    """Compute each code's level and growth, dated by when they became available.

    ``period`` is a value's reference date. The value is available from the later of that date and its receipt.
    """
    available_date = greatest(DATE, col("received_at").cast("date"))
    versions = filter_valid_observations(observations).withColumns(
        {"period": col(DATE), DATE: available_date}
    )
    period_key = ["code", "period"]
    releases = keep_latest(
        versions.select(*period_key, DATE, "obs_id", VALUE),
        [*period_key, DATE],
        ["obs_id"],
    )

    # For each release date, get the latest period's value and the period one year before it.
    latest_reading = F.max(struct("period", "obs_id", VALUE)).over(
        date_window(["code"])
    )
    daily_releases = keep_latest(releases, READING_KEY, ["period"]).withColumn(
        "newest", latest_reading
    )
    latest_df = daily_releases.select(
        *READING_KEY,
        f"newest.{VALUE}",
        year_before(col("newest.period")).alias("period"),
    )

    # Look up the prior-year value, using only revisions available by that release date.
    prior_year_value = (
        max_by(VALUE, "obs_id").over(date_window(period_key)).alias("year_ago")
    )
    joined_df = join_as_of(
        latest_df, releases.select(*period_key, DATE, prior_year_value), period_key
    )
    return _unpivot_measures(
        joined_df.withColumn("growth", percent_growth(col(VALUE), col("year_ago")))
    )
