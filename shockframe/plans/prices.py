"""Transform raw quotes into daily closes, technical indicators and shock labels."""

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from shockframe.columns import DATE, DAY_KEY, PRICE_FEATURES, SERIES, TARGET
from shockframe.functions import indicators
from shockframe.functions.dates import epoch_seconds, timestamp_ntz_literal
from shockframe.functions.numbers import is_positive, reciprocal
from shockframe.operators.ordered import Pieces, with_bounded_window
from shockframe.operators.timeline import date_window, get_date_ranges
from shockframe.operators.versions import keep_latest
from shockframe.workspace import materialize

START_DATE = "2020-01-01"
QUOTE_ORDER = ("quoted_at", "quote_id")

HORIZON = 10
VOLATILITY_SPAN = 30
BAND_SPAN, BAND_WIDTH = 20, 2
RSI_SPAN = 14


def filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Return quotes with a non-null timestamp and a finite, positive rate."""
    valid_quotes = quotes.where(col("quoted_at").isNotNull() & is_positive(col("rate")))
    return valid_quotes.select(SERIES, *QUOTE_ORDER, "rate")


def convert_quotes_to_prices(
    quotes: DataFrame, start_date: str = START_DATE
) -> DataFrame:
    """Convert valid quotes from ``start_date`` onward to dated prices. The feed's rate is the price's reciprocal."""
    return (
        filter_valid_quotes(quotes)
        .where(col("quoted_at") >= timestamp_ntz_literal(start_date))
        .withColumns(
            {DATE: col("quoted_at").cast("date"), "close": reciprocal(col("rate"))}
        )
        .select(*DAY_KEY, "close", *QUOTE_ORDER)
    )


def compute_daily_closes(quotes: DataFrame, start_date: str = START_DATE) -> DataFrame:
    """Return the latest valid quote per series and day, so corrections supersede the original quotes."""
    return keep_latest(
        convert_quotes_to_prices(quotes, start_date), DAY_KEY, QUOTE_ORDER
    )


def get_price_date_ranges(quotes: DataFrame, start_date: str = START_DATE) -> DataFrame:
    """Return the first and last close date per series, used to bound the news search."""
    return materialize(
        get_date_ranges(convert_quotes_to_prices(quotes, start_date)).drop("n_rows")
    )


def merge_closes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge stored and incoming closes, keeping the latest per series and day. The merge is idempotent."""
    return keep_latest(stored.unionByName(incoming), DAY_KEY, QUOTE_ORDER)


def with_indicators(prices: DataFrame, window: WindowSpec | None = None) -> DataFrame:
    """Add returns, volatility, moving averages, Bollinger Bands, and RSI with its components.

    All indicators share one shuffle and one sort, and unselected ones are pruned from the plan.
    By default, ``window`` partitions by series and orders by date.
    """
    window = window or date_window()
    close = col("close")
    returns_df = prices.withColumns(
        {
            "log_return": indicators.trailing_return(close, window),
            "log_return_10": indicators.trailing_return(close, window, 10),
            "gain": indicators.gain(close, window),
            "loss": indicators.loss(close, window),
        }
    )
    rolling_df = returns_df.withColumns(
        {
            "volatility_30": indicators.moving_stddev(
                col("log_return"), window, VOLATILITY_SPAN
            ),
            "sma_7": indicators.moving_average(close, window, 7),
            "sma_21": indicators.moving_average(close, window, 21),
            "band_middle": indicators.moving_average(close, window, BAND_SPAN),
            "band_reach": BAND_WIDTH
            * indicators.moving_stddev(close, window, BAND_SPAN),
            "mean_gain": indicators.moving_average(col("gain"), window, RSI_SPAN),
            "mean_loss": indicators.moving_average(col("loss"), window, RSI_SPAN),
        }
    )
    return rolling_df.withColumns(
        {
            "band_upper": col("band_middle") + col("band_reach"),
            "band_lower": col("band_middle") - col("band_reach"),
            "rsi_14": indicators.relative_strength_index(
                col("mean_gain"), col("mean_loss")
            ),
        }
    ).drop("band_middle", "band_reach")


def with_shock_label(
    prices: DataFrame,
    window: WindowSpec | None = None,
    horizon: int = HORIZON,
    multiplier: float = 1,
) -> DataFrame:
    """Add ``forward_return``, ``threshold`` and a label for whether the return's magnitude reaches the threshold.

    ``prices`` must be the output of ``with_indicators``. Where the outcome is unknown, ``target`` is 0 and
    ``known_target`` is null.
    """
    forward_df = prices.withColumns(
        {
            "forward_return": indicators.forward_return(
                col("close"), window or date_window(), horizon
            ),
            "threshold": indicators.shock_threshold(
                col("volatility_30"), horizon, multiplier
            ),
        }
    )
    known_target = indicators.is_shock(col("forward_return"), col("threshold")).cast(
        "int"
    )
    return forward_df.withColumns(
        {TARGET: coalesce(known_target, lit(0)), "known_target": known_target}
    )


def with_additional_label(
    labelled: DataFrame, output_col: str, horizon: int, multiplier: float
) -> DataFrame:
    """Add the label for another horizon and multiplier as ``output_col``, leaving existing columns unchanged."""
    relabelled = with_shock_label(
        labelled.withColumn("_row", struct("*")), horizon=horizon, multiplier=multiplier
    )
    return relabelled.select("_row.*", col(TARGET).alias(output_col))


def build_labelled_prices(
    closes: DataFrame, horizon: int = HORIZON, multiplier: float = 1
) -> DataFrame:
    """Return daily closes with all indicators, labels and ``confirmed_on``, the date the outcome is known."""
    labelled = with_shock_label(
        with_indicators(closes), horizon=horizon, multiplier=multiplier
    )
    return labelled.withColumn("confirmed_on", lead(DATE, horizon).over(date_window()))


def merge_into_episodes(labelled: DataFrame) -> DataFrame:
    """Aggregate each series' consecutive same-direction shock closes into one row per episode.

    ``peak_return`` is the signed forward return with the largest magnitude, and ``calm_before`` counts the
    closes since the series' previous episode. All steps reuse the partitioning by series.
    """
    forward_return = col("forward_return")
    direction = (
        when(forward_return > 0, "up")
        .when(forward_return < 0, "down")
        .otherwise("flat")
    )
    numbered = labelled.withColumns(
        {"place": row_number().over(date_window()), "direction": direction}
    )
    # Gaps and islands: the difference between the two row numbers is constant within an episode.
    island_id = col("place") - row_number().over(date_window([SERIES, "direction"]))
    episodes = (
        numbered.where(col(TARGET) == 1)
        .withColumn("run", island_id)
        .groupBy(SERIES, "direction", "run")
        .agg(
            F.min(DATE).alias(DATE),
            F.max(DATE).alias("end_date"),
            count("*").alias("n_closes"),
            max_by(forward_return, F.abs(forward_return)).alias("peak_return"),
            F.min("place").alias("place"),
        )
    )
    gap_length = episodes.place - lag(episodes.place + episodes.n_closes).over(
        date_window()
    )
    summary_cols = ("end_date", "direction", "n_closes", "peak_return")
    return episodes.select(
        SERIES,
        col(DATE).alias("start_date"),
        *summary_cols,
        gap_length.alias("calm_before")
    )


def compute_price_features(closes: DataFrame) -> DataFrame:
    """Compute the nine price features and the label for every close, including warm-up rows."""
    return build_labelled_prices(closes).select(*DAY_KEY, *PRICE_FEATURES, TARGET)


def compute_tick_features(quotes: DataFrame) -> DataFrame:
    """Compute the price features and label per tick, splitting large series across tasks to mitigate skew."""

    def add_features_and_label(df: DataFrame, window: WindowSpec) -> DataFrame:
        return with_shock_label(with_indicators(df, window), window)

    valid_quotes = filter_valid_quotes(quotes)
    quoted_at = col("quoted_at")
    deduplicated = keep_latest(valid_quotes, [SERIES, "quoted_at"], ["quote_id"])
    ticks = deduplicated.select(
        SERIES, quoted_at, reciprocal(col("rate")).alias("close")
    )
    splits = Pieces.find(valid_quotes, [SERIES], epoch_seconds(quoted_at))
    features = with_bounded_window(
        ticks,
        splits,
        quoted_at,
        add_features_and_label,
        behind=VOLATILITY_SPAN,
        ahead=HORIZON,
    )
    return features.select(SERIES, quoted_at, *PRICE_FEATURES, TARGET)
