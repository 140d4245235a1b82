"""DuckDB SQL equivalents of the price queries."""

from shockframe.columns import PRICE_FEATURES as PRICE_COLUMNS

VALID_QUOTES = """
SELECT DISTINCT series_id, quoted_at, quote_id, rate, received_at
FROM fx_quotes WHERE quoted_at IS NOT NULL AND isfinite(rate) AND rate > 0
"""


def build_closes_sql(condition: str) -> str:
    """Build SQL that computes daily closes from the quotes matching ``condition``."""
    return f"""
    SELECT series_id, CAST(quoted_at AS DATE) AS obs_date, 1 / rate AS close, quoted_at, quote_id
    FROM ({VALID_QUOTES}) WHERE quoted_at >= TIMESTAMP '2020-01-01' AND {condition}
    QUALIFY row_number() OVER (
        PARTITION BY series_id, CAST(quoted_at AS DATE) ORDER BY quoted_at DESC, quote_id DESC) = 1
    """


def build_indicators_sql(prices_sql: str, time_col: str = "obs_date") -> str:
    """Build SQL that computes all indicator and label columns from the ``prices_sql`` subquery."""

    def build_rolling_sql(agg_expr: str, window_size: int, min_rows: int) -> str:
        window_spec = f"PARTITION BY series_id ORDER BY {time_col} ROWS {window_size - 1} PRECEDING"
        return f"CASE WHEN n >= {min_rows} THEN {agg_expr} OVER ({window_spec}) END"

    return f"""
    WITH steps AS (
        SELECT series_id, {time_col}, close, row_number() OVER w AS n,
               ln(close / lag(close) OVER w) AS log_return,
               ln(close / lag(close, 10) OVER w) AS log_return_10,
               ln(lead(close, 10) OVER w / close) AS forward_return,
               lead({time_col}, 10) OVER w AS confirmed_on,
               greatest(coalesce(close - lag(close) OVER w, 0), 0) AS gain,
               greatest(coalesce(lag(close) OVER w - close, 0), 0) AS loss
        FROM ({prices_sql}) WINDOW w AS (PARTITION BY series_id ORDER BY {time_col})
    ), spans AS (
        SELECT *,
               {build_rolling_sql("stddev_samp(log_return)", 30, 31)} AS volatility_30,
               {build_rolling_sql("avg(close)", 7, 7)} AS sma_7,
               {build_rolling_sql("avg(close)", 21, 21)} AS sma_21,
               {build_rolling_sql("avg(close)", 20, 20)} AS middle,
               {build_rolling_sql("stddev_samp(close)", 20, 20)} AS deviation,
               {build_rolling_sql("avg(gain)", 14, 14)} AS mean_gain,
               {build_rolling_sql("avg(loss)", 14, 14)} AS mean_loss
        FROM steps
    )
    SELECT *, middle + 2 * deviation AS band_upper, middle - 2 * deviation AS band_lower,
           100 * mean_gain / nullif(mean_gain + mean_loss, 0) AS rsi_14,
           volatility_30 * sqrt(10) AS threshold,
           CAST(abs(forward_return) >= threshold AS INTEGER) AS known_target,
           coalesce(known_target, 0) AS target
    FROM spans
    """


def _build_daily_select_sql(columns: str) -> str:
    return f"SELECT series_id, obs_date, {columns} FROM ({INDICATORS})"


CLOSES = build_closes_sql("true")
EARLIER_CLOSES = build_closes_sql("received_at < TIMESTAMP '2021-12-01'")
INDICATORS = build_indicators_sql(CLOSES)
FEATURE_LIST = ", ".join(PRICE_COLUMNS)

READ_CLOSES = f"SELECT series_id, obs_date, close FROM ({CLOSES})"
INVERT_RATE = f"SELECT series_id, quoted_at, quote_id, rate, 1 / rate AS price FROM ({VALID_QUOTES})"
PRICE_INGEST = f"SELECT series_id, obs_date, close, quote_id FROM ({CLOSES})"

CLOSES_UPSERT = f"""
SELECT series_id, obs_date, merged.close, merged.quote_id,
       CASE WHEN earlier.quote_id IS NULL THEN 'inserted'
            WHEN earlier.quote_id = merged.quote_id THEN 'unchanged' ELSE 'updated' END AS merge_action
FROM ({CLOSES}) merged LEFT JOIN ({EARLIER_CLOSES}) earlier USING (series_id, obs_date)
"""

PRICE_RANGES = f"""
SELECT series_id, min(obs_date) AS first_date, max(obs_date) AS last_date, count(*) AS n_closes
FROM ({CLOSES}) GROUP BY series_id
"""

SERIES_EXTENT = f"""
SELECT series_id, feed_code IS NOT NULL AS listed, first_date, last_date, coalesce(n_closes, 0) AS n_closes
FROM fx_pairs FULL JOIN ({PRICE_RANGES}) USING (series_id)
"""

HEAD_TAIL = f"""
SELECT series_id, obs_date, close,
       row_number() OVER (PARTITION BY series_id ORDER BY obs_date) AS from_start,
       row_number() OVER (PARTITION BY series_id ORDER BY obs_date DESC) AS from_end
FROM ({CLOSES}) QUALIFY from_start <= 10 OR from_end <= 10
"""

RESAMPLE_END_OF_PERIOD = f"""
WITH periods AS (
    SELECT *, CAST(date_trunc(grain, quoted_at) AS DATE) AS period_start
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM ({VALID_QUOTES}))
)
SELECT series_id, grain, period_start, quoted_at, rate,
       count(*) OVER (PARTITION BY series_id, grain, period_start) AS n_quotes
FROM periods
QUALIFY row_number() OVER (
    PARTITION BY series_id, grain, period_start ORDER BY quoted_at DESC, quote_id DESC) = 1
"""

LOG_RETURN = _build_daily_select_sql("close, log_return")
TRAILING_RETURN = _build_daily_select_sql("close, log_return_10")
ROLLING_VOLATILITY = _build_daily_select_sql("volatility_30")
MOVING_AVERAGE = _build_daily_select_sql("close, sma_7, sma_21")
BOLLINGER_BANDS = _build_daily_select_sql("close, band_upper, band_lower")
GAIN_LOSS = _build_daily_select_sql("close, gain, loss")
RSI = _build_daily_select_sql("gain, loss, mean_gain, mean_loss, rsi_14")
PRICE_FEATURES = _build_daily_select_sql(f"{FEATURE_LIST}, target")

COMPLETE_INDICATORS = (
    f"SELECT * FROM ({INDICATORS}) WHERE {' + '.join(PRICE_COLUMNS)} IS NOT NULL"
)
COMPLETE_PRICE_FEATURES = (
    f"SELECT series_id, obs_date, {FEATURE_LIST}, target FROM ({COMPLETE_INDICATORS})"
)

PRICE_FEATURES_REFRESH = f"""
SELECT refreshed.*, earlier.target AS old_target
FROM ({PRICE_FEATURES}) refreshed
LEFT JOIN ({build_indicators_sql(EARLIER_CLOSES)}) earlier USING (series_id, obs_date)
"""

TICKS = f"""
SELECT series_id, quoted_at, 1 / arg_max(rate, quote_id) AS close FROM ({VALID_QUOTES}) GROUP BY ALL
"""
INTRADAY_INDICATORS = f"""
SELECT series_id, quoted_at, {FEATURE_LIST}, target FROM ({build_indicators_sql(TICKS, "quoted_at")})
"""

PRICE_CELLS = f"""
SELECT series_id, obs_date, unnest({[*PRICE_COLUMNS, "target"]}) AS indicator,
       unnest([{FEATURE_LIST}, target]) AS obs_value
FROM ({PRICE_FEATURES})
"""
WIDE_TO_LONG = f"""
SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY obs_date, indicator) AS row_no
FROM ({PRICE_CELLS}) WHERE obs_value IS NOT NULL
"""

_Z_SCORES = ", ".join(
    f"CASE WHEN stddev_pop({name}) OVER w <= 1e-12 * abs(avg({name}) OVER w) THEN 0 "
    f"ELSE ({name} - avg({name}) OVER w) / stddev_pop({name}) OVER w END AS {name}"
    for name in PRICE_COLUMNS
)
STANDARDIZE_PER_SERIES = f"""
SELECT series_id, obs_date, {_Z_SCORES} FROM ({COMPLETE_PRICE_FEATURES}) WINDOW w AS (PARTITION BY series_id)
"""
