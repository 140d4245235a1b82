"""DuckDB SQL equivalents of the shock queries."""

from shockframe.queries.news_sql import NEWS_SENTIMENT
from shockframe.queries.prices_sql import COMPLETE_INDICATORS, INDICATORS

SHOCK_RATE_AGGREGATES = "count(*) AS n_rows, CAST(sum(target) AS BIGINT) AS n_shocks, avg(target) AS shock_rate"

FORWARD_RETURN = (
    f"SELECT series_id, obs_date, close, forward_return FROM ({INDICATORS})"
)
SHOCK_THRESHOLD = (
    f"SELECT series_id, obs_date, volatility_30, threshold FROM ({INDICATORS})"
)
SHOCK_LABEL = f"""
SELECT series_id, obs_date, forward_return, threshold, target, known_target FROM ({INDICATORS})
"""
SHOCK_RATE = (
    f"SELECT series_id, {SHOCK_RATE_AGGREGATES} FROM ({INDICATORS}) GROUP BY series_id"
)

SHOCK_EPISODES = f"""
WITH marked AS (
    SELECT series_id, obs_date, forward_return, row_number() OVER (PARTITION BY series_id ORDER BY obs_date) AS place,
           CASE WHEN target = 0 THEN 'calm' WHEN forward_return > 0 THEN 'up'
                WHEN forward_return < 0 THEN 'down' ELSE 'flat' END AS direction
    FROM ({INDICATORS})
), turns AS (
    SELECT *, direction IS DISTINCT FROM lag(direction) OVER (PARTITION BY series_id ORDER BY place) AS turned
    FROM marked
), runs AS (
    SELECT *, max(IF(turned, place, 0)) OVER (PARTITION BY series_id ORDER BY place) AS first_place FROM turns
)
SELECT series_id, min(obs_date) AS start_date, max(obs_date) AS end_date, direction, count(*) AS n_closes,
       IF(direction = 'down', min(forward_return), max(forward_return)) AS peak_return,
       first_place - lag(max(place)) OVER (PARTITION BY series_id ORDER BY first_place) - 1 AS calm_before
FROM runs WHERE direction != 'calm' GROUP BY series_id, first_place, direction
"""

CLASS_COUNTS = f"""
SELECT target, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share,
       CAST(row_number() OVER (ORDER BY count(*) DESC, target) AS INTEGER) AS place
FROM ({INDICATORS}) GROUP BY target
"""

_SWEEP_UNION = " UNION ALL ".join(f"""
    SELECT {horizon} AS horizon, {multiplier} AS multiplier, count(shock) AS n_known,
           count(*) FILTER (shock) AS n_shocks, avg(CAST(shock AS INTEGER)) AS shock_rate
    FROM (SELECT abs(ln(lead(close, {horizon}) OVER (PARTITION BY series_id ORDER BY obs_date) / close))
                 >= {multiplier} * volatility_30 * sqrt({horizon}) AS shock FROM indicators)
    """ for horizon in (5, 10, 20) for multiplier in (1, 2))
SHOCK_MULTIPLIER_SWEEP = f"WITH indicators AS ({INDICATORS}) {_SWEEP_UNION}"

CHART_SIGNAL_SHOCK_RATES = f"""
SELECT CASE WHEN close > band_upper THEN 'above' WHEN close < band_lower THEN 'below' ELSE 'inside' END
           AS band_zone,
       CASE WHEN round(rsi_14, 6) > 70 THEN 'high' WHEN round(rsi_14, 6) < 30 THEN 'low' ELSE 'middle' END
           AS rsi_zone,
       {SHOCK_RATE_AGGREGATES}
FROM ({COMPLETE_INDICATORS}) WHERE forward_return IS NOT NULL GROUP BY ALL
"""

SENTIMENT_SHOCK_RATES = f"""
SELECT CASE sign(round(sentiment, 9))
           WHEN -1 THEN 'negative' WHEN 0 THEN 'neutral' WHEN 1 THEN 'positive' ELSE 'none' END AS tone,
       {SHOCK_RATE_AGGREGATES}, avg(abs(forward_return)) AS mean_move
FROM ({INDICATORS}) LEFT JOIN ({NEWS_SENTIMENT}) USING (series_id, obs_date)
WHERE known_target IS NOT NULL GROUP BY ALL
"""
