"""Expected final output of the streaming jobs, as DuckDB batch queries over the full tables."""

from shockframe.queries.evaluation_sql import VALID_SCORES, build_confusion_metrics_sql
from shockframe.queries.macro_sql import GROWTH
from shockframe.queries.news_sql import DAILY_SENTIMENT, build_sentiment_join_sql
from shockframe.queries.prices_sql import CLOSES, FEATURE_LIST, INDICATORS

STREAM_DAILY_CLOSES = CLOSES

STREAM_PRICE_FEATURES = (
    f"SELECT series_id, obs_date, {FEATURE_LIST} FROM ({INDICATORS})"
)

STREAM_SHOCK_ALERTS = f"""
SELECT series_id, obs_date, confirmed_on, forward_return, threshold FROM ({INDICATORS}) WHERE target = 1
"""

STREAM_DAILY_SENTIMENT = DAILY_SENTIMENT

STREAM_SENTIMENT_JOIN = build_sentiment_join_sql(DAILY_SENTIMENT)

STREAM_MACRO_LATEST = f"""
SELECT code, obs_date, obs_value, CASE WHEN starts_with(code, 'CPI/') THEN growth END AS growth
FROM ({GROWTH}) QUALIFY obs_date = max(obs_date) OVER (PARTITION BY code)
"""

WEEKLY_PREDICTIONS = f"""
SELECT *, CAST(date_trunc('week', obs_date) AS DATE) AS week_start, CAST(score >= 0.5 AS INTEGER) AS prediction
FROM ({VALID_SCORES})
"""
STREAM_MODEL_MONITOR = build_confusion_metrics_sql(
    WEEKLY_PREDICTIONS, "run_id, week_start"
)
