"""DuckDB reference SQL for the panel queries that don't require a fitted model."""

from shockframe.columns import BASE_FEATURES, MACRO_FEATURES
from shockframe.queries.macro_sql import MACRO_TABLE, build_forward_fill_sql
from shockframe.queries.news_sql import NEWS_SENTIMENT
from shockframe.queries.prices_sql import COMPLETE_PRICE_FEATURES, FEATURE_LIST

FEATURE_ROWS = f"""
SELECT series_id, obs_date, {FEATURE_LIST}, coalesce(sentiment, 0) AS sentiment, target
FROM ({COMPLETE_PRICE_FEATURES}) LEFT JOIN ({NEWS_SENTIMENT}) USING (series_id, obs_date)
"""

ASOF_MERGE = f"""
SELECT series_id, obs_date, {build_forward_fill_sql([*BASE_FEATURES, "target", *MACRO_FEATURES])}
FROM ({FEATURE_ROWS}) FULL JOIN ({MACRO_TABLE}) USING (series_id, obs_date)
"""
