"""DuckDB reference SQL for the intake queries."""

from shockframe.queries.macro_sql import ISO_DATE
from shockframe.queries.news_sql import DATED_ARTICLES, SEEN_DATE, WHITE_SPACE

UNION_BATCHES = """
SELECT article_id, batch_id, url, title, seendate, site, lang, source_country, received_at FROM news_articles
"""

ARTICLE_BATCH_LOAD = (
    f"SELECT article_id, batch_id, obs_date, url, title, lang FROM ({DATED_ARTICLES})"
)

FEED_VALIDATION = f"""
SELECT feed, verdict, count(*) AS n_rows FROM (
    SELECT 'fx_quotes' AS feed,
           CASE WHEN row_number() OVER (PARTITION BY quote_id) > 1 THEN 'repeat'
                WHEN quoted_at IS NULL THEN 'bad_date'
                WHEN (isfinite(rate) AND rate > 0) IS NOT TRUE THEN 'bad_value'
                WHEN feed_code IS NULL THEN 'unknown_series' ELSE 'ok' END AS verdict
    FROM fx_quotes LEFT JOIN fx_pairs USING (series_id)
    UNION ALL
    SELECT 'macro_observations',
           CASE WHEN row_number() OVER (PARTITION BY obs_id) > 1 THEN 'repeat'
                WHEN {ISO_DATE} IS NULL THEN 'bad_date'
                WHEN isfinite(obs_value) IS NOT TRUE THEN 'bad_value' ELSE 'ok' END
    FROM macro_observations
    UNION ALL
    SELECT 'news_articles',
           CASE WHEN {SEEN_DATE} IS NULL THEN 'bad_date'
                WHEN regexp_full_match(coalesce(title, ''), '{WHITE_SPACE}*') THEN 'blank_title' ELSE 'ok' END
    FROM news_articles
) GROUP BY feed, verdict
"""
