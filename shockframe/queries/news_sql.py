"""DuckDB reference SQL for the news queries."""

from shockframe.queries.prices_sql import CLOSES, PRICE_RANGES

WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]"
SEEN_DATE = r"""
CASE WHEN regexp_full_match(split_part(seendate, 'T', 1), '\d{8}') AND seendate >= '0001'
     THEN CAST(try_strptime(left(seendate, 8), '%Y%m%d') AS DATE) END
"""
DATED_ARTICLES = f"SELECT * FROM (SELECT *, {SEEN_DATE} AS obs_date FROM news_articles) WHERE obs_date IS NOT NULL"
PARSE_SEEN_DATE = f"SELECT article_id, seendate, obs_date FROM ({DATED_ARTICLES})"


def _build_modifier_sql(score_expr: str, offset: int, decay: float) -> str:
    return f"""
    CASE kind_{offset}
        WHEN 'booster' THEN {score_expr} + IF({score_expr} < 0, -1, 1) * weight_{offset} * CAST({decay} AS DOUBLE)
        WHEN 'negator' THEN {score_expr} * weight_{offset} ELSE {score_expr} END
    """


_LAG_COLUMNS = ", ".join(
    f"lag({c}, {offset}) OVER w AS {c}_{offset}"
    for c in ("kind", "weight")
    for offset in (1, 2, 3)
)

HEADLINE_SENTIMENT = rf"""
WITH split AS (
    SELECT article_id, regexp_matches(title, '\p{{Ll}}') AS mixed_case,
           regexp_split_to_array(title, '{WHITE_SPACE}+') AS words
    FROM news_articles
), words AS (
    SELECT article_id, mixed_case, generate_subscripts(words, 1) AS place,
           regexp_replace(unnest(words), '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS word
    FROM split
), terms AS (
    SELECT article_id, place, kind, {_LAG_COLUMNS},
           weight + IF(mixed_case AND regexp_matches(word, '\p{{Lu}}') AND NOT regexp_matches(word, '\p{{Ll}}'),
                       IF(weight < 0, -0.733e0, 0.733e0), 0) AS start,
           min(place) FILTER (lower(word) = 'but') OVER (PARTITION BY article_id) AS but
    FROM words LEFT JOIN sentiment_lexicon ON lower(word) = token
    WHERE length(word) >= 2 WINDOW w AS (PARTITION BY article_id ORDER BY place)
), valued AS (
    SELECT *, {_build_modifier_sql("start", 1, 1)} AS once, {_build_modifier_sql("once", 2, 0.95)} AS twice,
           {_build_modifier_sql("twice", 3, 0.9)} AS thrice
    FROM terms WHERE kind = 'word'
), sums AS (
    SELECT article_id, sum(thrice * CASE WHEN place < but THEN 0.5 WHEN place > but THEN 1.5 ELSE 1 END) AS s
    FROM valued GROUP BY article_id
), stressed AS (
    SELECT article_id, s, s + sign(s) * (
        0.292e0 * least(len(regexp_extract_all(title, '!')), 4)
        + CASE len(regexp_extract_all(title, '[?]'))
              WHEN 0 THEN 0 WHEN 1 THEN 0 WHEN 2 THEN 0.36e0 WHEN 3 THEN 0.54e0 ELSE 0.96e0 END) AS t
    FROM news_articles LEFT JOIN sums USING (article_id)
)
SELECT article_id, CASE WHEN abs(s) >= 1e-9 THEN round(t / sqrt(t * t + 15), 4) + 0e0 ELSE 0 END AS sentiment
FROM stressed
"""

MATCHED_ARTICLES = f"""
SELECT series_id, article_id, obs_date, seendate
FROM fx_pairs JOIN ({DATED_ARTICLES}) USING (lang)
WHERE contains(lower(title), lower(keyword)) AND NOT regexp_full_match(keyword, '{WHITE_SPACE}*')
"""

ARTICLE_SEARCH = f"""
SELECT series_id, article_id, obs_date FROM ({MATCHED_ARTICLES})
WHERE obs_date BETWEEN DATE '2020-01-01' AND DATE '2021-12-31'
"""

DATE_CHUNKS = f"""
SELECT series_id, chunk_no, first_date + 31 * chunk_no AS chunk_start,
       least(chunk_start + 30, last_date) AS chunk_end
FROM (SELECT *, CAST(unnest(range((last_date - first_date) // 31 + 1)) AS INTEGER) AS chunk_no
      FROM ({PRICE_RANGES}) JOIN fx_pairs USING (series_id))
"""

RANKED_ARTICLES = f"""
SELECT series_id, article_id, obs_date, chunk_no,
       CAST(row_number() OVER (PARTITION BY series_id, chunk_no ORDER BY seendate, article_id) AS INTEGER) AS place
FROM (SELECT *, CAST((obs_date - first_date) // 31 AS INTEGER) AS chunk_no
      FROM ({MATCHED_ARTICLES}) JOIN ({PRICE_RANGES}) USING (series_id) WHERE obs_date BETWEEN first_date AND last_date)
"""
CAP_PER_CHUNK = f"SELECT * FROM ({RANKED_ARTICLES}) WHERE place <= 250"

MEAN_SENTIMENT = (
    "CASE WHEN abs(avg(sentiment)) < 1e-12 THEN 0 ELSE avg(sentiment) END AS sentiment"
)


def _build_daily_sentiment_sql(articles_sql: str) -> str:
    return f"""
    SELECT series_id, obs_date, {MEAN_SENTIMENT}, count(*) AS n_articles
    FROM ({articles_sql}) JOIN ({HEADLINE_SENTIMENT}) USING (article_id) GROUP BY series_id, obs_date
    """


def build_sentiment_join_sql(sentiment_sql: str) -> str:
    """Build SQL that left-joins closes to ``sentiment_sql`` by series and date, filling missing values with 0."""
    return f"""
    SELECT series_id, obs_date, close, coalesce(sentiment, 0) AS sentiment, coalesce(n_articles, 0) AS n_articles
    FROM ({CLOSES}) LEFT JOIN ({sentiment_sql}) USING (series_id, obs_date)
    """


NEWS_SENTIMENT = _build_daily_sentiment_sql(CAP_PER_CHUNK)
DAILY_SENTIMENT = _build_daily_sentiment_sql(MATCHED_ARTICLES)
SENTIMENT_JOIN = build_sentiment_join_sql(NEWS_SENTIMENT)
SILENT_DAYS = f"""
SELECT series_id, obs_date, close, 0e0 AS sentiment
FROM ({CLOSES}) ANTI JOIN ({CAP_PER_CHUNK}) USING (series_id, obs_date)
"""

NEWS_COVERAGE = f"""
WITH closes AS ({CLOSES}), placed AS ({RANKED_ARTICLES}), articles AS (
    SELECT series_id, count(*) AS n_matched, count(*) FILTER (place > 250) AS n_capped,
           count(*) FILTER (place <= 250 AND close IS NULL) AS n_off_days,
           count(close) FILTER (place <= 250) AS n_used,
           count(DISTINCT obs_date) FILTER (place <= 250 AND close IS NOT NULL) AS n_heard
    FROM placed LEFT JOIN closes USING (series_id, obs_date) GROUP BY series_id
)
SELECT series_id, coalesce(n_matched, 0) AS n_matched, coalesce(n_capped, 0) AS n_capped,
       coalesce(n_off_days, 0) AS n_off_days, coalesce(n_used, 0) AS n_used, n_closes,
       n_closes - coalesce(n_heard, 0) AS n_silent
FROM ({PRICE_RANGES}) JOIN fx_pairs USING (series_id) LEFT JOIN articles USING (series_id)
"""

NEWS_BACKFILL_RESUME = f"""
SELECT c.series_id, chunk_no, chunk_start, chunk_end, count(obs_date) AS n_days,
       CAST(coalesce(sum(n_articles), 0) AS BIGINT) AS n_articles, {MEAN_SENTIMENT}
FROM ({DATE_CHUNKS}) c
LEFT JOIN ({NEWS_SENTIMENT}) d ON c.series_id = d.series_id AND obs_date BETWEEN chunk_start AND chunk_end
GROUP BY c.series_id, chunk_no, chunk_start, chunk_end
"""
