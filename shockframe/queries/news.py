"""Queries that match news articles to series, then score and aggregate their sentiment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shockframe.columns import DATE, DAY_KEY, SERIES
from shockframe.operators.sentiment import score_texts, score_texts_with_phrases
from shockframe.plans import news, prices
from shockframe.plans.backfill import NewsBackfill
from shockframe.plans.news import MAX_ARTICLES_PER_CHUNK, CHUNK_DAYS
from shockframe.queries.prices import read_closes
from shockframe.sources.feeds import ARTICLES, IDIOMS, LEXICON, OPINIONS, PAIRS, QUOTES
from shockframe.workspace import materialize, scratch_path


def _read_pairs_and_ranges(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return PAIRS.read(spark, data_dir), prices.get_price_date_ranges(
        QUOTES.read(spark, data_dir)
    )


def _read_articles_and_lexicon(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return ARTICLES.read(spark, data_dir), LEXICON.read(spark, data_dir)


def parse_seen_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each article's ``seendate``, dropping articles without a valid date."""
    return news.parse_article_dates(ARTICLES.read(spark, data_dir)).select(
        "article_id", "seendate", DATE
    )


def headline_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each headline's sentiment from -1 to 1."""
    return score_texts(
        *_read_articles_and_lexicon(spark, data_dir), ["article_id"], "title"
    )


def headline_sentiment_full_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each headline's sentiment, also handling emoticons, idioms and phrases such as 'kind of' or 'least'."""
    return score_texts_with_phrases(
        *_read_articles_and_lexicon(spark, data_dir), ["article_id"], "title"
    )


def opinion_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score opinion headlines using the full rule set, with the idioms table merged into the lexicon."""
    idioms = IDIOMS.read(spark, data_dir).selectExpr(
        "phrase AS token", "'word' AS kind", "weight"
    )
    lexicon = (
        LEXICON.read(spark, data_dir)
        .join(idioms, "token", "left_anti")
        .unionByName(idioms)
    )
    return score_texts_with_phrases(
        OPINIONS.read(spark, data_dir), lexicon, ["article_id"], "title"
    )


def article_search(
    spark: SparkSession,
    data_dir: str,
    start_date: str = prices.START_DATE,
    end_date: str = "2021-12-31",
) -> DataFrame:
    """Match articles in a date range to each series by language and title keyword."""
    articles = ARTICLES.read(spark, data_dir).where(
        news.seen_between(start_date, end_date)
    )
    matched = news.find_articles(
        news.get_series_topics(PAIRS.read(spark, data_dir)), articles
    )
    return matched.select(SERIES, "article_id", DATE)


def date_chunks(
    spark: SparkSession, data_dir: str, chunk_days: int = CHUNK_DAYS
) -> DataFrame:
    """Split the price history of each series in the pairs table into date chunks for news collection."""
    return news.build_date_chunks(*_read_pairs_and_ranges(spark, data_dir), chunk_days)


def cap_per_chunk(
    spark: SparkSession,
    data_dir: str,
    chunk_days: int = CHUNK_DAYS,
    cap: int = MAX_ARTICLES_PER_CHUNK,
) -> DataFrame:
    """Keep the earliest ``cap`` articles per series and chunk so that spikes in news volume don't dominate."""
    capped = news.get_capped_articles(
        *_read_pairs_and_ranges(spark, data_dir),
        ARTICLES.read(spark, data_dir),
        chunk_days,
        cap,
    )
    return capped.select(SERIES, "article_id", DATE, "chunk_no", "place")


def news_sentiment(
    spark: SparkSession,
    data_dir: str,
    chunk_days: int = CHUNK_DAYS,
    cap: int = MAX_ARTICLES_PER_CHUNK,
) -> DataFrame:
    """Compute each series' daily mean headline sentiment over the capped articles in its price date range."""
    pairs, ranges = _read_pairs_and_ranges(spark, data_dir)
    return news.compute_capped_sentiment(
        pairs, ranges, *_read_articles_and_lexicon(spark, data_dir), chunk_days, cap
    )


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' daily mean headline sentiment over the full archive, without a cap."""
    totals = news.aggregate_daily_sentiment(
        PAIRS.read(spark, data_dir), *_read_articles_and_lexicon(spark, data_dir)
    )
    return totals.select(*DAY_KEY, news.mean_sentiment(), "n_articles")


def sentiment_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join capped daily sentiment to each close. ``n_articles`` distinguishes no news from neutral news."""
    return news.with_sentiment(
        read_closes(spark, data_dir), news_sentiment(spark, data_dir)
    )


def silent_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closes whose sentiment was imputed as 0 because the day has no articles."""
    return (
        sentiment_join(spark, data_dir).where(col("n_articles") == 0).drop("n_articles")
    )


def news_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per series, articles dropped by the cap, articles on days without prices, and closes without news."""
    closes = materialize(read_closes(spark, data_dir).select(*DAY_KEY))
    return news.compute_coverage(
        PAIRS.read(spark, data_dir), closes, ARTICLES.read(spark, data_dir)
    )


def news_backfill_resume(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Stop a daily sentiment backfill halfway, resume it and return the completed chunks."""
    backfill = NewsBackfill(
        *_read_pairs_and_ranges(spark, data_dir),
        *_read_articles_and_lexicon(spark, data_dir),
        destination or scratch_path(spark, "backfill"),
    )
    backfill.run(waves=2, stop_after=1)
    backfill.run(waves=1)
    return backfill.finished()
