"""Compute daily sentiment for each series from a news archive.

Articles are processed once per distinct keyword before being fanned out to the series that share it.
This avoids row explosion when a keyword matches many articles or is shared by many series.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    greatest,
    least,
    lit,
    pmod,
    rint,
    xxhash64,
)

from shockframe.columns import DATE, DAY_KEY, SERIES
from shockframe.functions.dates import parse_compact_date
from shockframe.functions.text import is_blank
from shockframe.operators.keywords import PHRASE, match_phrases, normalize_for_search
from shockframe.operators.sentiment import SCORE_PRECISION, score_texts
from shockframe.operators.skew import fan_out
from shockframe.operators.timeline import split_date_ranges, get_date_ranges
from shockframe.workspace import get_shuffle_partitions

CHUNK_DAYS = 31
MAX_ARTICLES_PER_CHUNK = 250
# Largest window group limit that Spark applies within each task before the shuffle.
MAX_EARLY_LIMIT = 1000

TOPIC_KEY = (PHRASE, "lang")
ARTICLE_ORDER = ("seendate", "article_id")
SCORE_SCALE_FACTOR = 10**SCORE_PRECISION


def parse_article_dates(articles: DataFrame) -> DataFrame:
    """Parse ``seendate`` into a date column and drop articles without a valid date."""
    return articles.withColumn(DATE, parse_compact_date(col("seendate"))).where(
        col(DATE).isNotNull()
    )


def seen_between(
    start_date: datetime.date | str, end_date: datetime.date | str
) -> Column:
    """Check if a valid ``seendate`` is in an inclusive date range. Compares strings to allow predicate pushdown."""
    start_prefix, end_prefix = (
        str(day).replace("-", "") for day in (start_date, end_date)
    )
    # Only 'T' can follow the date digits, so 'U' works as an exclusive upper bound.
    return (col("seendate") >= start_prefix) & (col("seendate") < f"{end_prefix}U")


def get_series_topics(pairs: DataFrame) -> DataFrame:
    """Return each series' language and normalized search phrase, skipping null languages and blank keywords."""
    searchable_pairs = pairs.where(col("lang").isNotNull() & ~is_blank(col("keyword")))
    return searchable_pairs.select(
        SERIES, "lang", normalize_for_search(col("keyword")).alias(PHRASE)
    )


def find_articles(topics: DataFrame, articles: DataFrame) -> DataFrame:
    """Join each article with a valid date to every same-language ``topics`` row whose phrase is in its title."""
    parsed_df = parse_article_dates(articles).select(
        "article_id", "lang", "title", "seendate", DATE
    )
    return match_phrases(parsed_df, topics, "article_id", "title", scope=["lang"])


def find_articles_by_topic(topics: DataFrame, articles: DataFrame) -> DataFrame:
    """Run ``find_articles`` on distinct topics, so a topic shared by several series is matched only once."""
    return find_articles(topics.select(*TOPIC_KEY).distinct(), articles)


def aggregate_sentiment(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_articles`` and total ``points`` per key. Scores are scaled to integers to sum exactly in any order."""
    scaled_score = rint(col("sentiment") * SCORE_SCALE_FACTOR).cast("long")
    return scored_df.groupBy(*keys).agg(
        F.sum(scaled_score).alias("points"), count("*").alias("n_articles")
    )


def mean_sentiment() -> Column:
    """Return the mean score from the output of ``aggregate_sentiment``, or 0 if there are no articles."""
    return expr(
        f"coalesce(try_divide(points, n_articles * {SCORE_SCALE_FACTOR}D), 0D)"
    ).alias("sentiment")


def aggregate_daily_sentiment(
    pairs: DataFrame, articles: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Apply ``aggregate_sentiment`` per series and day to all matching articles, without a cap."""
    topics = get_series_topics(pairs)
    scored_df = score_texts(
        find_articles_by_topic(topics, articles),
        lexicon,
        ["article_id", *TOPIC_KEY, DATE],
        "title",
    )
    return fan_out(
        aggregate_sentiment(scored_df, [*TOPIC_KEY, DATE]), topics, TOPIC_KEY
    ).drop(*TOPIC_KEY)


def build_date_chunks(
    pairs: DataFrame, date_ranges: DataFrame, chunk_days: int = CHUNK_DAYS
) -> DataFrame:
    """For each series in ``pairs``, split the date range of its closes into chunks for news processing."""
    return split_date_ranges(date_ranges.join(pairs, SERIES, "left_semi"), chunk_days)


def get_capped_articles(
    pairs: DataFrame,
    date_ranges: DataFrame,
    articles: DataFrame,
    chunk_days: int = CHUNK_DAYS,
    cap: int = MAX_ARTICLES_PER_CHUNK,
) -> DataFrame:
    """Return the earliest ``cap`` articles per series and chunk, with ``chunk_no`` and their rank, ``place``.

    ``date_ranges`` holds each series' ``first_date`` and ``last_date``. Chunks are numbered from ``first_date``.
    """
    topics = get_series_topics(pairs)
    return _cap_articles_per_chunk(
        _cap_articles_per_day(topics, articles, cap),
        topics,
        date_ranges,
        chunk_days,
        cap,
    )


def compute_capped_sentiment(
    pairs: DataFrame,
    date_ranges: DataFrame,
    articles: DataFrame,
    lexicon: DataFrame,
    chunk_days: int = CHUNK_DAYS,
    cap: int = MAX_ARTICLES_PER_CHUNK,
) -> DataFrame:
    """Compute ``sentiment`` and ``n_articles`` per series and day, capping articles as in ``get_capped_articles``."""
    topics = get_series_topics(pairs)
    candidate_df = _cap_articles_per_day(topics, articles, cap)
    scored_df = score_texts(
        candidate_df, lexicon, ["article_id", "seendate", *TOPIC_KEY, DATE], "title"
    )
    capped_df = _cap_articles_per_chunk(scored_df, topics, date_ranges, chunk_days, cap)
    daily_totals = aggregate_sentiment(capped_df, [SERIES, "chunk_no", DATE])
    return daily_totals.select(*DAY_KEY, mean_sentiment(), "n_articles")


def with_sentiment(rows: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Left join daily sentiment, using 0 for days without news. Sentiment is not carried over to other dates."""
    return rows.join(sentiment, list(DAY_KEY), "left").fillna(
        0, ["sentiment", "n_articles"]
    )


def compute_coverage(
    pairs: DataFrame,
    closes: DataFrame,
    articles: DataFrame,
    chunk_days: int = CHUNK_DAYS,
    cap: int = MAX_ARTICLES_PER_CHUNK,
) -> DataFrame:
    """For each series in ``pairs``, count matched articles by outcome and closes with no articles.

    The cap keeps the earliest articles, so the number kept per day can be derived from daily counts.
    """
    topics = get_series_topics(pairs)
    topic_counts = (
        find_articles_by_topic(topics, articles).groupBy(*TOPIC_KEY, DATE).count()
    )
    series_counts = _assign_series_chunks(
        topic_counts, topics, get_date_ranges(closes), chunk_days
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy(SERIES, "chunk_no").orderBy(DATE)
    ) - col("count")
    capped_counts = series_counts.select(
        *DAY_KEY,
        "count",
        greatest(least("count", cap - preceding_count), lit(0)).alias("kept"),
    )
    trading_days = closes.join(pairs, SERIES, "left_semi").select(
        *DAY_KEY, lit(True).alias("traded")
    )
    joined_df = trading_days.join(capped_counts, list(DAY_KEY), "full").fillna(
        {"traded": False, "count": 0, "kept": 0}
    )
    return joined_df.groupBy(SERIES).agg(
        expr("sum(count) AS n_matched"),
        expr("sum(count - kept) AS n_capped"),
        expr("sum(IF(traded, 0, kept)) AS n_off_days"),
        expr("sum(IF(traded, kept, 0)) AS n_used"),
        expr("count_if(traded) AS n_closes"),
        expr("count_if(traded AND kept = 0) AS n_silent"),
    )


def _cap_articles_per_day(
    topics: DataFrame, articles: DataFrame, cap: int
) -> DataFrame:
    """Prefilter to the earliest ``cap`` articles per topic and day. Later ones would exceed the cap in any chunk."""
    matched_df = find_articles_by_topic(topics, articles)
    if cap > MAX_EARLY_LIMIT:
        salted_df = matched_df.withColumn(
            "_salt",
            pmod(
                xxhash64("article_id"),
                lit(get_shuffle_partitions(matched_df.sparkSession)),
            ),
        )
        matched_df = _take_earliest_per_group(
            salted_df, [*TOPIC_KEY, DATE, "_salt"], cap
        ).drop("_salt")
    return _take_earliest_per_group(matched_df, [*TOPIC_KEY, DATE], cap).drop("place")


def _assign_series_chunks(
    df: DataFrame, topics: DataFrame, date_ranges: DataFrame, chunk_days: int
) -> DataFrame:
    series_topics = topics.join(
        date_ranges.select(SERIES, "first_date", "last_date"), SERIES
    )
    in_range_df = fan_out(df, series_topics, TOPIC_KEY).where(
        f"{DATE} BETWEEN first_date AND last_date"
    )
    return in_range_df.withColumn(
        "chunk_no", (datediff(DATE, "first_date") / chunk_days).cast("int")
    )


def _cap_articles_per_chunk(
    matched_df: DataFrame,
    topics: DataFrame,
    date_ranges: DataFrame,
    chunk_days: int,
    cap: int,
) -> DataFrame:
    return _take_earliest_per_group(
        _assign_series_chunks(matched_df, topics, date_ranges, chunk_days),
        [SERIES, "chunk_no"],
        cap,
    )


def _take_earliest_per_group(
    articles: DataFrame, keys: Sequence[str], cap: int
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*ARTICLE_ORDER))
    return articles.withColumn("place", row_number).where(col("place") <= cap)
