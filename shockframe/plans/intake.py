"""Raw data ingestion: load article batches, validate feeds and account for every input row."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from shockframe.columns import SERIES, VALUE
from shockframe.functions.dates import parse_compact_date, parse_iso_date
from shockframe.functions.numbers import is_finite, is_positive
from shockframe.functions.text import is_blank
from shockframe.operators.reshape import union_all
from shockframe.operators.skew import join_lookup
from shockframe.plans.news import parse_article_dates
from shockframe.sources.article_batches import read_article_batches
from shockframe.sources.feeds import ARTICLES, OBSERVATIONS, QUOTES
from shockframe.sources.store import UNPARTITIONED, Table
from shockframe.workspace import run_concurrently


def load_article_batches(
    spark: SparkSession, source_path: str, destination: str
) -> Table:
    """Load articles with valid dates from all batches into one table, skipping IDs that are already stored."""

    def append_new_articles(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        return stored.unionByName(incoming.join(stored, "article_id", "left_anti"))

    table = Table(spark, destination, keys=["article_id"])
    table.merge(
        parse_article_dates(read_article_batches(spark, source_path)),
        append_new_articles,
    )
    return table


def validate_quotes(quotes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each distinct quote with its validation ``verdict`` and the number of feed rows it represents."""
    joined_df = join_lookup(
        _deduplicate_with_counts(quotes),
        pairs.select(SERIES, lit(True).alias("listed")),
        [SERIES],
        "left",
    )
    checks = {
        "bad_date": col("quoted_at").isNotNull(),
        "bad_value": is_positive(col("rate")),
        "unknown_series": col("listed"),
    }
    return _apply_checks(joined_df, checks).drop("listed")


def validate_observations(observations: DataFrame) -> DataFrame:
    """Validate macro observations, adding the same result columns as ``validate_quotes``."""
    checks = {
        "bad_date": parse_iso_date(col("obs_time")).isNotNull(),
        "bad_value": is_finite(col(VALUE)),
    }
    return _apply_checks(_deduplicate_with_counts(observations), checks)


def validate_articles(articles: DataFrame) -> DataFrame:
    """Validate articles, adding the same result columns as ``validate_quotes``.

    Article IDs are unique, so no deduplication is needed.
    """
    checks = {
        "bad_date": parse_compact_date(col("seendate")).isNotNull(),
        "blank_title": ~is_blank(col("title")),
    }
    return _apply_checks(articles.withColumn("copies", lit(1).cast("long")), checks)


def get_quarantine_table(
    spark: SparkSession, quarantine_path: str, feed_name: str
) -> Table:
    """Return the table of a feed's rejected rows, with their ``verdict`` and occurrence count, ``n_rows``."""
    return Table(
        spark,
        f"{quarantine_path}/{feed_name}",
        keys=["verdict"],
        partitioning=UNPARTITIONED,
    )


def validate_feeds(
    pairs: DataFrame,
    quotes: DataFrame,
    observations: DataFrame,
    articles: DataFrame,
    quarantine_path: str,
) -> DataFrame:
    """Write rows that aren't 'ok' to ``quarantine_path`` and return counts of all rows by feed and verdict."""
    spark = pairs.sparkSession
    feeds = {
        QUOTES.name: (quotes, validate_quotes(quotes, pairs)),
        OBSERVATIONS.name: (observations, validate_observations(observations)),
        ARTICLES.name: (articles, validate_articles(articles)),
    }

    def quarantine_and_count(feed_name: str) -> DataFrame:
        raw_df, validated_df = feeds[feed_name]
        table = get_quarantine_table(spark, quarantine_path, feed_name)
        table.replace(validated_df.where(col("verdict") != "ok"))
        rejected_counts = (
            table.read().groupBy("verdict").agg(F.sum("n_rows").alias("n_rows"))
        )
        valid_counts = rejected_counts.selectExpr(
            "'ok' AS verdict", f"{raw_df.count()}L - coalesce(sum(n_rows), 0) AS n_rows"
        )
        return rejected_counts.unionByName(valid_counts).select(
            lit(feed_name).alias("feed"), "verdict", "n_rows"
        )

    return union_all(run_concurrently(spark, quarantine_and_count, feeds)).where(
        "n_rows > 0"
    )


def _deduplicate_with_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def _apply_checks(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Label a row's first occurrence with the first check it fails, or 'ok', and its duplicates with 'repeat'."""
    failure_reasons = [
        when(is_valid, None).otherwise(reason) for reason, is_valid in checks.items()
    ]
    validated_df = df.withColumn("first_copy", coalesce(*failure_reasons, lit("ok")))
    stacked_df = validated_df.selectExpr(
        "*", "stack(2, first_copy, 1L, 'repeat', copies - 1) AS (verdict, n_rows)"
    )
    return stacked_df.where("n_rows > 0").drop("first_copy", "copies")
