"""Queries that ingest and validate the raw feeds."""

from pyspark.sql import DataFrame, SparkSession

from shockframe.columns import DATE
from shockframe.plans import intake
from shockframe.sources.article_batches import (
    read_article_batches,
    write_article_batches,
)
from shockframe.sources.feeds import ARTICLES, OBSERVATIONS, PAIRS, QUOTES
from shockframe.workspace import scratch_path


def _stage_article_batches(spark: SparkSession, data_dir: str) -> str:
    staging_dir = scratch_path(spark, "deliveries")
    write_article_batches(ARTICLES.read(spark, data_dir), staging_dir)
    return staging_dir


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the article archive as one JSON Lines directory per batch and read all batches into one DataFrame."""
    return read_article_batches(spark, _stage_article_batches(spark, data_dir)).select(
        *ARTICLES.schema.names
    )


def article_batch_load(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Stage the article archive as batch files, load them into a table of dated articles and return its rows."""
    staging_dir = _stage_article_batches(spark, data_dir)
    table = intake.load_article_batches(
        spark, staging_dir, destination or scratch_path(spark, "articles")
    )
    return table.read().select("article_id", "batch_id", DATE, "url", "title", "lang")


def feed_validation(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Count raw quotes, observations and articles by validation result, and quarantine invalid records."""
    feed_dfs = (
        feed.read(spark, data_dir) for feed in (PAIRS, QUOTES, OBSERVATIONS, ARTICLES)
    )
    return intake.validate_feeds(
        *feed_dfs, destination or scratch_path(spark, "quarantine")
    )
