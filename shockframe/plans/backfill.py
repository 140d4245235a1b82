"""Resumable backfill of daily news sentiment, processed in batches of date chunks."""

import logging
from dataclasses import dataclass

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, when

from shockframe.columns import DATE, SERIES
from shockframe.plans import news
from shockframe.sources.store import Table, partition_by_month
from shockframe.workspace import cached, materialize

logger = logging.getLogger(__name__)

CHUNK_KEY = (SERIES, "chunk_no")
CHUNK_COLUMNS = (*CHUNK_KEY, "chunk_start", "chunk_end")
EMPTY_TOTALS = ("0L AS n_days", "0L AS n_articles", "double(NULL) AS sentiment")
NUM_WAVES = 12


class BackfillError(RuntimeError):
    """Raised when every chunk attempted in a run fails."""


@dataclass(frozen=True)
class NewsBackfill:
    """Writes capped daily sentiment to ``destination``, tracking finished and failed chunks in a ledger table.

    ``ranges`` holds each series' ``first_date`` and ``last_date``. Only ``last_date`` may change between runs.
    """

    pairs: DataFrame
    ranges: DataFrame
    articles: DataFrame
    lexicon: DataFrame
    destination: str
    chunk_days: int = news.CHUNK_DAYS
    cap: int = news.MAX_ARTICLES_PER_CHUNK

    @property
    def sentiment(self) -> Table:
        return Table(self.pairs.sparkSession, f"{self.destination}/sentiment")

    @property
    def ledger(self) -> Table:
        return Table(
            self.pairs.sparkSession,
            f"{self.destination}/chunks",
            CHUNK_KEY,
            partition_by_month("chunk_start"),
        )

    def finished(self) -> DataFrame:
        """Return finished chunks with their count of days with news, article count and mean daily sentiment."""
        return self.ledger.read().where(col("error").isNull()).drop("error")

    def failed(self) -> DataFrame:
        """Return chunks whose last attempt failed, with the ``error``. They are retried on the next run."""
        return (
            self.ledger.read()
            .where(col("error").isNotNull())
            .select(*CHUNK_COLUMNS, "error")
        )

    def pending(self) -> DataFrame:
        """Return chunks that are unfinished or whose date range was extended after they finished."""
        chunks = news.build_date_chunks(self.pairs, self.ranges, self.chunk_days)
        if not self.ledger.exists():
            return chunks
        return chunks.join(self.finished(), list(CHUNK_COLUMNS), "left_anti")

    def run(self, waves: int = NUM_WAVES, stop_after: int | None = None) -> None:
        """Process pending chunks, oldest first, in up to ``waves`` batches of monthly partitions.

        ``stop_after`` limits the batches processed, leaving the rest for a later run. Failed chunks are
        recorded and never block the others. Raises ``BackfillError`` if every attempted chunk fails.
        """
        pending_chunks = materialize(self.pending())
        months = sorted(self.ledger.partitions_of(pending_chunks))
        if not months and not self.ledger.exists():
            self.store(pending_chunks)
        partition_expr = expr(self.ledger.partitioning)
        batches = [
            batch.tolist()
            for batch in np.array_split(months, waves)[:stop_after]
            if batch.size
        ]
        succeeded = [
            self._store_isolating_faults(
                pending_chunks.where(partition_expr.isin(batch))
            )
            for batch in batches
        ]
        if batches and not any(succeeded):
            raise BackfillError(
                f"No chunk could be stored; {self.ledger.path} has the errors"
            )

    def store(self, chunks: DataFrame) -> None:
        """Upsert daily sentiment for ``chunks``, then update the ledger. Safe to retry if interrupted in between."""
        start_date, end_date = chunks.agg(
            F.min("chunk_start"), F.max("chunk_end")
        ).first()
        articles = self.articles.where(
            news.seen_between(start_date, end_date) if start_date else lit(False)
        )
        date_ranges = chunks.groupBy(SERIES).agg(
            F.min("chunk_start").alias("first_date"),
            F.max("chunk_end").alias("last_date"),
        )
        daily_sentiment = news.compute_capped_sentiment(
            self.pairs, date_ranges, articles, self.lexicon, self.chunk_days, self.cap
        )
        with cached(
            daily_sentiment.join(chunks, SERIES).where(
                f"{DATE} BETWEEN chunk_start AND chunk_end"
            )
        ) as chunked_df:
            self.sentiment.upsert(chunked_df.select(*daily_sentiment.columns))
            self.ledger.upsert(
                _summarize_chunks(chunks, chunked_df).withColumn(
                    "error", lit(None).cast("string")
                )
            )

    def _store_isolating_faults(self, chunks: DataFrame) -> bool:
        """Store ``chunks``, bisecting on error to isolate the failing ones. Return whether any was stored."""
        try:
            self.store(chunks)
            return True
        except (PySparkException, Py4JJavaError, OSError) as error:
            message = str(error)
        if halves := _bisect_chunks(chunks):
            return any([self._store_isolating_faults(half) for half in halves])
        logger.error("A chunk of news failed and stays pending: %s", message)
        self.ledger.upsert(
            chunks.selectExpr("*", *EMPTY_TOTALS).withColumn("error", lit(message))
        )
        return False


def _summarize_chunks(chunks: DataFrame, daily_sentiment: DataFrame) -> DataFrame:
    mean_sentiment = avg("sentiment")
    chunk_stats = daily_sentiment.groupBy(*CHUNK_KEY).agg(
        count("*").alias("n_days"),
        F.sum("n_articles").alias("n_articles"),
        when(F.abs(mean_sentiment) < 1e-12, 0.0)
        .otherwise(mean_sentiment)
        .alias("sentiment"),
    )
    return chunks.join(chunk_stats, list(CHUNK_KEY), "left").fillna(
        0, ["n_days", "n_articles"]
    )


def _bisect_chunks(chunks: DataFrame) -> list[DataFrame]:
    """Bisect by chunk number, or by series if all chunk numbers match. Return an empty list for a single chunk."""
    for key in reversed(CHUNK_KEY):
        low, high = chunks.agg(F.min(key), F.max(key)).first()
        if low < high:
            in_lower_half = col(key) <= (low + high) // 2
            return [chunks.where(in_lower_half), chunks.where(~in_lower_half)]
    return []
