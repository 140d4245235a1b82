"""Replay an archived feed through a streaming job to test a change or audit the job."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, percentile_approx, unix_date
from pyspark.sql.streaming import DataStreamWriter

from shockframe.sources.feeds import Feed
from shockframe.sources.store import Table
from shockframe.workspace import scratch_path

# A large initial backfill followed by smaller incremental batches, as in production.
ARRIVAL_QUANTILES = (0.8, 0.95)


def split_by_arrival(
    df: DataFrame, arrival_column: str, quantiles: Sequence[float] = ARRIVAL_QUANTILES
) -> list[DataFrame]:
    """Split all rows into consecutive batches at the given approximate quantiles of arrival date."""
    arrival_day = unix_date(col(arrival_column).cast("date"))
    cutoff_days = (
        df.agg(percentile_approx(arrival_day, list(quantiles), 100)).first()[0] or []
    )
    batch_index = sum(
        ((arrival_day > cutoff).cast("int") for cutoff in cutoff_days), lit(0)
    )
    return [
        df.where(coalesce(batch_index, lit(0)) == index)
        for index in range(len(quantiles) + 1)
    ]


def replay(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[Feed],
    job: Callable[..., DataStreamWriter],
    destination: str | None = None,
    quantiles: Sequence[float] = ARRIVAL_QUANTILES,
) -> DataFrame:
    """Replay the archived feeds through ``job`` in arrival order and return the final table.

    ``job`` takes one stream per feed and a destination. It stops after processing each batch
    and restarts from its checkpoint for the next, just as in scheduled runs.
    """
    destination = destination or scratch_path(spark, "replayed")
    landing_dirs = [scratch_path(spark, feed.name) for feed in feeds]
    for feed_batches in zip(
        *(
            split_by_arrival(feed.read(spark, data_dir), feed.arrival, quantiles)
            for feed in feeds
        )
    ):
        for batch_df, landing_dir in zip(feed_batches, landing_dirs):
            batch_df.write.mode("append").parquet(landing_dir)
        streams = [
            feed.stream(spark, landing_dir)
            for feed, landing_dir in zip(feeds, landing_dirs)
        ]
        job(*streams, destination).trigger(availableNow=True).start().awaitTermination()
    return Table(spark, destination).read()
