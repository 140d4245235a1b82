"""Maintain the latest reading for each macro code from a stream of releases and revisions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, max_by, struct, when
from pyspark.sql.streaming import DataStreamWriter

from shockframe.columns import DATE, VALUE
from shockframe.functions.dates import year_before
from shockframe.functions.numbers import percent_growth
from shockframe.operators.versions import keep_latest
from shockframe.plans import macro
from shockframe.sources.store import Table, partition_by_hash
from shockframe.streaming.sink import build_foreach_batch_writer

CODE_BUCKETS = 8


def maintain_latest_readings(
    observations: DataFrame, destination: str
) -> DataStreamWriter:
    """Maintain each code's latest reading by date and, for price indices, its year-over-year growth.

    A code's latest date never decreases, so each row stores the trailing year of readings in
    ``past_year`` and older readings are never needed again.
    """
    latest_table = Table(
        observations.sparkSession,
        destination,
        ["code"],
        partition_by_hash("code", CODE_BUCKETS),
        deltas=True,
    )

    def merge_readings(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        versions_df = existing_df.unionByName(incoming_df).select(
            "code", inline("past_year")
        )
        return _aggregate_latest_readings(
            keep_latest(versions_df, macro.READING_KEY, ["obs_id"])
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        latest_table.merge(
            _aggregate_latest_readings(macro.get_current_readings(batch_df)),
            merge_readings,
        )

    return build_foreach_batch_writer(observations, latest_table, process_batch)


def _aggregate_latest_readings(readings_df: DataFrame) -> DataFrame:
    prior_year_date = year_before(F.max(DATE).over(Window.partitionBy("code")))
    recent_df = readings_df.withColumn("a_year_back", prior_year_date).where(
        f"{DATE} >= a_year_back"
    )
    latest_value = max_by(VALUE, DATE)
    prior_year_value = F.max(when(col(DATE) == col("a_year_back"), col(VALUE)))
    return recent_df.groupBy("code").agg(
        F.max(DATE).alias(DATE),
        latest_value.alias(VALUE),
        when(
            col("code").startswith(macro.PRICE_INDEX_PREFIX),
            percent_growth(latest_value, prior_year_value),
        ).alias("growth"),
        collect_list(struct(DATE, VALUE, "obs_id")).alias("past_year"),
    )
