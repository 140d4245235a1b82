"""Read and write article batches as JSON Lines files, partitioned into ``batch_id=<n>`` directories."""

from pyspark.sql import DataFrame, SparkSession

from shockframe.sources.feeds import ARTICLES

JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]", "lineSep": "\n"}


def write_article_batches(articles_df: DataFrame, path: str) -> None:
    """Append ``articles_df`` to ``path``, partitioned by ``batch_id``."""
    writer = (
        articles_df.hint("rebalance", "batch_id")
        .write.partitionBy("batch_id")
        .mode("append")
    )
    writer.options(**JSON_OPTIONS).json(path)


def read_article_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read all batches under ``path`` in one scan. Empty batches yield no rows; a malformed line fails the job."""
    return (
        spark.read.schema(ARTICLES.ddl)
        .options(**JSON_OPTIONS, mode="FAILFAST")
        .json(path)
    )
