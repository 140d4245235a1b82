"""Input tables, their schemas, and readers that fail fast on a schema mismatch."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StructType

from shockframe.functions.dates import timestamp_ntz_literal
from shockframe.workspace import run_concurrently


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


@dataclass(frozen=True)
class Feed:
    """An input table stored as ``<name>.parquet`` in a data directory. ``arrival`` names its arrival-time column."""

    name: str
    ddl: str
    arrival: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    def path_in(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Validate the schema and read the table from a Parquet file or directory, dropping undeclared columns."""
        path, schema = self.path_in(data_dir), self.schema
        check_schema(self.name, spark.read.parquet(path).schema, schema)
        return spark.read.schema(schema).parquet(path)

    def stream(
        self, spark: SparkSession, inbox: str, files_per_batch: int = 1000
    ) -> DataFrame:
        """Read the Parquet files arriving in ``inbox`` as a stream, regardless of their modification times."""
        reader = spark.readStream.schema(self.ddl).options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        )
        return reader.parquet(inbox)

    def arrived_before(self, cutoff: str) -> Column:
        """Return a predicate matching rows that arrived before ``cutoff``."""
        return col(self.arrival) < timestamp_ntz_literal(cutoff)


def check_schema(table: str, actual: StructType, expected: StructType) -> None:
    """Validate a schema, raising a ``SchemaError`` that lists all missing columns and type mismatches."""
    actual_types = {field.name: field.dataType for field in actual}
    errors = []
    for field in expected:
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif _normalize_type_name(actual_types[field.name]) != _normalize_type_name(
            field.dataType
        ):
            errors.append(
                f"column {field.name} is {actual_types[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")


def _normalize_type_name(data_type: DataType) -> str:
    """Normalize ``timestamp_ntz`` to ``timestamp``, since the inferred type depends on the session config."""
    return data_type.simpleString().removesuffix("_ntz")


PAIRS = Feed(
    "fx_pairs",
    "series_id bigint, feed_code string, keyword string, lang string, base_cpi_code string, "
    "quote_cpi_code string, base_rate_code string, quote_rate_code string",
)
QUOTES = Feed(
    "fx_quotes",
    "quote_id bigint, series_id bigint, quoted_at timestamp_ntz, rate double, received_at timestamp_ntz",
    arrival="received_at",
)
OBSERVATIONS = Feed(
    "macro_observations",
    "obs_id bigint, code string, obs_time string, obs_value double, received_at timestamp_ntz",
    arrival="received_at",
)
ARTICLES = Feed(
    "news_articles",
    "article_id bigint, batch_id bigint, url string, title string, seendate string, site string, "
    "lang string, source_country string, received_at timestamp_ntz",
    arrival="received_at",
)
LEXICON = Feed("sentiment_lexicon", "token string, kind string, weight double")
IDIOMS = Feed("sentiment_idioms", "phrase string, weight double")
OPINIONS = Feed("opinion_articles", "article_id bigint, title string")
PANEL_LOADS = Feed(
    "stored_panel",
    "cell_id bigint, series_id bigint, obs_date date, indicator string, obs_value double, "
    "loaded_at timestamp_ntz",
    arrival="loaded_at",
)
SCORES = Feed(
    "holdout_scores",
    "score_id bigint, run_id bigint, obs_date date, label int, score double",
    arrival="obs_date",
)


@dataclass(frozen=True)
class Sources:
    """The five source tables used to build a feature panel."""

    pairs: DataFrame
    quotes: DataFrame
    articles: DataFrame
    lexicon: DataFrame
    observations: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Sources":
        feeds = (PAIRS, QUOTES, ARTICLES, LEXICON, OBSERVATIONS)
        return cls(
            *run_concurrently(spark, lambda feed: feed.read(spark, data_dir), feeds)
        )

    def received_before(self, cutoff: str) -> "Sources":
        """Filter quotes, articles and observations to those received before ``cutoff``."""
        return self._where(col("received_at") < timestamp_ntz_literal(cutoff))

    def received_since(self, cutoff: str) -> "Sources":
        """Filter quotes, articles and observations to those received at or after ``cutoff``."""
        return self._where(col("received_at") >= timestamp_ntz_literal(cutoff))

    def _where(self, condition: Column) -> "Sources":
        return replace(
            self,
            quotes=self.quotes.where(condition),
            articles=self.articles.where(condition),
            observations=self.observations.where(condition),
        )
