"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. Filtering
stages preserve the input schema and do not modify retained rows. Null text is treated as empty, rows with
null or duplicate ids are processed normally, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from shockframe.llm import decontamination, packing, queries, simhash
from shockframe.workspace import materialize


def filter_by_quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train a classifier on the labels in ``data_dir`` and drop documents scoring below 0.7. No-op without labels."""
    return queries.fit_classifier(docs, data_dir).keep_accepted(docs)


def filter_by_quality_rules(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that are short, repetitive, or dissimilar to those labelled high quality."""
    return queries.fit_rules(docs, data_dir).keep_accepted(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return simhash.drop_near_duplicates(docs)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``data_dir``."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, data_dir, "benchmark")
    )


def pack_into_sequences(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Return each document chunk with its token ids and its position in a sequence of at most 4,096 tokens."""
    return packing.pack_sequences(
        packing.chunk_documents(
            docs, queries.load_word_vocabulary(), queries.PACKING_END_ID
        )
    )


STAGES = [
    ("quality_classifier", filter_by_quality_classifier),
    ("quality_rules", filter_by_quality_rules),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate_documents),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = queries.read_and_repartition(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
