"""Predefined corpus jobs. Each applies one operator to an entire table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad, octet_length

from shockframe.llm import (
    decontamination,
    html_text,
    packing,
    sharding,
    simhash,
    token_files,
    url_filter,
)
from shockframe.llm.corpus import DOC_ID, text_or_empty
from shockframe.llm.quality_classifier import QualityClassifier
from shockframe.llm.quality_rules import LikelihoodRatio, QualityRules
from shockframe.llm.tokens import Vocabulary, count_tokens
from shockframe.llm.url_filter import ALLOW, BLOCK
from shockframe.sources import files
from shockframe.workspace import scratch_path, create_small_df

URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
FOLDS, HELD_OUT_FOLD = 4, 2
NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
TOKENIZER_FILE = "word_bpe_49k.json"
FILE_END_ID = 2
PACKING_END_ID = 1
MIN_TASK_BYTES, USUAL_TASK_BYTES = 2**19, 2**22


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_and_repartition(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a text table, repartitioning it if it is too small to use all cores, since text processing is CPU-heavy."""
    n_bytes = files.get_total_bytes(spark, f"{data_dir}/{name}.parquet")
    cores = spark.sparkContext.defaultParallelism
    n_partitions = min(n_bytes // MIN_TASK_BYTES, cores)
    df = read_table(spark, data_dir, name)
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and n_bytes < cores * USUAL_TASK_BYTES
        else df
    )


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the word-level BPE tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        word_wise=True,
    )


def is_held_out() -> Column:
    """Return true for the holdout fold, a deterministic quarter of ids whose labels are excluded from training."""
    return (crc32(col(DOC_ID).cast("string").cast("binary")) % FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )


def fit_classifier(docs: DataFrame, data_dir: str) -> QualityClassifier:
    """Train a classifier on ``docs`` using the quality labels in ``data_dir``, excluding the holdout fold."""
    labels = read_table(docs.sparkSession, data_dir, "labels").where(~is_held_out())
    return QualityClassifier.fit(
        docs, labels.select(DOC_ID, col("quality").alias("label"))
    )


def fit_rules(docs: DataFrame, data_dir: str) -> QualityRules:
    """Fit quality rules on ``docs``, using the documents labeled high quality in ``data_dir`` as the trusted set."""
    trusted = read_table(docs.sparkSession, data_dir, "labels").where(
        col("quality") == 1
    )
    return QualityRules(LikelihoodRatio.fit(docs, trusted))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, even with word substitutions, and count overlapping words."""
    flagged = decontamination.flag_contaminated(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return flagged.select(DOC_ID, "contaminated", "n_overlap_words", "item_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in ``URL_RULES``, and allow/block verdict."""
    rules = create_small_df(spark, URL_RULES, url_filter.RULES_DDL)
    verdicts = url_filter.apply_url_rules(read_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and prediction (threshold 0.7). ``held_out`` marks evaluation rows."""
    docs = _read_texts(spark, data_dir)
    scored = fit_classifier(docs, data_dir).score(docs)
    return scored.select(DOC_ID, is_held_out().alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the lowest id in its connected component (Hamming distance <= 4)."""
    hex_hash = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return simhash.find_near_duplicates(_read_texts(spark, data_dir)).select(
        DOC_ID, hex_hash, "component_id"
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to Arrow token files, then read back each document's offset, token count and checksum."""
    path = destination or scratch_path(spark, "tokens")
    token_files.write_token_files(
        _read_texts(spark, data_dir),
        path,
        load_word_vocabulary(tokenizer_dir),
        FILE_END_ID,
    )
    stored = token_files.read_token_files(spark, path)
    return stored.select(
        DOC_ID,
        "start",
        count_tokens(stored.ids).alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def document_shards(
    spark: SparkSession, data_dir: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Return each document's size, checksum, shard and slot, plus its shard after resharding to ``shards + 1``."""
    content = text_or_empty().cast("binary")
    records = _read_texts(spark, data_dir).select(
        DOC_ID,
        (octet_length(content).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = sharding.assign_shards(records, shards, order_by=[DOC_ID])
    return sharded.withColumn("grown_shard", sharding.shard_for_key(DOC_ID, shards + 1))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's visible text, preserving paragraph, list and table structure."""
    return html_text.extract_text(
        read_and_repartition(spark, data_dir, "pages")
    ).select("page_id", "url", "text")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into sequences of at most 4,096 tokens and return each chunk's checksum and position."""
    chunks = packing.chunk_documents(
        _read_texts(spark, data_dir),
        load_word_vocabulary(tokenizer_dir),
        PACKING_END_ID,
    )
    return packing.pack_sequences(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, similarity to the documents labeled high quality, and ``kept`` flag."""
    docs = _read_texts(spark, data_dir)
    return fit_rules(docs, data_dir).judge(docs).drop("text")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_and_repartition(spark, data_dir, "documents").select(DOC_ID, "text")
