"""Document table columns and helpers for joining computed attributes back to documents.

A document table has ``doc_id``, ``text`` and any other columns. Operators compute attributes on narrow
rows identified by the *document key*: the id and a hash of the text. This makes null and duplicate ids
safe, and the text itself is shuffled only if the attributes are too large to broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from shockframe.llm.expressions import unique_column_name
from shockframe.operators.skew import broadcast_if_small

DOC_ID = "doc_id"
TEXT = "text"
TEXT_HASH = "text_hash"
DOC_KEY = (DOC_ID, TEXT_HASH)


def text_or_empty() -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(TEXT), lit(""))


def doc_key_columns() -> list[Column]:
    """Return expressions that compute the ``DOC_KEY`` columns of a document table."""
    return [col(DOC_ID).cast("long").alias(DOC_ID), xxhash64(TEXT).alias(TEXT_HASH)]


def with_doc_attributes(docs: DataFrame, attributes_df: DataFrame) -> DataFrame:
    """Left join ``attributes_df`` on the document key. Its non-key columns replace any of the same name."""
    attribute_columns = [name for name in attributes_df.columns if name not in DOC_KEY]
    return _join_on_doc_key(docs.drop(*attribute_columns), attributes_df, "left")


def semi_join_docs(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose key is in ``keys_df``."""
    return _join_on_doc_key(docs, keys_df.select(*DOC_KEY), "left_semi")


def anti_join_docs(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose key is not in ``keys_df``."""
    return _join_on_doc_key(docs, keys_df.select(*DOC_KEY), "left_anti")


def _join_on_doc_key(docs: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Join to ``lookup_df``, which must have one row per document key. It is read twice, so materialize it first."""
    left_hash, right_id, right_hash = (
        unique_column_name(docs, name)
        for name in ("own_hash", "other_id", "other_hash")
    )
    right_df = broadcast_if_small(
        lookup_df.withColumnsRenamed({DOC_ID: right_id, TEXT_HASH: right_hash})
    )
    condition = col(DOC_ID).eqNullSafe(col(right_id)) & (
        col(left_hash) == col(right_hash)
    )
    return (
        docs.withColumn(left_hash, xxhash64(TEXT))
        .join(right_df, condition, how)
        .drop(left_hash, right_id, right_hash)
    )
