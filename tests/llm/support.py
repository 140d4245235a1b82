"""Shared helpers for the corpus tests. All texts, pages and chat turns in these tests are synthetic."""

import random
import re
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shockframe.workspace import create_small_df
from tests.support import get_physical_plan

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qui rö su ta".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# Nulls, empty and very long texts, special characters, duplicate rows and IDs, and boundary-value IDs.
EDGE_CASE_DOCUMENTS = [
    (1001, None),
    (1002, ""),
    (1003, " \t\r\n\x0b\x0c"),
    (1004, "word"),
    (
        1005,
        "ÉCOLE école\u00a0İstanbul ΣΊΣΥΦΟΣ 日本語 🙂🙂 e\u0301 \u0301x \x00 \x1c\x85 <|endoftext|> it's 2024!!",
    ),
    (1006, generate_text(6, 70_000)),
    (1007, "x" * 3000),
    (1008, generate_text(8, 60)),
    (1008, generate_text(8, 60)),
    (1009, generate_text(9, 60)),
    (1009, generate_text(10, 60)),
    (None, generate_text(11, 60)),
    (None, None),
    (-(2**63), generate_text(12, 60)),
    (2**63 - 1, generate_text(13, 60)),
]


def create_documents_df(
    spark: SparkSession,
    rows: Sequence[tuple[int | None, str | None]],
    *extra_columns: str,
) -> DataFrame:
    """Create a documents DataFrame with a constant column for each name in ``extra_columns``."""
    docs_df = create_small_df(spark, rows, "doc_id bigint, text string").repartition(3)
    return docs_df.selectExpr("*", *(f"'extra' AS `{name}`" for name in extra_columns))


def sort_rows(rows: Sequence[Sequence]) -> list[tuple]:
    """Return rows as tuples, sorted in the same order as ``tests.support.collect_sorted_tuples``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def write_corpus(folder: Path, **rows_by_table: Sequence[Sequence]) -> str:
    """Write the corpus tables to ``folder``. Short rows are padded with nulls, and omitted tables are written empty."""
    for name, ddl in TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(df))
