"""Helpers that the tests share."""

import datetime
import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shockframe.operators import skew
from shockframe.sources import feeds
from shockframe.sources.feeds import Feed

FEEDS = tuple(value for value in vars(feeds).values() if isinstance(value, Feed))


def get_sample_dir(scale: str) -> str:
    """The folder of the sample tables at a scale such as 'sf0.01'. Without sample tables the test is skipped."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def day(offset: int) -> datetime.date:
    """A date counted from Monday, 4 January 2021."""
    return datetime.date(2021, 1, 4) + datetime.timedelta(offset)


def collect_column(rows: DataFrame, name: str, order_by: str = "obs_date") -> list:
    return [row[name] for row in rows.orderBy(order_by).collect()]


def collect_sorted_tuples(rows: DataFrame) -> list[tuple]:
    """All rows in ascending order, nulls first."""
    return sorted(
        map(tuple, rows.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def to_daily_pandas(rows: DataFrame | pa.Table) -> pd.DataFrame:
    """Daily rows in pandas, indexed and ordered by series and date."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return (
        table.to_pandas()
        .set_index(["series_id", "obs_date"], verify_integrity=True)
        .sort_index()
    )


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """The AUC by comparing every positive with every negative."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def force_large_scale_code_paths(spark: SparkSession) -> Iterator[None]:
    """Make small inputs count as too large to broadcast, and their bigger groups as hot."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with patch.multiple(
            skew, BROADCAST_BYTES=-1, MIN_HOT_ROWS=3, MIN_HOT_SUBSCRIBERS=1
        ):
            yield
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def write_feeds(folder: Path, rows: Mapping[Feed, Sequence[Sequence]]) -> str:
    """Write a data folder; a feed without rows becomes an empty table."""
    for feed in FEEDS:
        schema = to_arrow_schema(feed.schema)
        records = [
            dict(zip(schema.names, row, strict=True)) for row in rows.get(feed, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{feed.name}.parquet"
        )
    return str(folder)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """The result of DuckDB SQL over the tables of a data folder."""
    with duckdb.connect() as database:
        for feed in (feed for feed in FEEDS if feed.name in sql):
            database.execute(
                f"CREATE TABLE {feed.name} AS SELECT * FROM '{data_dir}/{feed.name}.parquet'"
            )
        return database.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Equal names, types and rows in any order, with doubles compared up to ``tolerance``."""
    left, right = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert left.column_names == right.column_names
    assert left.num_rows == right.num_rows
    flat = [field for field in left.schema if not pa.types.is_list(field.type)]
    order = [
        (field.name, "ascending")
        for field in sorted(flat, key=lambda f: pa.types.is_floating(f.type))
    ]
    left, right = left.sort_by(order), right.sort_by(order)
    for name in left.column_names:
        ours = left[name].combine_chunks()
        theirs = right[name].combine_chunks()
        if pa.types.is_list(ours.type):
            assert ours.value_lengths().equals(theirs.value_lengths()), name
            ours, theirs = ours.flatten(), theirs.flatten()
        assert ours.type == theirs.type, name
        if pa.types.is_floating(ours.type):
            assert ours.is_null().equals(theirs.is_null()), name
            np.testing.assert_allclose(
                ours.drop_null(),
                theirs.drop_null(),
                tolerance,
                tolerance / 1000,
                err_msg=name,
            )
        else:
            assert ours.equals(theirs), name
