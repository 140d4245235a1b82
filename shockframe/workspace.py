"""Shared scratch storage for intermediate results that must survive executor loss."""

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shockframe.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8
MIN_TASK_ROWS, MAX_TASK_ROWS = 20_000, 500_000

Item = TypeVar("Item")
Result = TypeVar("Result")

_settings_lock = threading.RLock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="shockframe-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory. Its contents are deleted on application exit."""
    return f"{files.make_temporary_folder(spark, get_shared_folder(spark))}/{purpose}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    This truncates the lineage. Unlike a cache, the table survives executor loss, and downstream
    plans get column pruning and size statistics.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_bucketed(rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Like ``materialize``, but expose the partitioning of ``repartition(num_buckets, key)`` to downstream plans.

    ``rows`` should already be partitioned that way; otherwise each task writes a file for every bucket.
    """
    spark = rows.sparkSession
    table_name = f"shockframe_{uuid.uuid4().hex}"
    if num_buckets > int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")):
        return materialize(rows)
    rows.write.bucketBy(num_buckets, key).saveAsTable(
        table_name, "parquet", path=scratch_path(spark, "rows")
    )
    try:
        # A union loses bucketing information for columns still qualified by a table name.
        return spark.table(table_name).toDF(*rows.columns)
    finally:
        # Drops only the catalog entry: the table is external, and the returned plan has already resolved its files.
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block, unless it is already cached."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def override_session_conf(
    spark: SparkSession, name: str, value: int | str
) -> Iterator[None]:
    """Override a session config for the ``with`` block. A lock stops threads from reverting each other's overrides."""
    with _settings_lock:
        previous_value = spark.conf.get(name, None)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Estimate a partition count for ``n_rows`` that uses the available cores, with at most about ``MAX_TASK_ROWS`` each.

    Spark sizes tasks by shuffle bytes, which is too coarse when narrow rows are later widened or exploded.
    """
    parallelism = min(n_rows // MIN_TASK_ROWS, spark.sparkContext.defaultParallelism)
    return max(math.ceil(n_rows / MAX_TASK_ROWS), parallelism, 2)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from Python tuples via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def memoize(func: Callable[[Hashable], Result]) -> Callable[[Hashable], Result]:
    """Return a thread-safe memoized ``func``. Concurrent calls with the same key wait for a single computation."""
    cached_func, locks = cache(func), {}

    def wrapper(key: Hashable) -> Result:
        with locks.setdefault(key, threading.Lock()):
            return cached_func(key)

    return wrapper


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
