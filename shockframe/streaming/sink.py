"""Write streaming micro-batches to a table with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shockframe.sources.store import Table


def build_foreach_batch_writer(
    stream_df: DataFrame, table: Table, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` for each micro-batch; the caller sets a trigger and starts it.

    The checkpoint is stored under the table path, so the two are retained or lost together. Spark
    retries interrupted batches, so ``process_batch`` must be idempotent.
    """
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{table.path}/_stream")


def merge_batch_idempotently(
    table: Table,
    batch_id: int,
    incoming_df: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Merge a batch of additive aggregates, skipping it if the latest commit shows it was already applied."""
    if batch_id > table.notes().get("batch_id", -1):
        table.merge(incoming_df, merge_fn, notes={"batch_id": batch_id})
