"""Score panel rows from a stream of cells, and monitor predictions from a stream of outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter

from shockframe.columns import CELL_KEY, DATE, DAY_KEY, MODEL_FEATURES
from shockframe.functions.dates import period_start
from shockframe.functions.metrics import predict_label
from shockframe.ml.classifier import ShockModel
from shockframe.operators.ranking import confusion, filter_evaluable_rows
from shockframe.plans import cells
from shockframe.sources.store import Table, partition_by_month
from shockframe.streaming.sink import build_foreach_batch_writer
from shockframe.workspace import cached

DEFAULT_THRESHOLD = 0.5


def maintain_shock_scores(
    loads: DataFrame, destination: str, model: ShockModel
) -> DataStreamWriter:
    """Score each series and day, rescoring whenever one of its cells arrives or is restated."""
    scores_table = Table(loads.sparkSession, destination, deltas=True)
    cells_table = Table(
        loads.sparkSession, f"{destination}/cells", CELL_KEY, deltas=True
    )
    n_missing = expr(" + ".join(f"int({name} IS NULL)" for name in MODEL_FEATURES))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        incoming_df = cells.filter_valid_cells(batch_df)
        cells_table.merge(incoming_df, cells.merge_cells)
        with cached(incoming_df.select(*DAY_KEY).distinct()) as day_keys_df:
            affected_cells_df = cells_table.read(
                cells_table.partitions_of(day_keys_df)
            ).join(day_keys_df, list(DAY_KEY), "left_semi")
            features_df = cells.pivot_cells(
                affected_cells_df, MODEL_FEATURES
            ).withColumn("n_missing", n_missing)
            scores_table.upsert(
                model.score(features_df).select(*DAY_KEY, "n_missing", "probability")
            )

    return build_foreach_batch_writer(loads, scores_table, process_batch)


def maintain_weekly_metrics(
    outcomes: DataFrame, destination: str, cut_off: float = DEFAULT_THRESHOLD
) -> DataStreamWriter:
    """Maintain the weekly confusion matrix and derived metrics for each model run.

    Four counters per run and week are small enough for Spark's built-in state store.
    """
    metrics_table = Table(
        outcomes.sparkSession,
        destination,
        ["run_id", "week_start"],
        partition_by_month("week_start"),
        deltas=True,
    )
    week_start = period_start(col(DATE), "week").alias("week_start")
    metrics_df = confusion(
        filter_evaluable_rows(outcomes),
        ["run_id", week_start],
        predict_label(col("score"), cut_off),
    )
    return build_foreach_batch_writer(
        metrics_df, metrics_table, lambda batch_df, _: metrics_table.upsert(batch_df)
    )
