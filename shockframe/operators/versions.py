"""Deduplication and change detection for corrected, revised and duplicate records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, isnull, max_by, struct, when

from shockframe.operators.skew import fits_broadcast
from shockframe.workspace import materialize


def keep_latest(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    **aggregations: Column
) -> DataFrame:
    """Return the latest record per key, ordered by ``order_cols``, along with any ``aggregations``.

    Tied rows must be exact duplicates. This uses an aggregation rather than a window, so each task
    reduces a key to one row before the shuffle, regardless of how many versions it has.
    """
    value_cols = [
        name for name in rows.columns if name not in (*keys, *order_cols, *aggregations)
    ]
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    grouped = rows.groupBy(*keys)
    if len(order_cols) == 1:
        latest_exprs = [max_by(name, order_cols[0]).alias(name) for name in value_cols]
        latest_df = grouped.agg(
            F.max(order_cols[0]).alias(order_cols[0]), *latest_exprs, *agg_exprs
        )
    else:
        struct_df = grouped.agg(
            F.max(struct(*order_cols, *value_cols)).alias("_row"), *agg_exprs
        )
        latest_df = struct_df.select(*keys, "_row.*", *aggregations)
    return latest_df.select(*dict.fromkeys([*rows.columns, *aggregations]))


def split_by_key_overlap(
    rows: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into those that may match a key in ``changes`` and those that can't.

    For each value of the first key (e.g. series), rows are checked against the min/max of the second (e.g. date)
    in ``changes``. With no second key, or too many ranges to broadcast, all rows are treated as possible matches.
    """
    if len(keys) > 1:
        group_key, range_key = keys[:2]
        key_ranges = changes.groupBy(group_key).agg(
            F.min(range_key).alias("_low"), F.max(range_key).alias("_high")
        )
        if fits_broadcast(key_ranges):
            in_range = col(range_key).between(col("_low"), col("_high"))
            may_match = coalesce(in_range, isnull(group_key) | isnull(range_key))
            joined_df = rows.join(broadcast(key_ranges), group_key, "left")
            return joined_df.where(may_match).select(*rows.columns), joined_df.where(
                ~may_match
            ).select(*rows.columns)
    return rows, rows.limit(0)


def with_previous_value(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` to ``new_df`` with each row's ``value_col`` from ``old_df``, or null for new rows.

    Both inputs must have one row per key. ``value_col`` is compared first, so full rows are joined
    only within the key ranges that changed.
    """
    changes = new_df.select(*keys, value_col).join(
        old_df.select(*keys, value_col), [*keys, value_col], "left_anti"
    )
    candidate_df, unchanged_df = split_by_key_overlap(
        new_df, materialize(changes), keys
    )
    joined_df = candidate_df.join(
        old_df.select(*keys, col(value_col).alias(output_col)), list(keys), "left"
    )
    return joined_df.unionByName(unchanged_df.withColumn(output_col, col(value_col)))


def with_merge_action(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], compare_col: str
) -> DataFrame:
    """Add ``merge_action`` to ``new_df``: 'inserted', 'updated' or 'unchanged' relative to ``old_df``."""
    previous_value = col("_earlier")
    action = (
        when(previous_value.isNull(), "inserted")
        .when(previous_value != col(compare_col), "updated")
        .otherwise("unchanged")
    )
    joined_df = new_df.join(
        old_df.select(*keys, col(compare_col).alias("_earlier")), list(keys), "left"
    )
    return joined_df.withColumn("merge_action", action).drop("_earlier")
