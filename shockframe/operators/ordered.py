"""Window computations that scale to large or skewed groups.

Spark processes each window partition in one task. That works for a daily series, whose size is bounded
by its date range, but not for ticks or scores. These operators split oversized groups into range
buckets, apply a window per bucket, and use a small amount of cross-bucket data to keep results exact.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from shockframe.operators.skew import find_hot_keys, key_hash
from shockframe.workspace import materialize

RANGE_BUCKET = "_piece"
SAMPLES_PER_BUCKET = 50


@dataclass(frozen=True)
class Pieces:
    """Range bucketing spec for hot keys. ``position`` is a numeric column that increases with row order.

    The boundaries in ``cuts`` affect only load balancing, not results. If ``hot`` is empty, no group
    is split, which is appropriate when groups are known to be small.
    """

    keys: Sequence[str]
    position: Column
    hot: Sequence[int] = ()
    cuts: Sequence[float] = ()

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str], position: Column) -> "Pieces":
        """Detect hot keys and choose bucket boundaries from sampled quantiles, like a range partitioner."""
        hot_keys = find_hot_keys(df, keys)
        if not hot_keys:
            return cls(keys, position)
        n_buckets = 2 * sum(stats.parts for stats in hot_keys.values())
        fraction = min(
            SAMPLES_PER_BUCKET
            * n_buckets
            / sum(stats.rows for stats in hot_keys.values()),
            1.0,
        )
        sample = (
            df.where(key_hash(keys).isin(*hot_keys))
            .sample(fraction, seed=0)
            .select(position)
            .toArrow()
        )
        boundaries = np.quantile(
            sample[0], np.arange(1, n_buckets) / n_buckets, method="lower"
        )
        return cls(keys, position, list(hot_keys), np.unique(boundaries).tolist())

    @property
    def is_hot(self) -> Column:
        return key_hash(self.keys).isin(list(self.hot))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's range bucket ID. Groups that aren't hot stay in a single bucket."""
        bucketizer = Bucketizer(
            splits=[-math.inf, *self.cuts, math.inf],
            inputCol="_position",
            outputCol=RANGE_BUCKET,
        )
        positioned_df = df.withColumn(
            "_position", when(self.is_hot, self.position).otherwise(0.0)
        )
        return bucketizer.transform(positioned_df).select(
            *df.columns, col(RANGE_BUCKET).cast("int")
        )


def with_running_totals(
    df: DataFrame, buckets: Pieces, columns: Sequence[str]
) -> DataFrame:
    """Add the inclusive running total ``<column>_so_far`` and the group total ``<column>_total``.

    Positions must be distinct within a group.
    """
    if not buckets.hot:
        return _with_window_sums(
            df, Window.partitionBy(*buckets.keys).orderBy(buckets.position), columns
        )
    bucket_keys = ["_group", RANGE_BUCKET]
    # Wrap the keys in a struct to make the join null-safe.
    bucketed_df = buckets.assign(df).withColumn("_group", struct(lit(0), *buckets.keys))
    bucket_totals = (
        bucketed_df.where(buckets.is_hot)
        .groupBy(*bucket_keys)
        .agg(*(F.sum(c).alias(c) for c in columns))
    )
    offsets = _with_window_sums(
        bucket_totals, Window.partitionBy("_group").orderBy(RANGE_BUCKET), columns
    ).selectExpr(
        *bucket_keys,
        *(f"{c}_so_far - {c} AS {c}_before" for c in columns),
        *(f"{c}_total - {c} AS {c}_elsewhere" for c in columns),
    )
    local_sums = _with_window_sums(
        bucketed_df, Window.partitionBy(*bucket_keys).orderBy(buckets.position), columns
    )
    return local_sums.join(offsets, bucket_keys, "left").selectExpr(
        *df.columns,
        *(f"{c}_so_far + coalesce({c}_before, 0) AS {c}_so_far" for c in columns),
        *(f"{c}_total + coalesce({c}_elsewhere, 0) AS {c}_total" for c in columns),
    )


def _with_window_sums(
    df: DataFrame, window: WindowSpec, columns: Sequence[str]
) -> DataFrame:
    frames = {
        "so_far": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return df.withColumns(
        {
            f"{c}_{suffix}": F.sum(c).over(frame)
            for suffix, frame in frames.items()
            for c in columns
        }
    )


def with_bounded_window(
    df: DataFrame,
    buckets: Pieces,
    order_by: Column,
    compute: Callable[[DataFrame, WindowSpec], DataFrame],
    behind: int,
    ahead: int,
) -> DataFrame:
    """Apply ``compute`` to add window columns using up to ``behind`` preceding and ``ahead`` following rows.

    Most window frames fit within one bucket. Rows near a bucket boundary are computed in a
    second window containing only the leading and trailing rows of each bucket.
    """
    group_window = Window.partitionBy(*buckets.keys).orderBy(order_by)
    if not buckets.hot:
        return compute(df, group_window)
    bucket_window = Window.partitionBy(*buckets.keys, RANGE_BUCKET).orderBy(order_by)
    bucket_size = count("*").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    numbered_df = buckets.assign(df).withColumns(
        {"_place": row_number().over(bucket_window), "_size": bucket_size}
    )

    def is_near_boundary(head: int, tail: int) -> Column:
        return buckets.is_hot & expr(f"_place <= {head} OR _place > _size - {tail}")

    context_df = numbered_df.where(is_near_boundary(behind + ahead, behind + ahead))
    interior_df = compute(numbered_df, bucket_window).where(
        ~is_near_boundary(behind, ahead)
    )
    boundary_df = compute(context_df, group_window).where(
        is_near_boundary(behind, ahead)
    )
    return interior_df.unionByName(boundary_df).drop(RANGE_BUCKET, "_place", "_size")


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based global row number, ``place``, using a distributed sort. Sort keys must be unique."""
    id_cols = {RANGE_BUCKET: spark_partition_id(), "_id": monotonically_increasing_id()}
    sorted_df = materialize(df.orderBy(*order_by).withColumns(id_cols))
    sizes = sorted_df.groupBy(RANGE_BUCKET).agg(
        count("*").alias("size"), F.max("_id").alias("last_id")
    )
    offsets = sizes.select(
        RANGE_BUCKET,
        (F.sum("size").over(Window.orderBy(RANGE_BUCKET)) - sizes.last_id).alias(
            "_shift"
        ),
    )
    return sorted_df.join(offsets, RANGE_BUCKET).selectExpr(
        *df.columns, "_id + _shift AS place"
    )
