"""Read a long-format panel, deduplicate its cells, pivot it for the model and audit it before training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    bit_get,
    bit_or,
    bool_or,
    col,
    count,
    count_if,
    lit,
    when,
)
from pyspark.sql.types import StructType

from shockframe.columns import (
    BASE_FEATURES,
    CELL_KEY,
    DATE,
    DAY_KEY,
    INDICATOR,
    MODEL_FEATURES,
    PANEL_INDICATORS,
    SERIES,
    TARGET,
    VALUE,
)
from shockframe.functions.numbers import binary_label, finite_or_null, is_finite
from shockframe.operators.reshape import numeric_columns, to_wide
from shockframe.operators.versions import keep_latest
from shockframe.sources import jdbc
from shockframe.sources.feeds import check_schema
from shockframe.sources.store import Table

VERSION = "cell_id"
CELL_DDL = f"{SERIES} bigint, {DATE} date, {INDICATOR} string, {VALUE} double"


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read the panel at ``path``, either a table written by this library or plain Parquet files of panel loads."""
    table = Table(spark, path)
    panel = table.read() if table.exists() else spark.read.parquet(path)
    check_schema(path, panel.schema, StructType.fromDDL(CELL_DDL))
    return panel


def publish_panel(panel: DataFrame, database: jdbc.Database, table_name: str) -> None:
    """Overwrite a SQL table with the latest version of each panel cell."""
    jdbc.replace_table(
        get_latest_cells(panel).select(*CELL_KEY, VALUE), database, table_name
    )


def read_sql_panel(
    spark: SparkSession, database: jdbc.Database, table_name: str
) -> DataFrame:
    """Read a full panel from a SQL table, dropping empty rows."""
    panel = jdbc.read_table(
        spark,
        database,
        table_name,
        StructType.fromDDL(CELL_DDL),
        split_by=[VERSION, DATE],
    )
    return panel.withColumn(VALUE, finite_or_null(col(VALUE))).dropna(
        "all", subset=[*CELL_KEY, VALUE]
    )


def filter_valid_cells(panel: DataFrame) -> DataFrame:
    """Keep rows with non-null keys and a finite value, so invalid rows never overwrite an earlier value."""
    columns = [name for name in (*CELL_KEY, VALUE, VERSION) if name in panel.columns]
    keys_not_null = " AND ".join(f"{name} IS NOT NULL" for name in CELL_KEY)
    return panel.where(keys_not_null).where(is_finite(col(VALUE))).select(*columns)


def get_latest_cells(panel: DataFrame) -> DataFrame:
    """Return the latest valid version of each cell. A panel without ``cell_id`` is assumed to have unique keys."""
    cells = filter_valid_cells(panel)
    return (
        keep_latest(cells, CELL_KEY, [VERSION]) if VERSION in cells.columns else cells
    )


def merge_cells(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge stored and incoming cells, keeping the latest version of each. The merge is idempotent."""
    return keep_latest(stored.unionByName(incoming), CELL_KEY, [VERSION])


def pivot_cells(panel: DataFrame, indicators: Sequence[str]) -> DataFrame:
    """Pivot the latest values to one column per indicator and one row per series and date with any valid cell."""
    return to_wide(
        filter_valid_cells(panel),
        DAY_KEY,
        indicators,
        VERSION if VERSION in panel.columns else None,
    )


def build_wide_table(
    panel: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Build the model's wide table of ``features`` and ``target`` (null unless 0 or 1). Nulls are not filled."""
    return pivot_cells(panel, [*features, TARGET]).withColumn(
        TARGET, binary_label(col(TARGET))
    )


def get_labelled_rows(
    panel: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Return the rows of the wide table with a non-null label."""
    model_cells = panel.where(col(INDICATOR).isin(*features, TARGET))
    return build_wide_table(model_cells, features).where(col(TARGET).isNotNull())


def get_complete_rows(
    panel: DataFrame, features: Sequence[str] = BASE_FEATURES
) -> DataFrame:
    """Return the wide table's keys and numeric features, excluding the label and any rows with nulls."""
    wide_df = build_wide_table(
        panel.where(col(INDICATOR).isin(*features, TARGET)), features
    )
    return wide_df.select(
        *DAY_KEY, *numeric_columns(wide_df, exclude=(*DAY_KEY, TARGET))
    ).dropna()


def audit_series(panel: DataFrame) -> DataFrame:
    """Report each series' total, labelled and complete days, unknown and restated cells, and missing features."""
    features = lit(sorted(MODEL_FEATURES))
    indicator = col(INDICATOR)
    cells = keep_latest(
        filter_valid_cells(panel),
        CELL_KEY,
        [VERSION],
        restated=F.min(VALUE) < F.max(VALUE),
    )
    # Track feature presence in a bitmask, so it can be aggregated by day or series without collecting names.
    feature_position = array_position(features, indicator)
    daily_stats = cells.groupBy(*DAY_KEY).agg(
        bool_or((indicator == TARGET) & col(VALUE).isin(0, 1)).alias("labelled"),
        bit_or(
            when(
                feature_position > 0, F.pow(2, feature_position - 1).cast("long")
            ).otherwise(0)
        ).alias("present"),
        count_if(~indicator.isin(*PANEL_INDICATORS)).alias("unknown"),
        count_if("restated").alias("restated"),
    )
    return daily_stats.groupBy(SERIES).agg(
        count("*").alias("n_days"),
        count_if("labelled").alias("n_labelled"),
        count_if(
            daily_stats.labelled & (bit_count("present") == len(MODEL_FEATURES))
        ).alias("n_complete"),
        F.sum("unknown").alias("n_unknown"),
        F.sum("restated").alias("n_restated"),
        F.filter(
            features, lambda _, index: bit_get(bit_or("present"), index) == 0
        ).alias("missing_features"),
    )
