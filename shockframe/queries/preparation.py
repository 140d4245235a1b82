"""Model preprocessing queries on the stored panel: imputation, train/test splits, scaling, PCA and clustering."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shockframe.columns import BASE_FEATURES, DATE, DAY_KEY, MODEL_FEATURES
from shockframe.ml.components import Components
from shockframe.ml.latent import LatentModel, with_cluster_distance
from shockframe.ml.scaling import Scaler
from shockframe.ml.training import class_balance
from shockframe.operators.drift import compute_drift
from shockframe.operators.profile import count_nulls
from shockframe.operators.quantiles import approx_medians, exact_medians, impute
from shockframe.operators.splits import split_by_time
from shockframe.plans import cells, prices
from shockframe.plans.study import explained_variance
from shockframe.queries.prices import read_closes
from shockframe.sources.feeds import PANEL_LOADS
from shockframe.sources.store import Table
from shockframe.workspace import materialize, scratch_path, create_small_df


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled rows with the 20 features and the integer label. Missing features are null."""
    return cells.get_labelled_rows(PANEL_LOADS.read(spark, data_dir))


def component_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PCA inputs: rows with no null base features (numeric columns other than the keys and label)."""
    return cells.get_complete_rows(PANEL_LOADS.read(spark, data_dir))


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the labelled rows with each feature's exact median over all labelled rows."""
    df = materialize(model_inputs(spark, data_dir))
    return impute(df, exact_medians(df, MODEL_FEATURES))


def median_impute_approx(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write the labelled rows imputed with approximate medians, and return a per-feature imputation report."""
    df = materialize(model_inputs(spark, data_dir))
    medians = approx_medians(df, MODEL_FEATURES)
    Table(spark, destination or scratch_path(spark, "imputed")).replace(
        impute(df, medians)
    )
    report = [
        (
            name,
            n_rows - n_missing,
            n_missing if name in medians else 0,
            medians.get(name),
        )
        for name, n_rows, n_missing in count_nulls(df, MODEL_FEATURES).collect()
    ]
    return create_small_df(
        spark,
        report,
        "feature string, n_values bigint, n_filled bigint, fill_value double",
    )


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled rows by date into train (roughly the earliest 80%) and test sets."""
    return split_by_time(
        materialize(
            cells.get_labelled_rows(PANEL_LOADS.read(spark, data_dir), features=[])
        )
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the train and test periods, without imputation."""
    return compute_drift(
        split_by_time(materialize(model_inputs(spark, data_dir))), MODEL_FEATURES
    )


def purged_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the closes by date, marking training rows as 'gap' if their label horizon overlaps the test period."""
    return split_by_time(
        materialize(read_closes(spark, data_dir).select(*DAY_KEY)),
        lookahead=prices.HORIZON,
    )


def class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positive class weight that balances shock and non-shock days in the training set."""
    train_df = chronological_split(spark, data_dir).where(col("subset") == "train")
    return train_df.agg(F.max(DATE).alias("last_train_date"), *class_balance())


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the ten base features to z-scores across all series."""
    df = materialize(component_inputs(spark, data_dir))
    return Scaler.fit(df, BASE_FEATURES).transform(df)


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the base features to show the redundancy that PCA removes."""
    df = materialize(component_inputs(spark, data_dir))
    scaler = Scaler.fit(df, sorted(BASE_FEATURES))
    corr_matrix = scaler.correlations(df)
    stddevs = scaler.deviations
    pairs = [
        (
            feature_a,
            feature_b,
            scaler.n_rows,
            corr_matrix[i, j] if stddevs[i] and stddevs[j] else None,
        )
        for (i, feature_a), (j, feature_b) in combinations(enumerate(scaler.columns), 2)
    ]
    return create_small_df(
        spark,
        pairs,
        "feature_a string, feature_b string, n_rows bigint, correlation double",
    )


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the explained variance of each principal component and which ones are needed to exceed 90%."""
    return explained_variance(
        spark,
        Components.fit(materialize(component_inputs(spark, data_dir)), BASE_FEATURES),
    )


def features_with_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten base features with their principal component scores."""
    df = materialize(component_inputs(spark, data_dir))
    pca = Components.fit(df, BASE_FEATURES)
    return pca.project(df).select(*df.columns, pca.packed())


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit PCA on the training set only and project all rows. Return no rows if the training set has zero variance."""
    df = split_by_time(materialize(component_inputs(spark, data_dir)))
    pca = Components.fit(df.where(df.subset == "train"), BASE_FEATURES)
    projected_df = pca.project(df if pca.names else df.limit(0))
    return projected_df.select(*DAY_KEY, "subset", pca.packed())


def kmeans_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means on the PCA scores and return each row's cluster (market regime) and distance to the cluster mean."""
    df = materialize(component_inputs(spark, data_dir))
    latent_model = LatentModel.fit(df)
    clustered_df = with_cluster_distance(
        latent_model.transform(df), latent_model.components.names
    )
    return clustered_df.select(*DAY_KEY, "cluster", "distance")
