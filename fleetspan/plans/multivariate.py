"""Correlation analysis, PCA and clustering of the saved profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetspan.jobs.report import read_component_statistics, write_component_statistics
from fleetspan.models.cluster_model import CENTER_COLUMNS, ClusterModel
from fleetspan.operators import clusters, features
from fleetspan.plans.sql_parts import FEATURES_CTE
from fleetspan.runtime import new_scratch_path
from fleetspan.sources.profile_csv import parse_profile_lines
from fleetspan.sources.tables import read_table

_STANDARDIZED = f"""{FEATURES_CTE},
standardized AS (
    SELECT *,
        coalesce((active_span_days - avg(active_span_days) OVER ())
            / nullif(stddev_pop(active_span_days) OVER (), 0), 0) AS z_span,
        coalesce((utilization_pct - avg(utilization_pct) OVER ())
            / nullif(stddev_pop(utilization_pct) OVER (), 0), 0) AS z_utilization,
        coalesce((start_day_offset - avg(start_day_offset) OVER ())
            / nullif(stddev_pop(start_day_offset) OVER (), 0), 0) AS z_offset
    FROM features
)"""


def _load_feature_space(spark: SparkSession, data_dir: str) -> features.FeatureSpace:
    return features.build_feature_space(read_table(spark, data_dir, "saved_profiles"))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifespan, utilization and start day offset for machines with no missing features."""
    return _load_feature_space(spark, data_dir).rows


FEATURE_MATRIX_SQL = f"WITH {FEATURES_CTE} SELECT * FROM features"


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature matrix with a z-score column for each feature."""
    return features.standardize(_load_feature_space(spark, data_dir))


STANDARDIZE_FEATURES_SQL = f"WITH {_STANDARDIZED} SELECT * FROM standardized"


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations between the three features."""
    return features.compute_correlations(_load_feature_space(spark, data_dir))


FEATURE_CORRELATIONS_SQL = f"""WITH {FEATURES_CTE},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY v)
                  + (count(*) OVER (PARTITION BY feature, v) - 1) / 2 AS mean_rank,
           list_position(['active_span_days', 'utilization_pct', 'start_day_offset'], feature) AS i
    FROM (UNPIVOT features ON COLUMNS(* EXCLUDE (node_id)) INTO NAME feature VALUE v)
)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS machines,
       if(min(a.v) < max(a.v) AND min(b.v) < max(b.v), corr(a.v, b.v), NULL) AS pearson,
       if(pearson IS NULL, NULL, corr(a.mean_rank, b.mean_rank)) AS spearman
FROM ranked a JOIN ranked b ON a.node_id = b.node_id AND a.i < b.i GROUP BY a.feature, b.feature"""


def profile_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect machines that are multivariate outliers within the fleet."""
    return features.detect_outliers(_load_feature_space(spark, data_dir))


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eigenvalue and explained variance of each principal component."""
    return (
        features.build_component_table(_load_feature_space(spark, data_dir))
        .drop("feature", "loading")
        .distinct()
    )


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's loading on each principal component."""
    components_df = features.build_component_table(_load_feature_space(spark, data_dir))
    return components_df.select("component", "feature", "loading")


def component_statistics_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write PCA eigenvalues, explained variance and feature loadings to CSV and read them back."""
    csv_path = f"{new_scratch_path(spark, 'components')}/statistics.csv"
    write_component_statistics(read_table(spark, data_dir, "saved_profiles"), csv_path)
    return read_component_statistics(spark, csv_path)


def pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each machine onto the first two principal components."""
    return features.compute_pca_scores(_load_feature_space(spark, data_dir))


def biplot_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loading vectors for the PCA biplot."""
    return features.biplot_vectors(_load_feature_space(spark, data_dir))


def biplot_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PCA biplot points with their cluster labels."""
    return clusters.biplot_points(_load_feature_space(spark, data_dir))


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster machines by their standardized features using k-means with k=3."""
    return clusters.machine_clusters(_load_feature_space(spark, data_dir))


def kmeans_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare k-means models for k from 2 to 8."""
    return clusters.compare_cluster_counts(_load_feature_space(spark, data_dir))


def assign_new_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign newly exported profiles to clusters using a persisted model fit on saved profiles."""
    model_path = new_scratch_path(spark, "cluster-model")
    ClusterModel.fit(read_table(spark, data_dir, "saved_profiles")).save(
        spark, model_path
    )
    new_profiles_df = parse_profile_lines(read_table(spark, data_dir, "profile_lines"))
    assigned_df = ClusterModel.load(spark, model_path).assign(
        new_profiles_df.dropna(subset="node_id")
    )
    return assigned_df.select(
        "line_id", "node_id", *features.Z_SCORE_COLUMNS, "cluster", *CENTER_COLUMNS
    )
