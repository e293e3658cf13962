"""Multivariate analysis of three machine features: lifespan, utilization and start day."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, inline, lit, struct

from fleetspan.functions.rows import explode_records
from fleetspan.operators.enrichment import with_start_offset, with_utilization
from fleetspan.runtime import create_local_df
from fleetspan.stats.moments import Moments, compute_moments
from fleetspan.stats.regression import correlation_agg
from fleetspan.stats.running import with_mean_ranks

FEATURE_COLUMNS = ("active_span_days", "utilization_pct", "start_day_offset")
Z_SCORE_COLUMNS = ("z_span", "z_utilization", "z_offset")
PCA_SCORE_COLUMNS = ("pc1", "pc2")

MIN_MACHINES = 5

# The 99th percentile of the chi-squared distribution with three degrees of freedom.
OUTLIER_THRESHOLD = 11.345

# Maximum biplot arrow length, as a fraction of the largest absolute PCA score.
BIPLOT_ARROW_SCALE = 0.8


@dataclass(frozen=True)
class FeatureSpace:
    """Feature rows and their moments, for machines with all three features non-null.

    With fewer than ``MIN_MACHINES`` machines, ``rows`` and all tables derived from it are empty.
    """

    rows: DataFrame
    moments: Moments

    @property
    def is_empty(self) -> bool:
        """Whether the fleet is too small for multivariate statistics."""
        return self.moments.count < MIN_MACHINES


def build_feature_space(profiles: DataFrame) -> FeatureSpace:
    """Build the features and their moments. Offsets are relative to any profile's earliest start."""
    features = with_start_offset(with_utilization(profiles)).select(
        "node_id", *FEATURE_COLUMNS
    )
    features = features.dropna(subset=FEATURE_COLUMNS)
    moments = compute_moments(features, FEATURE_COLUMNS)
    return FeatureSpace(features.filter(lit(moments.count >= MIN_MACHINES)), moments)


def standardize(space: FeatureSpace) -> DataFrame:
    """Return each machine's features with their z-scores."""
    return space.rows.withColumns(
        dict(zip(Z_SCORE_COLUMNS, space.moments.scaling.z_scores()))
    )


def compute_correlations(space: FeatureSpace) -> DataFrame:
    """Compute the Pearson and Spearman (exact-rank) correlations for each pair of features."""
    pair_stats = [
        struct(
            lit(a).alias("feature_a"),
            lit(b).alias("feature_b"),
            count("*").alias("machines"),
            lit(space.moments.correlation(i, j)).cast("double").alias("pearson"),
            correlation_agg(f"{a}_rank", f"{b}_rank").alias("spearman"),
        )
        for (i, a), (j, b) in combinations(enumerate(FEATURE_COLUMNS), 2)
    ]
    return (
        with_mean_ranks(space.rows, FEATURE_COLUMNS)
        .agg(array(*pair_stats).alias("pairs"))
        .select(inline("pairs"))
        .filter(col("machines") > 0)
    )


def detect_outliers(space: FeatureSpace, level: float = OUTLIER_THRESHOLD) -> DataFrame:
    """Return machines whose squared Mahalanobis distance exceeds ``level``."""
    distances = space.rows.withColumn(
        "squared_distance", space.moments.squared_mahalanobis()
    )
    return distances.filter(col("squared_distance") > level)


COMPONENT_SCHEMA = (
    "component int, feature string, loading double, "
    "eigenvalue double, variance_ratio double, cumulative_ratio double"
)


def build_component_table(space: FeatureSpace) -> DataFrame:
    """Return the feature loadings and explained variance of the first two principal components."""
    components = space.moments.components(len(PCA_SCORE_COLUMNS))
    eigenvalues = components.eigenvalues
    total_variance = components.total_variance

    def variance_ratio(variance: float) -> float | None:
        return variance / total_variance if total_variance else None

    rows = [
        (
            i + 1,
            feature,
            loading,
            eigenvalues[i],
            variance_ratio(eigenvalues[i]),
            variance_ratio(cumulative),
        )
        for i, cumulative in enumerate(np.cumsum(eigenvalues))
        for feature, loading in zip(FEATURE_COLUMNS, components.loadings[i])
    ]
    return create_local_df(
        space.rows.sparkSession, [] if space.is_empty else rows, COMPONENT_SCHEMA
    )


def with_pca_scores(df: DataFrame, space: FeatureSpace) -> DataFrame:
    """Add ``pc1`` and ``pc2`` to a DataFrame that contains the feature columns."""
    return df.withColumns(
        dict(zip(PCA_SCORE_COLUMNS, space.moments.scores(len(PCA_SCORE_COLUMNS))))
    )


def compute_pca_scores(space: FeatureSpace) -> DataFrame:
    """Project each machine onto the first two principal components."""
    return with_pca_scores(space.rows, space).select("node_id", *PCA_SCORE_COLUMNS)


def biplot_vectors(space: FeatureSpace) -> DataFrame:
    """Return one loading vector per feature, scaled to the range of the PCA scores."""
    max_abs_score = F.max(greatest(*(F.abs(score) for score in PCA_SCORE_COLUMNS)))
    scale = col("scale")
    loadings = space.moments.components(len(PCA_SCORE_COLUMNS)).loadings.T.tolist()
    vectors = explode_records(
        {"feature": feature, "dx": x * scale, "dy": y * scale, "scale_factor": scale}
        for feature, (x, y) in zip(FEATURE_COLUMNS, loadings)
    )
    scale_df = compute_pca_scores(space).agg(
        (BIPLOT_ARROW_SCALE * max_abs_score).alias("scale")
    )
    return scale_df.filter(scale.isNotNull()).select(vectors)
