"""Persistable scaling and k-means model, fitted on one fleet and applied to other machines."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from fleetspan.functions.epochs import DAY
from fleetspan.operators.clusters import CLUSTERS
from fleetspan.operators.enrichment import with_utilization
from fleetspan.operators.features import MIN_MACHINES, Z_SCORE_COLUMNS
from fleetspan.runtime import create_local_df
from fleetspan.stats.kmeans import DEFAULT_SEED, fit_kmeans, nearest_center
from fleetspan.stats.moments import Scaling, compute_moments

# start_day is measured from the Unix epoch here so that it is comparable across fleets.
_FEATURES = ("active_span_days", "utilization_pct", "start_day")
CENTER_COLUMNS = ("center_span", "center_utilization", "center_offset")

_MODEL_SCHEMA = "feature string, mean double, deviation double, centers array<double>"


def _with_features(profiles: DataFrame) -> DataFrame:
    features_df = with_utilization(profiles).withColumn(
        "start_day", col("start_epoch") / DAY
    )
    return features_df.dropna(subset=_FEATURES)


@dataclass(frozen=True)
class ClusterModel:
    """Feature scaling and standardized centers. ``centers`` is empty if the training fleet is too small."""

    scaling: Scaling
    centers: np.ndarray

    @classmethod
    def fit(
        cls, profiles: DataFrame, num_clusters: int = CLUSTERS, seed: int = DEFAULT_SEED
    ) -> ClusterModel:
        """Fit the model on profiles with a non-null span, daily hours and start time."""
        features_df = _with_features(profiles)
        moments = compute_moments(features_df, _FEATURES)
        if moments.count < MIN_MACHINES:
            return cls(moments.scaling, np.empty((0, len(_FEATURES))))
        fits = fit_kmeans(
            features_df, moments.scaling.z_scores(), [num_clusters], seed=seed
        )
        return cls(moments.scaling, fits[num_clusters].centers)

    def save(self, spark: SparkSession, path: str, mode: str = "errorifexists") -> None:
        """Write the model as a Parquet table with one row per feature."""
        rows = zip(
            _FEATURES,
            self.scaling.means,
            self.scaling.deviations,
            self.centers.T.tolist(),
        )
        create_local_df(spark, rows, _MODEL_SCHEMA).write.parquet(path, mode=mode)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClusterModel:
        """Load a model written by ``save``."""
        model_df = spark.read.schema(_MODEL_SCHEMA).parquet(path)
        rows_by_feature = {row.feature: row for row in model_df.collect()}
        _, means, deviations, centers = map(
            np.array, zip(*(rows_by_feature[name] for name in _FEATURES))
        )
        return cls(Scaling(_FEATURES, means, deviations), centers.T)

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add z-scores, the nearest ``cluster`` and its center to each complete profile."""
        scaled_df = _with_features(profiles).withColumns(
            dict(zip(Z_SCORE_COLUMNS, self.scaling.z_scores()))
        )
        centers = self.centers
        if not len(centers):
            scaled_df, centers = scaled_df.limit(0), np.zeros((1, len(_FEATURES)))
        cluster = nearest_center([col(name) for name in Z_SCORE_COLUMNS], centers)
        return scaled_df.withColumn("cluster", cluster).withColumns(
            {
                name: get(lit(coords), "cluster")
                for name, coords in zip(CENTER_COLUMNS, centers.T)
            }
        )
