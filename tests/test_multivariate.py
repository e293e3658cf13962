"""Tests for PCA, outlier detection and clustering against NumPy reference implementations."""

import numpy as np
import pytest
from pytest import approx
from fleetspan.models.cluster_model import CENTER_COLUMNS, ClusterModel
from fleetspan.operators import features
from fleetspan.operators.sessions import build_session_pieces
from fleetspan.sources.tables import read_table
from tests.building import THREE_CLUSTER_MACHINES, make_profiles_df, collect_sorted_rows


def to_matrix(df):
    """Collect the columns after ``node_id`` into a NumPy matrix, sorted by ``node_id``."""
    return np.array([row[1:] for row in collect_sorted_rows(df)])


def squared_distances(points, centers):
    return ((points[:, None] - centers) ** 2).sum(axis=2)


def best_kmeans_cost(points, k):
    """Return the lowest converged k-means cost across ten k-means++ initializations."""
    costs = []
    for rng in map(np.random.default_rng, range(10)):
        centers = rng.choice(points, 1)
        while len(centers) < k:
            weights = squared_distances(points, centers).min(axis=1)
            centers = np.vstack(
                [centers, rng.choice(points, p=weights / weights.sum())]
            )
        previous = None
        while not np.array_equal(previous, centers):
            labels = squared_distances(points, centers).argmin(axis=1)
            previous = centers
            centers = np.array([points[labels == i].mean(0) for i in range(k)])
        costs.append(squared_distances(points, centers).min(axis=1).sum())
    return min(costs)


@pytest.fixture(scope="module", params=["realistic", "awkward"])
def fleet(request, spark, data_root, awkward_dir):
    """Return a feature space and its standardized feature matrix, sorted by machine ID."""
    data_dir = data_root / "sf0.01" if request.param == "realistic" else awkward_dir
    space = features.build_feature_space(
        read_table(spark, str(data_dir), "saved_profiles")
    )
    raw = to_matrix(space.rows)
    return space, (raw - raw.mean(axis=0)) / raw.std(axis=0)


def test_pca_matches_numpy_svd(fleet):
    space, z = fleet
    _, singular_values, axes = np.linalg.svd(z, full_matrices=False)
    axes = np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:2]])
    eigenvalues = singular_values**2 / (len(z) - 1)
    ratios = singular_values**2 / (singular_values**2).sum()
    for row in features.build_component_table(space).collect():
        c = row.component - 1
        f = features.FEATURE_COLUMNS.index(row.feature)
        assert row[2:] == approx(
            (axes[c, f], eigenvalues[c], ratios[c], ratios[: c + 1].sum())
        )

    scores = z @ axes.T
    assert to_matrix(features.compute_pca_scores(space)) == approx(scores)
    scale = 0.8 * np.abs(scores).max()
    for row in features.biplot_vectors(space).collect():
        assert row[1:] == approx(
            (*axes[:, features.FEATURE_COLUMNS.index(row.feature)] * scale, scale)
        )


def test_outliers_exceed_mahalanobis_threshold(fleet):
    space, z = fleet
    distances = (z @ np.linalg.inv(np.cov(z.T)) * z).sum(axis=1)
    actual = [
        row[-1]
        for row in collect_sorted_rows(features.detect_outliers(space, level=7.0))
    ]
    assert actual and actual == approx(distances[distances > 7.0])


def test_loaded_model_assigns_clusters_using_training_standardization(spark, tmp_path):
    ClusterModel.fit(make_profiles_df(spark, THREE_CLUSTER_MACHINES)).save(
        spark, str(tmp_path / "model")
    )
    model = ClusterModel.load(spark, str(tmp_path / "model"))
    assigned_df = model.assign(
        make_profiles_df(
            spark, [THREE_CLUSTER_MACHINES[0], (30, 900, 0), (np.nan, 1, 1)]
        )
    )
    first, second = collect_sorted_rows(
        assigned_df, "node_id", "cluster", *features.Z_SCORE_COLUMNS, *CENTER_COLUMNS
    )
    assert first[:5] == approx((1, 0, -1.306826, -1.319226, -1.041042))
    assert (second[1], *second[5:]) == (2, *model.centers[2])
