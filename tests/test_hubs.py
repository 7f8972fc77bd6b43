"""Tests that delivery hub clustering converges to a fixed point of weighted k-means."""

from __future__ import annotations

import numpy as np
import pytest

from ordermart.mining import hubs, jobs
from tests.rows import to_multiset, create_models


def assert_converged(clusters_df, hub_count: int) -> float:
    """Assert convergence and return the ratio of within-cluster to total weighted sum of squares."""
    locations_pdf = clusters_df.toPandas()
    points = locations_pdf[["latitude", "longitude"]].to_numpy()
    weights = locations_pdf.customer_count.to_numpy()
    centroids = locations_pdf.groupby("hub")[["hub_latitude", "hub_longitude"]].first()
    assert list(centroids.index) == list(range(hub_count))

    sq_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    sq_distances_to_hub = sq_distances[np.arange(len(points)), locations_pdf.hub]
    assert sq_distances_to_hub == pytest.approx(sq_distances.min(axis=1))
    for hub, centroid in centroids.iterrows():
        mean = np.average(points, axis=0, weights=weights * (locations_pdf.hub == hub))
        assert centroid.to_numpy() == pytest.approx(mean, abs=1e-5)
    sq_distances_to_global_mean = (
        (points - np.average(points, axis=0, weights=weights)) ** 2
    ).sum(axis=1)
    return (sq_distances_to_hub @ weights) / max(
        sq_distances_to_global_mean @ weights, 1e-9
    )


def test_twelve_hubs_explain_most_variance_and_are_deterministic(spark, medium_dir):
    clusters_df = jobs.delivery_hub_clusters(spark, medium_dir)
    assert assert_converged(clusters_df, 12) < 0.2
    assert to_multiset(jobs.delivery_hub_clusters(spark, medium_dir)) == to_multiset(
        clusters_df
    )


@pytest.mark.parametrize("points", [1, 5, 13])
def test_hub_count_is_capped_by_distinct_points(spark, points):
    latitude_by_prefix = {str(n): 0.1 * (n % points) ** 3 for n in range(26)}
    models = create_models(
        spark,
        raw_customers=[
            {"customer_id": prefix, "customer_zip_code_prefix": prefix}
            for prefix in [*latitude_by_prefix, "none"]
        ],
        raw_geolocation=[
            {
                "geolocation_zip_code_prefix": prefix,
                "geolocation_lat": lat,
                "geolocation_lng": 0.7,
            }
            for prefix, lat in latitude_by_prefix.items()
        ],
    )
    clusters_df = hubs.delivery_hub_clusters(models)
    assert clusters_df.count() == 26
    assert_converged(clusters_df, min(points, 12))


def test_empty_input_returns_no_hubs(spark, empty_dir):
    assert jobs.delivery_hub_clusters(spark, empty_dir).isEmpty()
