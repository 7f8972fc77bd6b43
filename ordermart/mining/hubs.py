"""Delivery hubs by weighted k-means over the places where customers are."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count_distinct,
    hypot,
    lit,
    struct,
    transform,
)

from ordermart.models import Models
from ordermart.scratch import cut_lineage

Point = tuple[float, float]

# The hubs are settled once none moves further than this, in degrees.
TOLERANCE = 1e-6

PLACES_PER_TASK = 20_000


def delivery_hub_clusters(models: Models, hubs: int = 12, seed: int = 0) -> DataFrame:
    """Each located zip prefix that has customers, with its nearest hub.

    No hub is left without prefixes; there are fewer hubs only if there are fewer points.
    """
    customers = (
        models["dim_customers"]
        .groupBy("zip_code_prefix")
        .agg(count_distinct("customer_id").alias("customer_count"))
    )
    located = models["zip_locations"].select("zip_code_prefix", "latitude", "longitude")
    places = cut_lineage(located.join(customers, "zip_code_prefix"))
    count = places.count()
    centres = (
        _refine_centres(places, _k_means(places, count, hubs, seed), hubs)
        if count
        else []
    )
    return _with_nearest_hub(places, centres).drop("distance")


def _k_means(places: DataFrame, count: int, hubs: int, seed: int) -> list[Point]:
    """Seeds are drawn per partition, so the arrangement follows the data and not the cluster."""
    points = (
        places.repartition(math.ceil(count / PLACES_PER_TASK), "zip_code_prefix")
        .sortWithinPartitions("zip_code_prefix")
        .withColumn("features", array_to_vector(array("latitude", "longitude")))
    )
    k_means = KMeans(
        k=hubs, seed=seed, weightCol="customer_count", maxIter=100, tol=TOLERANCE
    )
    return sorted(
        tuple(centre.tolist()) for centre in k_means.fit(points).clusterCenters()
    )


def _refine_centres(places: DataFrame, centres: list[Point], hubs: int) -> list[Point]:
    """Continue k-means until it rests, replacing each empty hub by the worst served point."""
    weight = col("customer_count")
    point = struct("latitude", "longitude")
    while True:
        clusters = (
            _with_nearest_hub(places, centres)
            .groupBy("hub")
            .agg(
                (F.sum(col("latitude") * weight) / F.sum(weight)).alias("latitude"),
                (F.sum(col("longitude") * weight) / F.sum(weight)).alias("longitude"),
                F.max(struct("distance", "latitude", "longitude")).alias("farthest"),
                (F.min(point) != F.max(point)).alias("divisible"),
            )
            .collect()
        )
        means = sorted((cluster.latitude, cluster.longitude) for cluster in clusters)
        outliers = [cluster.farthest for cluster in clusters if cluster.divisible]
        if len(means) < hubs and outliers:
            means = sorted([*means, max(outliers)[1:]])
        elif (
            len(means) == len(centres)
            and max(map(math.dist, means, centres)) <= TOLERANCE
        ):
            return centres
        centres = means


def _with_nearest_hub(places: DataFrame, centres: list[Point]) -> DataFrame:
    def offer(centre: Column, hub: Column) -> Column:
        latitude, longitude = centre[0], centre[1]
        distance = hypot(col("latitude") - latitude, col("longitude") - longitude)
        return struct(
            distance.alias("distance"),
            hub.alias("hub"),
            latitude.alias("hub_latitude"),
            longitude.alias("hub_longitude"),
        )

    hubs = lit([list(centre) for centre in centres]).cast("array<array<double>>")
    nearest = array_min(transform(hubs, offer))
    return places.withColumn("nearest", nearest).select(*places.columns, "nearest.*")
