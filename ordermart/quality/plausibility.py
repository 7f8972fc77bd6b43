"""Plausibility checks for values that are individually valid but mutually inconsistent."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    signum,
    when,
)

from ordermart.functions.geo import great_circle_km, point
from ordermart.functions.times import days_between
from ordermart.models import Models
from ordermart.models.staging import ORDER_STEPS
from ordermart.operators.joins import splittable_join


def timeline_conflicts(models: Models) -> DataFrame:
    """Return timestamp and status inconsistencies, one row per order and ``finding``."""
    is_delivered = col("order_status") == "delivered"
    has_delivery_time = isnotnull(ORDER_STEPS[-1])
    gaps = (
        isnull(step) & isnotnull(next_step) for step, next_step in pairwise(ORDER_STEPS)
    )
    rules = {
        "promised_before_purchase": days_between(
            "purchased_at", "estimated_delivery_at"
        )
        < 0,
        "step_skipped": greatest(*gaps),
        "delivered_without_time": is_delivered & ~has_delivery_time,
        "delivery_time_with_other_status": ~is_delivered & has_delivery_time,
    }
    for position, step in enumerate(ORDER_STEPS[1:], start=1):
        rules[f"{step}_too_early"] = col(step) < greatest(*ORDER_STEPS[: position + 1])
    findings = array_compact(array(*(when(rule, name) for name, rule in rules.items())))
    orders = models["stg_orders"]
    return orders.select(
        "order_id", "order_status", explode(findings).alias("finding")
    ).distinct()


def geolocation_outliers(
    models: Models, max_km: float = 100, min_points: int = 3
) -> DataFrame:
    """Return points over ``max_km`` from their zip prefix's location, with the likely ``cause``.

    Swapped coordinates or wrong signs are reported if correcting them puts the point within range.
    Prefixes with fewer than ``min_points`` have too little data to identify outliers and are skipped.
    """
    latitude = col("latitude")
    longitude = col("longitude")
    center = col("home")
    zip_centers = (
        models["zip_locations"]
        .filter(col("point_count") >= min_points)
        .select("zip_code_prefix", point(latitude, longitude).alias("home"))
    )

    def is_near_center(lat: Column, lon: Column) -> Column:
        return great_circle_km(point(lat, lon), center) <= max_km

    sign_corrected = (
        F.abs(axis) * signum(center[axis]) for axis in ("latitude", "longitude")
    )
    cause = (
        when((latitude == 0) | (longitude == 0), "zero")
        .when(is_near_center(longitude, latitude), "swapped")
        .when(is_near_center(*sign_corrected), "wrong_sign")
        .otherwise("unknown")
    )
    return (
        splittable_join(models["stg_geolocation"], zip_centers, "zip_code_prefix")
        .withColumn("km", great_circle_km(point(latitude, longitude), center))
        .filter(col("km") > max_km)
        .groupBy("zip_code_prefix", "latitude", "longitude", cause.alias("cause"))
        .agg(F.max("km").alias("km"), count("*").alias("row_count"))
    )
