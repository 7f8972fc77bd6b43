"""Dimension lookups shared by reports. Rows are neither dropped nor duplicated unless noted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from ordermart.functions.geo import great_circle_km
from ordermart.models.dimensions import UNCATEGORIZED
from ordermart.models.registry import Models
from ordermart.operators.joins import lookup, splittable_join


def with_customer(df: DataFrame, models: Models, *columns: str) -> DataFrame:
    """Add columns from the customer dimension."""
    return lookup(df, models["dim_customers"], "customer_id", *columns)


def with_seller(df: DataFrame, models: Models, *columns: str) -> DataFrame:
    """Add columns from the seller dimension."""
    return lookup(df, models["dim_sellers"], "seller_id", *columns)


def with_product(df: DataFrame, models: Models, *columns: str) -> DataFrame:
    """Add columns from the product dimension."""
    return lookup(df, models["dim_products"], "product_id", *columns)


def with_category(df: DataFrame, models: Models) -> DataFrame:
    """Add the product's English ``category``. Unmatched products default to ``UNCATEGORIZED``."""
    return (
        with_product(df, models, "category_name_english")
        .withColumnRenamed("category_name_english", "category")
        .fillna({"category": UNCATEGORIZED})
    )


def with_distance(df: DataFrame, models: Models) -> DataFrame:
    """Add ``km``, the great-circle distance between the seller and customer zip prefixes.

    The distance is null if either prefix has no coordinates.
    """
    points = models["zip_locations"].select(
        "zip_code_prefix", struct("latitude", "longitude").alias("point")
    )

    def geocode(dimension: str, key_col: str, output_col: str) -> DataFrame:
        addresses = models[dimension].select(key_col, "zip_code_prefix").distinct()
        geocoded = splittable_join(addresses, points, "zip_code_prefix")
        return geocoded.select(key_col, col("point").alias(output_col))

    origins = geocode("dim_sellers", "seller_id", "origin")
    destinations = geocode("dim_customers", "customer_id", "destination")
    joined = splittable_join(df, origins, "seller_id", "left")
    joined = splittable_join(joined, destinations, "customer_id", "left")
    distance_km = great_circle_km(col("origin"), col("destination"))
    return joined.select(*df.columns, distance_km.alias("km"))


def buyer_orders(models: Models, *customer_columns: str) -> DataFrame:
    """Add ``customer_unique_id`` to staged orders, dropping any with no purchase time or buyer."""
    orders = models["stg_orders"].filter(col("purchased_at").isNotNull())
    with_buyer = with_customer(orders, models, "customer_unique_id", *customer_columns)
    return with_buyer.filter(col("customer_unique_id").isNotNull())
