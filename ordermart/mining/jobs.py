"""Job entry points that run each analysis on the raw tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.mining import accounts, hubs, products
from ordermart.models import Models


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-purchased product pairs for cross-selling."""
    return products.products_bought_together(Models.from_folder(spark, data_dir))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    return products.product_centrality(Models.from_folder(spark, data_dir))


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category itemsets of any size that frequently occur in the same order."""
    return products.frequent_category_sets(Models.from_folder(spark, data_dir))


def linked_buyer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buyer accounts linked by shared review IDs."""
    return accounts.linked_buyer_accounts(Models.from_folder(spark, data_dir))


def delivery_hub_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zip prefixes around twelve delivery hubs."""
    return hubs.delivery_hub_clusters(Models.from_folder(spark, data_dir))
