"""Jobs that publish one model from a data directory to an isolated warehouse and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.models.publish import publish_mart, publish_view
from ordermart.models.registry import Models
from ordermart.models.staging import STAGING_VIEWS
from ordermart.warehouse import Warehouse


def _build_view(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    warehouse = Warehouse.over_parquet(spark, data_dir, [STAGING_VIEWS[name].source])
    return spark.table(publish_view(warehouse, name))


def _build_mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    warehouse = Warehouse.isolated(spark)
    publish_mart(warehouse, name, Models.from_folder(spark, data_dir))
    return warehouse.mart(name).read()


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage customer records with standardized column names."""
    return _build_view(spark, data_dir, "stg_customers")


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage orders, parsing their five timestamp columns. A malformed timestamp fails the job."""
    return _build_view(spark, data_dir, "stg_orders")


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage order lines, rounding amounts to cents and parsing the shipping deadline."""
    return _build_view(spark, data_dir, "stg_order_items")


def stg_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage payments unchanged from the source."""
    return _build_view(spark, data_dir, "stg_payments")


def stg_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the latest version of each review."""
    return _build_view(spark, data_dir, "stg_reviews")


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage products, shortening column names and correcting the source's misspellings."""
    return _build_view(spark, data_dir, "stg_products")


def stg_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage sellers with standardized column names."""
    return _build_view(spark, data_dir, "stg_sellers")


def stg_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all observed coordinates for each zip prefix."""
    return _build_view(spark, data_dir, "stg_geolocation")


def stg_category_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage category names and their English translations."""
    return _build_view(spark, data_dir, "stg_category_translation")


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension."""
    return _build_mart(spark, data_dir, "dim_customers")


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension, with a non-null English category for every product."""
    return _build_mart(spark, data_dir, "dim_products")


def dim_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seller dimension."""
    return _build_mart(spark, data_dir, "dim_sellers")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the dates referenced by orders."""
    return _build_mart(spark, data_dir, "dim_date")


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geography dimension, with median coordinates, city and state per zip prefix."""
    return _build_mart(spark, data_dir, "dim_geography")


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table: one row per order line."""
    return _build_mart(spark, data_dir, "fact_sales")


def fact_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment fact table: one row per payment."""
    return _build_mart(spark, data_dir, "fact_payments")


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact table: one row per order with line, payment and review aggregates."""
    return _build_mart(spark, data_dir, "fact_orders")
