"""Profiling, approximate aggregation and sampling jobs for the raw tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.models import Models
from ordermart.profiling import columns, samples, sketches
from ordermart.warehouse import Warehouse


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, range, maximum length and cardinality of every raw column."""
    return columns.raw_column_profile(Models.from_folder(spark, data_dir))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store buyer sketches per state and month, then merge them into estimates at every level."""
    table = Warehouse.isolated(spark).mart("buyer_sketches")
    table.replace(sketches.buyer_sketches(Models.from_folder(spark, data_dir)))
    return sketches.buyer_estimates(table.read())


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of delivery time per customer state."""
    return sketches.delivery_quantiles(Models.from_folder(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sellers, products and orders that account for at least 0.5% of order lines."""
    return sketches.order_line_heavy_hitters(Models.from_folder(spark, data_dir))


def order_audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample 1% of orders per status (minimum 20) for manual audit, reproducibly for a seed."""
    return samples.order_audit_sample(Models.from_folder(spark, data_dir), seed)
