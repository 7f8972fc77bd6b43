"""Jobs that build incremental and history tables from the source tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.incremental import history, restatements
from ordermart.incremental.orders import get_latest_updates
from ordermart.incremental.sales import MonthlySales
from ordermart.models import Models
from ordermart.warehouse import Warehouse


def fact_sales_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table from the export, then apply the order updates incrementally."""
    models = Models.from_folder(spark, data_dir)
    sales = MonthlySales.of(Warehouse.isolated(spark))
    sales.build(models["stg_order_items"], models["stg_orders"])
    sales.refresh(
        models["stg_order_items"], get_latest_updates(models["order_updates"])
    )
    return sales.read()


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the status history of every order."""
    models = Models.from_folder(spark, data_dir)
    table = Warehouse.isolated(spark).mart("order_status_history")
    table.replace(
        history.order_status_history(models["raw_orders"], models["order_updates"])
    )
    return table.read()


def buyer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the address history of every buyer, across their customer records."""
    table = Warehouse.isolated(spark).mart("buyer_address_history")
    table.replace(history.buyer_address_history(Models.from_folder(spark, data_dir)))
    return table.read()


def sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how monthly revenue changed between consecutive archived exports."""
    return restatements.sales_restatements(Models.from_folder(spark, data_dir))
