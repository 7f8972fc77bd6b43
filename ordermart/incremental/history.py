"""History tables that track attribute changes as validity periods (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, when

from ordermart.models import Models
from ordermart.models.lookups import buyer_orders
from ordermart.operators.ordered import first_per_key
from ordermart.operators.periods import collapse_to_periods

WITHDRAWN = "withdrawn"


def update_status() -> Column:
    """Return the order status set by an update, mapping deletes to ``WITHDRAWN``."""
    return (
        when(col("is_deleted"), WITHDRAWN)
        .otherwise(col("order_status"))
        .alias("status")
    )


def order_status_history(raw_orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the status periods of each order. The exported status has an unknown start time."""
    exported = raw_orders.select(
        "order_id", col("order_status").alias("status")
    ).distinct()
    changes = updates.select("order_id", update_status(), "changed_at", "update_id")
    changes = first_per_key(changes, ["order_id", "changed_at"], [desc("update_id")])
    versions = changes.unionByName(exported, allowMissingColumns=True)
    return collapse_to_periods(versions, "order_id", ["status"], "changed_at").drop(
        "version_count"
    )


def buyer_address_history(models: Models) -> DataFrame:
    """Build the validity periods of each buyer's shipping zip prefix and state."""
    buyer_key = "customer_unique_id"
    address_cols = ["zip_code_prefix", "customer_state"]
    orders = buyer_orders(models, *address_cols).select(
        buyer_key, "order_id", "purchased_at", *address_cols
    )
    periods = collapse_to_periods(
        orders.distinct(), buyer_key, address_cols, "purchased_at", ["order_id"]
    )
    return periods.withColumnRenamed("version_count", "order_count")
