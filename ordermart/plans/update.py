"""Incrementally update a built warehouse from the order update feed between daily runs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from ordermart.incremental.orders import CurrentOrders
from ordermart.incremental.sales import MonthlySales
from ordermart.models import Models
from ordermart.warehouse import Warehouse

log = logging.getLogger(__name__)


def apply_updates(warehouse: Warehouse, updates_df: DataFrame) -> None:
    """Upsert a batch into the current orders and refresh those orders in the sales fact table.

    Handles late, duplicate and out-of-order batches. Only changed orders are written; the fact
    table's files from the full build are not rewritten.
    """
    models = Models.from_warehouse(warehouse)
    orders = CurrentOrders.of(warehouse)
    sales = MonthlySales.of(warehouse)
    if not sales.fact.exists():
        raise LookupError("updates need a built warehouse")
    if not orders.is_started():
        orders.start_from(models["raw_orders"])
    log.info("%d orders have changed since the export", orders.merge(updates_df))
    orders.publish()
    sales.refresh(models["stg_order_items"], orders.versions_of(updates_df))
