"""Reconcile monthly revenue between consecutive exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lag, lead, lit, stack, when

from ordermart.functions.money import sum_money
from ordermart.functions.times import month_start
from ordermart.models import Models
from ordermart.models.facts import line_amount
from ordermart.models.staging import ORDER_ITEMS, ORDERS
from ordermart.operators.joins import splittable_join

_ORDER_KEY = ["export_date", "order_id"]


def sales_restatements(models: Models) -> DataFrame:
    """Build a bridge from previous to current monthly revenue for every export after the first.

    Differences are attributed to added orders, removed orders or changed amounts. An order that
    moves to another month counts as removed from the old month and added to the new one. All
    exports are compared in one pass.
    """
    items = models["export_order_items"].selectExpr("export_date", *ORDER_ITEMS.columns)
    orders = models["export_orders"].selectExpr("export_date", *ORDERS.columns)

    # Emit each row twice: as the current value for its export and the previous value for the next.
    stacked = stack(lit(2), "if_compared", lit(True), "following", lit(False))
    amount = col("amount")
    is_current = col("is_present")
    comparison = (
        _revenue_per_order_month(items, orders)
        .join(broadcast(_build_export_sequence(items, orders)), "export_date")
        .select(
            "order_id",
            "purchase_month",
            amount,
            stacked.alias("export_date", "is_present"),
        )
        .dropna(subset="export_date")
        .groupBy(*_ORDER_KEY, "purchase_month")
        .agg(
            F.sum(when(~is_current, amount)).alias("before"),
            F.sum(when(is_current, amount)).alias("now"),
        )
    )

    previous, current = col("before"), col("now")
    deltas_by_kind = {
        "added": when(previous.isNull(), current),
        "removed": when(current.isNull(), previous),
        "changed": when(current != previous, current - previous),
    }
    bridge_aggs = []
    for change_kind, delta in deltas_by_kind.items():
        bridge_aggs.append(count(delta).alias(f"{change_kind}_orders"))
        bridge_aggs.append(sum_money(delta).alias(f"{change_kind}_revenue"))
    return comparison.groupBy("export_date", "purchase_month").agg(
        sum_money(previous).alias("previous_revenue"),
        *bridge_aggs,
        sum_money(current).alias("revenue"),
    )


def _revenue_per_order_month(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute sales fact revenue per order and month, pre-aggregating to avoid join fan-out."""
    item_totals = items.groupBy(_ORDER_KEY).agg(sum_money(line_amount()).alias("once"))
    order_counts = orders.groupBy(
        *_ORDER_KEY, month_start("purchased_at").alias("purchase_month")
    ).count()
    amount = (col("once") * col("count")).cast("decimal(28,2)")
    return splittable_join(order_counts, item_totals, _ORDER_KEY).withColumn(
        "amount", amount
    )


def _build_export_sequence(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Pair each export date with the next one, in ``following``.

    ``if_compared`` is the export's own date, or null for the first export. There is at most one
    row per day, which keeps the unpartitioned window and the broadcast small.
    """
    export_dates = (
        items.select("export_date").union(orders.select("export_date")).distinct()
    )
    date_window = Window.orderBy("export_date")
    has_previous = lag("export_date").over(date_window).isNotNull()
    return export_dates.select(
        "export_date",
        lead("export_date").over(date_window).alias("following"),
        when(has_previous, col("export_date")).alias("if_compared"),
    )
