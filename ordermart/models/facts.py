"""Build fact tables from staging data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_distinct, lit, to_date

from ordermart.functions.money import to_amount, sum_money, total_or_zero
from ordermart.operators.joins import splittable_join

DATE_ROLES = ("purchased_date", "delivered_date", "estimated_delivery_date")


def line_amount() -> Column:
    """Return price plus freight for a staged order line, or null if either is null."""
    return col("price") + col("freight_value")


def scored_reviews(reviews: DataFrame) -> DataFrame:
    """Filter staged reviews to those with a score from 1 to 5."""
    return reviews.filter(col("review_score").between(1, 5))


def _line_key(sequence_col: str) -> Column:
    return concat("order_id", lit("-"), col(sequence_col).cast("string"))


def derived_sales_columns() -> dict[str, Column]:
    """Return expressions for the sales fact columns that are derived from its other columns."""
    return {
        "sales_key": _line_key("order_item_id"),
        "purchased_date": to_date("purchased_at"),
        "delivered_date": to_date("delivered_to_customer_at"),
        "total_amount": line_amount(),
    }


def fact_sales(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per order line and matching order row. Orphaned lines are dropped."""
    lines = splittable_join(items, orders, "order_id").withColumns(
        derived_sales_columns()
    )
    return lines.select(
        "sales_key",
        "order_id",
        "customer_id",
        "product_id",
        "seller_id",
        "purchased_date",
        "delivered_date",
        to_date("estimated_delivery_at").alias("estimated_delivery_date"),
        "order_item_id",
        "order_status",
        "purchased_at",
        "delivered_to_customer_at",
        "price",
        "freight_value",
        "total_amount",
    )


def fact_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per payment and matching order row.

    Uses the same customer and date keys as the sales fact.
    """
    return splittable_join(payments, orders, "order_id").select(
        _line_key("payment_sequential").alias("payment_key"),
        "order_id",
        "customer_id",
        to_date("purchased_at").alias("purchased_date"),
        "order_status",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        to_amount("payment_value").alias("payment_value"),
    )


def lines_per_order(items: DataFrame) -> DataFrame:
    """Aggregate lines into ``line_count``, ``seller_count`` and ``items_total`` per order."""
    return (
        items.dropna(subset="order_id")
        .groupBy("order_id")
        .agg(
            count("*").alias("line_count"),
            count_distinct("seller_id").alias("seller_count"),
            (sum_money("price") + sum_money("freight_value")).alias("items_total"),
        )
    )


def payments_per_order(payments: DataFrame) -> DataFrame:
    """Aggregate payments into ``payment_count`` and ``paid_total`` per order."""
    return (
        payments.dropna(subset="order_id")
        .groupBy("order_id")
        .agg(
            count("*").alias("payment_count"),
            sum_money(to_amount("payment_value")).alias("paid_total"),
        )
    )


def reviews_per_order(reviews: DataFrame) -> DataFrame:
    """Aggregate scored reviews into ``review_count`` and ``score_total`` per order."""
    return (
        scored_reviews(reviews)
        .groupBy("order_id")
        .agg(
            count("*").alias("review_count"), F.sum("review_score").alias("score_total")
        )
    )


def fact_orders(
    orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return one row per order with its line, payment and review aggregates.

    Each input is aggregated to order grain before joining, which avoids fan-out and key skew.
    """
    order_headers = orders.select(
        "order_id",
        "customer_id",
        "order_status",
        to_date("purchased_at").alias("purchased_date"),
    ).distinct()
    return (
        order_headers.join(lines_per_order(items), "order_id", "left")
        .join(payments_per_order(payments), "order_id", "left")
        .join(reviews_per_order(reviews), "order_id", "left")
        .select(
            *order_headers.columns,
            "line_count",
            "seller_count",
            total_or_zero("items_total").alias("items_total"),
            "payment_count",
            total_or_zero("paid_total").alias("paid_total"),
            "review_count",
            (col("score_total") / col("review_count")).alias("mean_review_score"),
        )
        .fillna(0, ["line_count", "seller_count", "payment_count", "review_count"])
    )
