"""Warehouse models updated incrementally from streams, using the daily build's definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, min_by, struct

from ordermart.models.facts import fact_sales
from ordermart.models.staging import ORDER_ITEMS, ORDERS, REVIEWS
from ordermart.scratch import scratch_tables
from ordermart.streaming.job import StreamJob

# Order-line and order columns required by the sales fact.
_LINE_COLUMNS = (
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "price",
    "freight_value",
)
_ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "purchased_at",
    "delivered_to_customer_at",
    "estimated_delivery_at",
)


class LatestReviews(StreamJob):
    """Maintain the latest version of each review, regardless of arrival order."""

    sources = ("raw_order_reviews",)

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        super().__init__(spark, base_path)
        self.reviews = self.table("reviews", REVIEWS.one_row_per)

    def transform(self, raw_reviews: DataFrame) -> DataFrame:
        versions = REVIEWS.project(raw_reviews)
        precedence = struct(*map(expr, REVIEWS.precedence))
        latest_version = min_by(struct(*versions.columns), precedence).alias("winner")
        return (
            versions.groupBy(REVIEWS.one_row_per).agg(latest_version).select("winner.*")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.reviews.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.reviews.read()


class SalesFactStream(StreamJob):
    """Append to the sales fact as soon as an order line and its order have both arrived.

    Any row may match a later one, so all rows must be retained. A stream-stream join would store
    them row by row on executor disks and concentrate a very large order in a single task. Instead,
    rows are appended to a table, and each micro-batch is joined to the stored rows for its orders.
    """

    sources = ("raw_order_items", "raw_orders")
    output_mode = "append"

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        super().__init__(spark, base_path)
        self.arrivals = self.table("arrivals", "order_id", accumulates=True)
        self.sales = self.table("fact_sales")

    def transform(self, raw_items: DataFrame, raw_orders: DataFrame) -> DataFrame:
        lines = ORDER_ITEMS.project(raw_items).select(
            *_LINE_COLUMNS, lit(True).alias("is_line")
        )
        orders = ORDERS.project(raw_orders).select(
            *_ORDER_COLUMNS, lit(False).alias("is_line")
        )
        return lines.unionByName(orders, allowMissingColumns=True).dropna(
            subset="order_id"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = self.arrivals.write(batch_df, batch_id)
        if not self.arrivals.exists(batch_id - 1):
            self.sales.write(
                _build_sales_fact(lines_in=new_df, orders_in=new_df), batch_id
            )
            return
        with scratch_tables(self.spark) as materialize:
            existing_df = materialize(self.arrivals.read(batch_id - 1, matching=new_df))
            new_line_sales = _build_sales_fact(
                lines_in=new_df, orders_in=new_df.unionByName(existing_df)
            )
            existing_line_sales = _build_sales_fact(
                lines_in=existing_df, orders_in=new_df
            )
            self.sales.write(new_line_sales.unionByName(existing_line_sales), batch_id)

    def result(self) -> DataFrame:
        return self.sales.read()


def _build_sales_fact(lines_in: DataFrame, orders_in: DataFrame) -> DataFrame:
    is_line = col("is_line")
    lines = lines_in.filter(is_line)
    orders = orders_in.filter(~is_line)
    return fact_sales(lines.select(*_LINE_COLUMNS), orders.select(*_ORDER_COLUMNS))
