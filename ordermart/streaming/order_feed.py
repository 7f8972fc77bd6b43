"""Streaming metrics computed from the order change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, struct

from ordermart.functions.times import hour_start, month_start, parse_timestamp
from ordermart.incremental.history import update_status
from ordermart.operators.joins import union_all
from ordermart.scratch import scratch_tables
from ordermart.streaming.job import StreamJob, deduplicate_stream
from ordermart.streaming.table import BEFORE_FIRST_BATCH

_STATUS_COUNT_KEY = ("purchase_month", "order_status")
_HOUR_KEY = ("hour_start", "status")


class OrderStatusCounts(StreamJob):
    """Count orders by purchase month and current status.

    The state store holds the latest update for each order. Each micro-batch subtracts the
    affected orders from their previous groups and adds them to their new ones.
    """

    sources = ("order_updates",)

    def __init__(
        self, spark: SparkSession, base_path: str, raw_orders: DataFrame
    ) -> None:
        """``raw_orders`` is the initial snapshot that seeds the counts; it is read only once."""
        super().__init__(spark, base_path)
        self.raw_orders = raw_orders
        self.orders = self.table("orders", "order_id")
        self.counts = self.table("counts")

    def transform(self, updates: DataFrame) -> DataFrame:
        version = struct("changed_at", "update_id", "is_deleted", *_STATUS_COUNT_KEY)
        latest = (
            _with_purchase_month(updates)
            .groupBy("order_id")
            .agg(F.max(version).alias("winner"))
        )
        return latest.select(
            "order_id",
            *(f"winner.{name}" for name in ("is_deleted", *_STATUS_COUNT_KEY)),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.counts.exists():
            self._store_export()
        current_df = self.orders.write(
            batch_df.withColumn("updated", lit(True)), batch_id
        )
        previous_df = self.orders.read(batch_id - 1, matching=current_df)
        counts = [
            self.counts.read(batch_id - 1),
            _count_deltas(current_df, 1),
            _count_deltas(previous_df, -1),
        ]
        self.counts.replace(_sum_counts(union_all(counts)), batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()

    def _store_export(self) -> None:
        orders = (
            _with_purchase_month(self.raw_orders)
            .select("order_id", *_STATUS_COUNT_KEY)
            .distinct()
        )
        snapshot_df = orders.withColumns(
            {"is_deleted": lit(False), "updated": lit(False)}
        )
        self.orders.replace(snapshot_df, BEFORE_FIRST_BATCH)
        self.counts.replace(
            _sum_counts(_count_deltas(self.orders.read(), 1)), BEFORE_FIRST_BATCH
        )


def _with_purchase_month(orders: DataFrame) -> DataFrame:
    return orders.withColumn(
        "purchase_month", month_start(parse_timestamp("order_purchase_timestamp"))
    )


def _count_deltas(orders: DataFrame, sign: int) -> DataFrame:
    return orders.filter(~col("is_deleted")).select(
        *_STATUS_COUNT_KEY,
        lit(sign).alias("order_count"),
        (col("updated").cast("int") * sign).alias("updated_orders"),
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("order_count", "updated_orders"))
    return counts.groupBy(*_STATUS_COUNT_KEY).agg(*sums).filter(col("order_count") > 0)


class HourlyUpdates(StreamJob):
    """Count updates by event-time hour and status, ignoring duplicates however late they arrive."""

    sources = ("order_updates",)

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        super().__init__(spark, base_path)
        self.hours = self.table("hours", *_HOUR_KEY)

    def transform(self, updates: DataFrame) -> DataFrame:
        events = updates.select(
            "update_id", "changed_at", "received_at", update_status()
        )
        return deduplicate_stream(events)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = col("received_at") > col("changed_at") + expr("INTERVAL 1 HOUR")
        batch_counts = batch_df.groupBy(
            hour_start("changed_at").alias("hour_start"), "status"
        ).agg(
            count("*").alias("update_count"),
            count_if(is_late).alias("late_count"),
            F.max("received_at").alias("last_received_at"),
        )
        with scratch_tables(self.spark) as materialize:
            merged_counts = (
                self.hours.with_earlier_rows(materialize(batch_counts), batch_id)
                .groupBy(*_HOUR_KEY)
                .agg(
                    F.sum("update_count").alias("update_count"),
                    F.sum("late_count").alias("late_count"),
                    F.max("last_received_at").alias("last_received_at"),
                )
            )
            self.hours.write(merged_counts, batch_id)

    def result(self) -> DataFrame:
        return self.hours.read()
