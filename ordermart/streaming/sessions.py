"""Sessionize orders that a buyer places in quick succession."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit

from ordermart.functions.times import epoch_seconds, seconds_between
from ordermart.models.staging import ORDERS
from ordermart.operators.joins import lookup
from ordermart.scratch import scratch_tables
from ordermart.streaming.job import StreamJob, deduplicate_stream

_BUYER_KEY = "customer_unique_id"


class BuyerSessions(StreamJob):
    """Maintain sessions that end after ``gap_seconds`` of inactivity. Late orders may merge sessions.

    Spark's session windows either drop late rows or emit all sessions in every micro-batch.
    Instead, each batch merges its orders into the stored sessions of the affected buyers only.
    Orders are pre-aggregated into tumbling windows of ``gap_seconds``, so a buyer's row count is
    bounded by the time range regardless of order volume. Customers are read once per start and
    stored so that each batch can look up only the ones it needs.
    """

    sources = ("raw_orders",)

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        customers: DataFrame,
        gap_seconds: int = 1800,
    ) -> None:
        super().__init__(spark, base_path)
        self.customers = customers
        self.gap_seconds = gap_seconds
        self.sessions = self.table("sessions", _BUYER_KEY)
        self.buyers = self.table("buyers", "customer_id")
        self._has_stored_buyers = False

    def transform(self, raw_orders: DataFrame) -> DataFrame:
        orders = ORDERS.project(raw_orders).select(
            "order_id", "customer_id", "purchased_at"
        )
        return deduplicate_stream(orders.dropna())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._has_stored_buyers:
            self.buyers.replace(
                self.customers.select("customer_id", _BUYER_KEY), batch_id
            )
            self._has_stored_buyers = True
        with scratch_tables(self.spark) as materialize:
            partial_sessions = materialize(self._slots(materialize(batch_df)))
            merged_sessions = self._merged(
                self.sessions.with_earlier_rows(partial_sessions, batch_id)
            )
            self.sessions.write(merged_sessions, batch_id)

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _slots(self, orders: DataFrame) -> DataFrame:
        event_time = col("purchased_at")
        spans = (
            lookup(orders, self.buyers.read(matching=orders), "customer_id", _BUYER_KEY)
            .filter(col(_BUYER_KEY).isNotNull())
            .withColumns(
                {
                    "session_start": event_time,
                    "session_end": event_time,
                    "order_count": lit(1),
                }
            )
        )
        return _merge_spans(spans, floor(epoch_seconds(event_time) / self.gap_seconds))

    def _merged(self, spans: DataFrame) -> DataFrame:
        window = Window.partitionBy(_BUYER_KEY).orderBy("session_start")
        max_previous_end = F.max("session_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = (
            seconds_between(max_previous_end, col("session_start")) > self.gap_seconds
        )
        return _merge_spans(
            spans.withColumn("opens", is_new_session), count_if("opens").over(window)
        )


def _merge_spans(spans: DataFrame, group_key: Column) -> DataFrame:
    """Merge time spans into one row per buyer and ``group_key`` value."""
    return (
        spans.withColumn("label", group_key)
        .groupBy(_BUYER_KEY, "label")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("order_count").alias("order_count"),
        )
        .drop("label")
    )
