"""Evaluate the declared data quality checks on a stream of order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from ordermart.models.staging import ORDER_ITEMS
from ordermart.quality.checks import Check, KeyCheck, status
from ordermart.quality.declared import STAGING_CHECKS
from ordermart.streaming.job import StreamJob

_ROW_COUNTER = "rows_seen"


class OrderLineChecks(StreamJob):
    """Maintain running failure counts for the order-line checks.

    All checks share one stateful aggregation, which counts total rows, violations of each rule
    and occurrences of each key. Key counts are emitted only for duplicate keys.
    """

    sources = ("raw_order_items",)

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        super().__init__(spark, base_path)
        self.checks = [
            check for check in STAGING_CHECKS if check.model == ORDER_ITEMS.name
        ]
        self.counters = self.table("counters", "counter", "key")
        self.results = self.table("results")

    def transform(self, raw_items: DataFrame) -> DataFrame:
        events = array(
            _counter_event(_ROW_COUNTER), *map(_counter_event_for_check, self.checks)
        )
        return (
            ORDER_ITEMS.project(raw_items)
            .select(inline(array_compact(events)))
            .groupBy("counter", "key")
            .count()
            .filter(col("key").isNull() | (col("count") > 1))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counters.write(batch_df, batch_id)
        outcomes = (
            struct(*check.labels(), _counter_total(check.name).alias("failures"))
            for check in self.checks
        )
        totals = self.counters.read().agg(
            array(*outcomes).alias("outcomes"),
            _counter_total(_ROW_COUNTER).alias(_ROW_COUNTER),
        )
        results = totals.select(inline("outcomes"), _ROW_COUNTER).drop("model")
        self.results.replace(
            results.withColumn("status", status(col("failures"))), batch_id
        )

    def result(self) -> DataFrame:
        return self.results.read()


def _counter_event(counter: str, key: Column | None = None) -> Column:
    return struct(lit(counter).alias("counter"), lit(key).cast("string").alias("key"))


def _counter_event_for_check(check: Check) -> Column:
    if isinstance(check, KeyCheck):
        return when(
            check.applies(), _counter_event(check.name, to_json(struct(*check.columns)))
        )
    return when(check.broken(), _counter_event(check.name))


def _counter_total(counter: str) -> Column:
    """Return an aggregate for a counter's total, or the number of duplicate keys for a key check."""
    increment = when(col("key").isNull(), col("count")).otherwise(1)
    return coalesce(F.sum(when(col("counter") == counter, increment)), lit(0))
