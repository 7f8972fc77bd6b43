"""Completeness checks on the source exports. Row-level checks cannot detect missing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    percentile,
    to_date,
    when,
)

from ordermart.functions.times import day_of_week, date_range
from ordermart.models import Models
from ordermart.operators.joins import union_all
from ordermart.scratch import cut_lineage

_ORDER_EXPORTS = {
    "order": "raw_orders",
    "line": "raw_order_items",
    "payment": "raw_order_payments",
    "review": "raw_order_reviews",
}


def export_coverage(models: Models) -> DataFrame:
    """Count order IDs and rows, grouped by which of the four order exports contain the ID.

    Exports extracted at different times show up as order lines or payments without an order, or
    vice versa. The tables are unioned and aggregated to avoid a join.
    """
    order_refs = union_all(
        models[table].select("order_id", lit(export).alias("part"))
        for export, table in _ORDER_EXPORTS.items()
    )
    counts_per_order = (
        order_refs.filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            *(
                count_if(col("part") == export).alias(export)
                for export in _ORDER_EXPORTS
            )
        )
    )
    presence_flags = (
        (col(export) > 0).alias(f"has_{export}") for export in _ORDER_EXPORTS
    )
    return counts_per_order.groupBy(*presence_flags).agg(
        count("*").alias("order_ids"),
        *(F.sum(export).alias(f"{export}_rows") for export in _ORDER_EXPORTS),
    )


def order_volume_anomalies(
    models: Models, weeks: int = 8, deviations: int = 4
) -> DataFrame:
    """Return days with abnormally low or high order counts, including days with no orders.

    The baseline is the median for the same weekday over the previous ``weeks``, at least half of
    which must be available. ``deviations`` is the threshold in Poisson standard deviations (the
    square root of the baseline). The window has one row per day, so the date range bounds its size.
    """
    daily_counts = cut_lineage(
        models["stg_orders"]
        .filter(col("purchased_at").isNotNull())
        .groupBy(to_date("purchased_at").alias("date_day"))
        .agg(count_distinct("order_id").alias("order_count"))
    )
    date_spine = daily_counts.agg(
        F.min("date_day").alias("first"), F.max("date_day").alias("last")
    ).select(explode(date_range(col("first"), col("last"))).alias("date_day"))
    lookback = (
        Window.partitionBy(day_of_week("date_day"))
        .orderBy("date_day")
        .rowsBetween(-weeks, -1)
    )
    enough_history = 2 * count("*").over(lookback) >= weeks
    orders = col("order_count")
    baseline = col("usual_orders")
    return (
        date_spine.join(daily_counts, "date_day", "left")
        .fillna({"order_count": 0})
        .withColumn(
            "usual_orders", when(enough_history, percentile(orders, 0.5).over(lookback))
        )
        .filter((orders - baseline) ** 2 > deviations**2 * greatest(baseline, lit(1)))
        .withColumn("direction", when(orders < baseline, "low").otherwise("high"))
    )
