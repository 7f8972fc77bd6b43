"""Mergeable sketches for distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from ordermart.functions.times import month_start, seconds_between
from ordermart.models import Models
from ordermart.models.lookups import buyer_orders, with_customer

# 2^14 HyperLogLog registers take 8 KB and have a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def distinct_sketch(column: Column) -> Column:
    """Aggregate the non-null values of a column of any type into a HyperLogLog sketch."""
    return hll_sketch_agg(when(column.isNotNull(), xxhash64(column)), SKETCH_BITS)


def buyer_sketches(models: Models) -> DataFrame:
    """Build a sketch of distinct buyers for each customer state and purchase month."""
    return (
        buyer_orders(models, "customer_state")
        .groupBy("customer_state", month_start("purchased_at").alias("purchase_month"))
        .agg(distinct_sketch(col("customer_unique_id")).alias("buyers"))
    )


def buyer_estimates(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct buyers by state, by month, by both and overall."""
    by_state = grouping("customer_state") == 0
    by_month = grouping("purchase_month") == 0
    level = (
        when(by_state & by_month, "state_month")
        .when(by_state, "state")
        .when(by_month, "month")
        .otherwise("all")
    )
    estimate = hll_sketch_estimate(hll_union_agg("buyers"))
    return (
        sketches.cube("customer_state", "purchase_month")
        .agg(level.alias("level"), estimate.alias("buyer_estimate"))
        .select("level", "customer_state", "purchase_month", "buyer_estimate")
    )


def delivery_quantiles(
    models: Models, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of purchase-to-delivery time in seconds, per customer state."""
    duration = seconds_between(col("purchased_at"), col("delivered_to_customer_at"))
    orders = (
        models["stg_orders"]
        .select("order_id", "customer_id", duration.alias("seconds"))
        .filter(col("seconds") >= 0)
        .distinct()
    )
    quantiles = percentile_approx(
        "seconds", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        with_customer(orders, models, "customer_state")
        .groupBy("customer_state")
        .agg(
            count("*").alias("order_count"),
            *(
                quantiles[index].alias(f"p{p}_seconds")
                for index, p in enumerate(percentiles)
            ),
        )
    )


def order_line_heavy_hitters(models: Models) -> DataFrame:
    """Find the sellers, products and orders that account for at least 0.5% of order lines."""
    return find_heavy_hitters(
        models["raw_order_items"], ["seller_id", "product_id", "order_id"]
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], support_denominator: int = 200
) -> DataFrame:
    """Return exact counts for values that occur in at least ``1 / support_denominator`` of rows.

    The first pass uses a fixed number of counters per column and has no false negatives.
    The second pass counts only those candidates, so the long tail of keys is never shuffled.
    """
    candidates = df.freqItems(list(columns), support=0.5 / support_denominator).first()
    total = df.count()
    candidate_columns = [
        when(col(column).isin(values), col(column).cast("string")).alias(column)
        for column, values in zip(columns, candidates, strict=True)
    ]
    return (
        df.unpivot([], candidate_columns, "column_name", "key_value")
        .filter(col("key_value").isNotNull())
        .groupBy("column_name", "key_value")
        .agg(
            count("*").alias("line_estimate"),
            lit(total).cast("bigint").alias("total_lines"),
        )
        .filter(col("line_estimate") * support_denominator >= total)
    )
