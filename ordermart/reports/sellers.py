"""Seller revenue and service quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    when,
)

from ordermart.functions.money import TOTAL, ratio, sum_money, total_or_zero
from ordermart.models import Models
from ordermart.models.facts import line_amount, reviews_per_order
from ordermart.operators.joins import splittable_join
from ordermart.operators.ordered import ordered_scan

# A seller gets the first class whose limit exceeds the cumulative revenue percentage of all
# higher-ranked sellers.
CLASS_LIMITS = {"A": 80, "B": 95, "C": 100}


def seller_revenue_classes(models: Models) -> DataFrame:
    """Rank sellers with positive revenue and add their cumulative share and ABC class."""
    sellers_df = (
        models["fact_sales"]
        .filter(col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(sum_money("total_amount").alias("revenue"), lit(1).alias("sellers"))
        .filter(col("revenue") > 0)
    )
    sort_cols = [desc("revenue"), "seller_id"]
    ranked_df = ordered_scan(sellers_df, [], sort_cols, sums=["sellers", "revenue"])
    running_total = col("revenue_so_far").cast(TOTAL)
    grand_total = col("revenue_total").cast(TOTAL)
    prior_total = running_total - col("revenue")
    class_exprs = (
        when(prior_total * 100 < grand_total * limit, name)
        for name, limit in CLASS_LIMITS.items()
    )
    return ranked_df.select(
        "seller_id",
        "revenue",
        col("sellers_so_far").alias("position"),
        ratio(running_total, grand_total).alias("cumulative_share"),
        coalesce(*class_exprs).alias("revenue_class"),
    )


def seller_scorecard(models: Models) -> DataFrame:
    """Return volume, revenue, cancellation, late handover and review metrics per known seller."""
    is_late = col("delivered_to_carrier_at") > col("shipping_limit_date")
    seller_orders_df = (
        splittable_join(models["stg_order_items"], models["stg_orders"], "order_id")
        .groupBy("seller_id", "order_id")
        .agg(
            count("*").alias("lines"),
            F.sum(line_amount()).alias("amount"),
            bool_or(col("order_status") == "canceled").alias("canceled"),
            bool_or(is_late).alias("late"),
        )
    )
    reviews_df = reviews_per_order(models["stg_reviews"])
    metrics_df = (
        splittable_join(seller_orders_df, reviews_df, "order_id", "left")
        .groupBy("seller_id")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("amount").alias("revenue"),
            count("*").alias("order_count"),
            count_if("canceled").alias("canceled_orders"),
            count_if("late").alias("late_handover_orders"),
            F.sum("review_count").alias("review_count"),
            (F.sum("score_total") / F.sum("review_count")).alias("mean_review_score"),
        )
    )
    count_cols = [
        name for name, data_type in metrics_df.dtypes if data_type == "bigint"
    ]
    return (
        models["dim_sellers"]
        .select("seller_id")
        .distinct()
        .join(metrics_df, "seller_id", "left")
        .fillna(0, count_cols)
        .withColumn("revenue", total_or_zero("revenue"))
    )
