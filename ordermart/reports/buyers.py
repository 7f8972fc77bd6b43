"""Buyer reports: cohort retention and RFM scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    expr,
    lit,
    months_between,
    unix_date,
    when,
)

from ordermart.functions.money import TOTAL, sum_money
from ordermart.functions.times import month_start
from ordermart.models import Models
from ordermart.models.lookups import buyer_orders, with_customer
from ordermart.operators.ordered import ordered_scan
from ordermart.scratch import cut_lineage

SCORE_LEVELS = 5


def buyer_cohort_retention(models: Models) -> DataFrame:
    """Compute monthly buyer retention for cohorts defined by first purchase month.

    Both windows have one row per month in each partition, so the date range bounds partition size.
    """
    buyer_months = (
        buyer_orders(models)
        .select("customer_unique_id", month_start("purchased_at").alias("month"))
        .distinct()
        .withColumn(
            "cohort_month",
            F.min("month").over(Window.partitionBy("customer_unique_id")),
        )
    )
    months_since = months_between("month", "cohort_month").cast("int")
    return (
        buyer_months.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_buyers"))
        .withColumn(
            "cohort_size",
            F.max("active_buyers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", col("active_buyers") / col("cohort_size"))
    )


def buyer_rfm(models: Models) -> DataFrame:
    """Compute each buyer's recency, frequency and monetary value, scored 1 to 5 by quintile."""
    orders = (
        models["fact_sales"]
        .filter(col("purchased_date").isNotNull())
        .groupBy("order_id", "customer_id", "purchased_date")
        .agg(F.sum("total_amount").alias("amount"))
    )
    buyers = cut_lineage(
        with_customer(orders, models, "customer_unique_id")
        .filter(col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(
            unix_date(F.max("purchased_date")).alias("last_day"),
            count("*").alias("frequency"),
            sum_money("amount").alias("monetary"),
        )
    )
    bands = _score_bands(buyers, ["last_day", "frequency", "monetary"]).collect()

    def score(measure: str) -> Column:
        candidate_scores = [
            when(col(measure) >= band.lowest, band.score)
            for band in bands
            if band.measure == measure
        ]
        return array_max(array(lit(1), *candidate_scores))

    latest_day = max(
        (int(band.highest) for band in bands if band.measure == "last_day"), default=0
    )
    return buyers.select(
        "customer_unique_id",
        (latest_day - col("last_day")).alias("recency_days"),
        "frequency",
        "monetary",
        score("last_day").alias("r_score"),
        score("frequency").alias("f_score"),
        score("monetary").alias("m_score"),
    )


def _score_bands(buyers: DataFrame, measures: list[str]) -> DataFrame:
    """Return the exact value range for each score, with at most five rows per measure."""
    values = [col(name).cast(TOTAL).alias(name) for name in measures]
    histogram = (
        buyers.unpivot([], values, "measure", "value")
        .groupBy("measure", "value")
        .agg(count("*").alias("buyers"))
    )
    score = expr(f"1 + {SCORE_LEVELS} * (buyers_so_far - buyers) div buyers_total")
    return (
        ordered_scan(histogram, ["measure"], ["value"], sums=["buyers"])
        .groupBy("measure", score.alias("score"))
        .agg(F.min("value").alias("lowest"), F.max("value").alias("highest"))
    )
