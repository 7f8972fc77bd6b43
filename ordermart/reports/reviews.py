"""Review reports: scores by delivery delay and by comment term."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, explode, when

from ordermart.functions.text import distinct_terms
from ordermart.functions.times import days_between
from ordermart.models import Models
from ordermart.models.facts import scored_reviews
from ordermart.operators.joins import splittable_join


def _is_low_score() -> Column:
    return col("review_score") <= 2


def _is_high_score() -> Column:
    return col("review_score") >= 4


def review_score_by_delay(models: Models, max_days: int = 30) -> DataFrame:
    """Aggregate review scores by days past the estimated delivery, clamped to +/- ``max_days``."""
    delay = days_between("estimated_delivery_at", "delivered_to_customer_at")
    clamped = (
        when(delay > max_days, max_days)
        .when(delay < -max_days, -max_days)
        .otherwise(delay)
    )
    delays = (
        models["stg_orders"].select("order_id", clamped.alias("delay_days")).distinct()
    )
    reviews = scored_reviews(models["stg_reviews"]).select(
        "order_id",
        "review_score",
        col("comment_message").rlike(r"[^ \t\r\n]").alias("commented"),
    )
    return (
        splittable_join(reviews, delays, "order_id")
        .groupBy("delay_days")
        .agg(
            count("*").alias("review_count"),
            avg("review_score").alias("mean_score"),
            avg(_is_low_score().cast("int")).alias("low_share"),
            count_if("commented").alias("comment_count"),
        )
    )


def review_terms(models: Models, min_reviews: int = 5) -> DataFrame:
    """Compute the review count and score statistics for each term in the review comments."""
    return (
        scored_reviews(models["stg_reviews"])
        .filter(col("comment_message").isNotNull())
        .select(
            "review_score", explode(distinct_terms("comment_message")).alias("term")
        )
        .groupBy("term")
        .agg(
            count("*").alias("review_count"),
            count_if(_is_low_score()).alias("low_count"),
            count_if(_is_high_score()).alias("high_count"),
            avg("review_score").alias("mean_score"),
        )
        .filter(col("review_count") >= min_reviews)
    )
