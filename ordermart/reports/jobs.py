"""Job entry points that compute each report from the raw tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.models import Models
from ordermart.reports import buyers, delivery, payments, reviews, sales, sellers


def star_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales across the product, seller, customer and date dimensions."""
    return sales.star_sales(Models.from_folder(spark, data_dir))


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales with subtotals by period and customer state for drill-down."""
    return sales.sales_rollup(Models.from_folder(spark, data_dir))


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per category and year."""
    return sales.top_products_by_category(Models.from_folder(spark, data_dir))


def category_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth per category."""
    return sales.category_monthly_growth(Models.from_folder(spark, data_dir))


def daily_sales_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales on a gap-free date spine, with trailing and year-to-date revenue."""
    return sales.daily_sales_spine(Models.from_folder(spark, data_dir))


def date_role_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily activity by purchase, delivery and estimated delivery date."""
    return sales.date_role_activity(Models.from_folder(spark, data_dir))


def seller_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and classify sellers by their share of total revenue."""
    return sellers.seller_revenue_classes(Models.from_folder(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, reliability and review score for each seller."""
    return sellers.seller_scorecard(Models.from_folder(spark, data_dir))


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly buyer retention for cohorts defined by first purchase month."""
    return buyers.buyer_cohort_retention(Models.from_folder(spark, data_dir))


def buyer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer by recency, frequency and monetary value (RFM)."""
    return buyers.buyer_rfm(Models.from_folder(spark, data_dir))


def delivery_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery days and late delivery rate per seller state and customer state."""
    return delivery.delivery_by_route(Models.from_folder(spark, data_dir))


def order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count approved, shipped and delivered orders per purchase month, with mean step durations."""
    return delivery.order_funnel(Models.from_folder(spark, data_dir))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and overdue orders at the end of each day, per customer state."""
    return delivery.open_order_backlog(Models.from_folder(spark, data_dir))


def freight_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize freight cost by distance between seller and customer."""
    return delivery.freight_by_distance(Models.from_folder(spark, data_dir))


def payments_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate payment amounts by category and payment type without double counting."""
    return payments.payments_by_category(Models.from_folder(spark, data_dir))


def installment_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the installment amounts due each month, exact to the cent."""
    return payments.installment_schedule(Models.from_folder(spark, data_dir))


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores by delay relative to the estimated delivery date."""
    return reviews.review_score_by_delay(Models.from_folder(spark, data_dir))


def review_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review terms with their frequency in high- and low-scoring reviews."""
    return reviews.review_terms(Models.from_folder(spark, data_dir))
