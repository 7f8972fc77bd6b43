"""Job entry points that run drill-downs and audits on the raw tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.models import Models
from ordermart.quality import assertions, audits, completeness, drilldown, plausibility


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return key values that fail a uniqueness check."""
    return drilldown.duplicate_keys(Models.from_folder(spark, data_dir))


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate line and payment keys, distinguishing exact duplicates from conflicts."""
    return drilldown.duplicate_line_keys(Models.from_folder(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, order lines and payments with a null in a required column."""
    return drilldown.missing_values(Models.from_folder(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order statuses, payment types and review scores outside the accepted values."""
    return drilldown.unaccepted_values(Models.from_folder(spark, data_dir))


def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-range amounts and product measurements."""
    return drilldown.values_out_of_range(Models.from_folder(spark, data_dir))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign keys in the sales fact that have no matching dimension row."""
    return drilldown.missing_dimension_keys(Models.from_folder(spark, data_dir))


def assert_approved_after_purchased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that were approved before they were placed."""
    return assertions.approved_before_purchase(
        Models.from_folder(spark, data_dir)["stg_orders"]
    )


def fact_sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each seller's fact rows with the raw order lines and explain the differences."""
    return audits.sales_reconciliation(Models.from_folder(spark, data_dir))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that are unpaid, overpaid, underpaid or paid without any order lines."""
    return audits.payment_mismatches(Models.from_folder(spark, data_dir))


def review_dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data dropped when deduplicating reviews by review ID."""
    return audits.discarded_reviews(Models.from_folder(spark, data_dir))


def customer_address_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose address has no match in the geolocation table."""
    return audits.unmatched_addresses(Models.from_folder(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines whose price is an outlier for the product."""
    return audits.price_outliers(Models.from_folder(spark, data_dir))


def export_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare order ID coverage across the order, order line, payment and review exports."""
    return completeness.export_coverage(Models.from_folder(spark, data_dir))


def order_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days whose order count suggests missing or duplicated data in the export."""
    return completeness.order_volume_anomalies(Models.from_folder(spark, data_dir))


def order_timeline_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose steps are skipped, out of sequence or inconsistent with their status."""
    return plausibility.timeline_conflicts(Models.from_folder(spark, data_dir))


def stray_geolocation_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return geolocation outliers for each zip prefix, with the likely cause."""
    return plausibility.geolocation_outliers(Models.from_folder(spark, data_dir))
