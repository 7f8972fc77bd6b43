"""Compute reports and predictions from a built warehouse and save them as tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame

from ordermart.incremental import history
from ordermart.mining import accounts, hubs, products
from ordermart.models import Models
from ordermart.predictions import (
    categories,
    complaints,
    demand,
    freight,
    recommendations,
)
from ordermart.predictions.delivery import delivery_days_estimate, late_delivery_risk
from ordermart.profiling import columns, samples, sketches
from ordermart.quality import audits, completeness, drilldown, plausibility
from ordermart.reports import buyers, delivery, payments, reviews, sales, sellers
from ordermart.warehouse import Warehouse

REPORTS: dict[str, Callable[[Models], DataFrame]] = {
    "star_sales": sales.star_sales,
    "sales_rollup": sales.sales_rollup,
    "top_products_by_category": sales.top_products_by_category,
    "category_monthly_growth": sales.category_monthly_growth,
    "daily_sales_spine": sales.daily_sales_spine,
    "date_role_activity": sales.date_role_activity,
    "seller_revenue_classes": sellers.seller_revenue_classes,
    "seller_scorecard": sellers.seller_scorecard,
    "buyer_cohort_retention": buyers.buyer_cohort_retention,
    "buyer_rfm": buyers.buyer_rfm,
    "buyer_address_history": history.buyer_address_history,
    "linked_buyer_accounts": accounts.linked_buyer_accounts,
    "order_funnel": delivery.order_funnel,
    "delivery_by_route": delivery.delivery_by_route,
    "open_order_backlog": delivery.open_order_backlog,
    "freight_by_distance": delivery.freight_by_distance,
    "delivery_hub_clusters": hubs.delivery_hub_clusters,
    "freight_rate_model": freight.freight_rate_model,
    "payments_by_category": payments.payments_by_category,
    "installment_schedule": payments.installment_schedule,
    "review_score_by_delay": reviews.review_score_by_delay,
    "review_terms": reviews.review_terms,
    "products_bought_together": products.products_bought_together,
    "product_centrality": products.product_centrality,
    "frequent_category_sets": products.frequent_category_sets,
    "product_category_prediction": categories.predict_categories,
    "raw_column_profile": columns.raw_column_profile,
    "approx_delivery_quantiles": sketches.delivery_quantiles,
    "approx_heavy_keys": sketches.order_line_heavy_hitters,
    "order_audit_sample": samples.order_audit_sample,
    "check_unique": drilldown.duplicate_keys,
    "check_unique_combination": drilldown.duplicate_line_keys,
    "check_not_null": drilldown.missing_values,
    "check_accepted_values": drilldown.unaccepted_values,
    "check_value_ranges": drilldown.values_out_of_range,
    "check_relationships": drilldown.missing_dimension_keys,
    "daily_control_totals": audits.daily_control_totals,
    "fact_sales_reconciliation": audits.sales_reconciliation,
    "payment_reconciliation": audits.payment_mismatches,
    "review_dedup_audit": audits.discarded_reviews,
    "customer_address_check": audits.unmatched_addresses,
    "price_outliers": audits.price_outliers,
    "export_coverage": completeness.export_coverage,
    "order_volume_anomalies": completeness.order_volume_anomalies,
    "order_timeline_check": plausibility.timeline_conflicts,
    "stray_geolocation_points": plausibility.geolocation_outliers,
}

# Predictions are fitted on data before a cutoff date. The first group also saves its model.
_TRAINED_PREDICTIONS: dict[str, Callable[[Models, date, str], DataFrame]] = {
    "late_delivery_risk": late_delivery_risk,
    "delivery_days_estimate": delivery_days_estimate,
    "review_complaint_score": complaints.review_complaint_score,
}
_DIRECT_PREDICTIONS: dict[str, Callable[[Models, date], DataFrame]] = {
    "product_recommendations": recommendations.product_recommendations,
    "category_demand_forecast": demand.category_demand_forecast,
}
PREDICTIONS = (*_TRAINED_PREDICTIONS, *_DIRECT_PREDICTIONS)


def store_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Compute the named report, overwrite its analytics table and return the result."""
    return _compute_and_store(warehouse, name, REPORTS[name])


def store_prediction(warehouse: Warehouse, name: str, cutoff: date) -> DataFrame:
    """Train on data before ``cutoff`` and overwrite the named prediction's table.

    Each trained model is saved to a new directory under ``<warehouse>/models``, so previous
    versions remain usable.
    """
    if name in _DIRECT_PREDICTIONS:
        return _compute_and_store(warehouse, name, _DIRECT_PREDICTIONS[name], cutoff)
    model_dir = f"{warehouse.root}/models/{name}/{cutoff}-{uuid4().hex[:8]}"
    return _compute_and_store(
        warehouse, name, _TRAINED_PREDICTIONS[name], cutoff, model_dir
    )


def _compute_and_store(
    warehouse: Warehouse, name: str, compute: Callable[..., DataFrame], *args: object
) -> DataFrame:
    table = warehouse.mart(name)
    description = compute.__doc__.splitlines()[0]
    table.replace(compute(Models.from_warehouse(warehouse), *args), description)
    return table.read()
