"""Data quality checks evaluated on every daily run.

To add custom checks, pass a list such as ``[*ALL_CHECKS, unique("stg_reviews", "review_id")]`` to
``run_checks`` or ``DailyRun``.
"""

from __future__ import annotations

from ordermart.models.facts import DATE_ROLES
from ordermart.quality import assertions
from ordermart.quality.checks import (
    Check,
    accepted_values,
    coverage_assertion,
    expression_is_true,
    not_null,
    relationships,
    row_assertion,
    unique,
    unique_combination,
)

# Accepted values from the marketplace's source systems.
ORDER_STATUSES = (
    "delivered",
    "shipped",
    "canceled",
    "unavailable",
    "processing",
    "invoiced",
    "created",
    "approved",
)
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")
REVIEW_SCORES = (1, 2, 3, 4, 5)
QUARTERS = (1, 2, 3, 4)


def _primary_key_checks(model: str, column: str) -> list[Check]:
    return [unique(model, column), not_null(model, column)]


def _not_null_checks(model: str, *columns: str) -> list[Check]:
    return [not_null(model, column) for column in columns]


def _non_negative_checks(model: str, *columns: str) -> list[Check]:
    return [expression_is_true(model, column, ">= 0") for column in columns]


def _positive_checks(model: str, *columns: str) -> list[Check]:
    return [expression_is_true(model, column, "> 0") for column in columns]


STAGING_CHECKS = (
    *_primary_key_checks("stg_customers", "customer_id"),
    *_primary_key_checks("stg_sellers", "seller_id"),
    *_primary_key_checks("stg_category_translation", "category_name"),
    *_primary_key_checks("stg_orders", "order_id"),
    *_not_null_checks("stg_orders", "customer_id"),
    accepted_values("stg_orders", "order_status", ORDER_STATUSES),
    *_primary_key_checks("stg_products", "product_id"),
    *_non_negative_checks("stg_products", "weight_g"),
    *_positive_checks("stg_products", "length_cm", "height_cm", "width_cm"),
    unique_combination("stg_order_items", "order_id", "order_item_id"),
    *_not_null_checks(
        "stg_order_items", "order_id", "order_item_id", "product_id", "seller_id"
    ),
    *_not_null_checks("stg_order_items", "price", "freight_value"),
    *_non_negative_checks("stg_order_items", "price", "freight_value"),
    unique_combination("stg_payments", "order_id", "payment_sequential"),
    *_not_null_checks(
        "stg_payments", "order_id", "payment_sequential", "payment_value"
    ),
    *_non_negative_checks("stg_payments", "payment_installments", "payment_value"),
    accepted_values("stg_payments", "payment_type", PAYMENT_TYPES),
    *_not_null_checks("stg_reviews", "review_id", "order_id"),
    accepted_values("stg_reviews", "review_score", REVIEW_SCORES),
    *_not_null_checks("stg_geolocation", "zip_code_prefix"),
)

DIMENSION_KEY_CHECKS = (
    relationships("fact_sales", "customer_id", "dim_customers", "customer_id"),
    relationships("fact_sales", "product_id", "dim_products", "product_id"),
    relationships("fact_sales", "seller_id", "dim_sellers", "seller_id"),
)

MART_CHECKS = (
    *_primary_key_checks("dim_customers", "customer_id"),
    *_primary_key_checks("dim_products", "product_id"),
    *_primary_key_checks("dim_sellers", "seller_id"),
    *_primary_key_checks("dim_date", "date_day"),
    *_not_null_checks(
        "dim_date",
        "year",
        "quarter",
        "month",
        "day_of_month",
        "day_of_week",
        "is_weekend",
    ),
    accepted_values("dim_date", "quarter", QUARTERS),
    *_primary_key_checks("fact_sales", "sales_key"),
    *_not_null_checks("fact_sales", "order_id", "order_item_id", "purchased_date"),
    *_not_null_checks("fact_sales", "customer_id", "product_id", "seller_id"),
    *_not_null_checks("fact_sales", "price", "freight_value", "total_amount"),
    *_non_negative_checks("fact_sales", "price", "freight_value", "total_amount"),
    *DIMENSION_KEY_CHECKS,
    *(relationships("fact_sales", role, "dim_date", "date_day") for role in DATE_ROLES),
)

ASSERTIONS = (
    row_assertion(
        "stg_orders",
        "approved_at",
        "No order is approved before it was placed.",
        assertions.is_approved_before_purchase,
    ),
    row_assertion(
        "fact_sales",
        "total_amount",
        "The total is price plus freight, to the cent.",
        assertions.has_wrong_total,
    ),
    coverage_assertion("fact_sales", "dates", DATE_ROLES, "dim_date", "date_day"),
)

ALL_CHECKS = (*STAGING_CHECKS, *MART_CHECKS, *ASSERTIONS)


def get_column_checks(model: str, column: str) -> list[Check]:
    """Return the declared checks that reference the given column of a model."""
    return [
        check
        for check in ALL_CHECKS
        if check.model == model and check.names_column(column)
    ]
