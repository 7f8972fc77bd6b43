"""Primary and foreign key metadata. Keys are not enforced; data quality checks validate them."""

from __future__ import annotations

from ordermart.models.staging import STAGING_VIEWS
from ordermart.quality.checks import KeyCheck, RelationshipCheck
from ordermart.quality.declared import get_column_checks

# Maps each ID column to the staging view it references.
ID_PARENT_MODELS = {
    "order_id": "stg_orders",
    "customer_id": "stg_customers",
    "product_id": "stg_products",
    "seller_id": "stg_sellers",
}


def is_key(model: str, column: str) -> bool:
    """Return whether the column is part of the model's primary key."""
    is_dedup_key = model in STAGING_VIEWS and STAGING_VIEWS[model].one_row_per == column
    return is_dedup_key or any(
        isinstance(check, KeyCheck) for check in get_column_checks(model, column)
    )


def get_referenced_model(model: str, column: str) -> str | None:
    """Return the model that the column references, or None if it is not a foreign key."""
    for check in get_column_checks(model, column):
        if isinstance(check, RelationshipCheck):
            return check.parent
    parent = (
        ID_PARENT_MODELS.get(column)
        if model in (*STAGING_VIEWS, "fact_sales")
        else None
    )
    return parent if parent != model else None
