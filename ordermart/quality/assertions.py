"""Multi-column business rules and queries that return the rows violating them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from ordermart.models.facts import DATE_ROLES


def is_approved_before_purchase() -> Column:
    """Return whether a staged order was approved before it was placed."""
    return col("approved_at") < col("purchased_at")


def has_wrong_total() -> Column:
    """Return whether a sale's total differs from price plus freight, rounded to cents."""
    return F.round("total_amount", 2) != _expected_total()


def approved_before_purchase(orders: DataFrame) -> DataFrame:
    """Orders that were approved before they were placed."""
    return orders.filter(is_approved_before_purchase()).select(
        "order_id", "purchased_at", "approved_at"
    )


def wrong_totals(sales: DataFrame) -> DataFrame:
    """Sales whose total is not price plus freight, to the cent."""
    return sales.filter(has_wrong_total()).select(
        "sales_key",
        "order_id",
        "order_item_id",
        "price",
        "freight_value",
        "total_amount",
        _expected_total().alias("expected_total"),
    )


def days_missing_from_calendar(sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Days that the sales use in any role but the date dimension lacks."""
    sales_dates = (
        sales.select(explode(array(*DATE_ROLES)).alias("missing_date"))
        .dropna()
        .distinct()
    )
    return sales_dates.join(
        dim_date, col("missing_date") == col("date_day"), "left_anti"
    )


def _expected_total() -> Column:
    return (col("price") + col("freight_value")).cast("decimal(19,2)")
