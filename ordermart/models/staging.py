"""The staging layer: rename and cast the columns of each raw table.

Staging changes no values and drops no rows, except that reviews are deduplicated by id. Dirty data
passes through so that the checks can find it. Columns are SQL expressions because the same
definition serves DataFrames, streams and catalog views.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ordermart.functions.money import to_amount_sql
from ordermart.functions.times import parse_timestamp_sql

# The staged timestamp columns of an order's lifecycle, in chronological order.
ORDER_STEPS = (
    "purchased_at",
    "approved_at",
    "delivered_to_carrier_at",
    "delivered_to_customer_at",
)


@dataclass(frozen=True)
class StagingView:
    """A projection of one raw table.

    If ``one_row_per`` is set, rows are deduplicated on that column, keeping the row that sorts
    first by ``precedence``. The sort is ascending with nulls first, matching struct comparison.
    """

    name: str
    source: str
    description: str
    columns: tuple[str, ...]
    one_row_per: str | None = None
    precedence: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        """The view's column names, in the same order as their raw source columns."""
        return [expression.rpartition(" AS ")[2] for expression in self.columns]

    def project(self, raw_df: DataFrame) -> DataFrame:
        """Rename and cast the columns of a batch or a stream, without deduplication."""
        return raw_df.selectExpr(*self.columns)

    def apply(self, raw_df: DataFrame) -> DataFrame:
        """Project the raw rows and deduplicate them if ``one_row_per`` is set."""
        projected = self.project(raw_df)
        if not self.one_row_per:
            return projected
        return projected.selectExpr("*", self._rank()).filter("_rank = 1").drop("_rank")

    def query(self, raw_table: str) -> str:
        """Return the SQL that defines the view over a catalog table.

        Deduplication aggregates each column separately to allow column pruning: a query shuffles
        only the columns it reads and their sort keys, and a count shuffles only the key.
        """
        projection = f"SELECT {', '.join(self.columns)} FROM {raw_table}"
        if not self.one_row_per:
            return projection
        select_list = ", ".join(map(self._winning_value, self.names))
        return f"SELECT {select_list} FROM ({projection}) GROUP BY {self.one_row_per}"

    def _winning_value(self, name: str) -> str:
        """Return the SQL expression for a column's value in the top-ranked row.

        Sort terms after the last one that references the column are omitted, because rows that
        are still tied at that point have the same value in it.
        """
        if name == self.one_row_per:
            return name
        positions = (
            i for i, term in enumerate(self.precedence, 1) if name in term.split()
        )
        sort_terms = self.precedence[: max(positions, default=None)]
        return f"min_by({name}, struct({', '.join(sort_terms)})) AS {name}"

    def _rank(self) -> str:
        order = ", ".join(self.precedence)
        return f"row_number() OVER (PARTITION BY {self.one_row_per} ORDER BY {order}) AS _rank"


def _latest_first(time_col: str) -> str:
    return f"TIMESTAMP_NTZ '1970-01-01 00:00:00' - {time_col}"


def _nulls_last(*columns: str) -> tuple[str, ...]:
    return tuple(term for column in columns for term in (f"{column} IS NULL", column))


CUSTOMERS = StagingView(
    "stg_customers",
    "raw_customers",
    "Customer records with their delivery address.",
    (
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix AS zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
)

ORDERS = StagingView(
    "stg_orders",
    "raw_orders",
    "Orders with the times of their steps as zone-free timestamps.",
    (
        "order_id",
        "customer_id",
        "order_status",
        f"{parse_timestamp_sql('order_purchase_timestamp')} AS purchased_at",
        f"{parse_timestamp_sql('order_approved_at')} AS approved_at",
        f"{parse_timestamp_sql('order_delivered_carrier_date')} AS delivered_to_carrier_at",
        f"{parse_timestamp_sql('order_delivered_customer_date')} AS delivered_to_customer_at",
        f"{parse_timestamp_sql('order_estimated_delivery_date')} AS estimated_delivery_at",
    ),
)

ORDER_ITEMS = StagingView(
    "stg_order_items",
    "raw_order_items",
    "Order lines, one per unit sold, with exact amounts.",
    (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        f"{parse_timestamp_sql('shipping_limit_date')} AS shipping_limit_date",
        f"{to_amount_sql('price')} AS price",
        f"{to_amount_sql('freight_value')} AS freight_value",
    ),
)

PAYMENTS = StagingView(
    "stg_payments",
    "raw_order_payments",
    "Payments towards orders, as exported.",
    (
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
)

REVIEWS = StagingView(
    "stg_reviews",
    "raw_order_reviews",
    "The newest version of every review; an undated version counts as the newest.",
    (
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title AS comment_title",
        "review_comment_message AS comment_message",
        f"{parse_timestamp_sql('review_creation_date')} AS created_at",
        f"{parse_timestamp_sql('review_answer_timestamp')} AS answered_at",
    ),
    one_row_per="review_id",
    # Break ties on every column, so that deduplication does not depend on the input row order.
    precedence=(
        _latest_first("created_at"),
        _latest_first("answered_at"),
        *_nulls_last("order_id", "review_score", "comment_title", "comment_message"),
    ),
)

PRODUCTS = StagingView(
    "stg_products",
    "raw_products",
    "Products with their category, listing and size.",
    (
        "product_id",
        "product_category_name AS category_name",
        "product_name_lenght AS name_length",
        "product_description_lenght AS description_length",
        "product_photos_qty AS photos_quantity",
        "product_weight_g AS weight_g",
        "product_length_cm AS length_cm",
        "product_height_cm AS height_cm",
        "product_width_cm AS width_cm",
    ),
)

SELLERS = StagingView(
    "stg_sellers",
    "raw_sellers",
    "Sellers with the address they ship from.",
    (
        "seller_id",
        "seller_zip_code_prefix AS zip_code_prefix",
        "seller_city",
        "seller_state",
    ),
)

GEOLOCATION = StagingView(
    "stg_geolocation",
    "raw_geolocation",
    "Observed points, many for each zip prefix.",
    (
        "geolocation_zip_code_prefix AS zip_code_prefix",
        "geolocation_lat AS latitude",
        "geolocation_lng AS longitude",
        "geolocation_city AS city",
        "geolocation_state AS state",
    ),
)

CATEGORY_TRANSLATION = StagingView(
    "stg_category_translation",
    "raw_category_translation",
    "The English name of each product category.",
    (
        "product_category_name AS category_name",
        "product_category_name_english AS category_name_english",
    ),
)

STAGING_VIEWS = {
    view.name: view
    for view in (
        CUSTOMERS,
        ORDERS,
        ORDER_ITEMS,
        PAYMENTS,
        REVIEWS,
        PRODUCTS,
        SELLERS,
        GEOLOCATION,
        CATEGORY_TRANSLATION,
    )
}
