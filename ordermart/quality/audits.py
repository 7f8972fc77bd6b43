"""Audits for rows that models drop or duplicate, and errors the declared checks cannot detect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    when,
)

from ordermart.functions.money import TOTAL, sum_money, total_or_zero
from ordermart.functions.text import normalize_place_name
from ordermart.models import Models
from ordermart.models.facts import line_amount, lines_per_order, payments_per_order
from ordermart.operators.joins import splittable_join
from ordermart.operators.medians import exact_medians
from ordermart.scratch import cut_lineage


def daily_control_totals(models: Models) -> DataFrame:
    """Return line count, order count, revenue and ``dim_date`` coverage per purchase date.

    Totals match across builds of one export, so differences reveal stale, lost or duplicate rows.
    """
    daily_totals = (
        models["fact_sales"]
        .groupBy("purchased_date")
        .agg(
            count("*").alias("line_count"),
            count_distinct("order_id").alias("order_count"),
            sum_money("total_amount").alias("revenue"),
        )
    )
    joined = daily_totals.join(
        models["dim_date"], col("purchased_date") == col("date_day"), "left"
    )
    return joined.select(
        *daily_totals.columns, col("date_day").isNotNull().alias("in_dim_date")
    )


def sales_reconciliation(models: Models) -> DataFrame:
    """Reconcile sales per seller: raw lines - orphaned lines + join fan-out = fact lines."""
    order_rows = (
        models["stg_orders"].groupBy("order_id").agg(count("*").alias("order_rows"))
    )
    items = models["stg_order_items"].select(
        "order_id", "seller_id", line_amount().alias("amount")
    )
    match_count = coalesce("order_rows", lit(0))
    weights = {
        "raw": lit(1),
        "dropped": (match_count == 0).cast("int"),
        "added": greatest(match_count - 1, lit(0)),
        "fact": match_count,
    }
    return (
        splittable_join(items, order_rows, "order_id", "left")
        .groupBy("seller_id")
        .agg(
            *(F.sum(weight).alias(f"{name}_lines") for name, weight in weights.items()),
            *(
                sum_money(col("amount") * weight).alias(f"{name}_amount")
                for name, weight in weights.items()
            ),
        )
    )


def payment_mismatches(models: Models) -> DataFrame:
    """Return the orders whose payment total differs from their line item total."""
    lines = lines_per_order(models["stg_order_items"])
    payments = payments_per_order(models["stg_payments"])
    charged = total_or_zero("items_total")
    paid = total_or_zero("paid_total")
    mismatch_type = (
        when(col("payment_count").isNull(), "no_payment")
        .when(col("line_count").isNull(), "no_items")
        .when(paid > charged, "overpaid")
        .when(paid < charged, "underpaid")
    )
    return (
        lines.join(payments, "order_id", "full")
        .select(
            "order_id",
            charged.alias("items_total"),
            paid.alias("paid_total"),
            (paid - charged).cast(TOTAL).alias("difference"),
            mismatch_type.alias("finding"),
        )
        .filter(col("finding").isNotNull())
    )


def discarded_reviews(models: Models) -> DataFrame:
    """Count each duplicate review ID's versions and orders left unreviewed by deduplication."""
    raw = models["raw_order_reviews"]
    versions = raw.groupBy(*raw.columns).agg(count("*").alias("copies"))
    reviewed = (
        models["stg_reviews"].select("order_id", lit(True).alias("reviewed")).distinct()
    )
    unreviewed_order_id = when(col("reviewed").isNull(), col("order_id"))
    return (
        splittable_join(versions, reviewed, "order_id", "left")
        .groupBy("review_id")
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("version_count"),
            count_distinct("order_id").alias("order_count"),
            count_distinct("review_score").alias("score_count"),
            count_distinct(unreviewed_order_id).alias("orders_lost"),
        )
        .filter(col("row_count") > 1)
    )


def unmatched_addresses(models: Models) -> DataFrame:
    """Return customers whose zip prefix, or state or city within it, has no geolocation match.

    Each distinct address is validated once, however many customers share it. Distinct locations
    are materialized first, or the optimizer would normalize every row before deduplicating.
    """
    address_columns = ["zip_code_prefix", "customer_city", "customer_state"]
    customers = models["stg_customers"].select("customer_id", *address_columns)
    geolocation = models["stg_geolocation"]
    locations = cut_lineage(
        geolocation.select("zip_code_prefix", "state", "city").distinct()
    )

    addresses = (
        customers.select(address_columns)
        .distinct()
        .withColumns(
            {
                field: normalize_place_name(f"customer_{field}")
                for field in ("state", "city")
            }
        )
    )
    for match_level, fields in {
        "zip": [],
        "state": ["state"],
        "city": ["city"],
    }.items():
        raw_keys = locations.select("zip_code_prefix", *fields)
        normalized_keys = raw_keys.withColumns(
            {field: normalize_place_name(field) for field in fields}
        ).distinct()
        lookup = normalized_keys.withColumn(f"{match_level}_known", lit(True))
        addresses = splittable_join(addresses, lookup, normalized_keys.columns, "left")

    first_mismatch = coalesce(
        *(
            when(col(f"{name}_known").isNull(), name)
            for name in ("zip", "state", "city")
        )
    )
    unmatched = addresses.select(
        *address_columns, first_mismatch.alias("problem")
    ).dropna(subset="problem")
    return splittable_join(
        customers, unmatched, address_columns, nulls_match=True
    ).distinct()


def price_outliers(models: Models, factor: int = 5, min_lines: int = 5) -> DataFrame:
    """Return lines priced more than ``factor`` times above or below their product's median."""
    lines = (
        models["stg_order_items"]
        .filter(col("product_id").isNotNull() & (col("price") > 0))
        .select("order_id", "order_item_id", "product_id", "seller_id", "price")
    )
    medians = (
        exact_medians(lines, "product_id", ["price"])
        .filter(col("row_count") >= min_lines)
        .select("product_id", col("price").cast("decimal(19,3)").alias("median_price"))
    )
    price = col("price")
    median = col("median_price")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    flagged = splittable_join(lines, medians, "product_id").withColumn(
        "direction", direction
    )
    return flagged.filter(col("direction").isNotNull())
