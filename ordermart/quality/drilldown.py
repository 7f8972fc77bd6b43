"""Drill-down queries that return the failing rows and values for each check type."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ordermart.functions.money import sum_money
from ordermart.models import Models
from ordermart.operators.joins import union_all, find_unmatched
from ordermart.quality.checks import (
    RowCheck,
    find_rule_violations,
    group_by_model,
    unique,
)
from ordermart.quality.declared import DIMENSION_KEY_CHECKS, STAGING_CHECKS

# Reviews are checked in the raw table because staging deduplicates them.
DRILLDOWN_KEY_CHECKS = (
    unique("stg_orders", "order_id"),
    unique("dim_customers", "customer_id"),
    unique("dim_products", "product_id"),
    unique("dim_sellers", "seller_id"),
    unique("raw_order_reviews", "review_id"),
    unique("fact_sales", "sales_key"),
)

_ORDER_MODELS = ("stg_orders", "stg_order_items", "stg_payments")
_LINE_NUMBER_COLUMNS = {
    "stg_order_items": "order_item_id",
    "stg_payments": "payment_sequential",
}


def _get_staging_checks(kind: str) -> list:
    return [check for check in STAGING_CHECKS if check.kind == kind]


def _line_number(model: str) -> Column:
    number = (
        col(_LINE_NUMBER_COLUMNS[model]) if model in _LINE_NUMBER_COLUMNS else lit(None)
    )
    return number.cast("bigint").alias("line_number")


def _find_row_violations(models: Models, checks: Iterable[RowCheck]) -> DataFrame:
    """Return row-level check violations with each row's ``record_id`` and ``line_number``."""

    def find_model_violations(model: str, rules: list[RowCheck]) -> DataFrame:
        record_id = col("product_id" if model == "stg_products" else "order_id")
        return find_rule_violations(
            models[model], rules, record_id.alias("record_id"), _line_number(model)
        )

    return union_all(
        find_model_violations(model, rules)
        for model, rules in group_by_model(checks).items()
    )


def duplicate_keys(models: Models) -> DataFrame:
    """Return duplicate key values with their row counts."""
    return union_all(
        check.failing_rows(models).select(
            *check.labels(), col(check.column_name).alias("key_value"), "row_count"
        )
        for check in DRILLDOWN_KEY_CHECKS
    ).drop("kind")


def duplicate_line_keys(models: Models) -> DataFrame:
    """Return duplicate line and payment keys. A ``version_count`` of 1 means exact duplicates."""

    def find_duplicates(model: str) -> DataFrame:
        df = models[model]
        versions = df.groupBy(*df.columns).agg(count("*").alias("copies"))
        return (
            versions.groupBy(lit(model).alias("model"), "order_id", _line_number(model))
            .agg(F.sum("copies").alias("row_count"), count("*").alias("version_count"))
            .filter(col("row_count") > 1)
        )

    return union_all(
        find_duplicates(check.model)
        for check in _get_staging_checks("unique_combination")
    )


def missing_values(models: Models) -> DataFrame:
    """Return one row per null in a required column of orders, order lines or payments."""
    rules = (
        check
        for check in _get_staging_checks("not_null")
        if check.model in _ORDER_MODELS
    )
    return _find_row_violations(models, rules).select(
        "model", "column_name", col("record_id").alias("order_id"), "line_number"
    )


def unaccepted_values(models: Models) -> DataFrame:
    """Return invalid order statuses, payment types and review scores with their row counts."""
    violations = _find_row_violations(models, _get_staging_checks("accepted_values"))
    return violations.groupBy("model", "column_name", "bad_value").agg(
        count("*").alias("row_count")
    )


def values_out_of_range(models: Models) -> DataFrame:
    """Return one row per amount or product measurement that fails its range check."""
    return _find_row_violations(
        models, _get_staging_checks("expression_is_true")
    ).select(
        "model",
        "column_name",
        "record_id",
        "line_number",
        col("bad_value").cast("double"),
    )


def missing_dimension_keys(models: Models) -> DataFrame:
    """Return orphaned customer, product and seller keys in the sales fact, with affected revenue.

    All three keys are aggregated in one scan of the fact, so each value is looked up only once.
    """
    join_keys = ["column_name", "missing_value"]
    fact_keys = (
        models["fact_sales"]
        .unpivot(
            "total_amount",
            [check.column_name for check in DIMENSION_KEY_CHECKS],
            *join_keys,
        )
        .filter(col("missing_value").isNotNull())
        .groupBy(join_keys)
        .agg(count("*").alias("row_count"), sum_money("total_amount").alias("revenue"))
    )
    dimension_keys = union_all(
        models[check.parent]
        .select(lit(check.column_name), check.parent_column)
        .toDF(*join_keys)
        for check in DIMENSION_KEY_CHECKS
    )
    return find_unmatched(fact_keys, dimension_keys)
