"""Payment reports: allocation by category and installment schedules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lead,
    lit,
    nullifzero,
    sequence,
    struct,
    when,
    year,
)

from ordermart.functions.money import to_amount, ratio, total_or_zero
from ordermart.models import Models
from ordermart.models.facts import line_amount
from ordermart.models.lookups import with_category
from ordermart.operators.joins import lookup, splittable_join

# Months are indexed from January of year 0. The supported date range ends with year 9999.
CALENDAR_MONTHS = 10_000 * 12

SCHEDULED = "scheduled"
UNDATED = "undated"
IMPOSSIBLE = "impossible"


def payments_by_category(models: Models) -> DataFrame:
    """Allocate each order's payments to its categories in proportion to their line amounts.

    Each order's lines are pre-aggregated by category and its payments by type, which limits join
    fan-out for large orders. Payments without order lines are allocated to the null category.
    """
    lines = (
        models["stg_order_items"]
        .select("order_id", "product_id", line_amount().alias("weight"))
        .filter(col("order_id").isNotNull() & (col("weight") > 0))
    )
    order_weight = F.sum("weight").over(Window.partitionBy("order_id"))
    shares = (
        with_category(lines, models)
        .groupBy("order_id", "category")
        .agg(F.sum("weight").alias("weight"))
        .select(
            "order_id", "category", ratio(col("weight"), order_weight).alias("share")
        )
    )
    payments = (
        models["stg_payments"]
        .filter(col("payment_value").isNotNull())
        .groupBy("order_id", "payment_type")
        .agg(
            count("*").alias("payments"),
            F.sum(to_amount("payment_value")).alias("paid"),
        )
    )
    allocated = col("paid").cast("double") * coalesce("share", lit(1.0))
    return (
        splittable_join(payments, shares, "order_id", "left")
        .groupBy("category", "payment_type")
        .agg(
            F.sum("payments").alias("payment_count"),
            F.sum(allocated).alias("allocated_value"),
        )
    )


def installment_schedule(models: Models) -> DataFrame:
    """Compute the installment amounts due per month and payment type.

    Installments are equal and monthly. The first is due in the purchase month and includes the
    rounding remainder. A payment without installments is due immediately. Payments that cannot be
    scheduled get a null due month, so totals still reconcile: ``plan`` is ``undated`` if the order
    has no purchase date, and ``impossible`` if the installment count is negative or the plan runs
    past the supported date range.

    Each plan is a positive delta in its first month and a negative delta after its last, so the
    cost is independent of plan length. The date range bounds the aggregated deltas per payment type.
    """
    month = col("month")
    monthly_amount = col("monthly")
    num_months = col("months")

    def build_delta(month_index: Column, sign: int, remainder: Column) -> Column:
        fields = {
            "month": month_index,
            "plans": lit(sign),
            "rate": sign * monthly_amount,
            "once": remainder,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    start_delta = build_delta(month, 1, col("amount") - monthly_amount * num_months)
    end_delta = build_delta(month + num_months, -1, lit(0))
    monthly_deltas = (
        _installment_plans(models)
        .select("payment_type", "plan", inline(array(start_delta, end_delta)))
        .groupBy("payment_type", "plan", "month")
        .agg(*(F.sum(name).alias(name) for name in ("plans", "rate", "once")))
    )
    plan_window = Window.partitionBy("payment_type", "plan").orderBy("month")
    running_totals = monthly_deltas.withColumns(
        {
            "plans": F.sum("plans").over(plan_window),
            "rate": F.sum("rate").over(plan_window),
            "until": lead("month").over(plan_window),
        }
    )
    due_index = col("due")
    due_month = when(col("plan") == SCHEDULED, add_months(lit("0000-01-01"), due_index))
    amount = col("rate") + when(due_index == month, col("once")).otherwise(0)
    return (
        running_totals.filter(col("plans") > 0)
        .withColumn("due", explode(sequence(month, col("until") - 1)))
        .select(
            due_month.alias("due_month"),
            "payment_type",
            "plan",
            col("plans").alias("installment_count"),
            total_or_zero(amount).alias("amount_due"),
        )
    )


def _installment_plans(models: Models) -> DataFrame:
    """Return each payment's ``plan``, first ``month``, ``months``, ``amount`` and ``monthly`` amount."""
    payments = models["stg_payments"].filter(col("payment_value").isNotNull())
    first_month = year("purchased_at") * 12 + F.month("purchased_at") - 1
    num_installments = coalesce(nullifzero("payment_installments"), lit(1))
    plan = (
        when(first_month.isNull(), UNDATED)
        .when(num_installments.between(1, CALENDAR_MONTHS - first_month), SCHEDULED)
        .otherwise(IMPOSSIBLE)
    )
    return (
        lookup(payments, models["stg_orders"], "order_id", "purchased_at")
        .select(
            "payment_type",
            plan.alias("plan"),
            when(plan == SCHEDULED, first_month).otherwise(0).alias("month"),
            when(plan == SCHEDULED, num_installments)
            .otherwise(1)
            .cast("int")
            .alias("months"),
            to_amount("payment_value").alias("amount"),
        )
        .withColumn("monthly", expr("(amount * 100 div months) * 0.01"))
    )
