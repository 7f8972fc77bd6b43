"""Delivery reports: lead times, order funnel, open order backlog and freight cost by distance."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    struct,
    to_date,
    when,
)

from ordermart.functions.money import ratio, sum_money
from ordermart.functions.times import (
    SECONDS_PER_HOUR,
    days_between,
    date_range,
    month_start,
    seconds_between,
)
from ordermart.models import Models
from ordermart.models.lookups import with_customer, with_distance, with_seller
from ordermart.models.staging import ORDER_STEPS
from ordermart.operators.medians import histogram_median

# Orders in these statuses will never be delivered.
ABANDONED_STATUSES = ("canceled", "unavailable")


def delivery_by_route(models: Models) -> DataFrame:
    """Compute delivery days and late delivery rate per route (seller state to customer state).

    The median uses a histogram of whole days, so the date range bounds the rows per route.
    """
    route_cols = ["seller_state", "customer_state"]
    orders = models["stg_orders"].select(
        "order_id",
        "customer_id",
        days_between("purchased_at", "delivered_to_customer_at").alias("days"),
        (days_between("estimated_delivery_at", "delivered_to_customer_at") > 0).alias(
            "late"
        ),
    )
    lines = with_seller(models["stg_order_items"], models, "seller_state")
    origins = lines.select("order_id", "seller_state").distinct()
    shipments = origins.join(
        orders.dropna(subset=["days", "late"]).distinct(), "order_id"
    )
    route_window = Window.partitionBy(route_cols)
    histogram = (
        with_customer(shipments, models, "customer_state")
        .groupBy(*route_cols, "days")
        .agg(count("*").alias("orders"), count_if("late").alias("late"))
        .withColumn("orders_so_far", F.sum("orders").over(route_window.orderBy("days")))
        .withColumn("orders_total", F.sum("orders").over(route_window))
    )
    return histogram.groupBy(route_cols).agg(
        F.sum("orders").alias("order_count"),
        F.sum("late").alias("late_orders"),
        (F.sum("late") / F.sum("orders")).alias("late_share"),
        (F.sum(col("days") * col("orders")) / F.sum("orders")).alias("mean_days"),
        histogram_median(col("days"), "orders").alias("median_days"),
    )


def order_funnel(models: Models) -> DataFrame:
    """Compute the order count and mean hours to reach each funnel step, per purchase month.

    Durations run from the previous step and require both timestamps to be non-null and in order.
    """
    step_names = ("approved", "shipped", "delivered")
    measures = [count("*").alias("order_count")]
    for name, (start, end) in zip(
        step_names, pairwise(map(col, ORDER_STEPS)), strict=True
    ):
        seconds = when(end >= start, seconds_between(start, end))
        measures.append(count(end).alias(f"{name}_orders"))
        measures.append((avg(seconds) / SECONDS_PER_HOUR).alias(f"hours_until_{name}"))
    orders = models["stg_orders"].select("order_id", *ORDER_STEPS).distinct()
    return orders.groupBy(month_start("purchased_at").alias("purchase_month")).agg(
        *measures
    )


def open_order_backlog(models: Models) -> DataFrame:
    """Count open and overdue orders at the end of each day, per customer state.

    Each order emits at most three deltas: when it opens, becomes overdue and closes. The backlog is
    the running sum of the daily deltas, which avoids exploding each order into one row per open day.
    """
    orders = models["stg_orders"]
    order_intervals = (
        orders.filter(~col("order_status").isin(*ABANDONED_STATUSES).eqNullSafe(True))
        .select(
            "order_id",
            "customer_id",
            to_date("purchased_at").alias("opens"),
            date_add(to_date("estimated_delivery_at"), 1).alias("due"),
            to_date("delivered_to_customer_at").alias("closes"),
        )
        .filter(_is_before_close("opens"))
        .distinct()
    )
    overdue_flag = _is_before_close("due").cast("int")
    deltas = array(
        _backlog_delta(col("opens"), lit(1), lit(0)),
        _backlog_delta(greatest("due", "opens"), lit(0), overdue_flag),
        _backlog_delta(col("closes"), lit(-1), -overdue_flag),
    )
    daily_deltas = (
        with_customer(order_intervals, models, "customer_state")
        .select("customer_state", inline(deltas))
        .filter(col("day").isNotNull())
        .groupBy("customer_state", "day")
        .agg(F.sum("open").alias("open"), F.sum("overdue").alias("overdue"))
    )
    state_window = Window.partitionBy("customer_state").orderBy("day")
    running_totals = daily_deltas.select(
        "customer_state",
        "day",
        date_sub(lead("day").over(state_window), 1).alias("until"),
        F.sum("open").over(state_window).alias("open_orders"),
        F.sum("overdue").over(state_window).alias("overdue_orders"),
    )
    last_reported_day = orders.agg(to_date(F.max("purchased_at"))).scalar()
    return (
        running_totals.filter(col("open_orders") > 0)
        .withColumn("until", least("until", last_reported_day))
        .select(
            explode(date_range(col("day"), col("until"))).alias("date_day"),
            "customer_state",
            "open_orders",
            "overdue_orders",
        )
    )


def _is_before_close(date_col: str) -> Column:
    return col(date_col).isNotNull() & (
        col("closes").isNull() | (col(date_col) < col("closes"))
    )


def _backlog_delta(day: Column, open_delta: Column, overdue_delta: Column) -> Column:
    return struct(
        day.alias("day"), open_delta.alias("open"), overdue_delta.alias("overdue")
    )


def freight_by_distance(models: Models, band_km: int = 100) -> DataFrame:
    """Compute the freight-to-price ratio for each seller-to-customer distance band."""
    band = (floor(col("km") / band_km) * band_km).cast("int")
    return (
        with_distance(models["fact_sales"], models)
        .groupBy(band.alias("band_km"))
        .agg(
            count("*").alias("line_count"),
            avg("km").alias("mean_km"),
            sum_money("price").alias("price_total"),
            sum_money("freight_value").alias("freight_total"),
        )
        .withColumn("freight_ratio", ratio(col("freight_total"), col("price_total")))
    )
