"""Sales reports by product, category, seller, customer and date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    grouping,
    lit,
    month,
    quarter,
    row_number,
    when,
    year,
)

from ordermart.functions.money import ratio, sum_money, total_or_zero
from ordermart.functions.times import date_range, is_weekend, month_start
from ordermart.models import Models
from ordermart.models.facts import DATE_ROLES
from ordermart.models.lookups import with_category, with_customer, with_seller
from ordermart.scratch import cut_lineage

_PERIOD_LEVELS = {
    "month": ["year", "quarter", "month"],
    "quarter": ["year", "quarter"],
    "year": ["year"],
    "all": [],
}


def _dated_sales(models: Models) -> DataFrame:
    return models["fact_sales"].filter(col("purchased_date").isNotNull())


def _lines_and_revenue() -> tuple[Column, Column]:
    return count("*").alias("line_count"), sum_money("total_amount").alias("revenue")


def star_sales(models: Models) -> DataFrame:
    """Aggregate lines, orders and amounts by month, category, seller state and customer state.

    Counting orders already requires one row per order and group, so customers, the largest
    dimension, are joined after that pre-aggregation rather than to every order line.
    """
    amount_cols = {
        "price_total": "price",
        "freight_total": "freight_value",
        "revenue": "total_amount",
    }
    lines_df = with_seller(
        with_category(models["fact_sales"], models), models, "seller_state"
    )
    orders_df = lines_df.groupBy(
        "order_id", "customer_id", "purchased_date", "category", "seller_state"
    ).agg(
        count("*").alias("lines"),
        *(
            F.sum(source_col).alias(total_col)
            for total_col, source_col in amount_cols.items()
        ),
    )
    month_cols = year("purchased_date").alias("year"), month("purchased_date").alias(
        "month"
    )
    return (
        with_customer(orders_df, models, "customer_state")
        .groupBy(*month_cols, "category", "seller_state", "customer_state")
        .agg(
            F.sum("lines").alias("line_count"),
            count("*").alias("order_count"),
            *(sum_money(total_col).alias(total_col) for total_col in amount_cols),
        )
    )


def sales_rollup(models: Models) -> DataFrame:
    """Roll up sales by month, quarter, year and all time, per customer state and overall.

    Each order has one purchase date and one customer, so lines are pre-aggregated by order, then
    by buyer, state and month. Only those rows are expanded into the eight grouping sets.
    """
    orders_df = (
        models["fact_sales"]
        .groupBy("order_id", "customer_id", "purchased_date")
        .agg(*_lines_and_revenue())
    )
    date_col = col("purchased_date")
    group_cols = [*_PERIOD_LEVELS["month"], "customer_state"]
    buyers_df = (
        with_customer(orders_df, models, "customer_state", "customer_unique_id")
        .withColumns(
            {
                "year": year(date_col),
                "quarter": quarter(date_col),
                "month": month(date_col),
            }
        )
        .groupBy(*group_cols, "customer_unique_id")
        .agg(
            F.sum("line_count").alias("line_count"),
            count("*").alias("order_count"),
            sum_money("revenue").alias("revenue"),
        )
    )
    periods = list(_PERIOD_LEVELS.values())
    grouping_sets = periods + [[*period, "customer_state"] for period in periods]
    period_level = coalesce(
        *(when(grouping(level) == 0, level) for level in ("month", "quarter", "year")),
        lit("all"),
    )
    measures = {
        "line_count": F.sum("line_count"),
        "order_count": F.sum("order_count"),
        "buyer_count": count_distinct("customer_unique_id"),
        "revenue": sum_money("revenue"),
    }
    return (
        buyers_df.groupingSets(grouping_sets, *group_cols)
        .agg(
            period_level.alias("period_level"),
            (grouping("customer_state") == 1).alias("all_states"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select("period_level", "all_states", *group_cols, *measures)
    )


def top_products_by_category(models: Models, top: int = 10) -> DataFrame:
    """Return the top products by revenue per category and year, with their revenue share."""
    yearly_sales_df = (
        _dated_sales(models)
        .filter(col("product_id").isNotNull())
        .groupBy(year("purchased_date").alias("year"), "product_id")
        .agg(*_lines_and_revenue())
    )
    products_df = cut_lineage(with_category(yearly_sales_df, models))
    group_cols = ["year", "category"]
    totals_df = products_df.groupBy(group_cols).agg(
        F.sum("revenue").alias("category_revenue")
    )
    rank_window = Window.partitionBy(group_cols).orderBy(desc("revenue"), "product_id")
    ranked_df = products_df.withColumn("position", row_number().over(rank_window))
    top_products_df = ranked_df.filter(col("position") <= top)
    return top_products_df.join(totals_df, group_cols).select(
        *group_cols,
        "position",
        "product_id",
        "line_count",
        "revenue",
        ratio(col("revenue"), col("category_revenue")).alias("revenue_share"),
    )


def category_monthly_growth(models: Models) -> DataFrame:
    """Return monthly revenue per category with month-over-month and year-over-year growth."""
    monthly_df = (
        with_category(_dated_sales(models), models)
        .groupBy("category", month_start("purchased_date").alias("purchase_month"))
        .agg(sum_money("total_amount").alias("revenue"))
    )
    month_index = year("purchase_month") * 12 + month("purchase_month")
    category_window = Window.partitionBy("category").orderBy(month_index)

    def lag_revenue(months: int) -> Column:
        return total_or_zero(
            F.sum("revenue").over(category_window.rangeBetween(-months, -months))
        )

    def compute_growth_rate(baseline: Column) -> Column:
        return when(baseline > 0, ratio(col("revenue") - baseline, baseline))

    return monthly_df.withColumns(
        {
            "previous_month_revenue": lag_revenue(1),
            "previous_year_revenue": lag_revenue(12),
        }
    ).withColumns(
        {
            "month_growth": compute_growth_rate(col("previous_month_revenue")),
            "year_growth": compute_growth_rate(col("previous_year_revenue")),
        }
    )


def daily_sales_spine(models: Models) -> DataFrame:
    """Return sales for every date from first to last purchase, with 7-day and YTD revenue."""
    daily_df = cut_lineage(
        _dated_sales(models).groupBy("purchased_date").agg(*_lines_and_revenue())
    )
    date_col = col("purchased_date")
    spine_df = daily_df.agg(
        F.min(date_col).alias("first"), F.max(date_col).alias("last")
    ).select(explode(date_range(col("first"), col("last"))).alias("date_day"))
    is_purchase_date = col("date_day") == date_col
    rolling_7d_df = (
        daily_df.withColumn(
            "date_day", explode(date_range(date_col, date_add(date_col, 6)))
        )
        .groupBy("date_day")
        .agg(
            F.sum(when(is_purchase_date, col("line_count"))).alias("line_count"),
            F.sum(when(is_purchase_date, col("revenue"))).alias("revenue"),
            F.sum("revenue").alias("revenue_7d"),
        )
    )
    ytd_window = Window.partitionBy(year("date_day")).orderBy("date_day")
    return spine_df.join(rolling_7d_df, "date_day", "left").select(
        "date_day",
        is_weekend("date_day").alias("is_weekend"),
        coalesce("line_count", lit(0)).alias("line_count"),
        total_or_zero("revenue").alias("revenue"),
        total_or_zero("revenue_7d").alias("revenue_7d"),
        total_or_zero(F.sum("revenue").over(ytd_window)).alias("revenue_ytd"),
    )


def date_role_activity(models: Models) -> DataFrame:
    """Aggregate lines purchased, delivered and promised per day in one scan of the fact table."""
    is_on_time = col("delivered_date") <= col("estimated_delivery_date")
    events_df = (
        models["fact_sales"]
        .withColumn("missed", ~is_on_time.eqNullSafe(True))
        .unpivot(["total_amount", "missed"], list(DATE_ROLES), "role", "date_day")
        .filter(col("date_day").isNotNull())
    )
    is_purchased, is_delivered, is_promised = (
        col("role") == role for role in DATE_ROLES
    )
    count_conditions = {
        "purchased_lines": is_purchased,
        "delivered_lines": is_delivered,
        "promised_lines": is_promised,
        "missed_lines": is_promised & col("missed"),
    }
    revenue_exprs = {
        "purchased_revenue": when(is_purchased, col("total_amount")),
        "delivered_revenue": when(is_delivered, col("total_amount")),
    }
    activity_df = events_df.groupBy("date_day").agg(
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
        *(F.sum(amount).alias(name) for name, amount in revenue_exprs.items()),
    )
    return (
        models["dim_date"]
        .join(activity_df, "date_day", "left")
        .select(
            "date_day",
            "day_of_week",
            *(coalesce(name, lit(0)).alias(name) for name in count_conditions),
            *(total_or_zero(name).alias(name) for name in revenue_exprs),
        )
    )
