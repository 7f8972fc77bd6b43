"""Build dimensions from staging data. Duplicates are kept so data quality checks can flag them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_format,
    dayofmonth,
    explode,
    lit,
    month,
    quarter,
    rpad,
    struct,
    to_date,
    when,
    year,
)

from ordermart.functions.text import blank_to_null
from ordermart.functions.times import day_of_week, is_weekend
from ordermart.operators.joins import splittable_join
from ordermart.operators.medians import exact_medians

UNCATEGORIZED = "Uncategorized"

PRODUCT_MEASURES = (
    "name_length",
    "description_length",
    "photos_quantity",
    "weight_g",
    "length_cm",
    "height_cm",
    "width_cm",
)

# Day and month names are padded to the length of "Wednesday" and "September".
NAME_WIDTH = 9


def dim_customers(customers: DataFrame) -> DataFrame:
    """Return one row per customer record, without merging records for the same buyer."""
    return customers.select(
        "customer_id",
        "customer_unique_id",
        "zip_code_prefix",
        "customer_city",
        "customer_state",
    )


def dim_sellers(sellers: DataFrame) -> DataFrame:
    """Return one row per seller, including sellers with no sales."""
    return sellers.select("seller_id", "zip_code_prefix", "seller_city", "seller_state")


def dim_products(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Add each product's English category, falling back to the original name or a placeholder."""
    english_name = coalesce(
        blank_to_null("category_name_english"),
        blank_to_null("category_name"),
        lit(UNCATEGORIZED),
    )
    return splittable_join(products, translations, "category_name", "left").select(
        "product_id",
        "category_name",
        english_name.alias("category_name_english"),
        *PRODUCT_MEASURES,
    )


def dim_date(orders: DataFrame, *, trim_names: bool = False) -> DataFrame:
    """Build the date dimension from purchase, delivery and estimated delivery dates in one scan."""
    timestamp_cols = (
        "purchased_at",
        "delivered_to_customer_at",
        "estimated_delivery_at",
    )
    dates = orders.select(
        explode(array(*map(to_date, timestamp_cols))).alias("date_day")
    )

    def format_date(pattern: str) -> Column:
        text = date_format("date_day", pattern)
        return text if trim_names else rpad(text, NAME_WIDTH, " ")

    return (
        dates.dropna()
        .distinct()
        .select(
            "date_day",
            year("date_day").alias("year"),
            month("date_day").alias("month"),
            dayofmonth("date_day").alias("day_of_month"),
            day_of_week("date_day").alias("day_of_week"),
            quarter("date_day").alias("quarter"),
            format_date("EEEE").alias("day_name"),
            format_date("MMMM").alias("month_name"),
            is_weekend("date_day").alias("is_weekend"),
        )
    )


def zip_locations(geolocation: DataFrame) -> DataFrame:
    """Return the median coordinates of each geocoded zip prefix, which are robust to outliers."""
    points = geolocation.filter(col("zip_code_prefix").isNotNull())
    coordinate_cols = ["latitude", "longitude"]
    medians = exact_medians(
        points, "zip_code_prefix", coordinate_cols, distinct_rows=True
    )
    return medians.withColumnRenamed("row_count", "point_count")


def dim_geography(geolocation: DataFrame, locations: DataFrame) -> DataFrame:
    """Return one row per zip prefix with its coordinates and most frequent city and state."""
    name_counts = (
        geolocation.dropna(subset="zip_code_prefix")
        .distinct()
        .unpivot("zip_code_prefix", ["city", "state"], "field", "name")
        .groupBy("zip_code_prefix", "field", "name")
        .agg(count("*").alias("votes"))
    )

    def most_frequent(field: str) -> Column:
        is_candidate = (col("field") == field) & col("name").isNotNull()
        return F.min(when(is_candidate, struct(-col("votes"), "name")))["name"].alias(
            field
        )

    modes = name_counts.groupBy("zip_code_prefix").agg(
        most_frequent("city"), most_frequent("state")
    )
    return modes.join(locations, "zip_code_prefix", "left").select(
        "zip_code_prefix",
        coalesce("point_count", lit(0)).alias("point_count"),
        "latitude",
        "longitude",
        "city",
        "state",
    )
