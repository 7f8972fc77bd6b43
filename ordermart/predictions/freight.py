"""Estimate effective freight rates per seller state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ordermart.models import Models
from ordermart.models.lookups import with_distance, with_product, with_seller
from ordermart.operators.regression import fit_linear_regression


def freight_rate_model(models: Models, min_lines: int = 30) -> DataFrame:
    """Per seller state: the base fee and the rates per kilogram and kilometre, by least squares."""
    lines_df = with_product(
        models["fact_sales"].filter(col("freight_value") > 0), models, "weight_g"
    )
    lines_df = with_seller(lines_df.filter(col("weight_g") > 0), models, "seller_state")
    observations_df = with_distance(lines_df, models).select(
        "seller_state",
        col("freight_value").cast("double"),
        (col("weight_g") / 1000).alias("kg"),
        "km",
    )
    return (
        fit_linear_regression(
            observations_df.dropna(), ["seller_state"], "freight_value", "kg", "km"
        )
        .filter(col("row_count") >= min_lines)
        .toDF("seller_state", "line_count", "base_fee", "per_kg", "per_km", "rmse")
    )
