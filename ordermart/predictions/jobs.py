"""Prediction jobs that train on a data folder's earlier records and predict the later ones.

Predictions are returned alongside the actual outcomes.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermart.models import Models
from ordermart.predictions import (
    categories,
    complaints,
    delivery,
    demand,
    freight,
    recommendations,
)
from ordermart.scratch import new_scratch_path
from ordermart.warehouse import Warehouse

TRAINING_CUTOFF = date(2018, 5, 1)
FORECAST_START = date(2018, 9, 3)


def late_delivery_risk(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability of late delivery for each order on or after ``cutoff``."""
    models = Models.from_folder(spark, data_dir)
    return delivery.late_delivery_risk(
        models, cutoff, new_scratch_path(spark, "late-delivery-risk")
    )


def delivery_days_estimate(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the delivery time in days for each order on or after ``cutoff``."""
    models = Models.from_folder(spark, data_dir)
    return delivery.delivery_days_estimate(
        models, cutoff, new_scratch_path(spark, "delivery-days")
    )


def review_complaint_score(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the complaint probability of each review on or after ``cutoff`` from text alone."""
    models = Models.from_folder(spark, data_dir)
    return complaints.review_complaint_score(
        models, cutoff, new_scratch_path(spark, "complaints")
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Write ten unpurchased products per buyer to a mart, using purchases before ``cutoff``."""
    models = Models.from_folder(spark, data_dir)
    table = Warehouse.isolated(spark).mart("product_recommendations")
    table.replace(recommendations.product_recommendations(models, cutoff))
    return table.read()


def category_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Forecast four weeks of daily unit demand for each category."""
    return demand.category_demand_forecast(Models.from_folder(spark, data_dir), start)


def product_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for uncategorized products and cross-check the existing labels."""
    return categories.predict_categories(Models.from_folder(spark, data_dir))


def freight_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the freight rates for each seller state."""
    return freight.freight_rate_model(Models.from_folder(spark, data_dir))
