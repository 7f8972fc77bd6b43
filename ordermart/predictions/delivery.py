"""Predict an order's delivery time and late delivery risk at purchase time.

Features use only data available at purchase. A saved model consists of an MLlib pipeline and a
table of per-seller delivery time statistics from the training period.
"""

from __future__ import annotations

import sys
from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    dayofweek,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    month,
    sqrt,
    to_date,
    when,
    zeroifnull,
)

from ordermart.functions.times import SECONDS_PER_DAY, days_between, seconds_between
from ordermart.models import Models
from ordermart.models.lookups import with_customer, with_distance, with_product
from ordermart.operators.joins import splittable_join
from ordermart.predictions.training import (
    fit_and_store,
    positive_class_probability,
    train_then_score,
    binary_label,
)
from ordermart.scratch import cut_lineage

# Pseudo-count that shrinks the target encoding of low-volume sellers toward the global mean.
PRIOR_ORDERS = 5

_NUMERIC_FEATURES = ("promised_days", "handover_days", "km", "lines", "weight_g")
_CATEGORICAL_FEATURES = ("customer_state", "purchase_month", "purchase_weekday")
_NUM_HASH_FEATURES = 512


def shipments(models: Models) -> DataFrame:
    """Return one row per order and seller with the targets ``actual_days`` and ``is_late``.

    Orders without a purchase timestamp are dropped. An order without line items gets a single row
    with a null seller.
    """
    purchased_at = col("purchased_at")
    delivered_at = col("delivered_to_customer_at")
    delivery_days = seconds_between(purchased_at, delivered_at) / SECONDS_PER_DAY
    orders_df = (
        models["stg_orders"]
        .filter(purchased_at.isNotNull())
        .select(
            "order_id",
            "customer_id",
            to_date(purchased_at).alias("purchased_date"),
            days_between(purchased_at, "estimated_delivery_at").alias("promised_days"),
            when(delivery_days >= 0, delivery_days).alias("actual_days"),
            (days_between("estimated_delivery_at", delivered_at) > 0).alias("is_late"),
        )
        .distinct()
    )
    parcels_df = (
        with_product(models["stg_order_items"], models, "weight_g")
        .groupBy("order_id", "seller_id")
        .agg(
            count("*").alias("lines"),
            F.sum("weight_g").alias("weight_g"),
            F.min("shipping_limit_date").alias("deadline"),
        )
    )
    orders_df = with_customer(orders_df, models, "customer_state")
    # Use inner and anti joins: a left join cannot split skewed partitions on its right side.
    with_lines_df = with_distance(
        splittable_join(orders_df, parcels_df, "order_id"), models
    )
    line_order_ids_df = models["stg_order_items"].select("order_id").distinct()
    without_lines_df = splittable_join(
        orders_df, line_order_ids_df, "order_id", "left_anti"
    )
    shipments_df = with_lines_df.unionByName(without_lines_df, allowMissingColumns=True)
    return cut_lineage(
        shipments_df.withColumn(
            "handover_days", days_between("purchased_date", "deadline")
        )
    )


@dataclass(frozen=True)
class DeliveryModel(ABC):
    """Base class for a model of one delivery target, saved in ``folder``."""

    folder: str

    @abstractmethod
    def label(self) -> Column:
        """Return the label column, which is null for orders with an unknown outcome."""

    @abstractmethod
    def learner(self) -> Estimator:
        """Return the estimator used as the final pipeline stage."""

    @abstractmethod
    def output(self) -> list[Column]:
        """Return the actual and predicted output columns."""

    def train(self, train_df: DataFrame) -> None:
        """Train on rows of ``shipments`` and save the model.

        Seller features use leave-one-out target encoding: each order's own delivery time is
        excluded from its sellers' statistics to prevent target leakage.
        """
        log_duration = log1p("actual_days")
        train_df = train_df.withColumn(
            "excess", log_duration - train_df.agg(avg(log_duration)).first()[0]
        )
        seller_stats_df = train_df.groupBy("seller_id").agg(
            F.sum("excess").alias("seller_excess"),
            count("excess").alias("seller_orders"),
        )
        seller_stats_df.write.parquet(f"{self.folder}/sellers")

        leave_one_out_stats = {
            "seller_excess": col("seller_excess") - zeroifnull("excess"),
            "seller_orders": col("seller_orders")
            - col("excess").isNotNull().cast("int"),
        }
        features_df = _order_features(
            self._with_seller_records(train_df).withColumns(leave_one_out_stats)
        )
        labelled_df = features_df.select(
            self.label(), "amounts", *_CATEGORICAL_FEATURES
        ).dropna(subset="label")
        stages = [
            FeatureHasher(
                inputCols=_CATEGORICAL_FEATURES,
                outputCol="slots",
                numFeatures=_NUM_HASH_FEATURES,
            ),
            VectorAssembler(inputCols=["amounts", "slots"], outputCol="features"),
            self.learner(),
        ]
        fit_and_store(
            Pipeline(stages=stages), cut_lineage(labelled_df), f"{self.folder}/pipeline"
        )

    def score(self, shipments_df: DataFrame) -> DataFrame:
        """Score rows of ``shipments`` with the saved model, returning one row per order."""
        model = PipelineModel.load(f"{self.folder}/pipeline")
        scored_df = model.transform(
            _order_features(self._with_seller_records(shipments_df))
        )
        return scored_df.select("order_id", *self.output())

    def _with_seller_records(self, shipments_df: DataFrame) -> DataFrame:
        seller_stats_df = shipments_df.sparkSession.read.parquet(
            f"{self.folder}/sellers"
        )
        return splittable_join(shipments_df, seller_stats_df, "seller_id", "left")


class LateDeliveryRisk(DeliveryModel):
    """Predicts the probability of delivery after the promised date."""

    def label(self) -> Column:
        return binary_label("is_late")

    def learner(self) -> Estimator:
        return LogisticRegression(regParam=0.001, maxIter=50, tol=1e-5)

    def output(self) -> list[Column]:
        return [col("is_late"), positive_class_probability().alias("late_probability")]


class DeliveryDays(DeliveryModel):
    """Predicts days to delivery, log-transforming the long-tailed target to estimate the median."""

    def label(self) -> Column:
        return log1p("actual_days").alias("label")

    def learner(self) -> Estimator:
        return LinearRegression(regParam=0.001, solver="normal")

    def output(self) -> list[Column]:
        predicted_days = least(
            greatest(expm1("prediction"), lit(0.0)), lit(sys.float_info.max)
        )
        return [col("actual_days"), predicted_days.alias("predicted_days")]


def late_delivery_risk(models: Models, cutoff: date, model_dir: str) -> DataFrame:
    """The chance that each order from the cutoff on misses its promised day."""
    shipments_df = shipments(models).dropna(subset="promised_days")
    return train_then_score(
        LateDeliveryRisk(model_dir), shipments_df, "purchased_date", cutoff
    )


def delivery_days_estimate(models: Models, cutoff: date, model_dir: str) -> DataFrame:
    """The days that each order from the cutoff on is expected to take."""
    return train_then_score(
        DeliveryDays(model_dir), shipments(models), "purchased_date", cutoff
    )


def _order_features(shipments_df: DataFrame) -> DataFrame:
    """Aggregate shipments into one feature row per order.

    Uses the farthest and slowest sellers, since the last parcel determines the delivery time.
    """
    seller_encoding = zeroifnull(
        col("seller_excess") / (col("seller_orders") + PRIOR_ORDERS)
    )
    orders_df = shipments_df.groupBy(
        "order_id",
        "purchased_date",
        "customer_state",
        "promised_days",
        "actual_days",
        "is_late",
    ).agg(
        F.sum("lines").alias("lines"),
        F.sum("weight_g").alias("weight_g"),
        F.max("km").alias("km"),
        F.min("handover_days").alias("handover_days"),
        F.max(seller_encoding).alias("slowest_seller"),
        avg(seller_encoding).alias("mean_seller"),
    )
    numeric_features = [
        col("slowest_seller"),
        col("mean_seller"),
        sqrt(zeroifnull("km")),
    ]
    for name in _NUMERIC_FEATURES:
        numeric_features += [
            log1p(greatest(name, lit(0))),
            col(name).isNull().cast("double"),
        ]
    return orders_df.withColumns(
        {
            "amounts": array_to_vector(array(*numeric_features)),
            "purchase_month": month("purchased_date").cast("string"),
            "purchase_weekday": dayofweek("purchased_date").cast("string"),
        }
    )
