"""Predict product categories with Gaussian naive Bayes on log-transformed product measures.

A single aggregation computes the sufficient statistics for every fold's model. The weights are
materialized as a table and cogrouped with products in tiles, so scoring scales to any number of
categories. Null or non-positive measures are omitted from a product's likelihood, whereas MLlib's
classifier would require imputation.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    greatest,
    lit,
    log,
    nullif,
    pmod,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from ordermart.models import Models
from ordermart.models.dimensions import PRODUCT_MEASURES, UNCATEGORIZED
from ordermart.scratch import store

# Approximate tile size: the number of products and categories a task scores at once.
TILE_PRODUCTS = 20_000
TILE_CATEGORIES = 256

# Pseudo-count for shrinking each category's variance toward the pooled variance.
PRIOR_PRODUCTS = 5

_MIN_VARIANCE = 1e-3


def predict_categories(models: Models, folds: int = 10) -> DataFrame:
    """Each product's known category, and the one predicted by a model that never saw it.

    Labelled products get out-of-fold predictions; unlabelled products use a model trained on all
    folds. The prediction is null only if the training folds contain no labels.
    """
    known_category = nullif("category_name_english", lit(UNCATEGORIZED))
    fold = when(known_category.isNull(), folds).otherwise(
        pmod(xxhash64("product_id"), lit(folds))
    )
    products = store(
        models["dim_products"]
        .select(
            "product_id",
            known_category.alias("known_category"),
            fold.alias("fold"),
            *(log(measure).alias(measure) for measure in PRODUCT_MEASURES),
        )
        .distinct()
    )
    weights = store(_fit(_out_of_fold_moments(products, folds)))
    predictions_df = _classify(products, weights, folds)
    return products.select("product_id", "known_category").join(
        predictions_df, "product_id", "left"
    )


def _out_of_fold_moments(products: DataFrame, folds: int) -> DataFrame:
    """Compute the out-of-fold product count and each measure's power sums per fold and label."""
    powers = {
        f"{m}_{power}": col(m) ** power for m in PRODUCT_MEASURES for power in (0, 1, 2)
    }
    terms = {"products": lit(1), **powers}
    return (
        products.dropna(subset="known_category")
        .groupBy(col("known_category").alias("label"), col("fold").alias("seen_in"))
        .agg(*(zeroifnull(F.sum(term)).alias(name) for name, term in terms.items()))
        .withColumn("fold", _explode_range(folds + 1))
        .where(col("fold") != col("seen_in"))
        .groupBy("fold", "label")
        .agg(*(F.sum(name).alias(name) for name in terms))
    )


def _fit(moments_df: DataFrame) -> DataFrame:
    """Fit log-likelihood ``weights``: intercept, then each measure's presence, value and square."""
    pooled_stats, weights = [], [log("products")]
    for measure in PRODUCT_MEASURES:
        count, total, sum_squares = (col(f"{measure}_{power}") for power in (0, 1, 2))
        scatter = greatest(sum_squares - try_divide(total**2, count), lit(0.0))
        pooled_count = greatest(F.sum(count), lit(1.0))
        pooled_stats.append((F.sum(total) / pooled_count).alias(f"{measure}_mean"))
        pooled_stats.append(
            (F.sum(scatter) / pooled_count).alias(f"{measure}_variance")
        )

        mean = coalesce(try_divide(total, count), f"{measure}_mean")
        smoothed_scatter = scatter + PRIOR_PRODUCTS * col(f"{measure}_variance")
        variance = smoothed_scatter / (count + PRIOR_PRODUCTS) + _MIN_VARIANCE
        weights += [
            -0.5 * (log(variance) + mean**2 / variance),
            mean / variance,
            -0.5 / variance,
        ]
    fold_stats_df = broadcast(moments_df.groupBy("fold").agg(*pooled_stats))
    return moments_df.join(fold_stats_df, "fold").select(
        "fold", "label", array(weights).alias("weights")
    )


def _classify(products: DataFrame, weights: DataFrame, folds: int) -> DataFrame:
    """Find each product's top-scoring label within each category block, then across blocks."""
    num_blocks = max(
        math.ceil(weights.where(col("fold") == folds).count() / TILE_CATEGORIES), 1
    )
    (max_fold_size,) = products.groupBy("fold").count().agg(F.max("count")).first()
    num_shards = math.ceil((max_fold_size or 1) / TILE_PRODUCTS)

    def score_tile(
        features_pdf: pd.DataFrame, weights_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if features_pdf.empty or weights_pdf.empty:
            return pd.DataFrame()
        weights_pdf = weights_pdf.sort_values("label")
        scores = np.stack(features_pdf["terms"]) @ np.stack(weights_pdf["weights"]).T
        max_scores = scores.max(axis=1)
        return features_pdf[["product_id"]].assign(
            cost=-max_scores,
            label=weights_pdf["label"].to_numpy()[scores.argmax(axis=1)],
            odds=np.exp(scores - max_scores[:, None]).sum(axis=1),
        )

    powers = (
        zeroifnull(col(m) ** power) for m in PRODUCT_MEASURES for power in (0, 1, 2)
    )
    features_df = products.select(
        "product_id", "fold", array(lit(1.0), *powers).alias("terms")
    )
    features_df = features_df.withColumns(
        {
            "shard": _hash_bucket(num_shards, "product_id"),
            "block": _explode_range(num_blocks),
        }
    )
    tiled_weights_df = weights.withColumns(
        {
            "shard": _explode_range(num_shards),
            "block": _hash_bucket(num_blocks, "label"),
        }
    )
    tile_keys = ["fold", "shard", "block"]
    candidates_df = (
        features_df.groupBy(tile_keys)
        .cogroup(tiled_weights_df.groupBy(tile_keys))
        .applyInPandas(
            score_tile, "product_id string, cost double, label string, odds double"
        )
        .groupBy("product_id")
        .agg(
            sort_array(collect_list(struct("cost", "label", "odds"))).alias("finalists")
        )
    )
    best_candidate = col("finalists")[0]
    softmax_denominator = aggregate(
        "finalists",
        lit(0.0),
        lambda acc, block: acc
        + block["odds"] * exp(best_candidate["cost"] - block["cost"]),
    )
    return candidates_df.select(
        "product_id",
        best_candidate["label"].alias("predicted_category"),
        (1 / softmax_denominator).alias("confidence"),
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1)))


def _hash_bucket(num_buckets: int, key: str) -> Column:
    return pmod(F.hash(key), lit(num_buckets)).cast("long")
