"""Market basket analysis of products and categories."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, collect_set, size, sort_array

from ordermart.models import Models
from ordermart.models.dimensions import UNCATEGORIZED
from ordermart.models.lookups import with_category
from ordermart.operators.baskets import Baskets
from ordermart.operators.joins import splittable_join
from ordermart.scratch import cut_lineage


def _order_baskets(models: Models) -> Baskets:
    return Baskets.of(models["stg_order_items"], "order_id", "product_id")


def products_bought_together(models: Models) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their lift."""
    baskets = _order_baskets(models)
    pairs = baskets.repeated_pairs().toDF("product_a", "product_b", "pair_orders")
    for side in ("a", "b"):
        order_counts = baskets.items.select("item", "baskets").toDF(
            f"product_{side}", f"{side}_orders"
        )
        pairs = splittable_join(pairs, order_counts, f"product_{side}")
    lift = col("pair_orders") / col("a_orders") * (baskets.count() / col("b_orders"))
    return pairs.withColumn("lift", lift)


def product_centrality(
    models: Models, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank and degree of each product in the co-purchase graph."""
    baskets = _order_baskets(models)
    ranked = baskets.neighbour_counts().join(
        baskets.page_rank(iterations, damping), "item"
    )
    return ranked.withColumnRenamed("item", "product_id")


def frequent_category_sets(
    models: Models, min_orders: int = 5, support_divisor: int = 500
) -> DataFrame:
    """Mine frequent category itemsets with FP-growth.

    An itemset needs at least ``min_orders`` orders and a support of ``1 / support_divisor`` or
    more. Categories are deduplicated per order, so basket size is bounded by the number of
    categories rather than the order size.
    """
    baskets = cut_lineage(
        with_category(models["stg_order_items"], models)
        .filter(col("order_id").isNotNull() & (col("category") != UNCATEGORIZED))
        .groupBy("order_id")
        .agg(collect_set("category").alias("items"))
        .select("items")
    )
    basket_count = baskets.count()
    min_count = max(min_orders, -(-basket_count // support_divisor))
    # FP-growth converts support back to a count; subtracting 0.5 avoids rounding errors.
    min_support = min((min_count - 0.5) / max(basket_count, 1), 1.0)
    itemsets = FPGrowth(minSupport=min_support).fit(baskets).freqItemsets
    return itemsets.filter(col("freq") >= min_count).select(
        array_join(sort_array("items"), "|").alias("categories"),
        size("items").alias("set_size"),
        col("freq").alias("order_count"),
        (col("freq") / basket_count).alias("support"),
    )
