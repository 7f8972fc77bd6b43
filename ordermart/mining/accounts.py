"""Link buyer accounts that share review IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from ordermart.models import Models
from ordermart.models.lookups import with_customer
from ordermart.operators.components import connected_components
from ordermart.operators.joins import lookup, splittable_join
from ordermart.scratch import cut_lineage

_BUYER_KEY = "customer_unique_id"


def linked_buyer_accounts(models: Models) -> DataFrame:
    """Assign every buyer to a connected component of accounts linked by shared review IDs.

    Edges connect each buyer on a review to its minimum buyer ID, rather than to every other buyer.
    """
    reviews = models["raw_order_reviews"].select("review_id", "order_id").dropna()
    reviews = lookup(reviews, models["stg_orders"], "order_id", "customer_id")
    authors = cut_lineage(
        with_customer(reviews, models, _BUYER_KEY)
        .select("review_id", _BUYER_KEY)
        .dropna()
        .distinct()
    )
    first_authors = authors.groupBy("review_id").agg(
        F.min(_BUYER_KEY).alias("first_author")
    )
    edges = splittable_join(authors, first_authors, "review_id")
    components = connected_components(edges, _BUYER_KEY, "first_author").toDF(
        _BUYER_KEY, "group_id"
    )
    group_sizes = components.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )

    buyers = models["stg_customers"].select(_BUYER_KEY).dropna().distinct()
    buyer_groups = buyers.join(components, _BUYER_KEY, "left").withColumn(
        "group_id", coalesce("group_id", _BUYER_KEY)
    )
    return splittable_join(buyer_groups, group_sizes, "group_id", "left").fillna(
        {"group_size": 1}
    )
