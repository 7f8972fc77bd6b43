"""Product recommendations based on co-purchase segments.

Segments are initialized by seller and refined by label propagation: each buyer is assigned the
most common segment among their products, and each product the most common among its buyers.
Purchases are weighted equally, and the cost is linear in their number; no pairs are generated.

A product's score is the buyer's share of purchases in its segment times the product's share of
that segment's purchases, plus a small popularity term. Both terms increase with its buyer count,
so the best candidates rank at the top of the buyer's segments or of the whole catalogue. Scoring
only those candidates gives exactly the same result as scoring every product.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    inline,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    to_date,
    when,
    xxhash64,
    zeroifnull,
)

from ordermart.models import Models
from ordermart.models.lookups import buyer_orders
from ordermart.operators.groups import apply_by_group_size
from ordermart.operators.joins import splittable_join
from ordermart.operators.ordered import first_per_key, ordered_scan
from ordermart.scratch import cut_lineage
from ordermart.session import shuffle_partitions

_BUYER_KEY = "customer_unique_id"

REFINEMENT_ITERATIONS = 2

# Smoothing prior added to each segment's purchase total to down-weight tiny segments.
PRIOR_PURCHASES = 10

# Weight of a product's global popularity (the fraction of all buyers who purchased it).
POPULARITY_WEIGHT = 1.5

# Rankings are paginated so the candidates for a very large purchase history spread across tasks.
RANKS_PER_PAGE = 1024
_PAGE_COLUMNS = ("product_id", "buyers")


def purchases(models: Models, cutoff: date) -> DataFrame:
    """Return the distinct (buyer, product, seller) rows for orders placed before ``cutoff``."""
    orders = buyer_orders(models).filter(to_date("purchased_at") < cutoff)
    lines = models["stg_order_items"].dropna(subset="product_id")
    joined = splittable_join(
        lines, orders.select("order_id", _BUYER_KEY).distinct(), "order_id"
    )
    return cut_lineage(joined.select(_BUYER_KEY, "product_id", "seller_id").distinct())


def learn_segments(purchases_df: DataFrame) -> DataFrame:
    """Assign a ``segment`` to each product. Products with the same buyers share a segment.

    Votes are divided by the square root of the segment size so one segment cannot absorb the rest.
    """
    return _assign_segments(purchases_df, _owned_products(purchases_df))


def recommend(purchases_df: DataFrame, top_k: int = 10) -> DataFrame:
    """Return each buyer's ``top_k`` unpurchased products, or all of them if fewer exist."""
    owned = _owned_products(purchases_df)
    segmented = cut_lineage(
        splittable_join(owned, _assign_segments(purchases_df, owned), "product_id")
    )
    pages = cut_lineage(
        _paginate_rankings(_rank_products(_with_global_segment(segmented)))
    )
    total_buyers = segmented.select(_BUYER_KEY).distinct().count()

    def count_by_segment(df: DataFrame) -> DataFrame:
        return (
            _with_global_segment(df)
            .groupBy(_BUYER_KEY, "segment")
            .agg(count("*").alias("held"))
        )

    def score_small_groups(df: DataFrame) -> DataFrame:
        """Shuffle a buyer's candidates once as arrays, then explode and rank them in one task."""
        history_size = F.max("held").over(Window.partitionBy(_BUYER_KEY))
        buyer_segments = count_by_segment(df.repartition(_BUYER_KEY)).withColumn(
            "history", history_size
        )
        return _select_top_candidates(
            _generate_candidates(buyer_segments, df, pages, top_k, gather=True),
            total_buyers,
            top_k,
        )

    def score_large_groups(df: DataFrame) -> DataFrame:
        history_sizes = df.groupBy(_BUYER_KEY).agg(count("*").alias("history"))
        buyer_segments = splittable_join(
            count_by_segment(df), history_sizes, _BUYER_KEY
        )
        return _select_top_candidates(
            _generate_candidates(buyer_segments, df, pages, top_k, gather=False),
            total_buyers,
            top_k,
        )

    return apply_by_group_size(
        segmented, _BUYER_KEY, score_small_groups, score_large_groups
    )


def product_recommendations(models: Models, cutoff: date) -> DataFrame:
    """Recommend ten unpurchased products per buyer, using purchases before ``cutoff``."""
    return recommend(purchases(models, cutoff))


def _owned_products(purchases_df: DataFrame) -> DataFrame:
    return cut_lineage(purchases_df.select(_BUYER_KEY, "product_id").distinct())


def _assign_segments(purchases_df: DataFrame, owned: DataFrame) -> DataFrame:
    seller_counts = purchases_df.groupBy(
        "product_id", xxhash64("seller_id").alias("segment")
    ).count()
    segments = first_per_key(seller_counts, ["product_id"], [desc("count"), "segment"])
    top_segment = F.min(struct(-col("count"), "segment"))["segment"].alias("segment")
    has_multiple_products = (F.sum("count") > 1).alias("links_products")
    for _ in range(REFINEMENT_ITERATIONS):
        segmented = splittable_join(
            owned, segments.select("product_id", "segment"), "product_id"
        )
        segment_counts = segmented.groupBy(_BUYER_KEY, "segment").count()
        buyer_labels = cut_lineage(
            segment_counts.groupBy(_BUYER_KEY).agg(top_segment, has_multiple_products)
        )
        segment_sizes = buyer_labels.groupBy("segment").agg(count("*").alias("members"))
        votes = (
            splittable_join(owned, buyer_labels, _BUYER_KEY)
            .groupBy("product_id", "segment")
            .agg(count_if("links_products").alias("votes"))
        )
        vote_score = col("votes") / sqrt("members")
        votes_with_sizes = splittable_join(votes, segment_sizes, "segment")
        segments = first_per_key(
            votes_with_sizes, ["product_id"], [vote_score.desc(), "segment"]
        )
    return cut_lineage(segments.select("product_id", "segment"))


def _with_global_segment(df: DataFrame) -> DataFrame:
    """Emit each purchase twice: in its own segment and in the global (null) segment."""
    return df.withColumn("segment", explode(array("segment", lit(None))))


def _rank_products(df: DataFrame) -> DataFrame:
    """Rank each segment's products by ``buyers``, adding ``rank`` and ``buyers_total``."""
    counts = df.groupBy("segment", "product_id").agg(
        count("*").alias("buyers"), lit(1).alias("ranks")
    )
    sort_order = [desc("buyers"), "product_id"]
    ranked = ordered_scan(counts, ["segment"], sort_order, sums=["ranks", "buyers"])
    return ranked.withColumnRenamed("ranks_so_far", "rank")


def _paginate_rankings(rankings: DataFrame) -> DataFrame:
    """Collect each segment's ranking into arrays per ``page``, keyed by zero-based rank offset."""
    offset = col("rank") - 1
    page = (offset - offset % RANKS_PER_PAGE).alias("page")
    entries = sort_array(collect_list(struct("rank", *_PAGE_COLUMNS)))
    arrays = (entries[column].alias(column) for column in _PAGE_COLUMNS)
    return rankings.groupBy("segment", page, "buyers_total").agg(*arrays)


def _generate_candidates(
    buyer_segments: DataFrame,
    owned: DataFrame,
    pages: DataFrame,
    top_k: int,
    *,
    gather: bool,
) -> DataFrame:
    """Return the top products in each buyer's segments, plus owned ones with null ``affinity``.

    With ``gather``, all rows for a buyer are co-located in one partition.
    """
    # If a buyer owns n products in a segment, at least `top_k` of its top n + `top_k` are unowned.
    max_rank = col("held") + top_k
    page = explode(sequence(lit(0), max_rank - 1, lit(RANKS_PER_PAGE)))
    affinity = when(isnull("segment"), 0).otherwise(col("held") / col("history"))
    page_limit = least(max_rank - col("page"), lit(RANKS_PER_PAGE)).cast("int")
    page_requests = buyer_segments.withColumn("page", page).withColumns(
        {"affinity": affinity, "ranks": page_limit}
    )

    def slice_page(values: Column | str) -> Column:
        return F.slice(values, 1, col("ranks"))

    # Every buyer needs the first global page, so a scalar subquery supplies it once per task,
    # after the shuffle.
    is_first_global_page = isnull("segment") & (col("page") == 0)
    first_global_page = (
        pages.filter(is_first_global_page).select(struct(*_PAGE_COLUMNS)).scalar()
    )
    joined = splittable_join(
        page_requests.filter(~is_first_global_page),
        pages,
        ["segment", "page"],
        nulls_match=True,
    )
    owned_arrays = owned.select(_BUYER_KEY, array("product_id").alias("product_id"))
    candidates = (
        joined.withColumns({column: slice_page(column) for column in _PAGE_COLUMNS})
        .unionByName(
            page_requests.filter(is_first_global_page), allowMissingColumns=True
        )
        .unionByName(
            owned_arrays.withColumn("buyers", array(lit(0))), allowMissingColumns=True
        )
    )
    salt_columns = [] if gather else ["page", F.hash("product_id")]
    arrays = {
        column: coalesce(column, slice_page(first_global_page[column]))
        for column in _PAGE_COLUMNS
    }
    # An array explodes into a dozen rows or more, so Spark must not coalesce these partitions.
    return (
        candidates.repartition(
            shuffle_partitions(candidates.sparkSession), _BUYER_KEY, *salt_columns
        )
        .withColumns(arrays)
        .select(
            _BUYER_KEY, "affinity", "buyers_total", inline(arrays_zip(*_PAGE_COLUMNS))
        )
    )


def _select_top_candidates(
    candidates: DataFrame, total_buyers: int, top_k: int
) -> DataFrame:
    segment_share = col("buyers") / (zeroifnull("buyers_total") + PRIOR_PURCHASES)
    popularity = col("buyers") / max(total_buyers, 1)
    score = col("affinity") * segment_share + POPULARITY_WEIGHT * popularity
    rank_window = Window.partitionBy(_BUYER_KEY).orderBy(desc("score"), "product_id")
    return (
        candidates.groupBy(_BUYER_KEY, "product_id")
        .agg(F.max(score).alias("score"), bool_or(isnull("affinity")).alias("is_owned"))
        .filter(~col("is_owned"))
        .select(
            _BUYER_KEY,
            row_number().over(rank_window).alias("position"),
            "product_id",
            "score",
        )
        .filter(col("position") <= top_k)
    )
