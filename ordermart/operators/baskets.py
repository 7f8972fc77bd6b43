"""Metrics of the item co-occurrence graph, computed from ``(basket, item)`` rows.

A basket of k items implies k^2 edges, so the full edge list is never materialised. Each item's
largest basket, its anchor, is handled with arithmetic and lookups. In its other baskets an item is
paired only with items that it shares a second basket with, and its neighbours are counted with
bitmaps. A basket that holds a third of all rows is the anchor of all its items and generates no
pairs. All results are exact.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    ceil,
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ordermart.operators.groups import MAX_GROUP_ROWS, Plan
from ordermart.operators.joins import splittable_join, union_all
from ordermart.scratch import cut_lineage, scratch_tables

# A basket that has to be expanded is salted into tiles of about this many partners per item.
TILE_SIZE = 512

# Baskets with more items than this are bulk orders or placeholder ids, not ordinary purchases.
LARGE_BASKET = 2_000

# Items in at most this many baskets are paired by joining on pairs of baskets.
RARE_ITEM_THRESHOLD = 8

# Item sets are stored as bitmaps, in chunks of this many 64-bit words.
_BITMAP_COLUMNS = [f"word_{index}" for index in range(8)]

# Iterations within one query reuse the graph's shuffles, but longer queries are slow to plan.
_ITERATIONS_PER_QUERY = 5


@dataclass(frozen=True)
class Baskets:
    """``members`` has ``basket``, ``item`` and ``size``; ``items`` has one row for each item."""

    members: DataFrame
    items: DataFrame

    @classmethod
    def of(cls, df: DataFrame, basket: str, item: str) -> Baskets:
        """Build baskets from a basket column and an item column, dropping nulls and duplicates.

        Basket ids are replaced with numeric surrogate keys to reduce shuffle size.
        """
        pairs = cut_lineage(
            df.select(basket, item).toDF("id", "item").dropna().distinct()
        )
        sizes = pairs.groupBy("id").agg(F.count("*").alias("size"))
        sizes = cut_lineage(sizes.withColumn("basket", monotonically_increasing_id()))
        members = cut_lineage(
            _merged(pairs, sizes, "id").select("basket", "item", "size")
        )
        items = members.groupBy("item").agg(
            F.count("*").alias("baskets"),
            count_if(col("size") > 1).alias("shared_baskets"),
            F.sum(col("size") - 1).alias("link_weight"),
            F.max(struct("size", "basket")).alias("anchor"),
        )
        return cls(members, cut_lineage(items))

    def count(self) -> Column:
        """Return the number of baskets as a scalar subquery."""
        return self.members.agg(count_distinct("basket")).scalar()

    def repeated_pairs(self) -> DataFrame:
        """Return the pairs ``item < partner`` whose co-occurrence count ``together`` is at least 2.

        Uses prefix filtering as in set similarity joins (Chaudhuri, Ganti and Kaushik, 2006).
        No basket that two items share is larger than the smaller of their anchors. That anchor
        is checked with a single lookup, and every other shared basket is an anchor of neither.
        """
        has_smaller_anchor = col("anchor") <= col("partner_anchor")
        candidates = (
            self._meet_outside_anchors()
            .filter(col("item") < col("partner"))
            .groupBy(
                "item",
                "partner",
                least("anchor", "partner_anchor")["basket"].alias("basket"),
                when(has_smaller_anchor, col("partner"))
                .otherwise(col("item"))
                .alias("other"),
            )
            .agg(F.count("*").alias("together"))
        )
        memberships = self.members.withColumnRenamed("item", "other")
        pair_count = col("together") + col("size").isNotNull().cast("int")
        return (
            splittable_join(candidates, memberships, ["basket", "other"], "left")
            .select("item", "partner", pair_count.alias("together"))
            .filter(col("together") >= 2)
        )

    def neighbour_counts(self) -> DataFrame:
        """Count the distinct other items that share a basket with each item.

        An item's cover is its set of large baskets, or its anchor if it has none. Items with the
        same cover share one bitmap of the items in those baskets. Their remaining baskets
        contribute only the bits not already set in that bitmap.
        """
        is_large = col("size") > LARGE_BASKET
        anchors = self.items.select("item", "anchor.basket")
        cover_members = (
            self.members.filter(is_large).select("item", "basket").union(anchors)
        )
        cover = sort_array(collect_set("basket")).alias("cover")
        # Items with the same cover get adjacent numbers, which keeps the bitmaps dense.
        covers = cover_members.groupBy("item").agg(cover).orderBy("cover", "item")
        covers = cut_lineage(covers.withColumn("number", monotonically_increasing_id()))
        memberships = cut_lineage(
            _merged(self.members, covers, "item").drop("item", "size")
        )
        bitmaps = cut_lineage(_build_bitmaps(memberships))

        def union_bitmaps(df: DataFrame, *keys: str) -> DataFrame:
            chunks = _merged(df, bitmaps, "basket").groupBy(*keys, "chunk")
            return chunks.agg(*(bit_or(word).alias(word) for word in _BITMAP_COLUMNS))

        cover_baskets = (
            covers.select("cover").distinct().withColumn("basket", explode("cover"))
        )
        cover_words = {word: f"known_{word}" for word in _BITMAP_COLUMNS}
        cover_bitmaps = union_bitmaps(cover_baskets, "cover").withColumnsRenamed(
            cover_words
        )
        cover_counts = cover_bitmaps.groupBy("cover").agg(
            _count_set_bits(cover_words.values()).alias("reach")
        )

        other_bitmaps = union_bitmaps(
            memberships.filter("not array_contains(cover, basket)"), "number", "cover"
        )
        extra_bits = (
            col(word).bitwiseAND(bitwise_not(zeroifnull(cover_words[word])))
            for word in _BITMAP_COLUMNS
        )
        extra_counts = (
            _merged(other_bitmaps, cover_bitmaps, ["cover", "chunk"], "left")
            .groupBy("number")
            .agg(_count_set_bits(extra_bits).alias("further"))
        )
        return (
            splittable_join(covers, cover_counts, "cover")
            .join(extra_counts, "number", "left")
            .select(
                "item",
                (col("reach") - 1 + zeroifnull("further")).alias("neighbour_count"),
            )
        )

    def page_rank(self, iterations: int, damping: float) -> DataFrame:
        """Compute each connected item's PageRank ``score``, weighting edges by shared baskets.

        Scores propagate from items to their baskets and from there back to every member. An
        item's contribution to itself is cancelled by a virtual basket of its own with a negative
        return weight. Each iteration is therefore linear in the number of rows and shuffles only
        the contributions, once in each direction.
        """
        with scratch_tables(self.members.sparkSession) as materialise:
            connected = self.items.filter(col("link_weight") > 0).drop("anchor")
            nodes = materialise(
                connected.withColumn("node", monotonically_increasing_id())
            )
            send_to_baskets, send_to_nodes = (
                _build_propagation_step(materialise(adjacency))
                for adjacency in self._flows(nodes)
            )

            uniform_score = 1 / max(nodes.count(), 1)
            damped_score = (1 - damping) * uniform_score + damping * col("amount")
            scores = nodes.select("node", lit(uniform_score)).toDF("holder", "amount")
            for iteration in range(iterations):
                if iteration and iteration % _ITERATIONS_PER_QUERY == 0:
                    scores = materialise(scores)
                scores = send_to_nodes(send_to_baskets(scores)).withColumn(
                    "amount", damped_score
                )
            item_scores = _merged(scores.toDF("node", "score"), nodes, "node")
            return cut_lineage(item_scores.select("item", "score"))

    def _flows(self, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Build the weighted node-to-basket and basket-to-node adjacency lists."""
        multi_item = self.members.filter(col("size") > 1)
        memberships = cut_lineage(
            _merged(multi_item, nodes, "item").drop("item", "baskets")
        )
        virtual_basket = -1 - col("node")
        weight = 1 / col("link_weight")
        node_to_basket = memberships.select(
            "node", weight, "basket", "shared_baskets"
        ).union(nodes.select("node", weight, virtual_basket, "shared_baskets"))
        basket_to_node = memberships.select("basket", lit(1), "node", "size").union(
            nodes.select(virtual_basket, -col("shared_baskets"), "node", lit(1))
        )
        return _build_adjacency_lists(node_to_basket), _build_adjacency_lists(
            basket_to_node
        )

    def _with_item_facts(self) -> DataFrame:
        item_stats = self.items.select("item", "anchor", "shared_baskets")
        return splittable_join(self.members, item_stats, "item")

    def _meet_outside_anchors(self) -> DataFrame:
        """Generate candidate pairs, with one row per shared basket that is neither item's anchor.

        Rare items are also joined on a second shared basket, the witness, which yields only pairs
        that co-occur at least twice. For the others a self-join within the basket is cheaper.
        """
        memberships = self._with_item_facts().filter(
            (col("size") > 1) & (col("shared_baskets") > 1)
        )
        memberships = cut_lineage(memberships)
        non_anchor = memberships.filter(col("basket") != col("anchor.basket"))
        is_rare = col("shared_baskets") <= RARE_ITEM_THRESHOLD
        use_witness = is_rare & (col("size") > RARE_ITEM_THRESHOLD)
        witnesses = memberships.filter(is_rare).select(
            "item", col("basket").alias("witness")
        )
        basket_pairs = (
            non_anchor.filter(use_witness)
            .join(witnesses, "item")
            .filter("basket != witness")
        )

        def as_partners(df: DataFrame) -> DataFrame:
            return df.withColumnsRenamed(
                {"item": "partner", "anchor": "partner_anchor"}
            )

        pair_columns = ["basket", "item", "anchor", "partner", "partner_anchor"]
        rare_pairs = splittable_join(
            basket_pairs, as_partners(basket_pairs), ["basket", "witness"]
        )
        basket_joins = (
            _join_within_basket(
                non_anchor.filter(~use_witness), as_partners(non_anchor)
            ),
            _join_within_basket(
                non_anchor.filter(use_witness),
                as_partners(non_anchor.filter(~use_witness)),
            ),
        )
        other_pairs = union_all(df.select(pair_columns) for df in basket_joins)
        return rare_pairs.select(pair_columns).distinct().union(other_pairs)


def _merged(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that grow with the graph, avoiding a broadcast via the driver."""
    return splittable_join(left, right.hint("merge"), on, how)


def _build_adjacency_lists(edges: DataFrame) -> DataFrame:
    """Collect the ``receivers`` of each ``holder`` into arrays of about ``TILE_SIZE`` entries."""
    tile = pmod(xxhash64("receiver"), ceil(col("fan_out") / TILE_SIZE)).alias("tile")
    is_hub = (col("fan_out") > MAX_GROUP_ROWS).alias("is_hub")
    return (
        edges.toDF("holder", "share", "receiver", "fan_out")
        .groupBy("holder", "share", is_hub, tile)
        .agg(sort_array(collect_list("receiver")).alias("receivers"))
        .drop("tile")
    )


def _build_propagation_step(adjacency: DataFrame) -> Plan:
    """Build a step that propagates each ``holder``'s weighted ``amount`` and sums it by receiver.

    The join with the adjacency lists reuses the partitioning of the preceding aggregation. Only if
    a holder has too many receivers for one task is a shuffle added to make the join splittable.
    """
    has_hubs = not adjacency.filter("is_hub").isEmpty()

    def propagate(amounts: DataFrame) -> DataFrame:
        if has_hubs:
            joined = _merged(adjacency, amounts, "holder")
        else:
            joined = adjacency.join(amounts.hint("merge"), "holder")
        messages = joined.select(explode("receivers"), col("amount") * col("share"))
        return (
            messages.toDF("holder", "amount")
            .groupBy("holder")
            .agg(F.sum("amount").alias("amount"))
        )

    return propagate


def _build_bitmaps(members: DataFrame) -> DataFrame:
    """Build a bitmap of item ``number`` values per ``basket``, one row per non-empty ``chunk``."""
    word_index = expr("number div 64")
    bit_mask = expr("shiftleft(1L, cast(number % 64 as int))")
    words = (
        bit_or(
            when(word_index % len(_BITMAP_COLUMNS) == index, bit_mask).otherwise(0)
        ).alias(name)
        for index, name in enumerate(_BITMAP_COLUMNS)
    )
    chunk = expr(f"number div {64 * len(_BITMAP_COLUMNS)}").alias("chunk")
    return members.groupBy("basket", chunk).agg(*words)


def _count_set_bits(words: Iterable[Column | str]) -> Column:
    """Return an aggregate expression that counts the set bits in ``words``."""
    return F.sum(sum(map(bit_count, words)))


def _join_within_basket(items: DataFrame, partners: DataFrame) -> DataFrame:
    """Join items to partners in the same basket, salting by tile to spread baskets across tasks."""
    num_tiles = ceil(col("size") / TILE_SIZE)
    replicated_items = items.withColumn(
        "tile", explode(sequence(lit(0), num_tiles - 1))
    )
    salted_partners = partners.withColumn("tile", pmod(xxhash64("partner"), num_tiles))
    return splittable_join(
        replicated_items, salted_partners.drop("size"), ["basket", "tile"]
    )
