"""Exact nearest-neighbour search on binary codes using multi-index hashing (Norouzi et al., 2012).

A code is split into m segments and indexed by each of them. A code that differs from a query in
fewer than m * (r + 1) bits differs in at most r bits of some segment. The search therefore joins
the index with the keys at radius 0, 1, 2, ... around the query's segments, and a query is complete
once its k-th verified distance is below that bound. The index and queries both stay distributed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    bit_count,
    coalesce,
    col,
    conv,
    explode,
    expr,
    get,
    length,
    lit,
    lpad,
    nanvl,
    posexplode,
    row_number,
    rpad,
    sequence,
    shiftright,
    size,
    substring,
    transform,
    unhex,
    when,
)

from ordermart.operators.joins import splittable_join
from ordermart.scratch import cut_lineage, scratch_tables
from ordermart.session import shuffle_partitions

# A probe is a shuffled row, which costs about as much as verifying this many items.
ITEMS_PER_KEY = 32

MIN_SEGMENT_BITS = 8
MAX_SEGMENT_BITS = 40


def sign_code(vector: Column | str) -> Column:
    """Quantize a vector to a binary code with one bit per dimension, set for positive values.

    Null and NaN values map to 0, and the last byte is zero-padded. Returns null for a null or
    empty vector.
    """

    def encode_byte(start: Column) -> Column:
        values = (nanvl(get(vector, start + bit), lit(0.0)) for bit in range(8))
        bits = (
            when(value > 0, 128 >> bit).otherwise(0) for bit, value in enumerate(values)
        )
        return lpad(F.hex(sum(bits)), 2, "0")

    starts = sequence(lit(0), size(vector) - 1, lit(8))
    return when(size(vector) > 0, unhex(array_join(transform(starts, encode_byte), "")))


def nearest_codes(queries: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` items nearest to each query, as (query_id, rank, neighbour_id, distance).

    Both inputs need an ``id`` and a binary ``code``; other columns are ignored. The metric is
    Hamming distance, with shorter codes zero-padded. Ties go to the smaller id, and a query that
    is also an item matches itself. Rows with a null id or code are dropped, and duplicate rows
    count once. If there are fewer than ``k`` items, all of them are returned for every query.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    with scratch_tables(items.sparkSession) as materialize:
        query_codes = materialize(_select_valid_codes(queries, "query_id"))
        # Among items with the same code, only the first k can appear in any result.
        item_codes = materialize(
            _top_k_per_key(
                _select_valid_codes(items, "neighbour_id"), k, "code", "neighbour_id"
            )
        )
        num_items = item_codes.count()
        max_length = (
            query_codes.select("code")
            .union(item_codes.select("code"))
            .agg(F.max(length("code")))
        )
        widths = segment_widths(8 * (max_length.first()[0] or 1), num_items)

        query_codes = query_codes.select(
            "query_id", _split_code("code", widths).alias("query")
        )
        index = item_codes.select(
            "neighbour_id", _split_code("code", widths).alias("item")
        )
        index = index.select("*", posexplode("item").alias("segment", "key"))

        pending = (
            query_codes.select("query").distinct().withColumn("bound", lit(sum(widths)))
        )
        top_k = None
        for radius in range(max(widths) + 1):
            matches = _verify_candidates(
                _generate_probes(pending, widths, radius), index, len(widths), radius
            )
            candidates = (
                matches if top_k is None else matches.unionByName(top_k.drop("rank"))
            )
            top_k = materialize(
                _top_k_per_key(candidates, k, "query", "distance", "neighbour_id")
            )
            bounded = _tighten_bounds(
                pending, top_k.filter(col("rank") == min(k, num_items))
            )
            pending = materialize(
                bounded.filter(col("bound") >= len(widths) * (radius + 1))
            )
            if num_items == 0 or pending.isEmpty():
                break
        results = splittable_join(query_codes, top_k, "query")
        return cut_lineage(
            results.select("query_id", "rank", "neighbour_id", "distance")
        )


def segment_widths(num_bits: int, num_items: int) -> list[int]:
    """Choose near-equal segment widths so that each key has about ``ITEMS_PER_KEY`` items."""
    target_width = math.log2(max(num_items / ITEMS_PER_KEY, 2**MIN_SEGMENT_BITS))
    num_segments = max(
        round(num_bits / target_width), math.ceil(num_bits / MAX_SEGMENT_BITS)
    )
    return [(num_bits + i) // num_segments for i in range(num_segments)]


def _select_valid_codes(df: DataFrame, id_alias: str) -> DataFrame:
    return df.select(col("id").alias(id_alias), "code").dropna().distinct()


def _top_k_per_key(df: DataFrame, k: int, key: str, *order_by: str) -> DataFrame:
    """Return the top ``k`` rows per key with their ``rank``. Tasks prune before the shuffle."""
    rank = row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def _split_code(code_col: str, widths: Sequence[int]) -> Column:
    """Split a code into an array of integer segments."""
    digits = rpad(F.hex(code_col), sum(widths) // 4, "0")
    segments = []
    for width, end in zip(widths, accumulate(widths)):
        first = (end - width) // 4
        last = math.ceil(end / 4)
        raw_bits = conv(substring(digits, first + 1, last - first), 16, 10).cast("long")
        segments.append(
            shiftright(raw_bits, 4 * last - end).bitwiseAND((1 << width) - 1)
        )
    return array(*segments)


def _generate_probes(
    queries: DataFrame, widths: Sequence[int], radius: int
) -> DataFrame:
    """Generate every (segment, key) exactly ``radius`` bits away from a query's segment.

    A code first matched at this radius in segment s is at least m * radius + s bits away, so
    segments beyond a query's distance bound are skipped.
    """
    probes = (
        queries.select("*", posexplode("query").alias("segment", "key"))
        .filter(col("bound") >= len(widths) * radius + col("segment"))
        .repartition(shuffle_partitions(queries.sparkSession), "query", "segment")
        .withColumn("bit", get(lit(list(widths)), "segment"))
    )
    for flips_left in reversed(range(radius)):
        lower_bits = sequence(lit(flips_left), col("bit") - 1)
        probes = probes.filter(col("bit") > flips_left).withColumn(
            "bit", explode(lower_bits)
        )
        probes = probes.withColumn("key", expr("key ^ shiftleft(1L, bit)"))
    return probes.drop("bit")


def _verify_candidates(
    probes: DataFrame, index: DataFrame, num_segments: int, radius: int
) -> DataFrame:
    """Return items within a query's bound that were not matched at an earlier radius or segment.

    Spark estimates the probe count from the query count, so the merge hint prevents a broadcast.
    """
    distances = [
        bit_count(col("query")[i].bitwiseXOR(col("item")[i]))
        for i in range(num_segments)
    ]
    match_steps = array(
        *(num_segments * distance + i for i, distance in enumerate(distances))
    )
    return (
        splittable_join(probes.hint("merge"), index, ["segment", "key"])
        .withColumn("distance", sum(distances))
        .filter(col("distance") <= col("bound"))
        .filter(array_min(match_steps) == num_segments * radius + col("segment"))
        .select("query", "neighbour_id", "distance")
    )


def _tighten_bounds(queries: DataFrame, kth_neighbours: DataFrame) -> DataFrame:
    """Tighten each query's bound to its farthest neighbour's distance once its top k is full."""
    joined = queries.join(kth_neighbours, "query", "left")
    return joined.select("query", coalesce("distance", "bound").alias("bound"))
