"""Tests that multi-index hashing matches brute-force Hamming search."""

from __future__ import annotations

import random

import numpy as np
import pytest
from ordermart.llm.hamming_search import (
    ITEMS_PER_KEY,
    nearest_codes,
    segment_widths,
    sign_code,
)
from ordermart.session import create_small_df
from tests.llm.corpora import with_conflicting_columns


def make_codes_df(spark, rows):
    return create_small_df(spark, rows, "id long, code binary")


def brute_force(queries, items, k):
    def to_int_codes(rows):
        valid_rows = {row for row in rows if None not in row}
        return [
            (row_id, int.from_bytes(code.ljust(32, b"\0"), "big"))
            for row_id, code in valid_rows
        ]

    result = []
    for query_id, query_code in to_int_codes(queries):
        nearest = sorted(
            ((query_code ^ item_code).bit_count(), item_id)
            for item_id, item_code in to_int_codes(items)
        )[:k]
        result += [
            (query_id, rank, item_id, distance)
            for rank, (distance, item_id) in enumerate(nearest, 1)
        ]
    return sorted(result)


@pytest.mark.usefixtures("many_partitions")
def test_handles_ties_duplicates_nulls_and_variable_length_codes(spark):
    rng = random.Random(1)
    items = [(item_id, rng.randbytes(3)) for item_id in range(200)]
    items += [(item_id, b"\x0f\xf0\x55") for item_id in range(200, 300)]
    items += [(None, b"\0\0\0"), (300, None), (301, b"\x0f"), (302, b""), *items[:5]]
    queries = [*items[::17], *items[-9:], (999, b"\xff\xff\xff\xff")]
    items_df = with_conflicting_columns(
        make_codes_df(spark, items), "rank", "key", "distance", "query"
    )
    result_df = nearest_codes(make_codes_df(spark, queries), items_df, k=7)
    assert sorted(result_df.collect()) == brute_force(queries, items, 7)


def test_returns_all_items_up_to_max_distance_when_fewer_than_k(spark):
    result_df = nearest_codes(
        make_codes_df(spark, [(1, b"\0")]),
        make_codes_df(spark, [(2, b"\xff"), (3, b"\x01")]),
    )
    assert sorted(result_df.collect()) == [(1, 1, 3, 1), (1, 2, 2, 8)]


def test_empty_tables(spark):
    non_empty_df = make_codes_df(spark, [(1, b"a")])
    empty_df = make_codes_df(spark, [])
    assert (
        nearest_codes(non_empty_df, empty_df).collect()
        == nearest_codes(empty_df, non_empty_df).collect()
        == []
    )


def test_sign_codes(spark):
    vectors = [[1.0, -1.0, 0.0, None, float("nan"), 2.0, 0.0, 0.0, 3.0], [], None]
    codes_df = create_small_df(spark, zip(vectors), "vector array<float>").select(
        sign_code("vector")
    )
    assert [row[0] for row in codes_df.collect()] == [b"\x84\x80", None, None]


def test_segment_width_grows_with_item_count():
    assert segment_widths(64, ITEMS_PER_KEY * 60_000) == [16] * 4
    assert segment_widths(64, ITEMS_PER_KEY * 3_000_000) == [21, 21, 22]
    assert segment_widths(64, 10**15) == [32, 32]
