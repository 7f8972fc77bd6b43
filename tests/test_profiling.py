"""Test that approximate statistics stay within their error bounds of the exact values."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from ordermart.profiling import jobs, sketches
from ordermart.sources.parquet import table_path
from tests.comparison import sql_rows
from tests.rows import to_multiset


@pytest.fixture(params=["odd_dir", "large_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_column_profiles(spark, data_dir):
    profiles = jobs.raw_column_profile(spark, data_dir).collect()
    assert len(profiles) == 52
    for table, column, *stats in profiles:
        values = pq.read_table(table_path(data_dir, table), columns=[column])[
            column
        ].to_pylist()
        distinct = {value for value in values if value is not None}
        numbers = [value for value in distinct if not isinstance(value, str)]
        max_length = max(
            (len(value) for value in distinct if isinstance(value, str)), default=None
        )
        min_max = min(numbers, default=None), max(numbers, default=None)
        assert stats == [
            len(values),
            values.count(None),
            *min_max,
            max_length,
            approx_count(len(distinct)),
        ]


def test_distinct_buyers_at_every_grouping_level(spark, data_dir):
    purchases_sql = """
        SELECT customer_state, date_trunc('month', purchased_at)::DATE, customer_unique_id
        FROM orders_with_customer WHERE purchased_at IS NOT NULL AND customer_unique_id IS NOT NULL
    """
    buyers = defaultdict(set)
    for state, month, buyer in sql_rows(purchases_sql, data_dir):
        buyers["state_month", state, month].add(buyer)
        buyers["state", state, None].add(buyer)
        buyers["month", None, month].add(buyer)
        buyers["all", None, None].add(buyer)
    estimates = {
        row[:3]: row[3]
        for row in jobs.approx_distinct_buyers(spark, data_dir).collect()
    }
    assert estimates == {
        group: approx_count(len(buyer_ids)) for group, buyer_ids in buyers.items()
    }


def test_delivery_quantiles(spark, data_dir):
    durations_sql = """
        SELECT customer_state, list(date_diff('second', purchased_at, delivered_to_customer_at))
        FROM orders_with_customer WHERE delivered_to_customer_at >= purchased_at GROUP BY ALL
    """
    durations = dict(sql_rows(durations_sql, data_dir))
    rows = jobs.approx_delivery_quantiles(spark, data_dir).collect()
    assert {row[0]: row[1] for row in rows} == {
        state: len(durations[state]) for state in durations
    }
    for state, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in durations[state]
            assert (
                sum(value < estimate for value in durations[state])
                <= (quantile + 0.005) * count
            )
            assert (
                sum(value <= estimate for value in durations[state])
                >= (quantile - 0.005) * count
            )


def test_audit_sample_sizes(spark, data_dir):
    statuses = dict(sql_rows("SELECT order_id, order_status FROM raw_orders", data_dir))
    sample = jobs.order_audit_sample(spark, data_dir).collect()
    assert len({row.order_id for row in sample}) == len(sample)
    assert all(statuses[row.order_id] == row.order_status for row in sample)
    expected = {}
    for status, stratum_size in Counter(statuses.values()).items():
        sample_size = min(stratum_size, max(20, math.ceil(stratum_size / 100)))
        expected[status, stratum_size, stratum_size / sample_size] = sample_size
    assert Counter(row[1:] for row in sample) == expected


def test_finds_heavy_hitter_spread_across_partitions_of_unique_keys(spark):
    offset = col("id") % 200
    key = when(offset == 7, "heavy").when(offset < 150, col("id").cast("string"))
    df = spark.range(400_000, numPartitions=40).select(key.alias("key"))
    assert to_multiset(sketches.find_heavy_hitters(df, ["key"])) == {
        ("key", "heavy", 2000, 400_000): 1
    }
