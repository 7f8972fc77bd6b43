"""Test streaming jobs with a restart for each new input and a forced replay of each micro-batch."""

from __future__ import annotations

import re
from datetime import date
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from ordermart.duckdb_sql import build_statement
from ordermart.session import create_small_df
from ordermart.sources.landed import export_name
from ordermart.sources.parquet import read_stream, table_path
from ordermart.streaming.checks import OrderLineChecks
from ordermart.streaming.ingest import PaymentFileLoad
from ordermart.streaming.models import LatestReviews, SalesFactStream
from ordermart.streaming.order_feed import HourlyUpdates, OrderStatusCounts
from ordermart.streaming.sessions import BuyerSessions
from ordermart.streaming.table import BatchTable
from tests.comparison import assert_matches_sql
from tests.rows import (
    create_arrow_table,
    to_multiset,
    get_values_by_key,
    create_df,
    item,
    make_landed_file,
    order,
    review,
    time,
    update,
)


def write_feed_file(feed_dir: Path, table: str, rows: list[dict]) -> None:
    table_dir = Path(table_path(str(feed_dir), table))
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        create_arrow_table(table, rows), table_dir / f"{uuid4().hex}.parquet"
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes input rows, fails the job before its commit, then reruns it."""

    def process_with_replay(job_type, *rows_per_source: list[dict], **job_kwargs):
        class FailingJob(job_type):
            def store(self, batch, batch_id):
                super().store(batch, batch_id)
                raise RuntimeError("stopped before the commit")

        def run_job(job):
            streams = (
                read_stream(spark, str(tmp_path), table) for table in job.sources
            )
            job.start(*streams, state_partitions=2).awaitTermination()
            return job

        for table, rows in zip(job_type.sources, rows_per_source, strict=True):
            write_feed_file(tmp_path, table, rows)
        with pytest.raises(StreamingQueryException, match="stopped before the commit"):
            run_job(FailingJob(spark, str(tmp_path / "job"), **job_kwargs))
        return run_job(job_type(spark, str(tmp_path / "job"), **job_kwargs))

    return process_with_replay


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def test_latest_reviews_match_staging_view(deliver, odd_dir):
    reviews = read_rows(odd_dir, "raw_order_reviews")
    deliver(LatestReviews, reviews[::2])
    job = deliver(LatestReviews, reviews[1::2])
    assert_matches_sql(job.result(), build_statement("stg_reviews"), odd_dir)


def test_streaming_fact_sales_matches_batch_build(deliver, odd_dir):
    items = read_rows(odd_dir, "raw_order_items")
    orders = read_rows(odd_dir, "raw_orders")
    assert deliver(SalesFactStream, items[::2], []).result().isEmpty()
    deliver(SalesFactStream, [], orders[::2])
    job = deliver(SalesFactStream, items[1::2], orders[1::2])
    assert_matches_sql(job.result(), build_statement("fact_sales"), odd_dir)


def test_payment_files_are_loaded_exactly_once_or_rejected(deliver):
    header = (
        "order_id,payment_sequential,payment_type,payment_installments,payment_value\n"
    )
    name = export_name("raw_order_payments")
    valid_row = "o1,1,boleto,1,2.675\n"
    deliver(
        PaymentFileLoad,
        [
            make_landed_file(1, name, header + valid_row * 2),
            make_landed_file(2, name, valid_row),
        ],
    )
    new_files = [
        make_landed_file(3, name, f"{header}{valid_row}o2,x,,,"),
        make_landed_file(4, "notes.txt", header + valid_row),
    ]
    job = deliver(
        PaymentFileLoad, [*new_files, make_landed_file(5, name, header + valid_row)]
    )

    assert to_multiset(job.result()) == {("boleto", 2, 3, Decimal("8.04")): 1}
    assert get_values_by_key(job.refusals.read(), "file_id", "problem") == {
        2: "bad_header",
        3: "unreadable payment_sequential",
    }


def test_status_counts_reflect_upserts_and_deletes(spark, deliver):
    snapshot_df = create_df(
        spark, "raw_orders", [order("o1"), order("o1"), order("o2"), order("o3")]
    )
    march = date(2018, 3, 1)
    first_batch = [
        update(2, "2018-10-02 00:00:00", order("o1", None, None)),
        update(3, "2018-10-02 00:00:00", order("o2"), deleted=True),
    ]
    job = deliver(OrderStatusCounts, first_batch, raw_orders=snapshot_df)
    assert set(to_multiset(job.result())) == {
        (None, None, 1, 1),
        (march, "delivered", 1, 0),
    }

    second_batch = [
        update(1, "2018-10-01 00:00:00", order("o2")),
        update(4, "2018-10-02 00:00:00", order("o1")),
        update(5, "2018-10-03 00:00:00", order("new", status="created")),
    ]
    job = deliver(OrderStatusCounts, first_batch + second_batch, raw_orders=snapshot_df)
    assert set(to_multiset(job.result())) == {
        (march, "delivered", 2, 1),
        (march, "created", 1, 1),
    }


def test_hourly_counts_include_late_updates_and_ignore_duplicates(deliver):
    first_order = order("o1", status=None)
    second_order = order("o2", status=None)
    on_time_update = update(
        1, "2018-11-04 00:10:00", first_order, received="2018-11-04 01:10:00"
    )
    late_update = update(
        2, "2018-11-04 00:59:59", second_order, received="2018-11-20 00:00:00"
    )
    deletion = update(3, "2018-11-04 01:00:00", order("o1"), deleted=True)
    deliver(HourlyUpdates, [on_time_update, on_time_update, deletion])
    assert to_multiset(
        deliver(HourlyUpdates, [on_time_update, late_update]).result()
    ) == {
        (time("2018-11-04 00:00:00"), None, 2, 1, time("2018-11-20 00:00:00")): 1,
        (
            time("2018-11-04 01:00:00"),
            "withdrawn",
            1,
            0,
            time("2018-11-04 01:00:00"),
        ): 1,
    }


def test_line_checks_detect_duplicates_across_batches(deliver):
    def get_failed_checks(job):
        assert job.result().count() == 9
        return set(to_multiset(job.result().filter("status = 'fail'").drop("status")))

    job = deliver(
        OrderLineChecks, [item("o1", price=-0.004), item("o2", None, price=-0.005)]
    )
    assert get_failed_checks(job) == {
        ("order_item_id", "not_null", 1, 2),
        ("price", "expression_is_true", 1, 2),
    }
    assert get_failed_checks(
        deliver(OrderLineChecks, [item("o1"), item("o1"), item("o2", None)])
    ) == {
        ("order_item_id", "not_null", 2, 5),
        ("price", "expression_is_true", 1, 5),
        ("order_id,order_item_id", "unique_combination", 2, 5),
    }


def test_late_arriving_order_merges_two_sessions(spark, deliver):
    buyer = {"customer_id": "c1", "customer_unique_id": "b1"}
    customers_df = create_df(spark, "raw_customers", [buyer, buyer])

    def ingest_and_get_sessions(*order_times: str) -> list[tuple]:
        orders = [
            order(order_time, f"2017-10-15 {order_time}") for order_time in order_times
        ]
        ignored_orders = [order("undated", None), order("stranger", customer_id="c9")]
        rows = (
            deliver(BuyerSessions, orders + ignored_orders, customers=customers_df)
            .result()
            .collect()
        )
        return sorted(
            (str(start.time()), str(end.time()), count) for _, start, end, count in rows
        )

    assert len(ingest_and_get_sessions("00:10:00", "01:10:00", "01:40:01")) == 3
    assert ingest_and_get_sessions("00:40:00", "00:10:00") == [
        ("00:10:00", "01:10:00", 3),
        ("01:40:01", "01:40:01", 1),
    ]


def test_streams_single_file_table(spark, odd_dir, tmp_path):
    job = LatestReviews(spark, str(tmp_path))
    job.start(read_stream(spark, odd_dir, "raw_order_reviews")).awaitTermination()
    assert_matches_sql(job.result(), build_statement("stg_reviews"), odd_dir)


def test_compaction_retains_directories_for_replay_and_from_earlier_runs(
    spark, tmp_path
):
    def write_batch(table: BatchTable, batch_id: int) -> None:
        rows = [(None, batch_id), (batch_id % 4, batch_id)]
        table.write(create_small_df(spark, rows, "key int, value int"), batch_id)

    write_batch(BatchTable(spark, str(tmp_path), ["key"]), 0)
    table = BatchTable(spark, str(tmp_path), ["key"], fan_in=2)
    for batch_id in [1, 2, 3, 3, 4, 5, 6, 7, 7, 8]:
        write_batch(table, batch_id)
    (tmp_path / "batches_9_9").mkdir()

    assert get_values_by_key(table.read(), "key", "value") == {
        None: 8,
        0: 8,
        1: 5,
        2: 6,
        3: 7,
    }
    assert get_values_by_key(table.read(through=7), "key", "value")[0] == 4
    expected_ranges = {"0_0", "0_3", "4_5", "6_6", "7_7", "0_7", "8_8", "9_9"}
    assert {
        path.name.removeprefix("batches_") for path in tmp_path.iterdir()
    } == expected_ranges


def test_compaction_limits_directory_count_and_lookup_prunes_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("ordermart.streaming.table.BUCKET_BYTES", 2000)
    table = BatchTable(spark, str(tmp_path), ["key"], accumulates=True, fan_in=7)
    for batch_id in range(50):
        batch_df = spark.range(100, numPartitions=1).selectExpr(
            "id AS key", f"{batch_id} AS value"
        )
        table.write(batch_df, batch_id)

    full_df = table.read()
    active_dirs = {re.search(r"batches_\w+", path)[0] for path in full_df.inputFiles()}
    assert (
        active_dirs == {"batches_0_48", "batches_49_49"}
        and len(list(tmp_path.iterdir())) < 20
    )
    assert full_df.count() == 5000

    matched_df = table.read(matching=spark.range(7, 8).toDF("key"))
    assert to_multiset(matched_df) == {(7, batch_id): 1 for batch_id in range(50)}
    assert len(matched_df.inputFiles()) == 2 and len(full_df.inputFiles()) > 10


@pytest.mark.parametrize("broadcast_keys", [3, 2])
@pytest.mark.usefixtures("many_partitions")
def test_key_lookup_finds_rows_across_batches(
    spark, tmp_path, monkeypatch, broadcast_keys
):
    monkeypatch.setattr("ordermart.operators.joins.MAX_BROADCAST_KEYS", broadcast_keys)
    table = BatchTable(spark, str(tmp_path), ["key"], accumulates=True)
    for batch_id, key in enumerate([1, 2, None, 1, 1]):
        table.write(
            create_small_df(spark, [(key, batch_id), (3, 0)], "key int, value int"),
            batch_id,
        )

    def read_by_keys(*keys):
        return to_multiset(
            table.read(through=3, matching=create_small_df(spark, zip(keys), "key int"))
        )

    assert read_by_keys(1, 1, None) == {(1, 0): 1, (None, 2): 1, (1, 3): 1}
    assert read_by_keys(9) == {}
