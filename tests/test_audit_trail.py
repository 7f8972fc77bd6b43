"""Tests for check history, audited publishing, quarantine across models and the data dictionary."""

from __future__ import annotations

import json
from datetime import date

import pytest

from ordermart.duckdb_sql import inline_dependencies
from ordermart.models import Models
from ordermart.models.registry import STAR_SCHEMA
from ordermart.plans import release
from ordermart.plans.release import Publisher
from ordermart.quality.checks import (
    expression_is_true,
    not_null,
    unique,
    unique_combination,
)
from ordermart.sources.schemas import ARCHIVE_SOURCE_TABLES, RAW_SCHEMAS
from tests.comparison import connect
from tests.reads import count_input_rows
from tests.rows import to_multiset, item, create_models, order


def september_date(day: int) -> date:
    return date(2018, 9, day)


def create_export_models(spark, *prices: float) -> Models:
    items = [
        item("o1", item_number, price=price) for item_number, price in enumerate(prices)
    ]
    return create_models(spark, raw_orders=[order("o1")], raw_order_items=items)


def compute_audits_with_sql(data_dir: str) -> dict[date, tuple[dict, dict, tuple]]:
    """Return check failure counts, model row counts and fact totals for each archived export."""
    export_dates_sql = " UNION ".join(
        f"SELECT export_date FROM {archive}" for archive in ARCHIVE_SOURCE_TABLES
    )
    audits = {}
    with connect(data_dir) as connection:

        def fetch_rows(sql: str) -> list[tuple]:
            return connection.sql(inline_dependencies(sql)).fetchall()

        for (export_date,) in sorted(fetch_rows(export_dates_sql)):
            for archive, tables in ARCHIVE_SOURCE_TABLES.items():
                for table in tables:
                    source_filter = (
                        f"source_table = '{table}'" if len(tables) > 1 else "true"
                    )
                    connection.execute(
                        f"CREATE OR REPLACE VIEW {table} AS "
                        f"SELECT {', '.join(RAW_SCHEMAS[table].names)} FROM {archive} "
                        f"WHERE export_date = '{export_date}' AND {source_filter}"
                    )
            failures = {
                row[:3]: row[3] for row in fetch_rows("SELECT * FROM check_suite")
            }
            models = {model for model, _, _ in failures}
            row_counts = {
                model: fetch_rows(f"SELECT count(*) FROM {model}")[0][0]
                for model in models
            }
            [totals] = fetch_rows(
                "SELECT count(*), coalesce(sum(total_amount), 0) FROM fact_sales"
            )
            audits[export_date] = failures, row_counts, totals
    return audits


def test_export_is_audited_against_last_published_export(spark, warehouse, monkeypatch):
    publisher = Publisher(
        warehouse, [expression_is_true("fact_sales", "price", ">= 0")]
    )
    assert publisher.offer(september_date(1), create_export_models(spark, *[1.0] * 10))
    assert not publisher.offer(
        september_date(2), create_export_models(spark, *[-1.0] * 8)
    )
    assert not publisher.offer(
        september_date(3), create_export_models(spark, *[-1.0] * 10)
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(release, "_append", lambda table, row: 1 / 0)
        publisher.offer(september_date(4), create_export_models(spark, *[5.0] * 20))
    assert to_multiset(publisher.published("fact_sales"), "price") == {(1,): 10}

    assert publisher.offer(september_date(4), create_export_models(spark, *[2.0] * 9))
    assert not publisher.offer(
        september_date(2), create_export_models(spark, *[1.0] * 10)
    )
    assert sorted(publisher.report().collect()) == [
        (september_date(1), "published", 0, 0, september_date(1), 10, 20),
        (september_date(2), "held", 1, 1, september_date(1), 10, 20),
        (september_date(3), "held", 1, 0, september_date(1), 10, 20),
        (september_date(4), "published", 0, 0, september_date(4), 9, 27),
    ]
    expected_models = create_export_models(spark, *[2.0] * 9)
    assert all(
        to_multiset(publisher.published(mart)) == to_multiset(expected_models[mart])
        for mart in STAR_SCHEMA
    )


@pytest.mark.parametrize("checked", ["fact_sales", "dim_sellers"])
def test_detects_row_count_drop_and_recounts_only_unchecked_marts(
    spark, warehouse, checked
):
    publisher = Publisher(warehouse, [not_null(checked, "seller_id")])
    assert publisher.offer(
        september_date(1), create_export_models(spark, *[1.0] * 1000)
    )
    rows_read = count_input_rows(
        spark, lambda: publisher.offer(september_date(2), create_export_models(spark))
    )
    assert (rows_read < 1000) == (checked == "fact_sales")
    assert to_multiset(publisher.report(), "decision", "shrunk_marts")["held", 1] == 1
