"""End-to-end tests for the daily run and CLI, from CSV input to exit status."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest
from ordermart.models import Models
from ordermart.models.registry import STAR_SCHEMA
from ordermart.models.staging import STAGING_VIEWS
from ordermart.plans.daily import DailyRun
from ordermart.quality.audits import daily_control_totals
from ordermart.quality.checks import expression_is_true, unique, unique_combination
from ordermart.quality.declared import ALL_CHECKS
from tests.reads import count_input_rows
from tests.rows import (
    to_multiset,
    get_values_by_key,
    item,
    order,
    review,
    update,
    write_exports,
)

CLEAN_TABLES = {
    "raw_orders": [order("o1")],
    "raw_order_items": [item("o1"), item("o1", 2)],
    "raw_customers": [{"customer_id": "c1"}],
    "raw_products": [{"product_id": "p1"}],
    "raw_sellers": [{"seller_id": "s1"}],
}

CUSTOM_CHECKS = [expression_is_true("fact_sales", "order_item_id", "< 2")]
ORDER_CHECKS = [check for check in ALL_CHECKS if check.model == "stg_orders"]


def test_reload_updates_views_but_marts_stay_stale_until_rerun(warehouse, tmp_path):
    run = DailyRun(warehouse, write_exports(tmp_path, **CLEAN_TABLES), CUSTOM_CHECKS)
    assert not run.run()

    write_exports(tmp_path, **CLEAN_TABLES | {"raw_order_items": [item("o1")]})
    run.load()
    models = Models.from_warehouse(warehouse)
    assert (models["stg_order_items"].count(), models["fact_sales"].count()) == (1, 2)

    assert run.run()
    totals_df = daily_control_totals(Models.from_warehouse(warehouse))
    assert to_multiset(totals_df) == {(date(2018, 3, 5), 1, 1, 11, True): 1}


def test_run_does_not_rescan_output_for_row_counts(spark, warehouse, tmp_path):
    items = [item("o1", item_id) for item_id in range(1000)]
    key_checks = [
        unique_combination("stg_order_items", "order_id", "order_item_id"),
        unique("fact_sales", "sales_key"),
    ]
    run = DailyRun(
        warehouse,
        write_exports(tmp_path, **CLEAN_TABLES | {"raw_order_items": items}),
        key_checks,
    )
    # Expect five scans: two of the export, one to build the fact table and one per key check.
    assert count_input_rows(spark, run.run) // len(items) == 5


def test_reported_row_counts_handle_nulls_duplicates_and_empty_tables(
    warehouse, tmp_path
):
    source_dir = write_exports(
        tmp_path,
        raw_orders=[order("o1"), order("o1"), order(None)],
        raw_order_items=[item("o1"), item("o1"), item(None, None)],
        raw_order_reviews=[review("r1"), review("r1"), review(None), review(None)],
    )
    (tmp_path / "stg_reviews.csv").write_text("number\n1\n2\n3\n")
    run = DailyRun(warehouse, source_dir, CUSTOM_CHECKS)
    run.run()
    row_counts = get_values_by_key(
        run.report().filter("step = 'build'"), "name", "amount"
    )
    models = Models.from_warehouse(warehouse)
    assert row_counts == {
        name: models[name].count() for name in (*STAGING_VIEWS, *STAR_SCHEMA)
    }
    assert (
        row_counts["stg_reviews"],
        row_counts["fact_sales"],
        row_counts["stg_sellers"],
    ) == (2, 4, 0)

    orders_table = warehouse.raw("raw_orders")
    orders_table.replace(orders_table.read().distinct())
    assert ("stg_orders", 2, "pass") in run.build()


def test_failed_step_is_retried(warehouse, tmp_path):
    attempts = Counter()

    class FlakyDailyRun(DailyRun):
        def load(self):
            attempts["load"] += 1
            if attempts["load"] == 1:
                raise OSError("the share is not mounted yet")
            return super().load()

    run = FlakyDailyRun(
        warehouse, write_exports(tmp_path), CUSTOM_CHECKS, retry_delay_seconds=0
    )
    assert run.run() and attempts["load"] == 2
