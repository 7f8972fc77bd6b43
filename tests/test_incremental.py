"""Tests that incremental loads produce the same rows regardless of batching or arrival order."""

from __future__ import annotations

from datetime import date

from pyspark.sql.functions import col, input_file_name

from ordermart.duckdb_sql import build_statement
from ordermart.incremental.orders import CurrentOrders, diff_exports
from ordermart.incremental.sales import MonthlySales
from ordermart.plans.build import build_marts
from ordermart.plans.update import apply_updates
from ordermart.quality.assertions import days_missing_from_calendar
from ordermart.sources.parquet import read_table
from ordermart.warehouse import Warehouse
from tests.comparison import assert_matches_sql
from tests.rows import (
    to_multiset,
    get_values_by_key,
    create_df,
    item,
    create_models,
    order,
    update,
)


def get_file_by_order_id(table) -> dict[str, str]:
    return get_values_by_key(
        table.read().withColumn("file", input_file_name()), "order_id", "file"
    )


def test_out_of_order_batches_match_full_rebuild(spark, odd_dir):
    warehouse = Warehouse.over_parquet(spark, odd_dir)
    build_marts(warehouse, ["fact_sales", "dim_date"])
    base_df = warehouse.mart("fact_sales").read()
    base_files = set(base_df.inputFiles())
    updates_df = read_table(spark, odd_dir, "order_updates")
    for batch_id in (2, 0, 1, 2):
        apply_updates(warehouse, updates_df.filter(col("update_id") % 3 == batch_id))

    sales = MonthlySales.of(warehouse)
    assert_matches_sql(
        CurrentOrders.of(warehouse).read(), build_statement("current_orders"), odd_dir
    )
    assert_matches_sql(sales.read(), build_statement("fact_sales_incremental"), odd_dir)
    assert days_missing_from_calendar(sales.read(), sales.calendar.read()).isEmpty()
    assert sales.fact.read().columns == base_df.columns
    assert base_files < set(sales.read().inputFiles())
    assert max(to_multiset(sales.calendar.read(), "date_day").values()) == 1


def test_late_arriving_update_does_not_restore_deleted_order(spark, warehouse):
    orders = CurrentOrders.of(warehouse)
    export_rows = [order("o1"), order("old", "2016-01-01 00:00:00")]
    orders.start_from(create_df(spark, "raw_orders", export_rows))
    export_files = get_file_by_order_id(orders.exported)

    def merge_updates(*updates: dict) -> dict:
        orders.merge(create_df(spark, "order_updates", list(updates)))
        return get_values_by_key(orders.read(), "order_id", "update_id")

    assert merge_updates() == {"old": None, "o1": None}
    assert merge_updates(
        update(5, "2018-10-05 00:00:00", order("o1"), deleted=True)
    ) == {"old": None}
    stored_changes = to_multiset(orders.changed.read())
    assert merge_updates(update(9, "2018-10-01 00:00:00", order("o1"))) == {"old": None}
    assert to_multiset(orders.changed.read()) == stored_changes
    assert merge_updates(update(6, "2018-10-05 00:00:00", order("o1", None))) == {
        "old": None,
        "o1": 6,
    }
    assert get_file_by_order_id(orders.exported) == export_files

    orders.start_from(create_df(spark, "raw_orders", [order("o1")]))
    assert merge_updates() == {"o1": None}


def test_refresh_does_not_rewrite_base_fact_files(spark, warehouse):
    export_rows = [order("o1"), order("old", "2016-01-01 00:00:00")]
    models = create_models(
        spark, raw_orders=export_rows, raw_order_items=[item("o1"), item("old")]
    )
    sales = MonthlySales.of(warehouse)
    sales.build(models["stg_order_items"], models["stg_orders"])
    base_files = set(sales.read().inputFiles())

    order_update = update(1, "2018-10-01 00:00:00", order("o1", status="canceled"))
    sales.refresh(
        models["stg_order_items"], create_df(spark, "order_updates", [order_update])
    )
    statuses = get_values_by_key(sales.read(), "order_id", "order_status")
    assert statuses == {"o1": "canceled", "old": "delivered"}
    assert len(base_files) == 2 and base_files < set(sales.read().inputFiles())


def test_rebuild_months_overwrites_only_selected_partitions(spark, warehouse):
    june_order = order("june", "2018-06-30 23:59:59")
    july_order = order("july", "2018-07-01 00:00:00")
    items = [item("june"), item("july"), item("august")]
    old_models = create_models(
        spark, raw_orders=[june_order, july_order], raw_order_items=items
    )
    new_models = create_models(
        spark, raw_orders=[order("august", "2018-08-09 10:00:00")]
    )
    sales = MonthlySales.of(warehouse)
    sales.build(old_models["stg_order_items"], old_models["stg_orders"])
    june_file = get_file_by_order_id(sales.fact)["june"]

    for _ in range(2):
        months = [date(2018, 7, 15), date(2018, 8, 1)]
        sales.rebuild_months(
            old_models["stg_order_items"], new_models["stg_orders"], months
        )
        files = get_file_by_order_id(sales.fact)
        assert files.keys() == {"june", "august"} and files["june"] == june_file
    assert days_missing_from_calendar(sales.read(), sales.calendar.read()).isEmpty()


def test_diff_exports_reports_added_removed_and_changed_orders(spark):
    old_rows = [order("same", None), order("same", None), order("gone"), order("moved")]
    new_rows = [
        order("same", None),
        order("new", status=None),
        order("moved", None, "shipped"),
    ]
    assert to_multiset(
        diff_exports(
            create_df(spark, "raw_orders", old_rows),
            create_df(spark, "raw_orders", new_rows),
        )
    ) == {
        ("gone", "removed", None, "delivered", None): 1,
        ("new", "added", None, None, None): 1,
        (
            "moved",
            "changed",
            "order_status,order_purchase_timestamp",
            "delivered",
            "shipped",
        ): 1,
    }
