"""Test report edge cases on datasets small enough to verify by hand."""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal

from ordermart.reports import delivery, payments, sales
from tests.rows import to_multiset, get_values_by_key, item, create_models, order


def payment(order_id: str, value: float, installments: int | None = 1) -> dict:
    return {
        "order_id": order_id,
        "payment_value": value,
        "payment_installments": installments,
    }


def test_star_sales_counts_distinct_orders_per_group(spark):
    sellers = [
        {"seller_id": name, "seller_state": name[0]}
        for name in ("a1", "a1", "a2", "b1")
    ]
    items = [item("o1", seller_id=name) for name in ("a1", "a2", "b1", "unknown", None)]
    models = create_models(
        spark, raw_orders=[order("o1")], raw_order_items=items, raw_sellers=sellers
    )
    assert set(
        to_multiset(
            sales.star_sales(models), "seller_state", "line_count", "order_count"
        )
    ) == {
        ("a", 2, 1),
        ("b", 1, 1),
        (None, 2, 1),
    }


def test_installments_sum_to_exact_payment_value(spark):
    rows = [
        payment("o1", 100.0, 3),
        payment("o1", 2.0, 0),
        payment("unknown", 7.0, None),
    ]
    rows += [payment("o1", 0.5, 10**12), payment("o1", 0.25, -1)]
    models = create_models(spark, raw_orders=[order("o1")] * 2, raw_order_payments=rows)
    assert set(
        to_multiset(payments.installment_schedule(models).drop("payment_type"))
    ) == {
        (date(2018, 3, 1), "scheduled", 2, Decimal("35.34")),
        (date(2018, 4, 1), "scheduled", 1, Decimal("33.33")),
        (date(2018, 5, 1), "scheduled", 1, Decimal("33.33")),
        (None, "undated", 1, Decimal("7.00")),
        (None, "impossible", 2, Decimal("0.75")),
    }


def test_installment_schedule_can_extend_to_max_date(spark):
    max_installments = (9999 - 2018) * 12 + 10
    rows = [
        payment("o1", 121.0, 121),
        payment("o1", max_installments, max_installments),
    ]
    models = create_models(spark, raw_orders=[order("o1")], raw_order_payments=rows)
    due_by_month = get_values_by_key(
        payments.installment_schedule(models), "due_month", "amount_due"
    )
    assert Counter(due_by_month.values()) == {2: 121, 1: max_installments - 121}
    assert max(due_by_month) == date(9999, 12, 1)


def test_funnel_counts_out_of_order_step_but_excludes_its_duration(spark):
    orders = [
        order("waiting"),
        order("slow", order_approved_at="2018-03-05 15:00:00"),
        order("impossible", order_approved_at="2018-03-01 12:00:00"),
    ]
    (funnel_row,) = delivery.order_funnel(
        create_models(spark, raw_orders=orders * 2)
    ).collect()
    assert funnel_row == (date(2018, 3, 1), 3, 2, 3.0, 0, None, 0, None)
