"""Edge-case tests for reports and audits, with manually calculated expected rows."""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from ordermart.mining import jobs as mining
from ordermart.models import jobs as models
from ordermart.quality import jobs as quality
from ordermart.reports import jobs as reports
from tests.rows import (
    to_multiset,
    get_values_by_key,
    item,
    order,
    review,
    write_data_folder,
)


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given rows; all other tables are empty."""
    return lambda job, **tables: job(spark, write_data_folder(tmp_path, **tables))


def make_line_item(order_id: str | None, amount: float | None, **overrides) -> dict:
    return item(order_id, price=amount, freight_value=0.0, **overrides)


def make_dated_order(
    order_id: str, purchased: str | None, delivered=None, estimated=None, **overrides
) -> dict:
    timestamps = {
        "order_delivered_customer_date": delivered and f"{delivered} 23:00:00",
        "order_estimated_delivery_date": estimated and f"{estimated} 00:00:00",
    }
    return order(
        order_id, purchased and f"{purchased} 12:00:00", **timestamps, **overrides
    )


def make_customer(name: str, state: str | None = None) -> dict:
    return {"customer_id": name, "customer_unique_id": name, "customer_state": state}


def product(product_id: str, category: str) -> dict:
    return {"product_id": product_id, "product_category_name": category}


def make_payment(order_id: str | None, value: float | None) -> dict:
    return {"order_id": order_id, "payment_sequential": 1, "payment_value": value}


def point(zip_prefix: str, latitude: float, **overrides) -> dict:
    coordinates = {"geolocation_lat": latitude, "geolocation_lng": 0}
    return {"geolocation_zip_code_prefix": zip_prefix} | coordinates | overrides


def march_date(day: int) -> date:
    return date(2018, 3, day)


def assert_rows(result, *expected: tuple) -> None:
    assert to_multiset(result) == Counter(expected)


def test_rollup_distinguishes_null_groups_from_subtotals(run):
    result = run(
        reports.sales_rollup,
        raw_orders=[make_dated_order("o1", "2018-03-05"), make_dated_order("o2", None)],
        raw_order_items=[
            make_line_item("o1", 1),
            make_line_item("o1", 2),
            make_line_item("o2", 4),
        ],
        raw_customers=[make_customer("c1")],
    )
    periods = [
        ("month", (2018, 1, 3), (2, 1, 1, 3)),
        ("quarter", (2018, 1, None), (2, 1, 1, 3)),
        ("year", (2018, None, None), (2, 1, 1, 3)),
        *((level, (None,) * 3, (1, 1, 1, 4)) for level in ("month", "quarter", "year")),
        ("all", (None,) * 3, (3, 2, 1, 7)),
    ]
    assert to_multiset(result) == Counter(
        (level, all_states, *period, None, *measures)
        for level, period, measures in periods
        for all_states in (False, True)
    )


def test_top_products_break_ties_by_id_and_compute_share_of_category_total(run):
    line_items = [make_line_item("o1", 1, product_id=f"p{n:02}") for n in range(20)]
    result = run(
        reports.top_products_by_category,
        raw_orders=[order("o1")],
        raw_order_items=line_items,
    )
    top_ten = (
        (2018, "Uncategorized", n + 1, f"p{n:02}", 1, 1, 0.05) for n in range(10)
    )
    assert_rows(result, *top_ten)


def test_growth_compares_calendar_months_not_adjacent_rows(run):
    amounts = {"2017-03-31": 4, "2018-02-01": -2, "2018-03-01": 6}
    result = run(
        reports.category_monthly_growth,
        raw_orders=[make_dated_order(day, day) for day in amounts],
        raw_order_items=[
            make_line_item(day, amount) for day, amount in amounts.items()
        ],
    )
    assert_rows(
        result.drop("category"),
        (date(2017, 3, 1), 4, 0, 0, None, None),
        (date(2018, 2, 1), -2, 0, 0, None, None),
        (march_date(1), 6, -2, 4, None, 0.5),
    )


def test_date_spine_fills_gaps_and_resets_year_to_date_total(run):
    result = run(
        reports.daily_sales_spine,
        raw_orders=[
            make_dated_order("o1", "2017-12-31"),
            make_dated_order("o2", "2018-01-07"),
        ],
        raw_order_items=[make_line_item("o1", 5), make_line_item("o2", 2)],
    )
    assert_rows(
        result,
        (date(2017, 12, 31), True, 1, 5, 5, 5),
        *((date(2018, 1, day), day == 6, 0, 0, 5, 0) for day in range(1, 7)),
        (date(2018, 1, 7), True, 1, 2, 2, 2),
    )


def test_delivery_on_estimated_date_is_on_time(run):
    result = run(
        reports.date_role_activity,
        raw_orders=[
            make_dated_order("kept", "2018-03-04", "2018-03-06", "2018-03-06"),
            make_dated_order("open", "2018-03-04", None, "2018-03-06"),
            make_dated_order("empty", "2018-03-05"),
        ],
        raw_order_items=[make_line_item("kept", 1), make_line_item("open", 2)],
    )
    assert_rows(
        result,
        (march_date(4), 0, 2, 0, 0, 0, 3, 0),
        (march_date(5), 1, 0, 0, 0, 0, 0, 0),
        (march_date(6), 2, 0, 1, 2, 1, 0, 1),
    )


def test_revenue_classes_change_exactly_at_thresholds(run):
    revenues = {
        "big": 80,
        "mid": 15,
        "tie2": 2.5,
        "tie1": 2.5,
        "refunded": -9,
        None: 50,
    }
    line_items = [
        make_line_item("o1", amount, seller_id=seller)
        for seller, amount in revenues.items()
    ]
    result = run(
        reports.seller_revenue_classes,
        raw_orders=[order("o1")],
        raw_order_items=line_items,
    )
    assert_rows(
        result.drop("revenue"),
        ("big", 1, 0.8, "A"),
        ("mid", 2, 0.95, "B"),
        ("tie1", 3, 0.975, "C"),
        ("tie2", 4, 1.0, "C"),
    )


def test_scorecard_counts_each_order_and_review_once(run):
    shipped_order = order(
        "o1", status="canceled", order_delivered_carrier_date="2018-03-07 00:00:00"
    )
    result = run(
        reports.seller_scorecard,
        raw_orders=[shipped_order, shipped_order],
        raw_order_items=[
            make_line_item("o1", 1, shipping_limit_date="2018-03-06 23:59:59"),
            make_line_item("o1", 2),
        ],
        raw_order_reviews=[review("r1", review_score=2), review("r2", review_score=9)],
        raw_sellers=[{"seller_id": seller_id} for seller_id in ("s1", "s1", "idle")],
    )
    assert_rows(result, ("s1", 4, 6, 1, 1, 1, 1, 2.0), ("idle", 0, 0, 0, 0, 0, 0, None))


def test_retention_counts_distinct_buyers_per_calendar_month(run):
    purchases = [
        ("a", "2018-01-31"),
        ("a", "2018-02-01"),
        ("a", "2018-02-02"),
        ("b", "2018-01-01"),
    ]
    result = run(
        reports.buyer_cohort_retention,
        raw_orders=[
            make_dated_order(day, day, customer_id=buyer) for buyer, day in purchases
        ],
        raw_customers=[make_customer("a"), make_customer("b")],
    )
    assert_rows(
        result, (date(2018, 1, 1), 0, 2, 2, 1.0), (date(2018, 1, 1), 1, 1, 2, 0.5)
    )


def test_tied_buyers_get_same_rfm_score(run):
    spend_by_buyer = {"a": 1, "b": 5, "c": 5, "d": 5, "e": 9}
    purchase_dates = dict.fromkeys(spend_by_buyer, "2018-03-01") | {"a": "2018-03-09"}
    result = run(
        reports.buyer_rfm,
        raw_orders=[
            make_dated_order(buyer, day, customer_id=buyer)
            for buyer, day in purchase_dates.items()
        ],
        raw_order_items=[
            make_line_item(buyer, amount) for buyer, amount in spend_by_buyer.items()
        ],
        raw_customers=[*map(make_customer, spend_by_buyer)],
    )
    tied_rows = ((buyer, 8, 1, 5, 1, 1, 2) for buyer in "bcd")
    assert_rows(result, ("a", 0, 1, 1, 5, 1, 1), *tied_rows, ("e", 8, 1, 9, 1, 1, 5))


def test_backlog_excludes_same_day_deliveries(run):
    orders = [
        make_dated_order("same day", "2018-03-01", "2018-03-01"),
        make_dated_order("late", "2018-03-02", "2018-03-04", "2018-03-02"),
        make_dated_order("waiting", "2018-03-05", status=None),
        make_dated_order("canceled", "2018-03-06", status="canceled"),
    ]
    result = run(reports.open_order_backlog, raw_orders=orders * 2)
    assert_rows(
        result, *((march_date(day), None, 1, int(day == 3)) for day in (2, 3, 5, 6))
    )


def test_orders_are_counted_once_per_route(run):
    orders = [
        make_dated_order("late", "2018-03-01", "2018-03-06", "2018-03-05"),
        make_dated_order("just in time", "2018-03-01", "2018-03-03", "2018-03-03"),
        make_dated_order("open", "2018-03-01", None, "2018-03-03"),
    ]
    line_items = [make_line_item(row["order_id"], 1) for row in orders] * 2 + [
        make_line_item("late", 1, seller_id="s9")
    ]
    result = run(
        reports.delivery_by_route,
        raw_orders=orders * 2,
        raw_order_items=line_items,
        raw_sellers=[{"seller_id": "s1", "seller_state": "AA"}],
    )
    assert_rows(
        result, ("AA", None, 2, 1, 0.5, 3.5, 3.5), (None, None, 1, 1, 1.0, 5.0, 5.0)
    )


def test_payments_are_allocated_across_positive_line_items(run):
    result = run(
        reports.payments_by_category,
        raw_order_items=[
            make_line_item("o1", 3),
            make_line_item("o1", 1, product_id="p9"),
            make_line_item("o1", -5),
        ],
        raw_products=[product("p1", "toys")] * 2,
        raw_order_payments=[
            make_payment("o1", 8),
            make_payment("o1", None),
            make_payment("o2", 1),
            make_payment(None, 2),
        ],
    )
    assert_rows(
        result.drop("payment_type"),
        ("toys", 1, 6),
        ("Uncategorized", 1, 2),
        (None, 2, 3),
    )


def test_long_delays_are_clamped_to_last_bucket(run):
    result = run(
        reports.review_score_by_delay,
        raw_orders=[
            make_dated_order("o1", "2018-01-01", "2018-03-31", "2018-03-01"),
            make_dated_order("o2", "2018-01-01", "2018-09-01", "2018-03-01"),
        ],
        raw_order_reviews=[
            review("r1", review_score=2, review_comment_message=" \t\r\n"),
            review("r2", order_id="o2", review_score=3, review_comment_message="late"),
            review("r3", order_id="unknown"),
        ],
    )
    assert_rows(result, (30, 2, 2.5, 0.5, 1))


def test_sales_reconciliation_accounts_for_dropped_and_duplicated_line_items(run):
    line_items = [
        make_line_item("o1", 2),
        make_line_item("o1", None),
        make_line_item("unknown", 5),
        make_line_item(None, 7),
    ]
    result = run(
        quality.fact_sales_reconciliation,
        raw_orders=[order("o1")] * 3,
        raw_order_items=line_items,
    )
    assert_rows(result, ("s1", 4, 2, 4, 6, 14, 12, 4, 6))


def test_payments_must_match_to_the_cent(run):
    result = run(
        quality.payment_reconciliation,
        raw_order_items=[
            make_line_item("even", 2.675),
            make_line_item("short", 1),
            make_line_item("free", None),
        ],
        raw_order_payments=[
            make_payment("even", 2.68),
            make_payment("short", 0.99),
            make_payment("void", 0),
        ],
    )
    findings = get_values_by_key(result, "order_id", "finding")
    assert findings == {"short": "underpaid", "free": "no_payment", "void": "no_items"}


def test_dedup_audit_counts_order_as_lost_only_if_no_review_remains(run):
    older_timestamp = "2018-01-01 00:00:00"
    versions = [review("r1"), review("r1"), review("r2", order_id="o2")]
    versions += [
        review("r1", older_timestamp, order_id=order_id, review_score=1)
        for order_id in ("o2", "o3")
    ]
    assert_rows(
        run(quality.review_dedup_audit, raw_order_reviews=versions),
        ("r1", 4, 3, 3, 2, 1),
    )


def test_price_at_five_times_median_is_not_an_outlier(run):
    line_items = [
        make_line_item("o1", price) for price in (0, 1.99, 2, 10, 10, 50, 50.01)
    ]
    line_items += [
        make_line_item("o1", price, product_id="rare") for price in (1, 1, 1, 900)
    ]
    result = run(quality.price_outliers, raw_order_items=line_items)
    prices = get_values_by_key(result, "direction", "price")
    assert prices == {"low": Decimal("1.99"), "high": Decimal("50.01")}


def test_frequent_category_sets_require_min_support_of_five_orders(run):
    line_items = [
        make_line_item(f"o{n}", 1, product_id=product_id)
        for n in range(5)
        for product_id in "aab"
    ]
    line_items += [make_line_item(f"o{n}", 1, product_id="c") for n in range(4)]
    products = [product(product_id, product_id) for product_id in "abc"]
    result = run(
        mining.frequent_category_sets, raw_order_items=line_items, raw_products=products
    )
    assert_rows(result, ("a", 1, 5, 1.0), ("b", 1, 5, 1.0), ("a|b", 2, 5, 1.0))


def test_duplicate_orders_fan_out_payment_rows(run):
    result = run(
        models.fact_payments,
        raw_orders=[make_dated_order("o1", None)] * 2,
        raw_order_payments=[make_payment("o1", -2.675), make_payment("unknown", 1)],
    )
    payment_rows = to_multiset(result, "payment_key", "purchased_date", "payment_value")
    assert payment_rows == {("o1-1", None, Decimal("-2.68")): 2}


def test_geolocation_outlier_does_not_affect_distance(run):
    result = run(
        reports.freight_by_distance,
        raw_orders=[order("o1")],
        raw_order_items=[item("o1"), item("o1", seller_id="nowhere", price=0.0)],
        raw_customers=[{"customer_id": "c1", "customer_zip_code_prefix": "1"}],
        raw_sellers=[{"seller_id": "s1", "seller_zip_code_prefix": "0"}],
        raw_geolocation=[
            point("0", 0),
            *(point("1", latitude) for latitude in (0.9, 1, 80)),
        ],
    )
    assert_rows(result.drop("mean_km"), (100, 1, 10, 1, 0.1), (None, 1, 0, 1, None))
    assert get_values_by_key(result, "band_km", "mean_km")[100] == pytest.approx(
        111.195, abs=0.001
    )


def test_normalized_terms_are_counted_once_per_review(run):
    messages = ["Ótimo, ótimo", "o\u0301timo", "ÓTIMO2x", "ótimo otimo", "otimo!ótimo"]
    reviews = [
        review(f"r{score}", review_score=score, review_comment_message=message)
        for score, message in enumerate(messages, 1)
    ]
    assert_rows(
        run(reports.review_terms, raw_order_reviews=reviews), ("ótimo", 5, 2, 2, 3.0)
    )


def test_address_check_reports_first_failed_rule(run):
    addresses = [("sound", "01", " sao  TOME", "aa"), ("short", "1", "São Tomé", "AA")]
    addresses += [("far", "01", "Other", "BB"), ("blank", "01", "", "AA")]
    columns = (
        "customer_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    )
    result = run(
        quality.customer_address_check,
        raw_customers=[dict(zip(columns, address)) for address in addresses],
        raw_geolocation=[
            point("01", 0, geolocation_city="São Tomé", geolocation_state="AA")
        ],
    )
    problems = get_values_by_key(result, "customer_id", "problem")
    assert problems == {"short": "zip", "far": "state", "blank": "city"}
