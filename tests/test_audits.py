"""Test completeness and plausibility audits on datasets small enough to verify by hand."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from ordermart.quality import completeness, plausibility
from tests.rows import (
    to_multiset,
    get_values_by_key,
    item,
    create_models,
    order,
    review,
)


def test_coverage_reports_which_exports_contain_each_order(spark):
    models = create_models(
        spark,
        raw_orders=[order("whole"), order("whole"), order("bare")],
        raw_order_items=[item("whole"), item("missed"), item("missed", 2), item(None)],
        raw_order_payments=[{"order_id": "whole"}],
        raw_order_reviews=[review("r1", order_id="whole")],
    )
    assert set(to_multiset(completeness.export_coverage(models))) == {
        (True, True, True, True, 1, 2, 1, 1, 1),
        (True, False, False, False, 1, 1, 0, 0, 0),
        (False, True, False, False, 1, 0, 2, 0, 0),
    }


def test_flags_missing_and_doubled_days_but_not_low_volume_sundays(spark):
    days = [date(2018, 1, 1) + timedelta(days=offset) for offset in range(42)]
    volumes = {day: 2 if day.isoweekday() == 7 else 30 for day in days}
    volumes |= {days[2]: 0, days[30]: 0, days[31]: 60, days[32]: 50}
    orders = [
        order(f"{day}/{n}", f"{day} 12:00:00")
        for day in days
        for n in range(volumes[day])
    ]
    anomalies_df = completeness.order_volume_anomalies(
        create_models(spark, raw_orders=orders * 2)
    )
    assert set(to_multiset(anomalies_df)) == {
        (days[30], 0, 30.0, "low"),
        (days[31], 60, 30.0, "high"),
    }


def test_reports_each_order_timeline_conflict(spark):
    valid_timestamps = {
        "order_approved_at": "2018-03-05 12:00:00",
        "order_delivered_carrier_date": "2018-03-06 12:00:00",
        "order_delivered_customer_date": "2018-03-07 12:00:00",
        "order_estimated_delivery_date": "2018-03-05 00:00:00",
    }
    conflicts = {
        "step_skipped": {"order_approved_at": None},
        "delivered_without_time": {"order_delivered_customer_date": None},
        "delivery_time_with_other_status": {"status": "canceled"},
        "delivered_to_carrier_at_too_early": {
            "order_approved_at": "2018-03-06 12:00:01"
        },
        "promised_before_purchase": {
            "order_estimated_delivery_date": "2018-03-04 23:59:59"
        },
    }
    orders = [
        order(name, **valid_timestamps | overrides)
        for name, overrides in conflicts.items()
    ]
    models = create_models(
        spark, raw_orders=[order("sound", **valid_timestamps), *orders, *orders]
    )
    findings = get_values_by_key(
        plausibility.timeline_conflicts(models), "order_id", "finding"
    )
    assert findings == {name: name for name in conflicts}


def test_classifies_geolocation_outliers_by_cause(spark):
    inliers = [(-20 + n / 100, -45 + n / 100) for n in range(9)]
    points_by_cause = {
        "swapped": (-45, -20),
        "wrong_sign": (20, -45),
        "zero": (0, 0),
        "unknown": (-22, -45),
    }
    rows = [
        {
            "geolocation_zip_code_prefix": "01037",
            "geolocation_lat": lat,
            "geolocation_lng": lng,
        }
        for lat, lng in [*inliers, *points_by_cause.values(), (None, 0)]
    ]
    outliers_df = plausibility.geolocation_outliers(
        create_models(spark, raw_geolocation=rows)
    )
    assert set(to_multiset(outliers_df, "cause", "latitude", "longitude")) == {
        (cause, *point) for cause, point in points_by_cause.items()
    }
    assert get_values_by_key(outliers_df, "cause", "km")["unknown"] == pytest.approx(
        227, abs=1
    )
