"""Each kind of data quality check counts exactly the failures injected into the test data."""

from __future__ import annotations

from collections import Counter

import pytest

from ordermart.models import Models
from ordermart.operators import joins
from ordermart.quality import checks
from ordermart.quality.declared import ALL_CHECKS, ASSERTIONS
from ordermart.quality.quarantine import rejected, with_failed_checks
from ordermart.scratch import store
from ordermart.session import create_small_df
from tests.reads import count_input_rows
from tests.rows import to_multiset, get_values_by_key, item, create_models, order

ROWS = [
    ("a", 1),
    ("a", 1),
    ("a", -2),
    ("B", 0),
    ("b", None),
    (None, None),
    (None, None),
]


@pytest.fixture
def models(spark) -> Models:
    child_df = create_small_df(spark, ROWS, "key string, number int")
    parent_df = create_small_df(
        spark, [("b", 1), ("b", 1), (None, None)], "id string, wide bigint"
    )
    return Models.from_frames(spark, {"child": child_df, "parent": parent_df})


@pytest.mark.parametrize(
    ("check", "failures"),
    [
        (checks.not_null("child", "number"), 3),
        (checks.unique("child", "key"), 1),
        (checks.unique_combination("child", "key", "number"), 2),
        (checks.accepted_values("child", "key", ["a", "b"]), 1),
        (checks.expression_is_true("child", "number", "> 0"), 2),
        (checks.expression_is_true("child", "number", "is null or number < 5"), 0),
        (checks.relationships("child", "key", "parent", "id"), 4),
        (checks.relationships("child", "number", "parent", "wide"), 2),
        (checks.assertion("child", "sign", lambda df: df.filter("number < 0")), 1),
    ],
    ids=lambda value: getattr(value, "name", None),
)
def test_failure_count_matches_failing_rows(models, check, failures):
    (result,) = checks.evaluate([check], models).collect()
    assert (result.failures, result.status) == (
        failures,
        "fail" if failures else "pass",
    )
    assert check.failing_rows(models).count() == failures


@pytest.mark.parametrize("bits, broadcast_keys", [(48, 100), (1, 100), (48, 0)])
def test_duplicate_key_counts_are_exact_with_digests(
    models, monkeypatch, bits, broadcast_keys
):
    monkeypatch.setattr(checks, "MIN_ROWS_FOR_DIGESTS", 0)
    monkeypatch.setattr(checks, "DIGEST_BITS", bits)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_keys)
    unique_checks = [
        checks.unique("child", "key"),
        checks.unique_combination("child", "key", "number"),
    ]
    assert checks.count_failures(unique_checks, models) == {
        unique_checks[0].name: 1,
        unique_checks[1].name: 2,
    }


@pytest.mark.parametrize(
    "rows", [ROWS, ROWS[2:5], []], ids=["repeats", "no repeats", "empty"]
)
@pytest.mark.parametrize(
    "least_rows, bits, broadcast_keys",
    [(100, 48, 100), (0, 48, 100), (0, 1, 100), (0, 48, 0)],
)
def test_batched_uniqueness_and_row_checks_match_individual_counts(
    spark, monkeypatch, rows, least_rows, bits, broadcast_keys
):
    monkeypatch.setattr(checks, "MIN_ROWS_FOR_DIGESTS", least_rows)
    monkeypatch.setattr(checks, "DIGEST_BITS", bits)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_keys)
    df = create_small_df(spark, rows, "key string, count int")
    models = Models.from_frames(spark, {"single": df, "pair": df})
    suite = [
        checks.not_null("single", "key"),
        checks.unique("single", "key"),
        checks.unique("single", "count"),
        checks.expression_is_true("single", "count", "> 0"),
        checks.unique_combination("pair", "key", "count"),
        checks.not_null("pair", "count"),
        checks.accepted_values("pair", "key", ["b"]),
    ]
    individual_counts = {
        check.name: check.failing_rows(models).count() for check in suite
    }
    assert checks.count_failures(suite, models) == individual_counts


@pytest.mark.parametrize("least_rows", [100, 0])
def test_row_checks_share_scan_with_uniqueness_check(
    spark, models, monkeypatch, least_rows
):
    monkeypatch.setattr(checks, "MIN_ROWS_FOR_DIGESTS", least_rows)
    stored_models = Models.from_frames(spark, {"child": store(models["child"])})
    unique_check = checks.unique("child", "key")
    row_check = checks.not_null("child", "number")
    baseline_rows_read = count_input_rows(
        spark, lambda: checks.count_failures([unique_check], stored_models)
    )
    assert (
        count_input_rows(
            spark,
            lambda: checks.count_failures([row_check, unique_check], stored_models),
        )
        == baseline_rows_read
        > 0
    )


def test_row_check_error_does_not_block_uniqueness_check(models):
    suite = [
        checks.unique("child", "key"),
        checks.not_null("child", "misspelt"),
        checks.not_null("child", "number"),
    ]
    counts = checks.count_failures(suite, models)
    assert [counts[check.name] for check in suite] == [1, None, 3]


def test_relationship_checks_with_mixed_types_share_one_scan(models):
    suite = [
        checks.relationships("child", "key", "parent", "id"),
        checks.relationships("child", "number", "parent", "wide"),
        checks.coverage_assertion("child", "keys", ["key"], "parent", "id"),
    ]
    assert checks.group_by_shared_scan(suite) == [suite]
    assert list(suite[0].count_together(suite, models)) == [4, 2, 2]


def test_full_suite_scans_fact_sales_three_times():
    assert (
        sum(
            group[0].model == "fact_sales"
            for group in checks.group_by_shared_scan(ALL_CHECKS)
        )
        == 3
    )


def test_model_columns_can_share_names_with_result_columns(spark):
    df = create_small_df(spark, [(None, "x")], "model string, kind string")
    models = Models.from_frames(spark, {"cars": df})
    results = checks.evaluate([checks.not_null("cars", "model")], models)
    assert list(to_multiset(results)) == [("cars", "model", "not_null", 1, "fail")]


def test_check_error_does_not_block_other_checks(models):
    suite = [checks.unique("child", "misspelt"), checks.unique("child", "key")]
    assert set(
        to_multiset(checks.evaluate(suite, models), "column_name", "failures", "status")
    ) == {
        ("misspelt", None, "error"),
        ("key", 1, "fail"),
    }


def test_rows_are_tagged_with_all_failed_checks(models):
    suite = [
        checks.unique_combination("child", "key", "number"),
        checks.relationships("child", "number", "parent", "wide"),
        checks.expression_is_true("child", "number", ">= 0"),
        checks.not_null("parent", "id"),
    ]
    duplicate, orphan, negative, _ = (check.name for check in suite)
    tagged_df = with_failed_checks(models, "child", suite)
    assert tagged_df.count() == len(ROWS)
    assert to_multiset(rejected(tagged_df)) == {
        ("a", 1, duplicate): 2,
        (None, None, duplicate): 2,
        ("a", -2, f"{negative} {orphan}"): 1,
        ("B", 0, orphan): 1,
    }
    assert rejected(with_failed_checks(models, "child", [])).isEmpty()


def test_rejects_duplicate_check_names(models):
    duplicate_checks = [
        checks.expression_is_true("child", "number", predicate)
        for predicate in ("> 0", "< 9")
    ]
    with pytest.raises(ValueError, match="child.number.expression_is_true"):
        checks.evaluate(duplicate_checks, models)


def test_declared_check_counts_by_kind():
    assert Counter(check.kind for check in ALL_CHECKS) == {
        "not_null": 38,
        "expression_is_true": 11,
        "unique": 10,
        "relationships": 6,
        "accepted_values": 4,
        "assertion": 3,
        "unique_combination": 2,
    }


def test_assertions_detect_corrupted_warehouse_data(spark):
    base_models = create_models(
        spark,
        raw_orders=[
            order(
                "early", "2018-03-05 12:00:00", order_approved_at="2018-03-05 11:59:59"
            ),
            order(
                "same", "2018-03-06 12:00:00", order_approved_at="2018-03-06 12:00:00"
            ),
        ],
        raw_order_items=[item("early"), item("early", 2), item("same", price=None)],
    )
    sales_df = base_models["fact_sales"]
    corrupted_tables = {
        "stg_orders": base_models["stg_orders"],
        "fact_sales": sales_df.withColumn("total_amount", sales_df.price),
        "dim_date": base_models["dim_date"].filter("day_of_month = 6"),
    }
    results = checks.evaluate(ASSERTIONS, Models.from_frames(spark, corrupted_tables))
    failures = get_values_by_key(results, "column_name", "failures")
    assert failures == {"approved_at": 1, "total_amount": 2, "dates": 1}
