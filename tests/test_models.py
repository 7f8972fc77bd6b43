"""Tests for staging view and star schema logic, using small, hand-checkable datasets."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from random import Random

import pytest

from ordermart.models import Models, jobs
from ordermart.models.dimensions import dim_date
from ordermart.models.glossary import COLUMN_DESCRIPTIONS
from ordermart.models.publish import publish_raw, publish_view
from ordermart.models.registry import MARTS
from ordermart.models.staging import STAGING_VIEWS
from ordermart.session import session_settings
from ordermart.sources.schemas import RAW_SCHEMAS
from tests.rows import (
    to_multiset,
    get_values_by_key,
    item,
    create_models,
    order,
    review,
    time,
)


def test_amounts_are_rounded_once_half_away_from_zero(spark):
    prices = {
        2.675: "2.68",
        -2.675: "-2.68",
        2.67495: "2.67",
        1.005: "1.01",
        -0.004: "0.00",
    }
    items = [item(str(price), price=price) for price in prices]
    staged_prices = get_values_by_key(
        create_models(spark, raw_order_items=items)["stg_order_items"],
        "order_id",
        "price",
    )
    assert staged_prices == {
        str(price): Decimal(rounded) for price, rounded in prices.items()
    }


def test_preserves_timestamp_in_session_timezone_dst_gap(spark):
    orders_df = create_models(spark, raw_orders=[order("o1", "2017-10-15 00:30:00")])[
        "stg_orders"
    ]
    assert orders_df.first().purchased_at == time("2017-10-15 00:30:00")


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "text",
    ["2018-02-30 10:00:00", "31/07/2018 08:15", "2018", ""]
    + ["2018      ", "2018-03-05 1", "2018-03-05 10:00:00+09:00"],
)
def test_malformed_timestamp_fails_job(spark, ansi, text):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(
            Exception, match="order_purchase_timestamp is no valid time"
        ):
            create_models(spark, raw_orders=[order("o1", text)])["stg_orders"].collect()


@pytest.mark.parametrize(
    ("winner", "loser"),
    [
        ({"created": "2018-03-06 00:00:00"}, {"created": "2018-03-05 00:00:00"}),
        ({"created": None}, {"created": "2030-01-01 00:00:00"}),
        (
            {"review_answer_timestamp": None},
            {"review_answer_timestamp": "2030-01-01 00:00:00"},
        ),
        ({"order_id": "z"}, {"order_id": None}),
        ({"review_score": 1}, {"review_score": 2}),
        ({"review_comment_title": "Ａ"}, {"review_comment_title": "📦"}),
    ],
)
def test_review_deduplication_precedence(spark, winner, loser):
    rows = [
        review("r1", review_comment_message="winner", **winner),
        review("r1", review_comment_message="loser", **loser),
        review(None, review_comment_message="loser", **loser),
        review(None, review_comment_message="winner", **winner),
    ]
    deduplicated_df = create_models(spark, raw_order_reviews=rows)["stg_reviews"]
    assert get_values_by_key(deduplicated_df, "review_id", "comment_message") == {
        "r1": "winner",
        None: "winner",
    }


def test_english_category_falls_back_to_source_name_then_default(spark):
    translations = {"casa": " home ", "moda": "  ", "jogo": "games\t"}
    expected = {"casa": "home", "moda": "moda", "jogo": "games\t", " casa": "casa"}
    expected |= {" ": "Uncategorized", None: "Uncategorized"}
    models = create_models(
        spark,
        raw_products=[
            {"product_id": f"p{name}", "product_category_name": name}
            for name in expected
        ],
        raw_category_translation=[
            {
                "product_category_name": name,
                "product_category_name_english": translation,
            }
            for name, translation in translations.items()
        ],
    )
    assert (
        get_values_by_key(
            models["dim_products"], "category_name", "category_name_english"
        )
        == expected
    )


def test_dim_date_contains_only_purchase_delivery_and_estimated_dates(spark):
    timestamps = {
        "order_approved_at": "2016-03-01 00:00:00",
        "order_delivered_customer_date": "2016-12-31 23:59:59",
        "order_estimated_delivery_date": "2017-05-07 00:00:00",
    }
    orders = [order("o1", "2016-02-29 08:00:00", **timestamps), order("o2", None)]
    models = create_models(spark, raw_orders=orders)
    assert set(to_multiset(models["dim_date"])) == {
        (date(2016, 2, 29), 2016, 2, 29, 1, 1, "Monday   ", "February ", False),
        (date(2016, 12, 31), 2016, 12, 31, 6, 4, "Saturday ", "December ", True),
        (date(2017, 5, 7), 2017, 5, 7, 0, 2, "Sunday   ", "May      ", True),
    }
    trimmed_df = dim_date(models["stg_orders"], trim_names=True)
    assert ("Sunday", "May") in to_multiset(trimmed_df, "day_name", "month_name")


def test_fact_sales_fans_out_on_duplicate_orders_and_drops_orphans(spark):
    models = create_models(
        spark,
        raw_orders=[order("twice"), order("twice"), order("once"), order("no items")],
        raw_order_items=[
            item("twice", price=58.9, freight_value=13.29),
            item("once", None, freight_value=None),
            item("unknown"),
            item(None),
        ],
    )
    assert to_multiset(
        models["fact_sales"], "sales_key", "total_amount", "delivered_date"
    ) == {
        ("twice-1", Decimal("72.19"), None): 2,
        (None, None, None): 1,
    }


def test_zip_prefix_location_is_robust_to_outliers_and_duplicates(spark):
    points = [
        (-20.0, "b"),
        (-21.0, "a"),
        (-22.0, "b"),
        (None, None),
        *[(45.0, "a")] * 9,
    ]
    rows = [
        {
            "geolocation_zip_code_prefix": "01037",
            "geolocation_lat": latitude,
            "geolocation_lng": 1.0,
            "geolocation_city": city,
        }
        for latitude, city in points
    ]
    geography_df = create_models(spark, raw_geolocation=rows)["dim_geography"]
    assert list(to_multiset(geography_df)) == [("01037", 4, -20.5, 1.0, "a", None)]


def test_glossary_matches_model_columns(spark):
    models = create_models(spark)
    columns = {
        column for name in (*STAGING_VIEWS, *MARTS) for column in models[name].columns
    }
    assert columns == set(COLUMN_DESCRIPTIONS)


@pytest.mark.parametrize("view", STAGING_VIEWS.values(), ids=STAGING_VIEWS)
def test_staging_views_preserve_raw_column_order(view):
    pairs = zip(RAW_SCHEMAS[view.source].names, view.columns, strict=True)
    assert all(raw_col in expression for raw_col, expression in pairs)


def test_rejects_unknown_model_name(spark):
    with pytest.raises(KeyError, match="dim_weather"):
        Models.from_frames(spark, {})["dim_weather"]


def test_view_raises_on_missing_source_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw_orders"):
        jobs.stg_orders(spark, str(tmp_path))


def test_review_view_keeps_rows_intact_and_prunes_columns_for_count(
    spark, warehouse, capsys
):
    rng = Random(3)
    timestamps = ["2018-01-01 00:00:00", "2018-01-02 00:00:00"]
    values = {
        "review_id": [f"r{n}" for n in range(60)],
        "order_id": ["o1", "o2"],
        "review_score": [1, 5],
        "review_comment_title": ["a", "b"],
        "review_comment_message": ["c", "d"],
        "review_creation_date": timestamps,
        "review_answer_timestamp": timestamps,
    }
    rows = [
        {name: rng.choice([None, *values[name]]) for name in values} for _ in range(900)
    ]
    models = create_models(spark, raw_order_reviews=rows)
    publish_raw(warehouse, "raw_order_reviews", models["raw_order_reviews"])
    view_df = spark.table(publish_view(warehouse, "stg_reviews"))
    assert to_multiset(view_df) == to_multiset(models["stg_reviews"])
    view_df.groupBy().count().explain()
    assert "ReadSchema: struct<review_id:string>" in capsys.readouterr().out
