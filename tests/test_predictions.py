"""Test models against holdout baselines, on edge-case rows and for target leakage."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date
from itertools import islice
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from ordermart.models import Models
from ordermart.operators import groups
from ordermart.predictions import (
    categories,
    complaints,
    delivery,
    demand,
    jobs,
    recommendations,
)
from ordermart.session import create_small_df
from ordermart.sources.parquet import read_table
from ordermart.sources.schemas import RAW_SCHEMAS
from tests.comparison import assert_same_rows, sql_rows
from tests.rows import (
    to_multiset,
    get_values_by_key,
    item,
    create_models,
    order,
    review,
)


def compute_roc_auc(predictions_df) -> float:
    label, score = (
        column for _, column in predictions_df.toPandas().dropna().iloc[:, 1:].items()
    )
    is_positive = label.astype(bool)
    return (score.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_late_orders_get_higher_risk_scores(spark, large_dir):
    assert compute_roc_auc(jobs.late_delivery_risk(spark, large_dir)) > 0.72


def test_delivery_days_model_beats_median_baseline(spark, medium_dir):
    training_median_sql = """
        SELECT median(epoch(delivered_to_customer_at - purchased_at)) / 86400
        FROM orders_with_customer
        WHERE purchased_at < '2018-05-01' AND delivered_to_customer_at >= purchased_at
    """
    [(median,)] = sql_rows(training_median_sql, medium_dir)
    predictions = jobs.delivery_days_estimate(spark, medium_dir).toPandas().dropna()
    mae = (predictions.actual_days - predictions.predicted_days).abs().mean()
    assert mae < 0.8 * (predictions.actual_days - median).abs().mean()


@pytest.mark.parametrize(
    "model_type", [delivery.LateDeliveryRisk, delivery.DeliveryDays]
)
def test_scores_all_dated_orders_without_target_leakage(
    spark, odd_dir, tmp_path, model_type
):
    tables = {table: read_table(spark, odd_dir, table) for table in RAW_SCHEMAS}
    labelled_df = delivery.shipments(Models.from_frames(spark, tables))
    model_type(str(tmp_path)).train(labelled_df.where("purchased_date < '2018-05-01'"))

    outcome_columns = ["order_status", *RAW_SCHEMAS["raw_orders"].names[4:7]]
    null_string = lit(None).cast("string")
    masked_df = tables["raw_orders"].withColumns(
        dict.fromkeys(outcome_columns, null_string)
    )
    unlabelled_df = delivery.shipments(
        Models.from_frames(spark, tables | {"raw_orders": masked_df})
    )
    saved_model = model_type(str(tmp_path))
    labelled_scores, unlabelled_scores = (
        {
            order_id: prediction
            for order_id, _, prediction in saved_model.score(df).collect()
        }
        for df in (labelled_df, unlabelled_df)
    )

    dated_orders_sql = "SELECT order_id FROM stg_orders WHERE purchased_at IS NOT NULL"
    assert labelled_scores.keys() == {
        order_id for (order_id,) in sql_rows(dated_orders_sql, odd_dir)
    }
    assert all(0 <= prediction < np.inf for prediction in labelled_scores.values())
    assert labelled_scores == pytest.approx(unlabelled_scores)


def test_long_delivery_predictions_are_not_clipped(spark, tmp_path):
    slow_order = order(
        "o1", "2016-01-01 00:00:00", order_delivered_customer_date="2017-05-15 00:00:00"
    )
    shipments_df = delivery.shipments(create_models(spark, raw_orders=[slow_order]))
    model = delivery.DeliveryDays(str(tmp_path))
    model.train(shipments_df)
    assert model.score(shipments_df).first().predicted_days == pytest.approx(500)


@pytest.mark.parametrize(
    ("delivered", "late"), [("2018-03-09", False), ("2018-03-10", True)]
)
def test_model_trained_on_single_class_predicts_that_class(
    spark, tmp_path, delivered, late
):
    timestamps = {
        "order_delivered_customer_date": f"{delivered} 23:00:00",
        "order_estimated_delivery_date": "2018-03-09 00:00:00",
    }
    shipments_df = delivery.shipments(
        create_models(spark, raw_orders=[order("o1", **timestamps)])
    )
    model = delivery.LateDeliveryRisk(str(tmp_path))
    model.train(shipments_df)
    assert to_multiset(model.score(shipments_df)) == {("o1", late, float(late)): 1}


def test_training_on_empty_input_raises(spark, empty_dir):
    with pytest.raises(ValueError, match="no labelled rows"):
        jobs.delivery_days_estimate(spark, empty_dir)


def test_complaint_model_exceeds_auc_threshold(spark, medium_dir):
    assert compute_roc_auc(jobs.review_complaint_score(spark, medium_dir)) > 0.9


def test_complaint_score_normalizes_case_and_accents(spark, tmp_path):
    # The review messages are synthetic.
    scores = {"péssimo": 1, "ótimo": 5, "PÉSSIMO!": None, " ": 9}
    rows = [
        review(text, review_score=n, review_comment_message=text)
        for text, n in scores.items()
    ]
    texts_df = complaints.review_texts(create_models(spark, raw_order_reviews=rows))
    model = complaints.ComplaintModel(str(tmp_path / "model"))
    model.train(texts_df)
    probs = get_values_by_key(
        model.score(texts_df), "review_id", "complaint_probability"
    )
    assert probs["PÉSSIMO!"] == probs["péssimo"] > probs[" "] > probs["ótimo"]


def test_category_predictions_exceed_accuracy_threshold(spark, medium_dir):
    predictions = (
        jobs.product_category_prediction(spark, medium_dir).toPandas().dropna()
    )
    assert (predictions.known_category == predictions.predicted_category).mean() > 0.7


def test_predicts_category_for_products_with_invalid_measurements(spark, odd_dir):
    predictions = jobs.product_category_prediction(spark, odd_dir).toPandas()
    assert len(predictions) == 25 and predictions.confidence.between(0, 1).all()
    assert set(predictions.predicted_category) <= set(
        predictions.known_category.dropna()
    )


def test_category_predictions_are_out_of_fold(spark):
    def make_product(product_id, category, grams):
        return dict(
            product_id=product_id,
            product_category_name=category,
            product_weight_g=grams,
        )

    rows = [make_product(f"p{n}", "light", 10.0 + n) for n in range(30)]
    rows += [
        make_product("only anvil", "anvils", 90_000.0),
        make_product("unlabelled", None, 90_000.0),
    ]
    predictions_df = categories.predict_categories(
        create_models(spark, raw_products=rows)
    )
    predicted = get_values_by_key(predictions_df, "product_id", "predicted_category")
    assert (predicted["only anvil"], predicted["unlabelled"]) == ("light", "anvils")


def test_tile_size_does_not_affect_category_or_confidence(
    spark, small_dir, monkeypatch
):
    expected = jobs.product_category_prediction(spark, small_dir).collect()
    monkeypatch.setattr(categories, "TILE_CATEGORIES", 10)
    monkeypatch.setattr(categories, "TILE_PRODUCTS", 10)
    assert_same_rows(
        jobs.product_category_prediction(spark, small_dir).collect(), expected
    )


@pytest.mark.parametrize("labels", [0, 10_050])
def test_supports_zero_or_many_categories(spark, labels):
    rows = [
        {"product_id": f"p{n}", "product_category_name": f"c{n}"} for n in range(labels)
    ]
    models = create_models(spark, raw_products=[*rows, {"product_id": "unlabelled"}])
    predictions = categories.predict_categories(models, folds=2).toPandas()
    assert len(predictions) == labels + 1
    assert predictions.predicted_category.notna().all() == bool(labels)


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, large_dir
):
    purchases_sql = """
        SELECT customer_unique_id, product_id, purchased_date < '2018-05-01'
        FROM sales_with_dimensions
        WHERE customer_unique_id IS NOT NULL AND product_id IS NOT NULL AND purchased_at IS NOT NULL
    """
    history = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(list)
    for buyer, product, is_before_cutoff in sql_rows(purchases_sql, large_dir):
        (history if is_before_cutoff else holdout)[buyer].add(product)
    for row in sorted(jobs.product_recommendations(spark, large_dir).collect()):
        recommended[row.customer_unique_id].append(row)
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    assert recommended.keys() == history.keys()
    hits = baseline_hits = 0
    for buyer, rows in recommended.items():
        _, ranks, products, scores = zip(*rows)
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert len((set(products) & buyer_counts.keys()) - history[buyer]) == 10
        hits += not holdout[buyer].isdisjoint(products)
        baseline_candidates = (
            product for product in bestsellers if product not in history[buyer]
        )
        baseline_hits += not holdout[buyer].isdisjoint(islice(baseline_candidates, 10))
    assert hits > 2 * baseline_hits


@pytest.mark.usefixtures("many_partitions")
def test_recommendation_scores_match_brute_force_top_k(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "RANKS_PER_PAGE", 7)
    rng = Random(8)
    sizes = [45, *rng.choices([1, 2, 4], k=50)]
    history = {
        f"b{n}": rng.sample(range(100, 160), size) for n, size in enumerate(sizes)
    }
    models = create_models(
        spark,
        raw_customers=[
            {"customer_id": name, "customer_unique_id": name} for name in history
        ],
        raw_orders=[order(name, customer_id=name) for name in history],
        raw_order_items=[
            item(name, product_id=str(product), seller_id=f"s{product % 9}")
            for name, products in history.items()
            for product in products
        ],
    )
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    purchases_df = recommendations.purchases(models, date(2019, 1, 1))
    learned_segments = get_values_by_key(
        recommendations.learn_segments(purchases_df), "product_id", "segment"
    )
    segments = {product: learned_segments[str(product)] for product in buyer_counts}
    segment_sales = Counter(segments[product] for product in buyer_counts.elements())

    recommended = sorted(recommendations.recommend(purchases_df).collect())
    for buyer, products in history.items():
        buyer_segment_counts = Counter(segments[product] for product in products)
        expected_scores = [
            buyer_segment_counts[segments[candidate]]
            / len(products)
            * (
                buyer_counts[candidate]
                / (segment_sales[segments[candidate]] + recommendations.PRIOR_PURCHASES)
            )
            + recommendations.POPULARITY_WEIGHT * buyer_counts[candidate] / len(history)
            for candidate in buyer_counts
            if candidate not in products
        ]
        actual_scores = [
            row.score for row in recommended if row.customer_unique_id == buyer
        ]
        assert actual_scores == pytest.approx(
            sorted(expected_scores, reverse=True)[:10], abs=1e-6
        )


def test_exploded_candidates_are_shuffled_only_for_oversized_histories(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(recommendations, "RANKS_PER_PAGE", 7)
    rng = Random(9)
    rows = [
        (f"b{buyer}", f"p{product}", f"s{product % 9}")
        for buyer, size in enumerate([45, *rng.choices([1, 2, 4], k=40)])
        for product in rng.sample(range(70), size)
    ]
    schema = "customer_unique_id string, product_id string, seller_id string"
    recommended_df = recommendations.recommend(create_small_df(spark, rows, schema))
    recommended_df.explain()
    plan_after_explode, *_ = capsys.readouterr().out.partition("Generate")
    assert "Exchange" not in plan_after_explode

    monkeypatch.setattr(groups, "MAX_GROUP_ROWS", 20)
    assert to_multiset(
        recommendations.recommend(create_small_df(spark, rows, schema))
    ) == to_multiset(recommended_df)


def test_equal_co_purchase_counts_give_equal_scores_regardless_of_id(spark):
    baskets = {
        "a": range(10),
        "b": range(10),
        "c": range(10),
        "new": [0],
        "other": [20, 21],
    }
    models = create_models(
        spark,
        raw_customers=[
            {"customer_id": name, "customer_unique_id": name} for name in baskets
        ],
        raw_orders=[order(name, customer_id=name) for name in baskets],
        raw_order_items=[
            item(name, product_id=f"p{n}", seller_id=f"s{n}")
            for name, products in baskets.items()
            for n in products
        ],
    )
    recommended_df = recommendations.product_recommendations(models, date(2019, 1, 1))
    scores = get_values_by_key(
        recommended_df.where("customer_unique_id = 'new'"), "product_id", "score"
    )
    assert len({scores[f"p{n}"] for n in range(1, 10)}) == 1
    assert scores["p9"] > 3 * scores["p20"]


def test_recommends_all_remaining_products_when_fewer_than_top_k(spark):
    models = create_models(
        spark,
        raw_customers=[
            {"customer_id": name, "customer_unique_id": name} for name in "ab"
        ],
        raw_orders=[order(name, customer_id=name) for name in "ab"],
        raw_order_items=[
            item("a" if n < 28 else "b", n, product_id=f"p{n:02}") for n in range(30)
        ],
    )
    recommended_df = recommendations.product_recommendations(models, date(2019, 1, 1))
    expected = {("a", "p28"), ("a", "p29")} | {("b", f"p{n:02}") for n in range(10)}
    assert to_multiset(recommended_df, "customer_unique_id", "product_id") == Counter(
        expected
    )


def test_forecast_beats_seasonal_naive_baseline(spark, medium_dir):
    last_week_sql = """
        SELECT category, isodow(purchased_date) FROM sales_with_dimensions
        WHERE purchased_date BETWEEN '2018-08-27' AND '2018-09-02'
    """
    baseline = Counter(sql_rows(last_week_sql, medium_dir))
    rows = jobs.category_demand_forecast(spark, medium_dir).collect()
    assert set(Counter(row.category for row in rows).values()) == {28}
    forecast_sse = sum((actual - forecast) ** 2 for _, _, actual, forecast in rows)
    baseline_sse = sum(
        (units - baseline[name, day.isoweekday()]) ** 2 for name, day, units, _ in rows
    )
    assert forecast_sse < 0.7 * baseline_sse


def test_forecast_from_single_day_ignores_sales_after_cutoff(spark):
    models = create_models(
        spark,
        raw_orders=[
            order("before", "2018-03-05 10:00:00"),
            order("after", "2018-03-07 10:00:00"),
        ],
        raw_order_items=[item("before"), item("after"), item("after")],
    )
    forecast_df = demand.category_demand_forecast(
        models, date(2018, 3, 7), days=7
    ).sort("date_day")
    rows = forecast_df.collect()
    assert [row.actual_units for row in rows] == [2, 0, 0, 0, 0, 0, 0]
    assert [row.forecast_units for row in rows] == pytest.approx([0, 0, 0, 0, 0, 1, 0])
    assert demand.category_demand_forecast(models, date(2018, 1, 1)).isEmpty()


def test_freight_rates_match_least_squares_solution(spark, medium_dir):
    training_data_sql = """
        SELECT seller_state, list([1, weight_g / 1000, km, freight_value::DOUBLE])
        FROM sales_with_distance
        WHERE seller_state IS NOT NULL AND km IS NOT NULL AND weight_g > 0 AND freight_value > 0
        GROUP BY seller_state HAVING count(*) >= 30
    """
    rows_by_state = {
        state: np.array(rows) for state, rows in sql_rows(training_data_sql, medium_dir)
    }
    rates = {
        state: fit
        for state, *fit in jobs.freight_rate_model(spark, medium_dir).collect()
    }
    assert rates.keys() == rows_by_state.keys()
    for state, rows in rows_by_state.items():
        coefficients, sse, rank, _ = np.linalg.lstsq(rows[:, :3], rows[:, 3])
        fit = [*coefficients, np.sqrt(sse[0] / len(rows))] if rank == 3 else [None] * 4
        assert rates[state] == pytest.approx([len(rows), *fit], rel=1e-8)
