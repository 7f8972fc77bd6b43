"""Tests comparing operators with brute-force results, using skewed keys and many partitions."""

from __future__ import annotations

import statistics
from collections import Counter, defaultdict
from itertools import combinations, count, groupby, permutations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, floor, lit, nullif, when

from ordermart.operators import baskets
from ordermart.operators.components import connected_components
from ordermart.operators.groups import apply_by_group_size
from ordermart.operators.joins import lookup, splittable_join
from ordermart.operators.medians import exact_medians
from ordermart.operators.ordered import ordered_scan
from ordermart.operators.periods import collapse_to_periods
from ordermart.operators.regression import fit_linear_regression
from ordermart.operators.sampling import stratified_sample
from ordermart.session import session_settings, create_small_df
from tests.rows import to_multiset, get_values_by_key

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def groups() -> dict[str | None, list[int]]:
    """Return ordered values by key for two hot keys (one null) and many small groups."""
    rng = Random(3)
    sizes = {"hot": 301, None: 200} | {f"k{n}": rng.randint(1, 6) for n in range(80)}
    return {
        key: rng.choices([1, 1, 1, 2, 5, 40], k=size) for key, size in sizes.items()
    }


@pytest.fixture
def rows(spark, groups):
    records = [
        (key, *entry) for key, values in groups.items() for entry in enumerate(values)
    ]
    Random(4).shuffle(records)
    return create_small_df(spark, records, "key string, step int, value int")


@pytest.fixture(
    params=[(1000, 5), (250, 5), (100, 5), (2, 5)],
    ids=["no hot key", "one hot key", "null is hot too", "too many to name"],
)
def group_limits(request, monkeypatch) -> int:
    """Lower the skew thresholds so small inputs exercise every plan; return the group row limit."""
    max_group_rows, max_named_groups = request.param
    monkeypatch.setattr("ordermart.operators.groups.MAX_GROUP_ROWS", max_group_rows)
    monkeypatch.setattr("ordermart.operators.groups.MAX_NAMED_GROUPS", max_named_groups)
    return max_group_rows


def test_each_group_uses_one_plan_and_large_groups_skip_fast_path(
    rows, groups, group_limits
):
    def make_count_transform(is_fast_path: bool):
        return lambda df: df.groupBy("key", lit(is_fast_path).alias("cheap")).count()

    result_df = apply_by_group_size(
        rows, "key", make_count_transform(True), make_count_transform(False)
    )
    assert get_values_by_key(result_df, "key", "count") == {
        key: len(values) for key, values in groups.items()
    }
    assert result_df.where(col("cheap") & (col("count") > group_limits)).isEmpty()


def test_running_sums_lag_and_lead_span_range_partitions(rows, groups):
    result_df = ordered_scan(
        rows, ["key"], ["step"], sums=["value"], neighbours=["value"]
    )
    assert to_multiset(result_df) == Counter(
        (key, step, value, sum(values[: step + 1]), sum(values), lag, lead)
        for key, values in groups.items()
        for step, lag, value, lead in zip(
            count(), [None, *values], values, [*values[1:], None]
        )
    )


def test_ordered_scan_supports_global_ranking(spark):
    numbers_df = spark.range(1000).withColumn("one", lit(1))
    ranked_df = ordered_scan(numbers_df, [], [desc("id")], sums=["one"])
    assert get_values_by_key(ranked_df, "id", "one_so_far") == {
        n: 1000 - n for n in range(1000)
    }


@pytest.mark.usefixtures("group_limits")
def test_medians_are_exact(rows, groups):
    medians_df = exact_medians(
        rows.withColumn("x", col("value") * col("step")), "key", ["x"]
    )
    assert get_values_by_key(medians_df, "key", "x") == {
        key: statistics.median(step * value for step, value in enumerate(values))
        for key, values in groups.items()
    }


@pytest.mark.usefixtures("group_limits")
def test_multi_column_medians_can_exclude_duplicates(rows, groups):
    duplicated_df = rows.union(rows.where("value = 40")).union(
        rows.withColumn("step", lit(None))
    )
    medians_df = exact_medians(
        duplicated_df, "key", ["step", "value"], distinct_rows=True
    )
    assert set(to_multiset(medians_df)) == {
        (key, len(values), (len(values) - 1) / 2, statistics.median(values))
        for key, values in groups.items()
    }


@pytest.mark.usefixtures("group_limits")
def test_periods_span_range_partitions_and_treat_nulls_as_equal(rows, groups):
    versions_df = rows.withColumn("value", nullif("value", lit(1)))
    expected = Counter()
    for key, values in groups.items():
        start = 0
        for period_number, (value, run) in enumerate(groupby(values), 1):
            end = start + len(list(run))
            is_current = end == len(values)
            state = None if value == 1 else value
            expected[
                key,
                period_number,
                state,
                end - start,
                start,
                None if is_current else end,
                is_current,
            ] += 1
            start = end
    assert (
        to_multiset(collapse_to_periods(versions_df, "key", ["value"], "step"))
        == expected
    )


def test_lookup_does_not_drop_or_duplicate_rows(spark, rows):
    lookup_df = create_small_df(
        spark, [("hot", "x"), ("hot", "x"), (None, "y")], "key string, name string"
    )
    name_counts = to_multiset(lookup(rows, lookup_df, "key", "name"), "name")
    assert name_counts == {("x",): 301, (None,): rows.count() - 301}


def test_rejects_mismatched_join_key_types(spark, rows):
    with pytest.raises(TypeError, match="step"):
        splittable_join(rows, spark.range(3).toDF("step"), "step")


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = Random(5).sample(range(100, 400), 300)
    star_edges = [(99, n) for n in range(10, 99)]
    cycle_edges = [(1, 2), (2, 3), (3, 1)]
    edges = [*zip(chain, chain[1:]), *star_edges, *cycle_edges, (7, 7)]
    components_df = connected_components(
        create_small_df(spark, edges, "a int, b int"), "a", "b"
    )
    expected = dict.fromkeys(range(11, 100), 10) | dict.fromkeys(range(101, 400), 100)
    assert get_values_by_key(components_df, "node", "component") == expected | {
        2: 1,
        3: 1,
    }


def test_basket_pairs_neighbour_counts_and_page_rank_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(baskets, "TILE_SIZE", 4)
    rng = Random(6)
    sizes = [50, 30, 30, *rng.choices([1, 2, 3, 5], k=60)]
    basket_items = [sorted(rng.sample(range(80), size)) for size in sizes] + [[99]]
    records = [
        (basket, item) for basket, items in enumerate(basket_items) for item in items
    ]
    items_df = create_small_df(
        spark, [*records, records[0], (None, 1), (1, None)], "b int, i int"
    )
    graph = baskets.Baskets.of(items_df, "b", "i")

    pair_counts = Counter(
        pair for items in basket_items for pair in combinations(items, 2)
    )
    assert to_multiset(graph.repeated_pairs()) == {
        (*pair, n): 1 for pair, n in pair_counts.items() if n > 1
    }

    adjacency = defaultdict(Counter)
    for item, neighbour in (
        pair for items in basket_items for pair in permutations(items, 2)
    ):
        adjacency[item][neighbour] += 1
    for size_threshold in (1000, 40, 20, 2):
        monkeypatch.setattr(baskets, "LARGE_BASKET", size_threshold)
        connected_df = graph.neighbour_counts().where("neighbour_count > 0")
        counts = get_values_by_key(connected_df, "item", "neighbour_count")
        assert counts == {
            item: len(neighbours) for item, neighbours in adjacency.items()
        }

    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(7):
        contributions = {
            item: sum(
                scores[neighbour] * n / adjacency[neighbour].total()
                for neighbour, n in neighbours.items()
            )
            for item, neighbours in adjacency.items()
        }
        scores = {
            item: 0.2 / len(adjacency) + 0.8 * contributions[item] for item in adjacency
        }
    assert get_values_by_key(graph.page_rank(7, 0.8), "item", "score") == pytest.approx(
        scores, rel=1e-9
    )


@pytest.mark.parametrize("hub_size, shuffles", [(1000, 2), (5, 4)])
def test_page_rank_shuffles_twice_per_iteration_unless_skewed(
    spark, monkeypatch, capsys, hub_size, shuffles
):
    monkeypatch.setattr(baskets, "TILE_SIZE", 4)
    monkeypatch.setattr(baskets, "MAX_GROUP_ROWS", hub_size)
    records = [(basket, item) for basket in range(6) for item in range(10)]
    graph = baskets.Baskets.of(
        create_small_df(spark, records, "b int, i int"), "b", "i"
    )
    original_cut_lineage = baskets.cut_lineage
    exchange_counts = []

    def explain_and_cut_lineage(df):
        capsys.readouterr()
        df.explain()
        return original_cut_lineage(df)

    monkeypatch.setattr(baskets, "cut_lineage", explain_and_cut_lineage)
    for iterations in (1, 2):
        # Disable AQE: only a static plan shows which exchanges are reused.
        with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            scores = get_values_by_key(
                graph.page_rank(iterations, 0.8), "item", "score"
            )
        assert scores == pytest.approx(dict.fromkeys(range(10), 0.1), rel=1e-9)
        exchange_counts.append(capsys.readouterr().out.count("- Exchange"))
    assert exchange_counts[1] - exchange_counts[0] == shuffles


def test_overlapping_large_baskets_avoid_full_pair_expansion(spark):
    rng = Random(7)
    basket_items = [rng.sample(range(5000), 500) for _ in range(20)]
    records = [
        (basket, item) for basket, items in enumerate(basket_items) for item in items
    ]
    graph = baskets.Baskets.of(
        create_small_df(spark, records, "b int, i int"), "b", "i"
    )
    incidence_matrix = np.zeros((20, 5000), np.float32)
    incidence_matrix[tuple(zip(*records))] = 1
    cooccurrence = incidence_matrix.T @ incidence_matrix

    pairs_pdf = graph.repeated_pairs().toPandas()
    assert len(pairs_pdf) == np.count_nonzero(np.triu(cooccurrence, 1) >= 2)
    assert (
        cooccurrence[pairs_pdf["item"], pairs_pdf["partner"]] == pairs_pdf["together"]
    ).all()
    assert graph._meet_outside_anchors().where("item < partner").count() < 1.5 * len(
        pairs_pdf
    )

    counts = get_values_by_key(graph.neighbour_counts(), "item", "neighbour_count")
    assert counts == {
        item: np.count_nonzero(cooccurrence[item]) - 1 for _, item in records
    }


def test_large_basket_is_not_expanded_into_pairs(spark):
    large_basket_df = spark.range(200_000).select(lit(-1).alias("basket"), "id")
    small_baskets_df = spark.range(100).select(floor(col("id") / 2), "id")
    graph = baskets.Baskets.of(large_basket_df.union(small_baskets_df), "basket", "id")
    assert set(to_multiset(graph.repeated_pairs())) == {
        (n, n + 1, 2) for n in range(0, 100, 2)
    }
    assert to_multiset(
        graph.neighbour_counts().select("neighbour_count").distinct()
    ) == {(199_999,): 1}


def test_neighbour_counts_do_not_expand_multiple_large_baskets(spark):
    def create_basket_df(basket_id, start, end):
        return spark.range(start, end).select(lit(basket_id).alias("basket"), "id")

    items_df = (
        create_basket_df(1, 0, 100_000)
        .union(create_basket_df(2, 50_000, 150_000))
        .union(create_basket_df(3, 0, 60_000))
    )
    counts_df = baskets.Baskets.of(items_df, "basket", "id").neighbour_counts()
    degree_histogram = get_values_by_key(
        counts_df.groupBy("neighbour_count").count(), "neighbour_count", "count"
    )
    assert degree_histogram == {99_999: 100_000, 149_999: 50_000}


def test_stratified_sample_meets_quota_and_is_deterministic_per_seed(spark):
    keys_df = spark.range(20_000).withColumn("stratum", when(col("id") < 3, "tiny"))

    def draw_sample(df, seed):
        return to_multiset(
            stratified_sample(df, "id", "stratum", lambda size: lit(1000), seed)
        )

    sample = draw_sample(keys_df, 1)
    assert Counter(row[1:] for row in sample) == {
        ("tiny", 3, 1.0): 3,
        (None, 19_997, 19.997): 1000,
    }
    assert statistics.mean(row[0] for row in sample) == pytest.approx(10_000, abs=700)
    assert (
        draw_sample(keys_df.union(keys_df.limit(500)).repartition(3), 1)
        == sample
        != draw_sample(keys_df, 2)
    )


def test_linear_regression_matches_least_squares_or_is_null_if_singular(spark):
    u, v, noise = np.random.default_rng(0).normal(size=(3, 50))
    y = 5 + 2 * u - 3 * v + noise
    features = {
        "sound": (u, v),
        "constant": (u, v * 0 + 0.1),
        "collinear": (u, 3 * u + 1),
    }
    records = [(name, *row) for name, pair in features.items() for row in zip(y, *pair)]
    input_df = create_small_df(
        spark, records, "name string, y double, u double, v double"
    )
    fits = {
        row[0]: row[2:]
        for row in fit_linear_regression(input_df, ["name"], "y", "u", "v").collect()
    }

    coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(
        np.column_stack([np.ones(50), u, v]), y
    )
    assert fits["sound"] == pytest.approx(
        [*coefficients, np.sqrt(residual_sum_squares / 50)]
    )
    assert fits["constant"] == fits["collinear"] == (None,) * 4
