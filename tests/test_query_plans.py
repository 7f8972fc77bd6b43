"""Test that physical plans include the optimizations needed at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, lit, rand, when

from ordermart.models import Models
from ordermart.operators.joins import lookup, splittable_join
from ordermart.quality.declared import DIMENSION_KEY_CHECKS
from ordermart.reports import sales
from ordermart.session import session_settings
from ordermart.sources.landed import header_drift

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def models(spark, small_dir) -> Models:
    return Models.from_folder(spark, small_dir)


@pytest.fixture
def final_plan(spark, capsys):
    """Provide a helper that runs a query with an 8 KB skew threshold and returns its final plan."""
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.maxMetadataStringLength": "2000",
    }

    def get_final_plan(df) -> str:
        with session_settings(spark, settings):
            df.collect()
            df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


def test_skew_join_applies_between_aggregations_on_join_key(spark, final_plan):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    skewed_df = spark.range(60_000, numPartitions=6).select(
        key.alias("key"), rand(0).alias("value")
    )
    lookup_df = spark.range(1000).select((col("id") % 999).alias("key"))

    def sum_by_key(joined_df):
        return joined_df.groupBy("key").sum("value")

    assert "skew=true" not in final_plan(
        sum_by_key(skewed_df.join(lookup_df.distinct(), "key"))
    )
    assert "skew=true" in final_plan(
        sum_by_key(splittable_join(skewed_df, lookup_df.distinct(), "key"))
    )
    assert "skew=true" in final_plan(
        lookup(skewed_df, lookup_df.withColumn("x", lit(1)), "key", "x")
    )


def test_reviews_are_deduplicated_before_shuffle(models, final_plan):
    _, plan_before_shuffle = final_plan(models["stg_reviews"]).split("Exchange")
    assert re.search("WindowGroupLimit .* Partial", plan_before_shuffle)


def test_dim_date_uses_single_scan_of_three_columns(models, final_plan):
    (columns,) = re.findall(r"ReadSchema: struct<(.*)>", final_plan(models["dim_date"]))
    assert len(columns.split(",")) == 3


def test_star_query_scans_each_table_once_and_prunes_columns(models, final_plan):
    scans = re.findall(
        r"ReadSchema: struct<(.*)>", final_plan(sales.star_sales(models))
    )
    assert len(scans) == 6
    assert not re.search(
        "city|zip|weight|shipping_limit|approved|deliver", " ".join(scans)
    )


def test_header_drift_pushes_down_file_path_filter(models, final_plan):
    assert "PushedFilters: [In(file_path" in final_plan(
        header_drift(models["landed_files"])
    )


@pytest.mark.parametrize("broadcast_threshold", ["-1", "10m"])
def test_relationship_check_aggregates_before_join(
    spark, models, final_plan, broadcast_threshold
):
    tables = {
        "fact_sales": models["stg_order_items"],
        "dim_sellers": models["dim_sellers"],
    }
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
    ):
        plan = final_plan(
            DIMENSION_KEY_CHECKS[-1].offenders(Models.from_frames(spark, tables))
        )
    assert plan.index("Join") < plan.index("partial_count")
    assert plan.count("Exchange hashpartitioning") == 2
