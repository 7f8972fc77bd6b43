"""Test warehouse table storage, layer naming and the shared scratch directory."""

from __future__ import annotations

from dataclasses import asdict
from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, input_file_name, lit

from ordermart import files
from ordermart.plans.dictionary import build_inventory
from ordermart.scratch import scratch_tables, get_scratch_dir, store_bucketed
from ordermart.session import create_small_df
from ordermart.warehouse import Layers, Warehouse
from ordermart.warehouse.table import drop_from_catalog
from tests.rows import to_multiset, get_values_by_key

JUNE, JULY, AUGUST = (date(2018, month, 1) for month in (6, 7, 8))


def create_monthly_df(spark, *rows):
    return create_small_df(spark, rows, "id string, month date")


def simulate_process_exit(warehouse):
    """Drop the warehouse's catalog entries, leaving its files in place."""
    for namespace, name in warehouse.contents():
        drop_from_catalog(warehouse.spark, f"{namespace}.{name}")


def get_partition_files(table, month):
    return (
        table.read().filter(col("month") == month).select(input_file_name()).collect()
    )


def test_stores_derived_columns_and_compresses_all_files(spark, warehouse):
    table = warehouse.mart("sales")
    df = create_monthly_df(spark, (None, JUNE), (None, JULY))
    table.replace(df, by_month="month", derived={"id": F.month("month").cast("string")})
    table.replace_months(create_monthly_df(spark, ("a", AUGUST)), "month", [AUGUST])
    assert set(to_multiset(table.read())) == {("6", JUNE), ("7", JULY), ("a", AUGUST)}
    assert all(path.endswith(".zstd.parquet") for path in table.read().inputFiles())


def test_custom_layer_name_is_trimmed_and_not_prefixed():
    layers = Layers.named(raw="  landing ", staging=None, analytics=" ")
    assert (layers.raw, layers.staging, layers.analytics) == (
        "landing",
        "staging",
        "analytics",
    )


def test_replace_can_read_from_target_table(spark, warehouse):
    table = warehouse.mart("numbers")
    table.replace(spark.range(3))
    for _ in range(3):
        assert table.replace(table.read().withColumn("id", col("id") + 10)) == 3
    assert set(to_multiset(table.read())) == {(30,), (31,), (32,)}


def test_failed_write_preserves_table_even_after_catalog_reset(spark, warehouse):
    table = warehouse.mart("numbers")
    table.replace(spark.range(1))
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="broken"):
        table.replace(
            spark.range(9).filter(assert_true(col("id") < 8, "broken").isNull())
        )
    assert table.read().count() == 2

    spark.sql(f"DROP TABLE {table.identifier}")
    assert table.read().count() == 2


def test_task_retry_does_not_drop_or_duplicate_rows(spark, warehouse):
    def fail_first_attempt(batches):
        for index, batch in enumerate(batches):
            if index == 2 and TaskContext.get().attemptNumber() == 0:
                raise OSError("the executor is gone")
            yield batch

    table = warehouse.mart("numbers")
    df = spark.range(100_000, numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    assert (
        table.replace(df)
        == table.read().count()
        == table.read().distinct().count()
        == 100_000
    )


def test_initial_write_fails_if_table_is_created_concurrently(
    spark, warehouse, monkeypatch
):
    table = warehouse.mart("numbers")
    original_write = DataFrameWriter.parquet

    def write_with_concurrent_create(*args):
        spark.sql(f"CREATE VIEW {table.identifier} AS SELECT 1 AS id")
        original_write(*args)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_concurrent_create)
    with pytest.raises(RuntimeError, match="another writer"):
        table.replace(spark.range(3))


def test_schema_change_updates_table_definition(spark, warehouse):
    table = warehouse.mart("numbers")
    table.replace(spark.range(1), "it's \\ described")
    table.replace(spark.range(1).withColumn("name", lit("x")))
    assert table.read().columns == ["id", "name"]
    assert spark.catalog.getTable(table.identifier).description == "it's \\ described"


def test_reregistering_table_restores_description(spark, warehouse):
    table = warehouse.mart("numbers")
    table.replace(spark.range(1), "ours")
    spark.sql(f"DROP TABLE {table.identifier}")
    table.replace(spark.range(2), "ours")
    assert spark.catalog.getTable(table.identifier).description == "ours"


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(LookupError, match="fact_sales has not been written"):
        warehouse.mart("fact_sales").read()


def test_root_path_can_contain_spaces(spark, tmp_path):
    table = Warehouse(
        spark, str(tmp_path / "our data"), Layers(analytics="blanks")
    ).mart("numbers")
    for row_count in (1, 2, 3):
        table.replace(spark.range(row_count))
        assert table.read().count() == row_count


def test_replace_months_overwrites_only_specified_partitions(spark, warehouse):
    table = warehouse.mart("monthly")
    df = create_monthly_df(spark, ("a", JUNE), ("b", JULY), ("c", AUGUST), ("d", None))
    table.replace(df, None, "month")
    june_files = get_partition_files(table, JUNE)

    table.replace_months(
        create_monthly_df(spark, ("x", JUNE), ("y", JULY)),
        "month",
        [JULY, AUGUST, None],
    )
    assert to_multiset(table.read()) == {("a", JUNE): 1, ("y", JULY): 1}
    assert get_partition_files(table, JUNE) == june_files

    spark.sql(f"DROP TABLE {table.identifier}")
    table.replace_months(create_monthly_df(spark), "month", [JUNE])
    assert to_multiset(table.read()) == {("y", JULY): 1}


@pytest.mark.usefixtures("many_partitions")
def test_replace_keys_merges_on_read_until_full_overwrite(spark, warehouse):
    table = warehouse.mart("monthly")
    base_df = create_monthly_df(
        spark, ("a", JUNE), ("b", JULY), ("c", JULY), ("d", None)
    )
    table.replace(base_df, "ours", "month")
    base_files = set(table.read().inputFiles())

    keys_df = create_small_df(spark, ["a", "b", "d"], "id string")
    table.replace_keys(keys_df, create_monthly_df(spark, ("a", None), ("d", AUGUST)))
    assert to_multiset(table.read()) == {
        ("a", None): 1,
        ("c", JULY): 1,
        ("d", AUGUST): 1,
    }
    simulate_process_exit(warehouse)
    table.replace_keys(
        keys_df.filter("id != 'd'"), create_monthly_df(spark, ("b", JUNE), ("b", JUNE))
    )
    assert to_multiset(table.read()) == {
        ("b", JUNE): 2,
        ("c", JULY): 1,
        ("d", AUGUST): 1,
    }
    assert base_files < set(table.read().inputFiles())

    for _ in range(2):
        table.replace(base_df, None, "month")
        assert to_multiset(table.read()) == to_multiset(base_df)
    metadata = spark.catalog.getTable(table.identifier)
    assert (metadata.description, metadata.tableType) == ("ours", "EXTERNAL")
    assert warehouse.contents() == [(warehouse.layers.analytics, "monthly")]


def test_replace_months_rejects_unpartitioned_table(spark, warehouse):
    table = warehouse.mart("monthly")
    table.replace(create_monthly_df(spark, ("a", JUNE)))
    with pytest.raises(ValueError, match="not stored by month"):
        table.replace_months(create_monthly_df(spark), "month", [JULY])


def test_comments_and_views_persist_across_restarts(spark, warehouse):
    layer = warehouse.layers.analytics
    table = warehouse.mart("numbers")
    with Warehouse.open(spark, warehouse.root, **asdict(warehouse.layers)):
        table.replace(spark.range(1), "stock text")
        spark.sql(f"COMMENT ON TABLE {table.identifier} IS 'ours'")
        spark.sql(f"ALTER TABLE {table.identifier} ALTER COLUMN id COMMENT 'counted'")
        spark.catalog.setCurrentDatabase(layer)
        spark.sql(
            "CREATE VIEW z_odd COMMENT 'odd ones' AS SELECT * FROM numbers WHERE id % 2 = 1"
        )
        spark.sql("CREATE VIEW a_total AS SELECT sum(id) AS total FROM z_odd")
        spark.catalog.setCurrentDatabase("default")
        spark.sql(f"CREATE VIEW {layer}.passing AS SELECT 1 AS one")

    simulate_process_exit(warehouse)
    with Warehouse.open(spark, warehouse.root) as reopened_warehouse:
        reopened_warehouse.mart("numbers").replace(spark.range(6), "stock text")
        spark.sql(f"DROP VIEW {layer}.passing")

    simulate_process_exit(warehouse)
    with Warehouse.open(spark, warehouse.root) as final_warehouse:
        descriptions = get_values_by_key(
            build_inventory(final_warehouse), "name", "description"
        )
    assert descriptions == {"numbers": "ours", "z_odd": "odd ones", "a_total": None}
    assert spark.catalog.listColumns(table.identifier)[0].description == "counted"
    assert spark.table(f"{layer}.a_total").first().total == 9


def test_truncated_definition_falls_back_to_previous_version(spark, warehouse):
    table = warehouse.mart("numbers")
    table.replace(spark.range(1))
    table.replace(spark.range(2))
    files.write_small_file(
        spark, f"{table.folder}/definition-0.json", '{"version": 2, "defin'
    )
    simulate_process_exit(warehouse)
    assert table.read().count() == 1


def test_scratch_tables_use_shared_directory_and_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as materialize:
        (path,) = materialize(spark.range(1).coalesce(1)).inputFiles()
        assert get_scratch_dir(spark).removeprefix("file:") in path
        assert files.exists(spark, path)
    assert not files.exists(spark, path)
    assert files.exists(spark, get_scratch_dir(spark))


def test_bucketed_table_aggregates_without_shuffle(spark, capsys):
    tables_before = spark.catalog.listTables()
    bucketed_df = store_bucketed(spark.range(90).selectExpr("id % 3 AS key"), "key")
    counts_df = bucketed_df.groupBy("key").count()
    counts_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert get_values_by_key(counts_df, "key", "count") == {0: 30, 1: 30, 2: 30}
    assert spark.catalog.listTables() == tables_before
