"""Generate a data dictionary and a table inventory from the warehouse catalog."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, isnull

from ordermart.models.keys import is_key, get_referenced_model
from ordermart.models.registry import STAR_SCHEMA
from ordermart.models.staging import STAGING_VIEWS
from ordermart.quality.declared import get_column_checks
from ordermart.session import run_in_parallel, create_small_df
from ordermart.sources.schemas import RAW_SCHEMAS
from ordermart.warehouse import Warehouse
from ordermart.warehouse.definitions import Definition
from ordermart.warehouse.quoting import quote_identifier

DICTIONARY_SCHEMA = (
    "layer string, table_name string, column_name string, null_count bigint, check_count int, "
    "is_key boolean, refers_to string, table_description string, column_description string, "
    "rules string"
)
INVENTORY_SCHEMA = (
    "layer string, name string, stored_as string, row_count bigint, column_count int, "
    "description string, is_described boolean"
)

_DOCUMENTED_LAYERS = {
    "raw": RAW_SCHEMAS,
    "staging": STAGING_VIEWS,
    "analytics": STAR_SCHEMA,
}


def store_data_dictionary(warehouse: Warehouse) -> DataFrame:
    """Write the data dictionary for the raw tables, staging views and star schema.

    Each column gets one row with its catalog descriptions, null count, key metadata and check
    rules. Each table is scanned once.
    """
    spark = warehouse.spark

    def build_dictionary_rows(model: tuple[str, str]) -> list[tuple]:
        layer, name = model
        identifier = quote_identifier(getattr(warehouse.layers, layer), name)
        definition = Definition.in_catalog(spark, identifier)
        null_count_exprs = (
            count_if(isnull(quote_identifier(column))) for column in definition.columns
        )
        rows = []
        for column, null_count in zip(
            definition.columns, spark.table(identifier).agg(*null_count_exprs).first()
        ):
            rules = [check.rule for check in get_column_checks(name, column)]
            key_info = is_key(name, column), get_referenced_model(name, column)
            descriptions = (
                definition.description,
                definition.columns[column],
                " ".join(rules) or None,
            )
            rows.append(
                (layer, name, column, null_count, len(rules), *key_info, *descriptions)
            )
        return rows

    models = [
        (layer, name) for layer, names in _DOCUMENTED_LAYERS.items() for name in names
    ]
    rows = (
        row
        for rows in run_in_parallel(spark, build_dictionary_rows, models)
        for row in rows
    )
    table = warehouse.audit("data_dictionary")
    table.replace(
        create_small_df(spark, rows, DICTIONARY_SCHEMA).coalesce(1),
        "What every column means.",
    )
    return table.read()


def build_inventory(warehouse: Warehouse) -> DataFrame:
    """List every table and view, including user-created ones, with its size and description.

    ``is_described`` is true if the table or view and all of its columns have a description.
    """
    spark = warehouse.spark
    layer_by_namespace = {
        namespace: layer for layer, namespace in asdict(warehouse.layers).items()
    }

    def build_inventory_row(relation: tuple[str, str]) -> tuple:
        namespace, name = relation
        definition = Definition.in_catalog(spark, quote_identifier(*relation))
        shape = spark.table(quote_identifier(*relation)).count(), len(
            definition.columns
        )
        is_described = all([definition.description, *definition.columns.values()])
        relation_type = "view" if definition.query else "table"
        return (
            layer_by_namespace[namespace],
            name,
            relation_type,
            *shape,
            definition.description,
            is_described,
        )

    return create_small_df(
        spark,
        run_in_parallel(spark, build_inventory_row, warehouse.contents()),
        INVENTORY_SCHEMA,
    )
