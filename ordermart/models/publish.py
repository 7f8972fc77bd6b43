"""Publish models to the catalog with table and column comments."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ordermart.models.glossary import COLUMN_DESCRIPTIONS, RAW_DESCRIPTIONS
from ordermart.models.keys import is_key, get_referenced_model
from ordermart.models.registry import MARTS, Models
from ordermart.models.staging import STAGING_VIEWS
from ordermart.sources.schemas import RAW_SCHEMAS
from ordermart.warehouse import StoredTable, Warehouse
from ordermart.warehouse.quoting import quote_identifier


def publish_raw(warehouse: Warehouse, name: str, df: DataFrame) -> int:
    """Overwrite a raw table and return its row count.

    Each column's comment names the staging column it maps to.
    """
    column_descriptions = {
        raw_col: f"Source of {view.name}.{staged_col}: {COLUMN_DESCRIPTIONS[staged_col]}"
        for view in STAGING_VIEWS.values()
        if view.source == name
        for raw_col, staged_col in zip(RAW_SCHEMAS[name].names, view.names, strict=True)
    }
    description = RAW_DESCRIPTIONS.get(
        name, f"The latest export of {name}, before any cleaning."
    )
    return warehouse.raw(name).replace(
        _with_column_comments(df, column_descriptions), description
    )


def publish_view(warehouse: Warehouse, name: str) -> str:
    """Create a staging view and return its name. It reflects source reloads without a rebuild."""
    view = STAGING_VIEWS[name]
    source = warehouse.raw(view.source)
    if not source.exists():
        raise LookupError(f"{name} needs {view.source}, which has not been loaded yet")
    query = view.query(source.identifier)
    columns = describe_columns(name, view.names)
    return warehouse.define_view(
        warehouse.layers.staging, name, query, view.description, columns
    )


def publish_mart(warehouse: Warehouse, name: str, models: Models) -> int:
    """Build a mart from ``models``, overwrite its table and return the row count."""
    return store_mart(warehouse.mart(name), models.derive(name))


def store_mart(table: StoredTable, df: DataFrame) -> int:
    """Overwrite a mart table using its configured layout and return the row count."""
    mart = MARTS[table.name]
    columns = describe_columns(table.name, df.columns)
    return table.replace(
        _with_column_comments(df, columns),
        mart.description,
        mart.by_month,
        mart.derived(),
    )


def describe_columns(model: str, columns: Iterable[str]) -> dict[str, str]:
    """Return each column's description, including any primary or foreign key role in the model."""

    def describe(column: str) -> str:
        sentences = [COLUMN_DESCRIPTIONS[column]]
        if is_key(model, column):
            sentences.append(f"Belongs to the primary key of {model}.")
        if parent := get_referenced_model(model, column):
            sentences.append(f"Foreign key: refers to {parent}.")
        return " ".join(sentences)

    return {column: describe(column) for column in columns}


def _with_column_comments(df: DataFrame, descriptions: Mapping[str, str]) -> DataFrame:
    comments = {column: {"comment": text} for column, text in descriptions.items()}
    return df.select(
        [
            col(quote_identifier(name)).alias(name, metadata=comments.get(name))
            for name in df.columns
        ]
    )
