"""Build small source tables for tests. Each row is a dict, and omitted columns are null."""

from __future__ import annotations

import csv
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ordermart.models import Models
from ordermart.sources.landed import export_name
from ordermart.sources.parquet import table_path
from ordermart.sources.schemas import RAW_SCHEMAS, SCHEMAS

NOON = "2018-03-05 12:00:00"


def order(
    order_id: str, purchased: str | None = NOON, status="delivered", **overrides
) -> dict:
    row = {"order_id": order_id, "customer_id": "c1", "order_status": status}
    return row | {"order_purchase_timestamp": purchased} | overrides


def item(order_id: str | None, item_number: int | None = 1, **overrides) -> dict:
    row = {
        "order_id": order_id,
        "order_item_id": item_number,
        "product_id": "p1",
        "seller_id": "s1",
    }
    return row | {"price": 10.0, "freight_value": 1.0} | overrides


def review(review_id: str | None, created: str | None = NOON, **overrides) -> dict:
    row = {"review_id": review_id, "order_id": "o1", "review_score": 5}
    return row | {"review_creation_date": created} | overrides


def update(
    update_id: int, changed: str, order_row: dict, deleted=False, received=None
) -> dict:
    timestamps = {"changed_at": time(changed), "received_at": time(received or changed)}
    return {"update_id": update_id, "is_deleted": deleted} | timestamps | order_row


def make_landed_file(file_id: int, file_path: str, content: str) -> dict:
    row = {"file_id": file_id, "drop_name": "drop", "file_path": file_path}
    return row | {"landed_at": time(NOON), "content": content}


def time(text: str) -> datetime:
    return datetime.fromisoformat(text)


def create_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    assert all(row.keys() <= set(SCHEMAS[table].names) for row in rows)
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table]))


def create_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows), SCHEMAS[table])


def create_models(spark: SparkSession, **tables: list[dict]) -> Models:
    """Create models from the given rows; the other source tables are empty."""
    return Models(
        spark,
        lambda t: create_df(spark, t, tables.get(t, [])) if t in SCHEMAS else None,
    )


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write each source table as Parquet and return the folder path; omitted tables are empty."""
    for table in SCHEMAS:
        pq.write_table(
            create_arrow_table(table, tables.get(table, [])),
            table_path(str(folder), table),
        )
    return str(folder)


def write_exports(folder: Path, **tables: list[dict]) -> str:
    """Write each raw table as CSV and return the folder path; omitted tables are header-only."""
    folder.mkdir(exist_ok=True)
    for table, schema in RAW_SCHEMAS.items():
        with open(
            folder / export_name(table), "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(file, schema.names)
            writer.writeheader()
            writer.writerows(tables.get(table, []))
    return str(folder)


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) into a multiset of tuples."""
    return Counter(tuple(row) for row in df.select(*(columns or "*")).collect())


def get_values_by_key(df: DataFrame, key: str, column: str) -> dict:
    """Return a dict mapping `key` values to `column` values. Keys must be unique."""
    pairs = df.select(key, column).collect()
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)
