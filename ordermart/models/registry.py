"""Registry of marts and their dependencies, with lookup of any table or model by name."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession

from ordermart.models import dimensions, facts
from ordermart.models.staging import STAGING_VIEWS
from ordermart.sources.parquet import read_table
from ordermart.sources.schemas import SCHEMAS
from ordermart.warehouse import Warehouse


@dataclass(frozen=True)
class Mart:
    """An analytics table built by applying ``transform`` to the models named in ``inputs``.

    If ``by_month`` is set, the table is partitioned by the month of that date column. ``derived``
    returns the expressions for columns computed from the table's other columns.
    """

    transform: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    description: str
    by_month: str | None = None
    derived: Callable[[], Mapping[str, Column]] = dict


STAR_SCHEMA = {
    "dim_customers": Mart(
        dimensions.dim_customers,
        ("stg_customers",),
        "Customer records and where they are.",
    ),
    "dim_products": Mart(
        dimensions.dim_products,
        ("stg_products", "stg_category_translation"),
        "Products with an English category that is never missing.",
    ),
    "dim_sellers": Mart(
        dimensions.dim_sellers, ("stg_sellers",), "Sellers and where they are."
    ),
    "dim_date": Mart(
        dimensions.dim_date,
        ("stg_orders",),
        "The days on which an order was purchased, delivered or promised.",
    ),
    "fact_sales": Mart(
        facts.fact_sales,
        ("stg_order_items", "stg_orders"),
        "One row per order line, with keys to the four dimensions.",
        by_month="purchased_date",
        derived=facts.derived_sales_columns,
    ),
}

# Materialized only on request. Otherwise they are computed from staging when needed.
EXTENSIONS = {
    "zip_locations": Mart(
        dimensions.zip_locations,
        ("stg_geolocation",),
        "The median point of each zip prefix.",
    ),
    "dim_geography": Mart(
        dimensions.dim_geography,
        ("stg_geolocation", "zip_locations"),
        "One location, city and state for each zip prefix.",
    ),
    "fact_payments": Mart(
        facts.fact_payments,
        ("stg_payments", "stg_orders"),
        "One row per payment, with keys to the customer and date dimensions.",
    ),
    "fact_orders": Mart(
        facts.fact_orders,
        ("stg_orders", "stg_order_items", "stg_payments", "stg_reviews"),
        "One row per order with its lines, payments and reviews summed up.",
    ),
}

MARTS = STAR_SCHEMA | EXTENSIONS


class Models:
    """Resolve raw tables, staging views and marts by name, as in ``models["fact_sales"]``.

    A model is read from storage if available and computed from its inputs otherwise, so the same
    check or report runs against a built warehouse, a directory of raw tables or DataFrames.
    Instances are thread-safe, and each model is resolved only once.

    ``row_counts`` holds the known row counts of tables that the caller has just written.
    """

    def __init__(
        self,
        spark: SparkSession,
        loader: Callable[[str], DataFrame | None],
        row_counts: Mapping[str, int] | None = None,
    ) -> None:
        self.spark = spark
        self.row_counts = dict(row_counts or {})
        self._stored = loader
        self._known: dict[str, DataFrame] = {}
        self._locks: dict[str, Lock] = {}

    @classmethod
    def from_frames(
        cls, spark: SparkSession, frames: Mapping[str, DataFrame]
    ) -> Models:
        """Create an instance backed by DataFrames, which may represent tables in any layer."""
        return cls(spark, frames.get)

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Models:
        """Create an instance backed by the raw Parquet tables in a data directory."""

        def load_table(name: str) -> DataFrame | None:
            return read_table(spark, data_dir, name) if name in SCHEMAS else None

        return cls(spark, load_table)

    @classmethod
    def from_warehouse(
        cls, warehouse: Warehouse, row_counts: Mapping[str, int] | None = None
    ) -> Models:
        """Create an instance backed by a warehouse. The star schema must be built before reads."""
        spark = warehouse.spark

        def load_table(name: str) -> DataFrame | None:
            if name in STAGING_VIEWS:
                raw = warehouse.raw(STAGING_VIEWS[name].source)
                view = warehouse.staging(name)
                is_published = raw.exists() and spark.catalog.tableExists(view)
                return spark.table(view) if is_published else None
            mart = warehouse.mart(name)
            if name in STAR_SCHEMA or mart.exists():
                return mart.read()
            return None if name in EXTENSIONS else warehouse.raw(name).read()

        return cls(spark, load_table, row_counts)

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks.setdefault(name, Lock()):
            if name not in self._known:
                stored_df = self._stored(name)
                self._known[name] = (
                    self.derive(name) if stored_df is None else stored_df
                )
        return self._known[name]

    def row_count(self, name: str) -> int:
        """Return a model's row count, scanning it only if the count is not in ``row_counts``."""
        view = STAGING_VIEWS.get(name)
        table = view.source if view and not view.one_row_per else name
        return (
            self.row_counts[table] if table in self.row_counts else self[name].count()
        )

    def derive(self, name: str) -> DataFrame:
        """Compute a model from its inputs, even if it is already materialized."""
        if name in STAGING_VIEWS:
            return STAGING_VIEWS[name].apply(self[STAGING_VIEWS[name].source])
        if name in MARTS:
            return MARTS[name].transform(
                *(self[source] for source in MARTS[name].inputs)
            )
        raise KeyError(f"no table or model is called {name}")
