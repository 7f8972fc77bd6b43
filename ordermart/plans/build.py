"""Step 2: build the staging views and then the marts from the raw layer."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from ordermart.incremental.orders import CurrentOrders
from ordermart.models import Models
from ordermart.models.publish import publish_mart, publish_view
from ordermart.models.registry import EXTENSIONS, STAR_SCHEMA
from ordermart.models.staging import STAGING_VIEWS
from ordermart.session import run_in_parallel, create_small_df
from ordermart.warehouse import Warehouse

log = logging.getLogger(__name__)

BUILD_REPORT_SCHEMA = (
    "model string, layer string, stored_as string, row_count bigint, column_count int"
)


class BuiltModel(NamedTuple):
    """One row of the build report, with counts taken from the stored model."""

    model: str
    layer: str
    stored_as: str
    row_count: int
    column_count: int


def build_staging(warehouse: Warehouse) -> None:
    """Create the staging views over the raw tables without reading any rows."""
    run_in_parallel(warehouse.spark, partial(publish_view, warehouse), STAGING_VIEWS)


def measure_staging(
    warehouse: Warehouse, row_counts: Mapping[str, int] | None = None
) -> list[BuiltModel]:
    """Count each staging view's rows and columns, reusing raw ``row_counts`` where possible."""
    models = Models.from_warehouse(warehouse, row_counts)

    def measure_view(name: str) -> BuiltModel:
        columns = models[name].columns
        return BuiltModel(name, "staging", "view", models.row_count(name), len(columns))

    return run_in_parallel(warehouse.spark, measure_view, STAGING_VIEWS)


def build_marts(
    warehouse: Warehouse, names: Collection[str] = STAR_SCHEMA
) -> list[BuiltModel]:
    """Rebuild the named marts in parallel; they must not depend on each other."""

    def build_mart(name: str) -> BuiltModel:
        row_count = publish_mart(warehouse, name, Models.from_warehouse(warehouse))
        log.info("%s: %d rows", name, row_count)
        mart_df = warehouse.mart(name).read()
        return BuiltModel(name, "analytics", "table", row_count, len(mart_df.columns))

    return run_in_parallel(warehouse.spark, build_mart, names)


def build_warehouse(
    warehouse: Warehouse,
    extensions: Collection[str] = (),
    row_counts: Mapping[str, int] | None = None,
) -> list[BuiltModel]:
    """Build staging, the star schema and the named extensions, in that order.

    No stale data remains from earlier builds. Other extensions are retired, so that consumers
    derive them from staging, and the current orders are reinitialised from this export.
    ``row_counts`` holds the counts of freshly loaded raw tables, to avoid recounting them.
    """
    if unknown := set(extensions) - set(EXTENSIONS):
        raise ValueError(f"unknown extensions: {sorted(unknown)}")
    build_staging(warehouse)
    steps = [build_marts, partial(measure_staging, row_counts=row_counts)]
    marts, views = run_in_parallel(warehouse.spark, lambda step: step(warehouse), steps)
    built_models = views + marts
    for name in EXTENSIONS:
        if name in extensions:
            built_models += build_marts(warehouse, [name])
        else:
            warehouse.mart(name).retire()
    orders = CurrentOrders.of(warehouse)
    if orders.is_started():
        orders.start_from(warehouse.raw("raw_orders").read())
    return built_models


def store_build_report(
    warehouse: Warehouse, built_models: Collection[BuiltModel]
) -> DataFrame:
    """Write the sizes of the built models to the audit layer and return the stored report."""
    table = warehouse.audit("build_report")
    report = create_small_df(
        warehouse.spark, built_models, BUILD_REPORT_SCHEMA
    ).coalesce(1)
    table.replace(report, "The size of each model after the last build.")
    return table.read()
