"""Step 1: load a directory of CSV exports into the raw layer."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ordermart.models.publish import publish_raw
from ordermart.operators.joins import union_all
from ordermart.profiling.columns import profile_columns
from ordermart.session import run_in_parallel, create_small_df
from ordermart.sources.csv_records import ExportError
from ordermart.sources.exports import ExportReader, find_exports
from ordermart.sources.schemas import RAW_SCHEMAS
from ordermart.warehouse import Warehouse

log = logging.getLogger(__name__)

LOAD_TOTALS_SCHEMA = (
    "table_name string, column_name string, load_mode string, "
    "row_count bigint, null_count bigint, text_length bigint"
)

# An export with a validated header: (table name, load mode, DataFrame).
_OpenExport = tuple[str, str, DataFrame]


class LoadedTable(NamedTuple):
    """One row of the load report."""

    table_name: str
    load_mode: str
    row_count: int


def load_raw(
    warehouse: Warehouse,
    source_dir: str,
    aliases: Mapping[str, str] | None = None,
    reader: ExportReader = ExportReader(),
    required: Collection[str] = (),
) -> list[LoadedTable]:
    """Create or overwrite a raw table for each export in ``source_dir``.

    An export must match the existing table's schema, or the declared schema on the first load.
    An undeclared table's schema is inferred once and then reused. All headers are validated before
    any write, and a malformed record leaves its table unchanged. A missing export raises if its
    table is ``required``. Otherwise the table keeps its rows, so an empty directory yields an
    empty report.
    """
    spark = warehouse.spark
    exports = find_exports(spark, source_dir, aliases)
    log.info("%d exports found in %s", len(exports), source_dir)
    if missing_required := [name for name in required if name not in exports]:
        raise ExportError(
            f"{source_dir} has no export for {', '.join(missing_required)}"
        )
    if missing_optional := [name for name in RAW_SCHEMAS if name not in exports]:
        log.warning("no export for %s", ", ".join(missing_optional))

    def open_export(name: str) -> _OpenExport:
        table = warehouse.raw(name)
        if table.exists():
            return (
                name,
                "reload",
                reader.read(spark, exports[name], table.read().schema),
            )
        return name, "create", reader.read(spark, exports[name], RAW_SCHEMAS.get(name))

    def write_raw_table(export: _OpenExport) -> LoadedTable:
        name, load_mode, df = export
        loaded_table = LoadedTable(name, load_mode, publish_raw(warehouse, name, df))
        log.info("%s: %s, %d rows", *loaded_table)
        return loaded_table

    return run_in_parallel(
        spark, write_raw_table, run_in_parallel(spark, open_export, exports)
    )


def load_totals(
    warehouse: Warehouse, loaded_tables: Iterable[LoadedTable]
) -> DataFrame:
    """Compute row, null and character counts per loaded column for source reconciliation."""
    totals_dfs = [create_small_df(warehouse.spark, [], LOAD_TOTALS_SCHEMA)]
    for name, load_mode, _ in loaded_tables:
        raw_df = warehouse.raw(name).read()
        profile_df = profile_columns(
            name, raw_df, "row_count", "null_count", "text_length"
        )
        totals_dfs.append(profile_df.withColumn("load_mode", lit(load_mode)))
    return union_all(totals_dfs)
