"""A Parquet catalog table that can be overwritten without being truncated first."""

from __future__ import annotations

import dataclasses
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, count, lit, struct
from pyspark.sql.types import StructField, StructType

from ordermart.files import exists, list_folder
from ordermart.functions.times import month_start
from ordermart.operators.groups import is_one_of
from ordermart.operators.joins import splittable_join
from ordermart.session import create_small_df
from ordermart.warehouse.definitions import (
    Definition,
    comment_clause,
    load_definition,
    save_definition,
)
from ordermart.warehouse.quoting import quote_identifier, quote_literal

_BLUE, _GREEN = "blue", "green"

# Catalog name suffixes of the base and changes tables created by ``replace_keys``.
_BASE, _CHANGES = "__base", "__changes"

# Flags a row in the changes table as a tombstone, which hides base rows with the same key.
_TOMBSTONE_MARKER = "_hides"

_MONTH = "stored_month"
_NO_MONTH = "__HIVE_DEFAULT_PARTITION__"

# Spark's default codec, Snappy, only compresses repeated sequences, so it barely shrinks IDs.
_COMPRESSION = "zstd"


@dataclass(frozen=True)
class StoredTable:
    """An external table with blue/green storage directories.

    Overwriting a Parquet table in place truncates it first, so a failed write also loses the
    existing data. ``replace`` writes to the inactive directory, then switches the table location.
    Data is written only once, new rows can be derived from existing ones, and comments, grants
    and dependent views are preserved. Concurrent writers are not supported.
    """

    spark: SparkSession
    namespace: str
    name: str
    folder: str

    @property
    def identifier(self) -> str:
        """The quoted, qualified table name for use in SQL."""
        return quote_identifier(self.namespace, self.name)

    def exists(self) -> bool:
        """Return whether the table exists, registering it if an earlier process wrote it."""
        if self.spark.catalog.tableExists(self.identifier):
            return True
        saved_definition = load_definition(self.spark, self.folder)
        if saved_definition and saved_definition.location:
            self._register(saved_definition)
        return bool(saved_definition and saved_definition.location)

    def read(self) -> DataFrame:
        """Return the table as a DataFrame."""
        if not self.exists():
            raise LookupError(f"{self.namespace}.{self.name} has not been written yet")
        return self.spark.table(self.identifier)

    def attach(self, path: str, schema: StructType) -> None:
        """Register existing Parquet files at ``path`` as this table for the current session."""
        self._create(self.identifier, path, schema, None)

    def replace(
        self,
        df: DataFrame,
        description: str | None = None,
        by_month: str | None = None,
        derived: Mapping[str, Column] | None = None,
    ) -> int:
        """Overwrite the table with ``df`` and return the number of rows written.

        A failed write leaves the table unchanged. Existing table and column comments take
        precedence over the supplied ones. ``by_month`` names a date column to partition the files
        by month, so date filters can skip other months; the partition column is hidden from
        readers. ``derived`` columns are computed after rebalancing by month to keep them out of
        that shuffle.
        """
        old_definition = self._definition()
        inactive_location = (
            _GREEN if old_definition and old_definition.location == _BLUE else _BLUE
        )
        write_metrics = Observation()
        output_df = _rebalance_by_month(df, by_month).withColumns(dict(derived or {}))
        writer = output_df.observe(write_metrics, count("*").alias("rows")).write
        writer.option("partitionOverwriteMode", "static").parquet(
            f"{self.folder}/{inactive_location}",
            "overwrite",
            by_month and _MONTH,
            _COMPRESSION,
        )
        if not old_definition and self.spark.catalog.tableExists(self.identifier):
            raise RuntimeError(
                f"{self.namespace}.{self.name} was created by another writer"
            )

        current_definition = old_definition or Definition()
        input_comments = {
            column.name: column.metadata.get("comment") for column in df.schema
        }
        comments = {
            name: current_definition.columns.get(name) or comment
            for name, comment in input_comments.items()
        }
        schema = StructType(
            [StructField(f.name, f.dataType) for f in df.schema]
        ).toNullable()
        new_definition = Definition(
            current_definition.description or description,
            comments,
            schema.jsonValue(),
            inactive_location,
        )
        save_definition(self.spark, self.folder, new_definition)
        if (
            dataclasses.replace(current_definition, location=inactive_location)
            == new_definition
        ):
            location = quote_literal(f"{self.folder}/{inactive_location}")
            self.spark.sql(f"ALTER TABLE {self.identifier} SET LOCATION {location}")
            self.spark.catalog.refreshTable(self.identifier)
        else:
            self._unregister()
            self._register(new_definition)
        return write_metrics.get["rows"]

    def replace_months(
        self, df: DataFrame, by_month: str, months: Collection[date | None]
    ) -> None:
        """Overwrite only the given month partitions with the matching rows of ``df``.

        Each month is identified by its first day; None selects rows with a null date. Spark
        commits the new files one partition at a time, and only after every task has succeeded.
        Rows upserted by ``replace_keys`` still take precedence.
        """
        existing_df = self.read()
        definition = self._definition()
        path = f"{self.folder}/{definition.location}"
        if any(
            entry.name.endswith(".parquet") for entry in list_folder(self.spark, path)
        ):
            raise ValueError(f"{self.namespace}.{self.name} is not stored by month")

        write_metrics = Observation()
        output_df = _rebalance_by_month(
            df.select(existing_df.columns), by_month
        ).filter(is_one_of(_MONTH, months))
        writer = output_df.observe(
            write_metrics, collect_set(struct(_MONTH)).alias("months")
        ).write
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            path, "overwrite", _MONTH, _COMPRESSION
        )
        for month in set(months) - {month for (month,) in write_metrics.get["months"]}:
            stale_partition_path = f"{path}/{_MONTH}={month or _NO_MONTH}"
            if exists(self.spark, stale_partition_path):
                create_small_df(self.spark, [], existing_df.schema).write.parquet(
                    stale_partition_path, "overwrite"
                )
        self.spark.catalog.refreshTable(
            self._part(_BASE) if definition.query else self.identifier
        )

    def replace_keys(self, keys_df: DataFrame, updates_df: DataFrame) -> None:
        """Atomically replace the rows matching the distinct ``keys_df`` with ``updates_df``.

        Uses merge-on-read, so the base data is neither scanned nor rewritten. Changes since the
        last ``replace`` accumulate in a small table, and the table name becomes a view that
        merges them with the base. Every call must use the same key columns.
        """
        columns = self.read().columns
        definition = self._definition()
        changes_table = self._changes(definition)
        new_changes_df = updates_df.select(
            *columns, lit(False).alias(_TOMBSTONE_MARKER)
        ).unionByName(
            keys_df.withColumn(_TOMBSTONE_MARKER, lit(True)), allowMissingColumns=True
        )
        if definition.query:
            retained_changes_df = splittable_join(
                changes_table.read(), keys_df, keys_df.columns, "left_anti"
            )
            changes_table.replace(retained_changes_df.unionByName(new_changes_df))
            return

        changes_table.replace(
            new_changes_df, f"The changes to {self.name} since it was last replaced."
        )
        columns_sql, keys_sql = (
            ", ".join(map(quote_identifier, names))
            for names in (columns, keys_df.columns)
        )
        query = (
            f"SELECT {columns_sql} FROM {self._part(_BASE)} "
            f"LEFT ANTI JOIN (SELECT {keys_sql} FROM {changes_table.identifier} WHERE {_TOMBSTONE_MARKER}) USING ({keys_sql}) "
            f"UNION ALL SELECT {columns_sql} FROM {changes_table.identifier} WHERE NOT {_TOMBSTONE_MARKER}"
        )
        view_definition = dataclasses.replace(definition, query=query)
        save_definition(self.spark, self.folder, view_definition)
        self.spark.sql(f"DROP TABLE {self.identifier}")
        self._register(view_definition)

    def retire(self) -> None:
        """Drop the table from the warehouse. Its data files remain until it is written again."""
        save_definition(self.spark, self.folder, None)
        self._unregister()

    def _definition(self) -> Definition | None:
        """Return the saved definition with the catalog's comments, which users may have edited."""
        if not self.exists():
            return None
        catalog_definition = Definition.in_catalog(self.spark, self.identifier)
        saved_definition = load_definition(self.spark, self.folder) or Definition()
        return dataclasses.replace(
            saved_definition,
            description=catalog_definition.description,
            columns=catalog_definition.columns,
        )

    def _register(self, definition: Definition) -> None:
        schema = StructType.fromJson(definition.schema)
        for column in schema:
            comment = definition.columns.get(column.name)
            column.metadata = {"comment": comment} if comment else {}
        path = f"{self.folder}/{definition.location}"
        if definition.query and self._changes(definition).exists():
            self._create(
                self._part(_BASE), path, schema, f"{self.name} as it was last replaced."
            )
            definition.create_view(self.spark, self.identifier)
        else:
            self._create(self.identifier, path, schema, definition.description)

    def _unregister(self) -> None:
        for identifier in (self.identifier, self._part(_BASE), self._part(_CHANGES)):
            drop_from_catalog(self.spark, identifier)

    def _create(
        self, identifier: str, path: str, schema: StructType, description: str | None
    ) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {identifier} ({schema.toDDL()}) USING parquet "
            f"OPTIONS (recursiveFileLookup true){comment_clause(description)} LOCATION {quote_literal(path)}"
        )

    def _changes(self, definition: Definition) -> StoredTable:
        """Return the changes table, hidden in the base directory so both are deleted together."""
        folder = f"{self.folder}/{definition.location}/{_CHANGES}"
        return StoredTable(self.spark, self.namespace, self.name + _CHANGES, folder)

    def _part(self, suffix: str) -> str:
        return quote_identifier(self.namespace, self.name + suffix)


def drop_from_catalog(spark: SparkSession, identifier: str) -> None:
    """Drop a view or external table if it exists, without deleting any data files."""
    if spark.catalog.tableExists(identifier):
        table_type = spark.catalog.getTable(identifier).tableType
        if table_type == "MANAGED":
            raise RuntimeError(
                f"{identifier} is a managed table, whose files would go with it"
            )
        spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {identifier}")


def _rebalance_by_month(df: DataFrame, by_month: str | None) -> DataFrame:
    """Rebalance by month to avoid small files while still splitting large months across tasks."""
    if not by_month:
        return df
    return df.withColumn(_MONTH, month_start(by_month)).hint("rebalance", _MONTH)
