"""Warehouse layers, each mapped to a catalog namespace and a directory under a common root."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, astuple, dataclass, replace
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from ordermart.files import (
    exists,
    hadoop_path,
    list_folder,
    read_small_file,
    write_small_file,
)
from ordermart.scratch import new_scratch_path
from ordermart.sources.parquet import table_path
from ordermart.sources.schemas import RAW_SCHEMAS
from ordermart.warehouse.definitions import Definition, load_definition, save_definition
from ordermart.warehouse.quoting import quote_identifier, quote_literal
from ordermart.warehouse.table import StoredTable

log = logging.getLogger(__name__)

_LAYERS_FILE = "layers.json"


@dataclass(frozen=True)
class Layers:
    """Namespaces for raw tables, staging views, marts and audit data (check results, run reports).

    ``published`` exposes the star schema of the latest export that passed its audit.
    """

    raw: str = "raw"
    staging: str = "staging"
    analytics: str = "analytics"
    audit: str = "audit"
    published: str = "published"

    @classmethod
    def named(cls, **overrides: str | None) -> Layers:
        """Build layers from custom names, trimmed and unprefixed. Blank names use the default."""
        trimmed = {layer: (name or "").strip() for layer, name in overrides.items()}
        return cls(**{layer: name for layer, name in trimmed.items() if name})


class Warehouse:
    """Manage the tables and views stored under one root directory."""

    def __init__(
        self, spark: SparkSession, root: str, layers: Layers = Layers()
    ) -> None:
        self.spark = spark
        self.root = self._absolute(root)
        self.layers = layers
        self._namespaces: set[str] = set()
        self._last_seen: dict[tuple[str, str], Definition] = {}

    @classmethod
    @contextmanager
    def open(
        cls, spark: SparkSession, root: str, **layer_names: str | None
    ) -> Iterator[Warehouse]:
        """Open a warehouse and register its persisted tables and views in the catalog.

        Layers use their saved names unless overridden. When the ``with`` block exits, changes
        made to comments and views with plain SQL, including drops, are also persisted.
        """
        layers_path = f"{root}/{_LAYERS_FILE}"
        saved_names = (
            json.loads(read_small_file(spark, layers_path))
            if exists(spark, layers_path)
            else {}
        )
        overrides = {
            layer: name for layer, name in layer_names.items() if (name or "").strip()
        }
        warehouse = cls(spark, root, Layers.named(**saved_names | overrides))
        warehouse._restore()
        try:
            yield warehouse
        finally:
            warehouse.keep_definitions()

    @classmethod
    def isolated(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse with unique namespaces in the shared scratch directory."""
        suffix = uuid4().hex[:12]
        layers = Layers(
            **{layer: f"{name}_{suffix}" for layer, name in asdict(Layers()).items()}
        )
        return cls(spark, new_scratch_path(spark, "warehouse"), layers)

    @classmethod
    def over_parquet(
        cls, spark: SparkSession, data_dir: str, tables: Iterable[str] = RAW_SCHEMAS
    ) -> Warehouse:
        """Create an isolated warehouse with raw tables backed by ``data_dir``, which is never modified."""
        warehouse = cls.isolated(spark)
        base_path = warehouse._absolute(data_dir)
        for table in tables:
            path = table_path(base_path, table)
            if not exists(spark, path):
                raise FileNotFoundError(path)
            warehouse.raw(table).attach(path, RAW_SCHEMAS[table])
        return warehouse

    def raw(self, name: str) -> StoredTable:
        """Return a table in the raw layer."""
        return self._table(self.layers.raw, name)

    def staging(self, name: str) -> str:
        """Return the qualified identifier of a view in the staging layer."""
        self._create_namespace(self.layers.staging)
        return quote_identifier(self.layers.staging, name)

    def mart(self, name: str) -> StoredTable:
        """Return a table in the analytics layer."""
        return self._table(self.layers.analytics, name)

    def audit(self, name: str) -> StoredTable:
        """Return a table in the audit layer."""
        return self._table(self.layers.audit, name)

    def define_view(
        self,
        namespace: str,
        name: str,
        query: str,
        description: str | None = None,
        columns: Mapping[str, str] | None = None,
    ) -> str:
        """Create or replace a view, persist its definition and return its identifier."""
        self._create_namespace(namespace)
        identifier = quote_identifier(namespace, name)
        view = Definition(description, columns or {}, query=query)
        view.create_view(self.spark, identifier)
        save_definition(self.spark, self._folder(namespace, name), view)
        return identifier

    def keep_definitions(self) -> None:
        """Persist the layer names and the catalog's comments and view definitions.

        Only definitions changed in this catalog are written, preserving other processes' changes.
        """
        layers_path = f"{self.root}/{_LAYERS_FILE}"
        layers_json = json.dumps(asdict(self.layers))
        if (
            not exists(self.spark, layers_path)
            or read_small_file(self.spark, layers_path) != layers_json
        ):
            write_small_file(self.spark, layers_path, layers_json)
        previous, self._last_seen = self._last_seen, self._in_catalog()
        for key in previous | self._last_seen:
            current = self._last_seen.get(key)
            path = self._folder(*key)
            if current == previous.get(key):
                continue
            saved = load_definition(self.spark, path)
            if not (saved and saved.location):
                save_definition(
                    self.spark, path, current if current and current.query else None
                )
            elif current:
                updated = replace(
                    saved, description=current.description, columns=current.columns
                )
                save_definition(self.spark, path, updated)

    def contents(self) -> list[tuple[str, str]]:
        """Return ``(namespace, name)`` for each table and view registered in the warehouse layers."""
        namespaces = filter(
            self.spark.catalog.databaseExists, dict.fromkeys(astuple(self.layers))
        )
        return [
            (namespace, table.tableName)
            for namespace in namespaces
            for table in self.spark.sql(
                f"SHOW TABLES IN {quote_identifier(namespace)}"
            ).collect()
            if not table.isTemporary
        ]

    def _in_catalog(self) -> dict[tuple[str, str], Definition]:
        return {
            key: Definition.in_catalog(self.spark, quote_identifier(*key))
            for key in self.contents()
        }

    def _restore(self) -> None:
        """Register persisted tables and views that are missing from the catalog."""
        views = {}
        for namespace in astuple(self.layers):
            self._create_namespace(namespace)
            layer_path = f"{self.root}/{namespace}"
            for entry in (
                list_folder(self.spark, layer_path)
                if exists(self.spark, layer_path)
                else ()
            ):
                saved = load_definition(self.spark, entry.path)
                if saved and saved.location:
                    self._table(namespace, entry.name).exists()
                elif saved:
                    views[namespace, entry.name] = saved

        # A view's dependencies must be created first, so retry until no more views succeed.
        pending = dict(views)
        while created := [
            key for key, view in pending.items() if self._try_view(*key, view)
        ]:
            pending = {key: view for key, view in pending.items() if key not in created}
        for key in pending:
            log.warning("the view %s.%s reads something that is no longer there", *key)
        self._last_seen = self._in_catalog()

    def _try_view(self, namespace: str, name: str, view: Definition) -> bool:
        catalog = self.spark.catalog
        identifier = quote_identifier(namespace, name)
        if catalog.tableExists(identifier):
            return True
        original_database = catalog.currentDatabase()
        try:
            catalog.setCurrentDatabase(view.current_namespace or original_database)
            view.create_view(self.spark, identifier)
        except AnalysisException:
            return False
        finally:
            catalog.setCurrentDatabase(original_database)
        return True

    def _table(self, namespace: str, name: str) -> StoredTable:
        self._create_namespace(namespace)
        return StoredTable(self.spark, namespace, name, self._folder(namespace, name))

    def _folder(self, namespace: str, name: str) -> str:
        return f"{self.root}/{namespace}/{name}"

    def _create_namespace(self, namespace: str) -> None:
        if namespace not in self._namespaces:
            name = quote_identifier(namespace)
            location = quote_literal(f"{self.root}/{namespace}")
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {location}")
            self._namespaces.add(namespace)

    def _absolute(self, path: str) -> str:
        """Qualify a path, or the catalog would resolve it against its own directory, not the caller's."""
        fs, location = hadoop_path(self.spark, path)
        return fs.makeQualified(location).toString()
