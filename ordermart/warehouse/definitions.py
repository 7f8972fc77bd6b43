"""Persist catalog metadata in each table's or view's directory so that it survives restarts.

Writes alternate between two files, and reads use the latest complete one. If a process crashes
mid-write, the previous definition stays in effect on any file system.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from contextlib import suppress
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from ordermart.files import read_small_file, write_small_file
from ordermart.warehouse.quoting import quote_identifier, quote_literal


@dataclass(frozen=True)
class Definition:
    """Catalog metadata for a table (``schema`` and data ``location``) or a view (``query``).

    ``columns`` maps column names, in order, to their comments. ``current_namespace`` is used to
    resolve unqualified names in the query.
    """

    description: str | None = None
    columns: Mapping[str, str | None] = field(default_factory=dict)
    schema: dict | None = None
    location: str | None = None
    query: str | None = None
    current_namespace: str | None = None

    @classmethod
    def in_catalog(cls, spark: SparkSession, identifier: str) -> Definition:
        """Read the current comments and, for a view, the query from the catalog."""
        [(metadata_json,)] = spark.sql(
            f"DESCRIBE EXTENDED {identifier} AS JSON"
        ).collect()
        metadata = json.loads(metadata_json)
        namespace = metadata.get("view_catalog_and_namespace", "").partition(".")[2]
        return cls(
            description=metadata.get("comment"),
            columns={
                column["name"]: column.get("comment") for column in metadata["columns"]
            },
            query=metadata.get("view_text"),
            current_namespace=namespace or None,
        )

    def create_view(self, spark: SparkSession, identifier: str) -> None:
        """Create or replace the view in the catalog."""
        columns = [
            quote_identifier(name) + comment_clause(comment)
            for name, comment in self.columns.items()
        ]
        column_list = f"({', '.join(columns)})" if columns else ""
        spark.sql(
            f"CREATE OR REPLACE VIEW {identifier} {column_list}{comment_clause(self.description)} "
            f"AS {self.query}"
        )


def comment_clause(comment: str | None) -> str:
    """Return a table or column COMMENT clause, or an empty string if there is no comment."""
    return f" COMMENT {quote_literal(comment)}" if comment else ""


def load_definition(spark: SparkSession, base_path: str) -> Definition | None:
    """Load the definition stored in a directory, or return None if it is missing or deleted."""
    fields = _load_latest_version(spark, base_path)["definition"]
    return fields and Definition(**fields)


def save_definition(
    spark: SparkSession, base_path: str, definition: Definition | None
) -> None:
    """Persist a definition if it has changed. Passing None marks the existing one as deleted."""
    latest = _load_latest_version(spark, base_path)
    fields = definition and asdict(definition)
    if fields != latest["definition"]:
        version = latest["version"] + 1
        content = json.dumps({"version": version, "definition": fields}, indent=1)
        write_small_file(spark, _path(base_path, version), content)


def _load_latest_version(spark: SparkSession, base_path: str) -> dict:
    versions = [{"version": 0, "definition": None}]
    for file_index in (0, 1):
        with suppress(FileNotFoundError, json.JSONDecodeError):
            versions.append(
                json.loads(read_small_file(spark, _path(base_path, file_index)))
            )
    return max(versions, key=lambda entry: entry["version"])


def _path(base_path: str, version: int) -> str:
    return f"{base_path}/definition-{version % 2}.json"
