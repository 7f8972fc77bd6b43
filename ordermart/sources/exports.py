"""Discover CSV exports in a directory and read them as strictly typed DataFrames."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when
from pyspark.sql.types import DataType, StringType, StructField, StructType

from ordermart.files import escape_glob, list_folder
from ordermart.functions import csv_text
from ordermart.sources.csv_records import ExportError, read_fields, read_header
from ordermart.sources.schemas import RAW_SCHEMAS
from ordermart.warehouse.quoting import quote_identifier

EXPORT_SUFFIX = ".csv"

# Removed in this order, from anywhere in a file name, to derive the table name.
FILE_NAME_SUFFIXES = (EXPORT_SUFFIX, "_dataset")


def strip_suffixes(file_name: str) -> str:
    """Remove all occurrences of ``FILE_NAME_SUFFIXES`` from a file name."""
    for suffix in FILE_NAME_SUFFIXES:
        file_name = file_name.replace(suffix, "")
    return file_name


def table_name(file_name: str) -> str:
    """Return an export's target table name, normalized to characters valid in a catalog."""
    return re.sub(r"\W", "_", strip_suffixes(file_name), flags=re.ASCII).lower()


def find_exports(
    spark: SparkSession, export_dir: str, aliases: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Map each table to its export path: a file or directory whose name ends in ``.csv``.

    ``aliases`` maps differently named exports to the raw tables that the models read. A name that
    matches a raw table only after normalization, such as ``Raw-Orders.csv``, is rejected unless
    it has an alias.
    """
    exports: dict[str, str] = {}
    for entry in list_folder(spark, export_dir):
        if entry.name.endswith(EXPORT_SUFFIX):
            name = table_name(entry.name)
            if name in RAW_SCHEMAS and name not in (
                strip_suffixes(entry.name),
                *(aliases or ()),
            ):
                raise ExportError(f"{entry.path} is not named exactly like {name}")
            table = (aliases or {}).get(name, name)
            if exports.setdefault(table, entry.path) != entry.path:
                raise ExportError(
                    f"{exports[table]} and {entry.path} would both replace {table}"
                )
    return exports


@dataclass(frozen=True)
class ExportReader:
    """Reads exports strictly: a changed header or an unreadable record fails the job.

    Each record may end in LF or CRLF. The rows never depend on the sizes of the files.
    """

    null_words: Sequence[str] = csv_text.NULL_TOKENS

    def read(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ) -> DataFrame:
        """Read an export with ``schema``, or infer the types from all rows if it is omitted."""
        pattern = escape_glob(path)
        columns = schema.names if schema else read_header(spark, pattern)
        value_exprs = [
            csv_text.null_if_missing(_quoted_column(name), self.null_words)
            for name in columns
        ]
        raw_df = read_fields(spark, pattern, columns).select(value_exprs).toDF(*columns)
        return raw_df.select(
            [_cast_field(field) for field in schema or _infer_schema(raw_df)]
        )


def _quoted_column(name: str) -> Column:
    return col(quote_identifier(name))


def _cast_field(field: StructField) -> Column:
    text = _quoted_column(field.name)
    if isinstance(field.dataType, StringType):
        return text
    error_message = concat(
        lit(f"{field.name} is no {field.dataType.simpleString()}: "), text
    )
    value = coalesce(
        csv_text.try_parse_as(text, field.dataType), raise_error(error_message)
    )
    return when(text.isNotNull(), value).alias(field.name)


def _infer_schema(df: DataFrame) -> StructType:
    type_ranks = (
        F.max(csv_text.type_rank(_quoted_column(name))) for name in df.columns
    )
    type_names = df.agg(*map(csv_text.type_name, type_ranks)).first()
    return StructType(
        [
            StructField(name, DataType.fromDDL(ddl))
            for name, ddl in zip(df.columns, type_names)
        ]
    )
