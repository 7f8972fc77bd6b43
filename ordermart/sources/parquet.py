"""Read source tables stored as ``<table>.parquet`` files or directories in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.files import escape_glob
from ordermart.sources.schemas import SCHEMAS


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table or a feed with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table's files as a stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A plain streaming path must be a directory, but a glob can also match a single file.
    return reader.parquet(table_path(escape_glob(data_dir), f"{{{table}}}"))
