"""Inspect and parse landed files stored as rows (``file_id``, ``file_path``, ``content``).

The task that reads a file only finds its record boundaries. Records are then repartitioned in
chunks so that a large file's fields are split and cast in parallel. Everything runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    lit,
    map_from_arrays,
    octet_length,
    posexplode,
    replace,
    size,
    sort_array,
    struct,
    when,
)

from ordermart.functions import csv_text
from ordermart.operators.joins import splittable_join
from ordermart.scratch import cut_lineage
from ordermart.sources.exports import EXPORT_SUFFIX, FILE_NAME_SUFFIXES
from ordermart.sources.schemas import RAW_SCHEMAS

LOADED = "loaded"
BAD_HEADER = "bad_header"
BAD_RECORDS = "bad_records"

# Number of consecutive records from a file that are sent to the same partition.
RECORDS_PER_RUN = 2_000


def export_name(table: str) -> str:
    """Return the expected file name of a raw table's export."""
    return f"{table}_dataset{EXPORT_SUFFIX}"


def loadable_files(landed_df: DataFrame) -> DataFrame:
    """Return the files the loader accepts: CSV files at the top level of their drop folder."""
    path = col("file_path")
    return landed_df.filter(path.endswith(EXPORT_SUFFIX) & ~path.contains("/"))


def file_catalog(landed_df: DataFrame) -> DataFrame:
    """Return each loadable file's target table, load mode and whether it is the table's latest."""
    table_name = col("file_path")
    for suffix in FILE_NAME_SUFFIXES:
        table_name = replace(table_name, lit(suffix))
    files_df = loadable_files(landed_df).withColumns(
        {
            "table_name": table_name,
            "size_bytes": octet_length("content").cast("bigint"),
            "arrival": struct("landed_at", "file_id"),
        }
    )
    arrival_bounds_df = files_df.groupBy("table_name").agg(
        F.min("arrival").alias("first_arrival"), F.max("arrival").alias("last_arrival")
    )
    is_initial_load = col("arrival") == col("first_arrival")
    return splittable_join(files_df, arrival_bounds_df, "table_name").select(
        "file_id",
        "drop_name",
        "file_path",
        "table_name",
        "size_bytes",
        when(is_initial_load, "create").otherwise("reload").alias("load_mode"),
        (col("arrival") == col("last_arrival")).alias("is_current"),
    )


def header_drift(landed_df: DataFrame) -> DataFrame:
    """Compare the header of each raw table's export with the table's declared columns."""
    file_names = [export_name(table) for table in RAW_SCHEMAS]

    def lookup_by_file_name(values: list) -> Column:
        return map_from_arrays(lit(file_names), lit(values))[col("file_path")]

    header_fields = csv_text.split_fields(csv_text.first_record(col("content")))
    files_df = landed_df.filter(col("file_path").isin(file_names)).select(
        "file_id",
        lookup_by_file_name(list(RAW_SCHEMAS)).alias("table_name"),
        lookup_by_file_name([schema.names for schema in RAW_SCHEMAS.values()]).alias(
            "declared"
        ),
        coalesce(header_fields, array()).alias("header"),
    )
    actual_cols = col("header")
    expected_cols = col("declared")

    def format_difference(names: Column, excluded: Column) -> Column:
        return array_join(
            F.filter(names, lambda name: ~array_contains(excluded, name)), ","
        )

    status = (
        when(size(actual_cols) == 0, "empty")
        .when(actual_cols == expected_cols, "ok")
        .when(sort_array(actual_cols) == sort_array(expected_cols), "reordered")
        .otherwise("mismatch")
    )
    return files_df.select(
        "file_id",
        "table_name",
        status.alias("status"),
        format_difference(expected_cols, actual_cols).alias("missing_columns"),
        format_difference(actual_cols, expected_cols).alias("extra_columns"),
    )


def inferred_types(landed_df: DataFrame) -> DataFrame:
    """Return the type an initial load would infer for each column of each loadable file."""
    files_df = loadable_files(landed_df).withColumn("width", size(_header_fields()))
    fields = when(size("fields") == col("width"), col("fields"))
    cells_df = _explode_records(
        files_df, csv_text.split_records(col("content")), "width"
    ).select("file_id", "record_number", posexplode(fields).alias("index", "cell"))
    is_header = col("record_number") == 0
    value = csv_text.null_if_missing(col("cell"))
    # Group the header cell separately at first, since a string aggregate would force a sort.
    partial_stats_df = cells_df.groupBy(
        "file_id", "index", when(is_header, col("cell")).alias("column_name")
    ).agg(
        count_if(~is_header).alias("values"),
        count_if(~is_header & value.isNull()).alias("missing"),
        F.max(when(~is_header, csv_text.type_rank(value))).alias("rank"),
    )
    return (
        partial_stats_df.groupBy("file_id", (col("index") + 1).alias("position"))
        .agg(
            F.max("column_name").alias("column_name"),
            F.sum("values").alias("value_count"),
            F.sum("missing").alias("missing_count"),
            csv_text.type_name(F.max("rank")).alias("inferred_type"),
        )
        .filter(col("value_count") > 0)
    )


@dataclass(frozen=True)
class ParsedExports:
    """The landed exports of one raw table, parsed once for reuse.

    ``records`` contains ``file_id``, ``record_number`` (0 for the header), ``problem``, the raw
    ``record`` text (invalid records only), and the table's typed ``columns``.
    """

    records: DataFrame
    columns: tuple[str, ...]

    @classmethod
    def parse(
        cls,
        landed_df: DataFrame,
        table: str,
        timestamp_cols: Collection[str] = (),
        keep: Callable[[DataFrame], DataFrame] = cut_lineage,
    ) -> ParsedExports:
        """Parse a table's exports, requiring valid timestamp strings in ``timestamp_cols``.

        ``keep`` materializes the parsed records, since several outputs are derived from them.
        """
        schema = RAW_SCHEMAS[table]
        raw_values = {
            field.name: csv_text.null_if_missing(get("fields", index))
            for index, field in enumerate(schema)
        }
        typed_values = {
            name: csv_text.try_parse_as(raw_values[name], schema[name].dataType)
            for name in raw_values
        }
        for name in timestamp_cols:
            typed_values[name] = when(
                csv_text.is_timestamp(raw_values[name]), raw_values[name]
            )

        error = (
            when(~col("header_fits"), BAD_HEADER)
            .when(col("record_number") == 0, None)
            .when(size("fields") != len(schema), "wrong number of fields")
        )
        for name, value in raw_values.items():
            error = error.when(
                value.isNotNull() & col(name).isNull(), f"unreadable {name}"
            )

        records_df = (
            _export_records(landed_df, table)
            .withColumns(typed_values)
            .withColumn("problem", error)
            .withColumn("record", when(col("problem").isNotNull(), col("record")))
            .select("file_id", "record_number", "problem", "record", *schema.names)
        )
        return cls(keep(records_df), tuple(schema.names))

    def good_records(self) -> DataFrame:
        """Return all valid records with their ``file_id``, even from files that have errors."""
        is_valid = col("problem").isNull() & (col("record_number") > 0)
        return self.records.filter(is_valid).select("file_id", *self.columns)

    def whole_files(self) -> DataFrame:
        """Return the records from files that have no errors."""
        rejected_files_df = self.rejects().select("file_id").distinct()
        return splittable_join(
            self.good_records(), rejected_files_df, "file_id", "left_anti"
        )

    def rejects(self) -> DataFrame:
        """Return invalid records and headers with their ``file_id`` and rejection reason."""
        invalid_df = self.records.filter(col("problem").isNotNull())
        return invalid_df.select("file_id", "record_number", "problem", "record")

    def verdicts(self) -> DataFrame:
        """Return each file's load status and its total, invalid and loaded record counts."""
        counts_df = self.records.groupBy("file_id").agg(
            bool_or(col("problem").eqNullSafe(BAD_HEADER)).alias("bad_header"),
            count_if(col("record_number") > 0).alias("records"),
            count("problem").alias("problems"),
        )
        has_valid_header = ~col("bad_header")
        is_valid = col("problems") == 0
        status = (
            when(is_valid, LOADED)
            .when(has_valid_header, BAD_RECORDS)
            .otherwise(BAD_HEADER)
        )
        return counts_df.select(
            "file_id",
            status.alias("status"),
            when(has_valid_header, col("records")).alias("record_count"),
            when(has_valid_header, col("problems")).alias("bad_records"),
            when(is_valid, col("records")).otherwise(0).alias("loaded_rows"),
        )


def _export_records(landed_df: DataFrame, table: str) -> DataFrame:
    """Return all records of each export, or only its header if that does not match the schema."""
    content = col("content")
    has_valid_header = _header_fields().eqNullSafe(lit(RAW_SCHEMAS[table].names))
    records = when(col("header_fits"), csv_text.split_records(content)).otherwise(
        array(csv_text.first_record(content))
    )
    files_df = landed_df.filter(col("file_path") == export_name(table)).withColumn(
        "header_fits", has_valid_header
    )
    return _explode_records(files_df, records, "header_fits")


def _header_fields() -> Column:
    return csv_text.split_fields(csv_text.first_record(col("content")))


def _explode_records(
    files_df: DataFrame, records: Column, *extra_cols: str
) -> DataFrame:
    """Explode ``records`` into one row per record, with its ``record_number`` and ``fields``."""
    return (
        files_df.select(
            "file_id", *extra_cols, posexplode(records).alias("record_number", "record")
        )
        .repartition("file_id", floor(col("record_number") / RECORDS_PER_RUN))
        .withColumn("fields", csv_text.split_fields(col("record")))
    )
