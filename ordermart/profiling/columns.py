"""Column-level statistics, computed in a single scan per table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import NumericType, StringType, StructField

from ordermart.models import Models
from ordermart.operators.joins import union_all
from ordermart.profiling.sketches import distinct_sketch
from ordermart.sources.schemas import RAW_SCHEMAS
from ordermart.warehouse.quoting import quote_identifier

_PROFILE_METRICS = (
    "row_count",
    "null_count",
    "min_value",
    "max_value",
    "max_length",
    "distinct_estimate",
)


def raw_column_profile(models: Models) -> DataFrame:
    """Profile the null count, range, maximum length and cardinality of every raw column."""
    return union_all(
        profile_columns(table, models[table], *_PROFILE_METRICS)
        for table in RAW_SCHEMAS
    )


def profile_columns(table_name: str, df: DataFrame, *metrics: str) -> DataFrame:
    """Return one row of ``metrics`` per column, with null for those not applicable to its type.

    Supported metrics are ``row_count``, ``null_count`` and ``distinct_estimate``; ``min_value``
    and ``max_value`` for numbers; and ``max_length`` and total ``text_length`` for strings.
    """

    def profile_field(field: StructField) -> Column:
        values = (_metric_column(metric, field) for metric in metrics)
        return struct(lit(field.name).alias("column_name"), *values)

    profiles = df.agg(array(*map(profile_field, df.schema)).alias("profiles"))
    return profiles.select(lit(table_name).alias("table_name"), inline("profiles"))


def _metric_column(metric: str, field: StructField) -> Column:
    column = quote_identifier(field.name)
    if metric == "distinct_estimate":
        return hll_sketch_estimate(distinct_sketch(col(column))).alias(metric)
    is_string = isinstance(field.dataType, StringType)
    is_numeric = isinstance(field.dataType, NumericType)
    sql, is_applicable, result_type = {
        "row_count": ("count(*)", True, "bigint"),
        "null_count": (f"count(*) - count({column})", True, "bigint"),
        "min_value": (f"min({column})", is_numeric, "double"),
        "max_value": (f"max({column})", is_numeric, "double"),
        "max_length": (f"max(length({column}))", is_string, "int"),
        "text_length": (f"zeroifnull(sum(length({column})))", is_string, "bigint"),
    }[metric]
    return expr(
        f"CAST({sql if is_applicable else 'NULL'} AS {result_type}) AS {metric}"
    )
