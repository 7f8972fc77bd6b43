"""Flag each row of a model with the checks it fails and build quarantine records."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    lit,
    size,
    sort_array,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from ordermart.models import Models
from ordermart.operators.joins import splittable_join
from ordermart.quality.checks import Check, RowCheck, ValueCheck
from ordermart.scratch import cut_lineage
from ordermart.session import run_in_parallel

FAILED_CHECKS = "failed_checks"

_LINE_NUMBER_COLUMNS = ("order_item_id", "payment_sequential")


def with_failed_checks(
    models: Models,
    model: str,
    checks: Sequence[Check],
    materialize: Callable[[DataFrame], DataFrame] = cut_lineage,
) -> DataFrame:
    """Return a model's rows with ``failed_checks``, the sorted names of the checks each one fails.

    Custom query checks are skipped because their results need not be rows of the model.
    ``materialize`` stores the failing key values before the join. These are usually few, and when
    Spark knows their size it can broadcast them and flag the rows in one scan without a shuffle.
    """
    model_checks = [check for check in checks if check.model == model]
    value_checks = [check for check in model_checks if isinstance(check, ValueCheck)]
    violations = run_in_parallel(
        models.spark, lambda check: materialize(check.offenders(models)), value_checks
    )

    df = models[model]
    flags = [
        when(check.broken(), check.name)
        for check in model_checks
        if isinstance(check, RowCheck)
    ]
    for check, values in zip(value_checks, violations, strict=True):
        for join_keys in check.places():
            flag_col = f"_mark_{len(flags)}"
            flagged_keys = (
                values.drop("row_count")
                .toDF(*join_keys)
                .withColumn(flag_col, lit(check.name))
            )
            df = splittable_join(df, flagged_keys, join_keys, "left", nulls_match=True)
            flags.append(col(flag_col))
    check_names = array_distinct(array_compact(array(*flags).cast("array<string>")))
    return df.select(
        *models[model].columns, sort_array(check_names).alias(FAILED_CHECKS)
    )


def rejected(checked_df: DataFrame) -> DataFrame:
    """Return the failing rows from ``with_failed_checks``, with space-separated check names."""
    failed_df = checked_df.filter(size(FAILED_CHECKS) > 0)
    return failed_df.withColumn(FAILED_CHECKS, array_join(FAILED_CHECKS, " "))


def to_quarantine_records(model: str, checked_df: DataFrame) -> DataFrame:
    """Convert the failing rows from ``with_failed_checks`` to a schema shared by all models.

    ``record_id`` and ``line_number`` identify the source row; ``record`` holds the full row as JSON.
    """
    columns = checked_df.drop(FAILED_CHECKS).columns
    record_id = "order_id" if model == "fact_sales" else columns[0]
    line_number = next(
        (col(name) for name in _LINE_NUMBER_COLUMNS if name in columns), lit(None)
    )
    check_names = transform(
        FAILED_CHECKS, lambda name: substr(name, lit(len(model) + 2))
    )
    return checked_df.filter(size(FAILED_CHECKS) > 0).select(
        lit(model).alias("model"),
        col(record_id).cast("string").alias("record_id"),
        line_number.cast("bigint").alias("line_number"),
        array_join(check_names, ";").alias(FAILED_CHECKS),
        to_json(struct(*columns), {"ignoreNullFields": "false"}).alias("record"),
    )
