"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, get, sort_array, when

from ordermart.operators.groups import apply_by_group_size
from ordermart.operators.ordered import ordered_scan


def histogram_median(value: Column, count_col: str) -> Column:
    """Return an aggregate expression for the median of a histogram.

    Requires the columns ``<count_col>_so_far`` and ``<count_col>_total``. For an even count the
    median is the mean of the two middle values.
    """
    running_count = col(f"{count_col}_so_far")
    total = col(f"{count_col}_total")
    preceding_count = running_count - col(count_col)
    middle_value = when(
        (2 * running_count >= total) & (2 * preceding_count <= total), value
    )
    return (F.min(middle_value) + F.max(middle_value)) / 2


def exact_medians(
    df: DataFrame, key: str, columns: Sequence[str], *, distinct_rows: bool = False
) -> DataFrame:
    """Return one row per key with its ``row_count`` and each column's median, under the same name.

    Rows with a null in any of the columns are ignored; ``distinct_rows`` also drops duplicates.
    Small groups are sorted within a task, and oversized groups use a distributed histogram.
    """

    def maybe_deduplicate(subset: DataFrame) -> DataFrame:
        return subset.distinct() if distinct_rows else subset

    return apply_by_group_size(
        df.dropna(subset=list(columns)),
        key,
        within_task=lambda subset: _medians_from_sorted_values(
            maybe_deduplicate(subset.repartition(key)), key, columns
        ),
        across_tasks=lambda subset: _medians_from_histograms(
            maybe_deduplicate(subset), key, columns
        ),
    )


def _medians_from_sorted_values(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    count = col("row_count")
    lower = ((count - 1) / 2).cast("int")
    upper = (count / 2).cast("int")
    sorted_values = (sort_array(collect_list(name)).alias(name) for name in columns)
    return (
        df.groupBy(key)
        .agg(F.count("*").alias("row_count"), *sorted_values)
        .withColumns(
            {name: (get(name, lower) + get(name, upper)) / 2 for name in columns}
        )
    )


def _medians_from_histograms(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    histograms = (
        df.unpivot(key, list(columns), "_column", "_value")
        .groupBy(key, "_column", "_value")
        .agg(F.count("*").alias("copies"))
    )
    medians = (
        histogram_median(when(col("_column") == name, col("_value")), "copies").alias(
            name
        )
        for name in columns
    )
    return (
        ordered_scan(histograms, [key, "_column"], ["_value"], sums=["copies"])
        .groupBy(key)
        .agg(F.max("copies_total").alias("row_count"), *medians)
    )
