"""Route groups that are too large for one task to a separate, distributed plan."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

Plan = Callable[[DataFrame], DataFrame]

# Maximum number of rows in a group that is processed by a single task.
MAX_GROUP_ROWS = 50_000

# Maximum number of hot keys to list in a filter.
MAX_NAMED_GROUPS = 1_000


def is_one_of(column: str, values: Collection) -> Column:
    """Return a null-safe ``isin`` predicate: None matches null, and the result is never null."""
    in_values = col(column).isin([value for value in values if value is not None])
    return (
        col(column).isNull() | in_values
        if None in values
        else col(column).isNotNull() & in_values
    )


def apply_by_group_size(
    df: DataFrame, key: str, within_task: Plan, across_tasks: Plan
) -> DataFrame:
    """Count the rows of each group and apply one of two equivalent plans based on its size.

    ``within_task`` is the cheap plan; it may collect a group in one task, and never receives one
    larger than ``MAX_GROUP_ROWS``. ``across_tasks`` handles the oversized groups, or all groups if
    there are too many hot keys to list in a filter.
    """
    oversized = df.groupBy(key).count().filter(col("count") > MAX_GROUP_ROWS)
    hot_keys = [row[key] for row in oversized.take(MAX_NAMED_GROUPS + 1)]
    if not hot_keys:
        return within_task(df)
    if len(hot_keys) > MAX_NAMED_GROUPS:
        return across_tasks(df)
    is_hot = is_one_of(key, hot_keys)
    return within_task(df.filter(~is_hot)).unionByName(across_tasks(df.filter(is_hot)))
