"""Joins that let adaptive query execution (AQE) split hot keys across tasks."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

SPLITTABLE_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")

# Broadcasting this many ids takes about 100 MB on each executor.
MAX_BROADCAST_KEYS = 1_000_000


def splittable_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join on columns of the same name and type, keeping AQE skew-join handling available.

    AQE splits a skewed join partition only if both sides come directly from the join's own
    shuffle and nothing downstream relies on that partitioning. An aggregate on the join key,
    before or after the join, silently disables the split. Also joining on the key's hash gives
    the join its own partitioning, which keeps the split available. No broadcast is forced;
    Spark still broadcasts a side that is small enough.
    """
    if how not in SPLITTABLE_JOIN_TYPES:
        raise ValueError(
            f"a {how} join cannot be split; use one of {SPLITTABLE_JOIN_TYPES}"
        )
    join_keys = [on] if isinstance(on, str) else list(on)
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in join_keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"{key} has two types: {left_types[key]} and {right_types[key]}"
            )

    aliases = {key: f"_right_{key}" for key in join_keys}
    condition = F.hash(*aliases) == F.hash(*aliases.values())
    for key in join_keys:
        left_key = col(key)
        right_key = col(aliases[key])
        condition &= (
            left_key.eqNullSafe(right_key) if nulls_match else left_key == right_key
        )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup(df: DataFrame, dimension: DataFrame, key: str, *columns: str) -> DataFrame:
    """Add dimension columns without dropping or duplicating rows; unmatched keys get nulls.

    The dimension may contain duplicate keys as long as they agree on the selected columns.
    """
    return splittable_join(df, dimension.select(key, *columns).distinct(), key, "left")


def find_unmatched(aggregated: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the aggregated rows with no match in ``keys``, joining on all columns of ``keys``.

    Spark pushes an anti-join below the aggregate if it expects to broadcast the keys. If they turn
    out to be too large, all rows of a hot key end up in one task. An outer join is not pushed down.
    """
    flagged_keys = keys.distinct().withColumn("_known", lit(True))
    return (
        aggregated.join(flagged_keys, keys.columns, "left")
        .filter(col("_known").isNull())
        .drop("_known")
    )


def is_broadcastable(keys: DataFrame) -> bool:
    """Count materialised keys to check whether they can be broadcast to avoid a shuffle."""
    return keys.count() <= MAX_BROADCAST_KEYS


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
