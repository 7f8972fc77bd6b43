"""Running totals and lag/lead values for groups of any size.

A window processes a whole group in one task, or the whole table if it has no partition key.
Here the rows are first range-partitioned into partitions of similar size. Windows run within each
partition, and per-partition summaries carry totals and lag/lead values across the boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    shiftleft,
    spark_partition_id,
    struct,
)

from ordermart.scratch import cut_lineage

_GROUP = "_group"
_RANGE = "_range"
_PLACE = "_place"

# monotonically_increasing_id stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order``.

    Spark keeps only the first row of a key in each input partition before it shuffles, so a
    hot key costs one row per partition.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(_PLACE, rank).filter(col(_PLACE) == 1).drop(_PLACE)


def ordered_scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *,
    sums: Sequence[str] = (),
    neighbours: Sequence[str] = (),
) -> DataFrame:
    """Add running totals and lag/lead values for each group of ``keys``, sorted by ``order``.

    Without keys, the whole table is one group. Every column ``x`` in ``sums`` gets ``x_so_far``,
    its running total including the current row, and ``x_total``, its group total. Every column
    ``y`` in ``neighbours`` gets ``previous_y`` and ``next_y``, which are null at the ends of the
    group. The input columns must not contain nulls; wrap a nullable value in a struct. Rows that
    tie in ``order`` cannot be split across partitions, so aggregate ties beforehand.
    """
    partitioned = _range_partition(rows, keys, order)
    window = Window.partitionBy(_GROUP, _RANGE).orderBy(_PLACE)
    sum_cols = _window_sum_columns(window, sums)
    lag_lead_cols = _lag_lead_columns(window, neighbours)
    boundary_state = broadcast(_partition_boundary_state(partitioned, sums, neighbours))
    return (
        partitioned.withColumns(sum_cols | lag_lead_cols)
        .join(boundary_state, [_GROUP, _RANGE], "left")
        .select(
            *rows.columns,
            *(
                (col(name) + coalesce(f"_{name}", lit(0))).alias(name)
                for name in sum_cols
            ),
            *(coalesce(name, f"_{name}").alias(name) for name in lag_lead_cols),
        )
    )


def ordered_scan_with_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *,
    sums: Sequence[str] = (),
    neighbours: Sequence[str] = (),
) -> DataFrame:
    """Compute ``ordered_scan`` with a plain window, for small groups in ``apply_by_group_size``."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        _window_sum_columns(window, sums) | _lag_lead_columns(window, neighbours)
    )


def _window_sum_columns(window: WindowSpec, names: Sequence[str]) -> dict[str, Column]:
    frames = {
        "so_far": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return {
        f"{name}_{suffix}": F.sum(name).over(frames[suffix])
        for suffix in frames
        for name in names
    }


def _lag_lead_columns(window: WindowSpec, names: Sequence[str]) -> dict[str, Column]:
    funcs = {"previous": lag, "next": lead}
    return {
        f"{prefix}_{name}": funcs[prefix](name).over(window)
        for prefix in funcs
        for name in names
    }


def _range_partition(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort the rows, adding their partition id, position and group.

    The range boundaries are sampled, so the result is checkpointed to keep them stable.
    """
    partitioned = (
        rows.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {_RANGE: spark_partition_id(), _PLACE: monotonically_increasing_id()}
        )
    )
    return cut_lineage(partitioned).withColumn(
        _GROUP, struct(*keys) if keys else col(_RANGE) * 0
    )


def _partition_boundary_state(
    partitioned: DataFrame, sums: Sequence[str], neighbours: Sequence[str]
) -> DataFrame:
    """Compute the sum offsets and lag/lead values for groups that span multiple partitions.

    Such a group contains the first row of some partition, so the result has at most two rows per
    shuffle partition regardless of data size. That bound makes the broadcasts safe.
    """
    is_first_row = col(_PLACE) == shiftleft(col(_RANGE).cast("bigint"), _ROW_BITS)
    boundary_groups = partitioned.filter(is_first_row).select(_GROUP)
    summaries = (
        partitioned.join(broadcast(boundary_groups), _GROUP, "left_semi")
        .groupBy(_GROUP, _RANGE)
        .agg(
            *(F.sum(name).alias(f"sum_{name}") for name in sums),
            *(min_by(name, _PLACE).alias(f"first_{name}") for name in neighbours),
            *(max_by(name, _PLACE).alias(f"last_{name}") for name in neighbours),
        )
    )
    window = Window.partitionBy(_GROUP).orderBy(_RANGE)
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    state_cols = []
    for name in sums:
        local_sum = col(f"sum_{name}")
        state_cols.append(
            F.sum(local_sum).over(preceding_frame).alias(f"_{name}_so_far")
        )
        state_cols.append(
            (F.sum(local_sum).over(full_frame) - local_sum).alias(f"_{name}_total")
        )
    for name in neighbours:
        state_cols.append(lag(f"last_{name}").over(window).alias(f"_previous_{name}"))
        state_cols.append(lead(f"first_{name}").over(window).alias(f"_next_{name}"))
    return summaries.select(_GROUP, _RANGE, *state_cols)
