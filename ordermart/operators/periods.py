"""Build slowly changing dimension (SCD Type 2) validity periods from a sequence of versions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from ordermart.operators.groups import apply_by_group_size
from ordermart.operators.ordered import ordered_scan, ordered_scan_with_window
from ordermart.scratch import cut_lineage


def collapse_to_periods(
    versions: DataFrame,
    key: str,
    attributes: Sequence[str],
    time_col: str,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Merge consecutive versions of a key that have equal attributes, using null-safe equality.

    Versions are ordered by ``time_col``, nulls first, then by ``tie_breakers``. Returns the
    key, ``period_number``, the attributes, ``version_count``, ``valid_from``, ``valid_to`` and
    ``is_current``.
    """
    order = [time_col, *tie_breakers]

    def find_period_starts(
        scan: Callable[..., DataFrame], states: DataFrame
    ) -> DataFrame:
        start = struct(col("versions_so_far").alias("version"), time_col).alias("start")
        changes = (
            scan(states, [key], order, sums=["versions"], neighbours=["state"])
            .filter(~col("state").eqNullSafe(col("previous_state")))
            .select(key, "state", "versions_total", start, lit(1).alias("periods"))
        )
        return scan(
            changes, [key], ["start.version"], sums=["periods"], neighbours=["start"]
        )

    state = struct(*attributes).alias("state")
    periods = apply_by_group_size(
        cut_lineage(versions.select(key, *order, state, lit(1).alias("versions"))),
        key,
        within_task=partial(find_period_starts, ordered_scan_with_window),
        across_tasks=partial(find_period_starts, ordered_scan),
    )
    next_version = coalesce("next_start.version", col("versions_total") + 1)
    return periods.select(
        key,
        col("periods_so_far").cast("int").alias("period_number"),
        "state.*",
        (next_version - col("start.version")).alias("version_count"),
        col("start")[time_col].alias("valid_from"),
        col("next_start")[time_col].alias("valid_to"),
        col("next_start").isNull().alias("is_current"),
    )
