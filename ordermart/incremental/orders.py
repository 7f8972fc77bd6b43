"""Maintain the current version of every order from a full export and a change feed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, desc, struct, when

from ordermart.operators.ordered import first_per_key
from ordermart.session import create_small_df
from ordermart.sources.schemas import FEED_SCHEMAS, ORDER_COLUMNS
from ordermart.warehouse import StoredTable, Warehouse
from ordermart.warehouse.quoting import quote_identifier

_VERSION_COLUMNS = (*ORDER_COLUMNS, "update_id", "changed_at", "is_deleted")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each order, breaking ties by highest ``update_id``."""
    return first_per_key(updates, ["order_id"], [desc("changed_at"), desc("update_id")])


@dataclass(frozen=True)
class CurrentOrders:
    """The merge-on-read ``current_orders`` table, with one row per order.

    Corrections can affect any month, so no partitioning scheme would stop a batch from rewriting
    all orders. Instead, the large ``exported`` base table is written once, and the small
    ``changed`` table holds the latest version of every order inserted, updated or deleted since.
    A view merges the two. The next full build resets both tables from its export.
    """

    exported: StoredTable
    changed: StoredTable

    @classmethod
    def of(cls, warehouse: Warehouse) -> CurrentOrders:
        """Create an instance backed by the warehouse's current-orders tables."""
        return cls(
            *(
                warehouse.mart(f"current_orders_{suffix}")
                for suffix in ("exported", "changed")
            )
        )

    def is_started(self) -> bool:
        """Check whether both tables have been initialized from an export."""
        return self.exported.exists() and self.changed.exists()

    def start_from(self, raw_orders: DataFrame) -> None:
        """Reset the orders to an export. Every update is treated as newer than the export."""
        self.exported.replace(
            raw_orders.distinct(), "Each order as it was last exported."
        )
        empty_df = create_small_df(
            raw_orders.sparkSession, [], FEED_SCHEMAS["order_updates"]
        )
        description = (
            "The winning update of each order since the export, withdrawn or not."
        )
        self.changed.replace(empty_df.select(*_VERSION_COLUMNS), description)

    def merge(self, updates: DataFrame) -> int:
        """Apply upserts and deletes in a single write, without reading the export.

        The latest version across the stored rows and the batch is kept, and deletes are retained
        as tombstones. The result is therefore the same for late, duplicate or differently batched
        updates. Returns the number of orders that have changed since the export.
        """
        versions = self.changed.read().unionByName(updates.select(*_VERSION_COLUMNS))
        return self.changed.replace(get_latest_updates(versions))

    def versions_of(self, updates: DataFrame) -> DataFrame:
        """Return the current version of each order in a merged batch; ``is_deleted`` flags deletes."""
        order_ids = updates.select("order_id").distinct()
        return self.changed.read().join(order_ids, "order_id", "left_semi")

    def read(self) -> DataFrame:
        """Return the non-deleted orders. ``update_id`` is null for versions from the export."""
        return self.exported.spark.table(self.publish())

    def publish(self) -> str:
        """Create the view if it does not exist, and return its name."""
        if not self.is_started():
            raise LookupError(
                "the current orders have not been started from an export yet"
            )
        view = quote_identifier(self.exported.namespace, "current_orders")
        columns = ", ".join(ORDER_COLUMNS)
        changed = self.changed.identifier
        self.exported.spark.sql(f"""
            CREATE VIEW IF NOT EXISTS {view} COMMENT 'The newest version of each order.' AS
            SELECT {columns}, update_id FROM {changed} WHERE NOT is_deleted
            UNION ALL
            SELECT {columns}, CAST(NULL AS bigint) AS update_id
            FROM {self.exported.identifier} LEFT ANTI JOIN {changed} USING (order_id)
            """)
        return view


def diff_exports(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the orders added, removed or changed from ``old`` to ``new``, and the changed columns."""
    compare_cols = [column for column in ORDER_COLUMNS if column != "order_id"]

    def pack_columns(export: DataFrame, name: str) -> DataFrame:
        return export.select("order_id", struct(*compare_cols).alias(name)).distinct()

    before, after = col("old"), col("new")
    change_kind = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    changed_cols = (
        when(~before[name].eqNullSafe(after[name]), name) for name in compare_cols
    )
    return (
        pack_columns(old, "old")
        .join(pack_columns(new, "new"), "order_id", "full")
        .filter(~before.eqNullSafe(after))
        .select(
            "order_id",
            change_kind.alias("change_kind"),
            when(change_kind == "changed", concat_ws(",", *changed_cols)).alias(
                "changed_columns"
            ),
            before["order_status"].alias("old_status"),
            after["order_status"].alias("new_status"),
        )
    )
