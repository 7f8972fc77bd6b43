"""Incrementally update the sales fact table, by order (via an overlay) or by purchase month."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from ordermart.functions.money import sum_money
from ordermart.functions.times import month_start
from ordermart.models.dimensions import dim_date
from ordermart.models.facts import fact_sales
from ordermart.models.publish import store_mart
from ordermart.models.staging import ORDERS
from ordermart.scratch import scratch_tables
from ordermart.session import run_in_parallel
from ordermart.warehouse import StoredTable, Warehouse


@dataclass(frozen=True)
class MonthlySales:
    """The sales fact table and its date dimension.

    New dates are added to the dimension before the fact table references them.
    """

    fact: StoredTable
    calendar: StoredTable

    @classmethod
    def of(cls, warehouse: Warehouse) -> MonthlySales:
        """Create an instance backed by the warehouse's sales fact table and date dimension."""
        return cls(warehouse.mart("fact_sales"), warehouse.mart("dim_date"))

    def build(self, items: DataFrame, orders: DataFrame) -> None:
        """Overwrite both tables from staged line items and orders, as in a full warehouse build."""
        marts = [
            (self.calendar, dim_date(orders)),
            (self.fact, fact_sales(items, orders)),
        ]
        run_in_parallel(items.sparkSession, lambda mart: store_mart(*mart), marts)

    def refresh(self, items: DataFrame, versions: DataFrame) -> None:
        """Replace the fact rows of changed orders via an overlay. This operation is idempotent.

        ``versions`` holds the current version of each changed order: its raw columns and
        ``is_deleted``, as returned by ``get_latest_updates`` or ``CurrentOrders.versions_of``.
        """
        with scratch_tables(items.sparkSession) as materialize:
            versions = materialize(versions)
            active_orders = ORDERS.apply(versions.filter(~col("is_deleted")))
            self._add_days(active_orders)
            self.fact.replace_keys(
                versions.select("order_id"), fact_sales(items, active_orders)
            )

    def rebuild_months(
        self, items: DataFrame, orders: DataFrame, months: Collection[date]
    ) -> None:
        """Rebuild the months containing the given dates from corrected line items and orders."""
        month_starts = {day.replace(day=1) for day in months}
        affected_orders = orders.filter(
            month_start("purchased_at").isin(list(month_starts))
        )
        self._add_days(affected_orders)
        self.fact.replace_months(
            fact_sales(items, affected_orders), "purchased_date", month_starts
        )

    def read(self) -> DataFrame:
        """Read the fact table with all refreshes applied."""
        return self.fact.read()

    def month_totals(self) -> DataFrame:
        """Return control totals per month: line count, canceled line count and revenue."""
        return (
            self.fact.read()
            .groupBy(month_start("purchased_date").alias("purchase_month"))
            .agg(
                count("*").alias("line_count"),
                count_if(col("order_status") == "canceled").alias("canceled_lines"),
                sum_money("total_amount").alias("revenue"),
            )
        )

    def _add_days(self, orders: DataFrame) -> None:
        self.calendar.replace(
            self.calendar.read().unionByName(dim_date(orders)).distinct()
        )
