"""Samples for manual review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, greatest, lit

from ordermart.models import Models
from ordermart.operators.sampling import stratified_sample


def order_audit_sample(
    models: Models,
    seed: int = 0,
    rate_denominator: int = 100,
    min_per_stratum: int = 20,
) -> DataFrame:
    """Sample orders for manual audit, stratified by status so rare statuses are represented."""

    def get_sample_size(order_count: Column) -> Column:
        return greatest(ceil(order_count / rate_denominator), lit(min_per_stratum))

    return stratified_sample(
        models["raw_orders"], "order_id", "order_status", get_sample_size, seed
    )
