"""Column expressions for monetary amounts as exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, try_divide

AMOUNT = "decimal(18,2)"
TOTAL = "decimal(28,2)"


def to_amount_sql(column: str) -> str:
    """Return SQL that casts a double to a decimal amount.

    The cast uses the double's shortest decimal representation and rounds half away from zero, so
    2.675 becomes 2.68. An intermediate cast to a wider decimal would round twice, turning 2.67495
    into 2.68 as well.
    """
    return f"CAST({column} AS {AMOUNT})"


def to_amount(column: str) -> Column:
    """Cast a double column to a decimal amount; see ``to_amount_sql``."""
    return expr(to_amount_sql(column))


def total_or_zero(total: Column | str) -> Column:
    """Cast a total to the decimal type used in reports, replacing null with 0."""
    return coalesce(total, lit(0)).cast(TOTAL)


def sum_money(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return total_or_zero(F.sum(amount))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
