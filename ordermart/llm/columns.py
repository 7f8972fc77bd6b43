"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    get,
    greatest,
    lit,
    log2,
    regexp_count,
    sequence,
    size,
    transform,
    translate,
    when,
)

# Words are separated by ASCII whitespace, as in ``bytes.split``.
SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words, returning 0 for null."""
    return regexp_count(null_to_empty(text), lit(f"{NOT_SPACE}+")).cast("long")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced.

    Without this, Spark re-evaluates an expression for each element in a higher-order function.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array, such as a running sum.

    The stride doubles at each step, so the cost is O(n log n). Appending would be quadratic.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)

        def combine_with_previous(current: Column, index: Column) -> Column:
            previous = get(acc, index - stride)
            return when(index >= stride, combine(previous, current)).otherwise(current)

        return transform(acc, combine_with_previous)

    def scan(items: Column) -> Column:
        last_step = log2(greatest(size(items), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_step), items, scan_step)

    return bind(values, scan)
