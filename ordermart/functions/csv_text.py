"""Column expressions for CSV parsing: record and field splitting, null handling and type inference.

Fields are comma-separated and may be enclosed in double quotes. Quoted fields may contain commas,
line breaks and escaped (doubled) quotes. Each record ends in LF or CRLF. Backslashes are literal
characters, as are quotes inside an unquoted field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    coalesce,
    concat,
    expr,
    get,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)
from pyspark.sql.types import DataType, DoubleType, LongType, StringType

from ordermart.functions.times import TIMESTAMP_PATTERN
from ordermart.warehouse.quoting import quote_literal

# Tokens that export tools write for missing values. Matched exactly, whether quoted or not.
NULL_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

INFERRED_TYPES = ("bigint", "double", "string")

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# All quantifiers are possessive, so matching takes linear time and constant stack on any field.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_QUOTED = rf'"{_QUOTED_CONTENT}"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_VALID_FIELD = rf'(?>{_QUOTED}|(?!")[^,]*+)'
_COMPLETE_FIELDS = rf"(?:{_VALID_FIELD},)*+"
_LAST_FIELD = rf"{_VALID_FIELD}\z"

_INTEGER = r"\A[+-]?[0-9]{1,18}\z"
_NUMBER = r"\A[+-]?[0-9]++(?:\.[0-9]*+)?(?:[eE][+-]?[0-9]++)?\z"


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a leading byte order mark (BOM), if present."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def split_records(content: Column) -> Column:
    """Split a file's content into records, dropping line terminators and empty lines."""
    pattern = lit(rf"({_RECORD})(?:\r?\n|\z)")
    return array_remove(
        regexp_extract_all(strip_byte_order_mark(content), pattern, 1), ""
    )


def first_record(content: Column) -> Column:
    """Extract the header record from a file's content, or null if the file has no records."""
    pattern = rf"\A{BYTE_ORDER_MARK}?+(?:\r?\n)*+({_RECORD})"
    return nullif(regexp_extract(content, pattern, 1), lit(""))


def split_fields(record: Column) -> Column:
    """Split a record into fields, stripping enclosing quotes and unescaping doubled quotes."""
    quoted_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(record.contains('"'), transform(quoted_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    unquoted = replace(inner, lit('""'), lit('"'))
    return when(field.rlike(rf"\A{_QUOTED}\z"), unquoted).otherwise(field)


def has_valid_quoting(record: Column) -> Column:
    """Check that every field starting with a quote is fully enclosed in quotes."""
    return ~record.contains('"') | record.rlike(rf"\A{_COMPLETE_FIELDS}{_LAST_FIELD}")


def starts_multiline_record(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & line.rlike(rf'\A{_COMPLETE_FIELDS}"{_QUOTED_CONTENT}\z')


def ends_multiline_record(line: Column) -> Column:
    """Check whether a line that starts inside a quoted field completes its record."""
    remaining_fields = rf"(?:\r?\z|,{_COMPLETE_FIELDS}(?:{_QUOTED}\r\z|{_LAST_FIELD}))"
    return line.contains('"') & line.rlike(rf'\A{_QUOTED_CONTENT}"{remaining_fields}')


def null_if_missing(field: Column, null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Convert empty fields and null tokens to null, leaving other values unchanged."""
    missing_values = expr(f"array({', '.join(map(quote_literal, ('', *null_tokens)))})")
    return when(~array_contains(missing_values, field), field)


def is_integer(value: Column) -> Column:
    """Check whether a string is an optional sign followed by 1 to 18 digits."""
    return value.rlike(_INTEGER)


def is_number(value: Column) -> Column:
    """Check whether a string is digits with an optional sign, decimal point, fraction and exponent."""
    return value.rlike(_NUMBER)


def is_timestamp(value: Column) -> Column:
    """Check whether a string is a valid timestamp in ``YYYY-MM-DD HH:MM:SS`` format."""
    return value.rlike(TIMESTAMP_PATTERN) & value.try_cast("timestamp_ntz").isNotNull()


def try_parse_as(value: Column, data_type: DataType) -> Column:
    """Parse a string as ``data_type``, returning null if it cannot be parsed."""
    if isinstance(data_type, StringType):
        return value
    if isinstance(data_type, LongType):
        return when(is_integer(value), value.try_cast(data_type))
    if isinstance(data_type, DoubleType):
        return when(is_number(value), value.try_cast(data_type))
    return value.try_cast(data_type)


def type_rank(value: Column) -> Column:
    """Return the index of a value's narrowest type in ``INFERRED_TYPES``.

    A column's type is determined by its highest rank. Nulls rank as ``double``, matching the
    DataFrame libraries that write these exports.
    """
    return (
        when(is_integer(value), 0)
        .when(value.isNull() | is_number(value), 1)
        .otherwise(2)
    )


def type_name(rank: Column) -> Column:
    """Map a ``type_rank`` to its type name. An empty column has no rank and defaults to string."""
    return coalesce(get(lit(list(INFERRED_TYPES)), rank), lit("string"))
