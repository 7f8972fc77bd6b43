"""Unicode-aware normalization and tokenization of free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    nullif,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    trim,
)


def normalize(text: Column | str, form: str) -> Column:
    """Apply Unicode normalization with a pandas UDF, since Spark has no built-in equivalent."""
    return pandas_udf(lambda texts: texts.str.normalize(form), "string")(text)


def blank_to_null(text: Column | str) -> Column:
    """Trim surrounding spaces, returning null if the result is empty. Tabs are not trimmed."""
    return nullif(trim(text), lit(""))


def normalize_place_name(name: Column | str) -> Column:
    """Lowercase a place name and remove accents and extra spaces; return null if it is empty."""
    unaccented = regexp_replace(normalize(name, "NFD"), r"\p{M}+", "")
    return blank_to_null(regexp_replace(lower(unaccented), " +", " "))


def distinct_terms(text: Column | str) -> Column:
    """Extract the distinct letter sequences in a text, NFC-normalized and lowercased."""
    lowered = lower(normalize(text, "NFC"))
    return array_distinct(regexp_extract_all(lowered, lit(r"\p{L}+"), 0))
