"""Find and redact credentials using only SQL functions.

Regexes match well-known credential formats, and the tests in ``randomness`` detect keys with no
known format. The corpus is read twice and never shuffled: once to calibrate the evidence
thresholds, and once to mark the spans.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    explode,
    get,
    greatest,
    inline,
    length,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from ordermart.llm.columns import bind, null_to_empty, prefix_scan
from ordermart.llm.randomness import assess_randomness, compute_evidence_thresholds

# Span kinds, in tie-break order for spans with the same start offset.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

# Patterns for an assignment to a sensitive name, a cloud access key id, and a long hex number.
ASSIGNMENT = (
    r"(?i)(password|passwd|secret|token|api_?key)"
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
MIN_ASSIGNED_LENGTH = 8
ACCESS_KEY = "AKIA[A-Z0-9]{12,}"
HEX_NUMBER = "[0-9a-f]{32,}"

# Candidate tokens for the randomness tests. Shorter tokens are indistinguishable from words.
CANDIDATE = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.01, *, whole_matches: bool = False
) -> DataFrame:
    """Add ``secrets``, an array of (kind, start, end) in zero-based code points, end exclusive.

    Spans are sorted by start, then in ``KINDS`` order. Only spans of different kinds can overlap.
    An ``assign`` span covers just the value to redact; with ``whole_matches`` it starts at the
    name. The share of ``random`` spans that are ordinary text is at most about
    ``false_discovery_rate``, assuming the text model in ``randomness`` holds.

    Null or empty texts have no spans. Texts are scanned in full regardless of length, and
    duplicate rows get the same spans. Other columns are preserved, but an existing ``secrets``
    column is overwritten. Empty input returns no rows.
    """
    if not 0 < false_discovery_rate < 1:
        raise ValueError("false_discovery_rate must lie between 0 and 1")
    text = null_to_empty("text")
    tokens = docs.select(explode(_all_matches(text, CANDIDATE)).alias("token"))
    assessments = tokens.select(inline(array(assess_randomness(col("token")))))
    thresholds = compute_evidence_thresholds(assessments, false_discovery_rate)

    spans = concat(
        _to_spans(_find_assignments(text, whole_matches), "assign"),
        _to_spans(_locate_matches(text, ACCESS_KEY), "access"),
        _to_spans(_locate_matches(text, HEX_NUMBER), "hex"),
        _to_spans(_find_random_tokens(text, thresholds), "random"),
    )

    def to_output_span(span: Column) -> Column:
        return struct(*(span[field].alias(field) for field in ("kind", "start", "end")))

    return docs.withColumn("secrets", transform(sort_array(spans), to_output_span))


def redact_spans(
    text: Column | str, secrets: Column, marker: str = "[SECRET]"
) -> Column:
    """Replace each span with ``marker``, merging overlapping or adjacent spans.

    Null texts and texts without spans are returned unchanged.
    """

    def redact(inputs: Column) -> Column:
        characters = inputs["characters"]
        running_max_ends = inputs["reached"]

        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def render_segment(span: Column, index: Column) -> Column:
            start = coalesce(get(running_max_ends, index - 1), lit(0))
            starts_merged_span = (index == 0) | (span["start"] > start)
            return when(
                starts_merged_span,
                concat(slice_text(start, span["start"]), lit(marker)),
            )

        suffix = slice_text(array_max(running_max_ends), size(characters))
        return concat(array_join(transform(secrets, render_segment), ""), suffix)

    running_max_ends = prefix_scan(secrets["end"], greatest)
    inputs = struct(
        split(text, "").alias("characters"), running_max_ends.alias("reached")
    )
    return coalesce(when(size(secrets) > 0, bind(inputs, redact)), text)


def _all_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _locate_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as an array of (token, end).

    Splitting on the pattern yields the gaps between matches, so the end offsets are the
    cumulative sum of gap and match lengths.
    """

    def locate(tokens: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(tokens))
        lengths = zip_with(gaps, tokens, lambda gap, token: length(gap) + length(token))
        matches = zip_with(tokens, prefix_scan(lengths, operator.add), _match_struct)
        return when(size(tokens) > 0, matches).otherwise(array())

    return bind(_all_matches(text, pattern), locate)


def _match_struct(token: Column, end: Column) -> Column:
    return struct(token.alias("token"), end.alias("end"))


def _find_assignments(text: Column, whole_matches: bool) -> Column:
    def extract_value(match: Column) -> Column:
        return regexp_extract(match["token"], ASSIGNMENT, 2)

    matches = F.filter(
        _locate_matches(text, ASSIGNMENT),
        lambda match: length(extract_value(match)) >= MIN_ASSIGNED_LENGTH,
    )
    if whole_matches:
        return matches
    return transform(
        matches, lambda match: _match_struct(extract_value(match), match["end"])
    )


def _find_random_tokens(text: Column, thresholds: Mapping[str, int]) -> Column:
    threshold_map = map_from_arrays(
        lit(list(thresholds)).cast("array<string>"),
        lit(list(thresholds.values())).cast("array<int>"),
    )

    def is_significant(assessment: Column) -> Column:
        return assessment["evidence"] >= try_element_at(
            threshold_map, assessment["stratum"]
        )

    candidates = _locate_matches(text, CANDIDATE)
    return F.filter(
        candidates,
        lambda match: bind(assess_randomness(match["token"]), is_significant),
    )


def _to_spans(matches: Column, kind: str) -> Column:
    def build_span(match: Column) -> Column:
        return struct(
            (match["end"] - length(match["token"])).alias("start"),
            lit(KINDS.index(kind)).alias("order"),
            lit(kind).alias("kind"),
            match["end"].alias("end"),
        )

    return transform(matches, build_span)
