"""Distinguish random tokens, such as keys, from names and words using only SQL functions.

A token's encoding is the smallest alphabet that contains it. Three tests measure how far the
token deviates from uniform sampling of that alphabet: a chi-squared test on symbol counts, a runs
test on character classes, and a serial correlation test on adjacent symbols.

Passing these tests is weak evidence for a short token, since short words pass too. The null
hypothesis is therefore that the token is ordinary text, which has more repeated symbols and fewer
class transitions. The separation between text and random tokens grows with length, and so does
the attainable evidence score.
"""

from __future__ import annotations

import math
import operator
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    coalesce,
    col,
    concat_ws,
    desc,
    floor,
    get,
    greatest,
    hypot,
    instr,
    least,
    lit,
    log2,
    lower,
    octet_length,
    regexp_count,
    replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    when,
    zip_with,
)

from ordermart.llm.columns import bind


@dataclass(frozen=True)
class Encoding:
    """An alphabet, split into character classes, and the regex that matches its tokens."""

    name: str
    pattern: str
    classes: tuple[str, ...]

    @property
    def alphabet(self) -> str:
        return "".join(self.classes)

    def same_class(self, num_draws: int) -> float:
        """Return the probability that ``num_draws`` random symbols all belong to one class."""
        return sum(
            (len(symbols) / len(self.alphabet)) ** num_draws for symbols in self.classes
        )


_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase
_DIGITS = string.digits

# Smallest alphabet first. Single-case encodings are normalized to lowercase, and URL-safe base64
# to standard base64.
ENCODINGS = (
    Encoding("hex", "[0-9a-f]+|[0-9A-F]+", (_DIGITS, "abcdef")),
    Encoding("base32", "[a-z2-7]+|[A-Z2-7]+", (_LOWER, "234567")),
    Encoding("base36", "[0-9a-z]+|[0-9A-Z]+", (_DIGITS, _LOWER)),
    Encoding("base62", "[A-Za-z0-9]+", (_UPPER, _LOWER, _DIGITS)),
    Encoding("base64", "[A-Za-z0-9+/_-]+", (_UPPER, _LOWER, _DIGITS + "+/")),
)

# Numbers and single-case words, names and paths are treated as plain text with no encoding.
PLAIN_TEXT_PATTERN = "[A-Z]?[a-z+/_-]+|[A-Z+/_-]+|[0-9+/_-]+"

# Model of ordinary text: its index of coincidence (or twice the random rate, if higher), then its
# class transition rate and score standard deviation, both relative to random tokens.
TEXT_COINCIDENCE = 0.055
TEXT_CLASS_CHANGES = 0.5
TEXT_SPREAD = 1.2

# The 99.9% quantile of chi-squared with three degrees of freedom, one for each test.
MAX_MISFIT = 16.27

# Evidence is measured in tenths of a standard deviation. Rounding down bounds the histogram size.
MAX_EVIDENCE = 100
P_VALUES = [1.0] + [
    math.erfc(level / 10 / math.sqrt(2)) / 2 for level in range(1, MAX_EVIDENCE + 1)
]


def assess_randomness(token: Column) -> Column:
    """Return a struct of the token's ``stratum`` and the ``evidence`` that it is random, not text.

    The stratum identifies the encoding and length bucket. The evidence is an index into
    ``P_VALUES``, and is 0 if the token fails the tests. Returns null for plain text.
    """
    length_bucket = floor(2 * log2(F.length(token)))
    result = when(token.rlike(f"^(?:{PLAIN_TEXT_PATTERN})$"), lit(None))
    for encoding in ENCODINGS:
        assessment = struct(
            concat_ws("/", lit(encoding.name), length_bucket).alias("stratum"),
            _evidence_score(token, encoding).alias("evidence"),
        )
        result = result.when(token.rlike(f"^(?:{encoding.pattern})$"), assessment)
    return result


def compute_evidence_thresholds(
    assessments: DataFrame, false_discovery_rate: float
) -> dict[str, int]:
    """Compute the minimum significant evidence per stratum with the Benjamini-Hochberg procedure.

    The false discovery rate is controlled per stratum, so that many short names neither mask long
    keys nor get flagged along with them. The number of true nulls (text tokens) is estimated from
    tokens with zero evidence (Storey et al., 2004). Only a histogram is shuffled; with 5 encodings
    and at most 62 length buckets, the result has at most 310 entries.
    """
    histogram = assessments.dropna().groupBy("stratum", "evidence").count()
    stratum_window = Window.partitionBy("stratum")
    cumulative_count = F.sum("count").over(stratum_window.orderBy(desc("evidence")))
    zero_evidence_count = F.sum(when(col("evidence") == 0, col("count")).otherwise(0))
    estimated_text_count = (zero_evidence_count.over(stratum_window) + 1) / (
        1 - P_VALUES[1]
    )
    max_p_value = false_discovery_rate * cumulative_count / estimated_text_count
    tested = histogram.withColumn(
        "passes", get(lit(P_VALUES), "evidence") <= max_p_value
    )
    return dict(tested.filter("passes").groupBy("stratum").min("evidence").collect())


def randomness_scores(token: Column, encoding: Encoding) -> Column:
    """Return a struct of the three test scores, each roughly standard normal for random tokens.

    Positive scores indicate non-uniform counts, few runs and correlated adjacent symbols.
    """
    normalized = (
        translate(token, "-_", "+/") if _UPPER in encoding.classes else lower(token)
    )
    return bind(
        normalized,
        lambda symbols: struct(
            _uniformity_score(symbols, encoding).alias("uniformity"),
            _runs_score(symbols, encoding).alias("runs"),
            _serial_correlation(symbols, encoding).alias("serial"),
        ),
    )


def chi_squared(token: Column, alphabet: str) -> Column:
    """Compute Pearson's chi-squared statistic against a uniform distribution over the alphabet."""
    expected = F.length(token) / len(alphabet)

    def compute_term(symbol: Column) -> Column:
        observed = F.length(token) - F.length(replace(token, symbol))
        return (observed - expected) ** 2 / expected

    return _sum(transform(lit(list(alphabet)), compute_term))


def _uniformity_score(token: Column, encoding: Encoding) -> Column:
    """Convert chi-squared to a z-score via the equivalent number of equal-symbol pairs.

    Tokens are too short for the chi-squared approximation, but the pair count is nearly Poisson.
    """
    alphabet_size = len(encoding.alphabet)
    length = _length(token)
    pair_count = (
        (chi_squared(token, encoding.alphabet) + length - alphabet_size)
        * length
        / (2 * alphabet_size)
    )
    return _pairs_score(pair_count, length, alphabet_size)


def _pairs_score(pair_count: Column, length: Column, alphabet_size: int) -> Column:
    """Convert a Poisson pair count to a z-score with Anscombe's variance-stabilizing transform."""
    expected = length * (length - 1) / 2 / alphabet_size
    return (
        2
        * (sqrt(pair_count + 3 / 8) - sqrt(expected + 1 / 8))
        / math.sqrt(1 - 1 / alphabet_size)
    )


def _runs_score(token: Column, encoding: Encoding) -> Column:
    transitions = regexp_count(token, lit("[A-Z]+|[a-z]+|[^A-Za-z]+")) - 1
    return _changes_score(transitions, _length(token), encoding)


def _changes_score(transitions: Column, length: Column, encoding: Encoding) -> Column:
    p_pair = encoding.same_class(2)
    p_triple = encoding.same_class(3)
    variance = (length - 1) * p_pair * (1 - p_pair) + 2 * (length - 2) * (
        p_triple - p_pair**2
    )
    return ((length - 1) * (1 - p_pair) - transitions) / sqrt(variance)


def _serial_correlation(token: Column, encoding: Encoding) -> Column:
    """Compute the z-score of the symbol values' circular lag-1 autocorrelation (Knuth, 3.3.2)."""
    length = _length(token)

    def score(values: Column) -> Column:
        next_values = array_append(F.slice(values, 2, size(values)), values[0])
        mean_correction = _sum(values) ** 2 / length
        covariance = (
            _sum(zip_with(values, next_values, lambda a, b: a * b)) - mean_correction
        )
        variance = (
            _sum(transform(values, lambda value: value * value)) - mean_correction
        )
        correlation = coalesce(try_divide(covariance, variance), lit(1.0))
        return (correlation + 1 / (length - 1)) * sqrt(length)

    alphabet = lit(encoding.alphabet)
    return bind(
        transform(split(token, ""), lambda symbol: instr(alphabet, symbol)), score
    )


def _evidence_score(token: Column, encoding: Encoding) -> Column:
    """Measure the distance from the expected text scores, projected on the text-to-random axis."""
    alphabet_size = len(encoding.alphabet)
    length = _length(token)
    text_pairs = length * (length - 1) / 2 * max(TEXT_COINCIDENCE, 2 / alphabet_size)
    text_transitions = (length - 1) * (1 - encoding.same_class(2)) * TEXT_CLASS_CHANGES
    scores = struct(
        randomness_scores(token, encoding).alias("own"),
        _pairs_score(text_pairs, length, alphabet_size).alias("text_uniformity"),
        _changes_score(text_transitions, length, encoding).alias("text_runs"),
    )

    def to_evidence_level(scores: Column) -> Column:
        observed = scores["own"]
        text_uniformity = scores["text_uniformity"]
        text_runs = scores["text_runs"]
        separation = hypot(text_uniformity, text_runs)
        projection = (
            observed["uniformity"] * text_uniformity + observed["runs"] * text_runs
        ) / separation
        raw_level = floor(10 * (separation - projection) / TEXT_SPREAD)
        fit_statistic = (
            observed["uniformity"] ** 2
            + observed["runs"] ** 2
            + observed["serial"] ** 2
        )
        clamped_level = greatest(lit(0), least(raw_level, lit(MAX_EVIDENCE))).cast(
            "int"
        )
        return when(fit_statistic <= MAX_MISFIT, clamped_level).otherwise(0)

    return bind(scores, to_evidence_level)


def _length(token: Column) -> Column:
    return octet_length(token).cast("double")


def _sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), operator.add)
