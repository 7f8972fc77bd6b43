"""Tests for secret detection and redaction. All credentials are fake."""

from __future__ import annotations

import hashlib
import random
import re
import statistics
import string

import pytest
from pyspark.sql.functions import col
from ordermart.llm.randomness import (
    ENCODINGS,
    P_VALUES,
    randomness_scores,
    compute_evidence_thresholds,
)
from ordermart.llm.secret_scan import find_secrets, redact_spans
from ordermart.session import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    uses_python_worker,
    with_conflicting_columns,
)

SECRET_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
IDENTIFIER_PARTS = (
    "get set user name account request handler factory stream reader table index value manager "
    "connection timeout buffer config service message order product parse string error result"
).split()


def find_pattern_spans(text, assign_group=2):
    text = text or ""
    assignments = [
        match
        for match in SECRET_ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 8
    ]
    candidates_by_kind = {
        "assign": (8, [match.span(assign_group) for match in assignments]),
        "access": (16, [match.span() for match in re.finditer("AKIA[A-Z0-9]+", text)]),
        "hex": (32, [match.span() for match in re.finditer("[0-9a-f]+", text)]),
    }
    spans = [
        (kind, start, end)
        for kind, (min_length, candidates) in candidates_by_kind.items()
        for start, end in candidates
        if end - start >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_random_string(rng, alphabet, length):
    return "".join(rng.choices(alphabet, k=length))


def run_secret_scan(spark, texts):
    docs_df = with_conflicting_columns(
        make_corpus(spark, enumerate(texts)), "secrets", "token", "evidence"
    )
    scanned_df = find_secrets(docs_df).withColumn(
        "clean", redact_spans("text", col("secrets"), "#")
    )
    assert not uses_python_worker(scanned_df)
    return sorted(scanned_df.collect())


def test_spans_and_redaction_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_KEY",
        "to\u212aen",
        "passwd'",
        "=",
        " : ",
        '"',
        " ",
        "\n",
        "😀é",
        "x.y",
    ]
    fragments += [
        "AKIA",
        "ABCDEF123456",
        "0123456789abcdef",
        "deadbeef" * 4,
        "secret=",
        "short",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_random_string(rng, fragments, rng.randrange(40))
            for _ in range(400)
        ),
    ]
    texts += [
        "token=token = abcdefghij",
        "é password=hunter2hunter2 " * 20_000,
        "a" * 500_000,
    ]
    for text, row in zip(texts, run_secret_scan(spark, texts), strict=True):
        assert [
            span for span in row.secrets if span.kind != "random"
        ] == find_pattern_spans(text)
        redacted_offsets = {
            offset for _, start, end in row.secrets for offset in range(start, end)
        }
        masked_text = "".join(
            "#" if offset in redacted_offsets else c
            for offset, c in enumerate(text or "")
        )
        assert row.clean == (text and re.sub("#+", "#", masked_text))


def test_detects_random_keys_and_ignores_identifiers(spark):
    rng = random.Random(2)
    alphabets = [encoding.alphabet for encoding in ENCODINGS]
    alphabets += ["0123456789ABCDEF", string.ascii_letters + string.digits + "-_"]
    keys = [
        generate_random_string(rng, rng.choice(alphabets), rng.randrange(28, 65))
        for _ in range(400)
    ]
    identifiers = [
        rng.choice(["", "_", "/"]).join(
            map(str.title, rng.sample(IDENTIFIER_PARTS, rng.randint(4, 8)))
        )
        + rng.choice(["", "2", "V10"])
        for _ in range(1500)
    ]
    patterned_tokens = [
        "0000000000000000000000000001A",
        "A1" * 20,
        string.ascii_letters + string.digits,
    ]
    rows = run_secret_scan(
        spark, [f"é {token}." for token in keys + identifiers + patterned_tokens]
    )
    detections = [
        [span for span in row.secrets if span.kind == "random"] for row in rows
    ]
    true_positives = sum(
        spans == [("random", 2, 2 + len(key))] for key, spans in zip(keys, detections)
    )
    assert true_positives >= 0.95 * len(keys)
    assert sum(map(len, detections[len(keys) :])) <= 0.02 * true_positives
    assert detections[-len(patterned_tokens) :] == [[], [], []]


@pytest.mark.parametrize("encoding", ENCODINGS, ids=lambda encoding: encoding.name)
def test_scores_of_random_tokens_are_standard_normal(spark, encoding):
    rng = random.Random(3)
    tokens = [
        (generate_random_string(rng, encoding.alphabet, 40),) for _ in range(1000)
    ]
    scores_df = create_small_df(spark, tokens, "token string").select(
        randomness_scores(col("token"), encoding)
    )
    for scores in zip(*(row[0] for row in scores_df.collect())):
        assert (
            abs(statistics.mean(scores)) < 0.15
            and 0.85 < statistics.stdev(scores) < 1.15
        )


def test_computes_step_up_threshold_per_stratum(spark):
    strata = {
        "rich": [40] * 50 + [26, 12, 9, 0],
        "poor": [45, 26] + [0] * 500,
        "none": [20, 0],
    }
    expected = {}
    for stratum, levels in strata.items():
        estimated_non_secrets = (levels.count(0) + 1) / (1 - P_VALUES[1])
        for rank, level in enumerate(levels, 1):
            if P_VALUES[level] <= 0.01 * rank / estimated_non_secrets:
                expected[stratum] = level
    rows = [(stratum, level) for stratum, levels in strata.items() for level in levels]
    evidence_df = create_small_df(spark, rows, "stratum string, evidence int")
    assert (
        compute_evidence_thresholds(evidence_df, 0.01)
        == expected
        == {"rich": 12, "poor": 45}
    )


def test_handles_duplicate_rows_and_empty_corpus(spark):
    scanned_rows = find_secrets(
        make_corpus(spark, [(None, "token: 12345678")] * 2)
    ).collect()
    assert [row.secrets for row in scanned_rows] == [[("assign", 7, 15)]] * 2
    assert find_secrets(make_corpus(spark, [])).collect() == []
