"""SimHash grouping with Golay keys matches a brute-force comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from ordermart.llm import simhash
from ordermart.llm.golay import LEFT, RIGHT, GolayCode
from ordermart.session import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    replace_random_words,
    get_executed_plan,
    random_text,
    reference_connected_components,
    with_conflicting_columns,
)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, 1)) if words else []
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[n : n + 3]), 42) for n in starts]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(fingerprints, distance=3):
    pairs = combinations(fingerprints.items(), 2)
    edges = [
        (a, b) for (a, x), (b, y) in pairs if ((x ^ y) % 2**64).bit_count() <= distance
    ]
    return reference_connected_components(fingerprints, edges)


def to_signed_int64(values):
    return np.array(values, np.uint64).view(np.int64)


def test_golay_code_is_perfect():
    cell_sizes = np.bincount(GolayCode().own(np.arange(1 << 23)))
    assert cell_sizes.tolist() == [2048] * 4096


@pytest.mark.parametrize(
    "centre", [0, 2**64 - 1, 0x9E3779B97F4A7C15, 0x0123456789ABCDEF]
)
def test_fingerprints_within_hamming_distance_three_share_a_key(centre):
    errors = [
        sum(1 << b for b in bits)
        for n in range(4)
        for bits in combinations(range(64), n)
    ]
    code = GolayCode()
    left_keys = np.concatenate(
        [
            keys
            for _, keys, sides in code.keys(to_signed_int64([centre]))
            if sides & LEFT
        ]
    )
    matched = set()
    for indices, keys, sides in code.keys(
        to_signed_int64([centre ^ error for error in errors])
    ):
        if sides & RIGHT:
            matched.update(indices[np.isin(keys, left_keys)].tolist())
    assert len(matched) == len(errors)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("distance, tile_size", [(3, 512), (3, 8), (1, 8)])
def test_skewed_keys_preserve_components_with_few_edges(
    spark, monkeypatch, distance, tile_size
):
    monkeypatch.setattr(simhash, "TILE_SIZE", tile_size)
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    noisy_bits = rng.sample(range(64), 24)
    cluster = [
        centre ^ sum(1 << b for b in rng.sample(noisy_bits, n % 7)) for n in range(700)
    ]
    chain = [rng.getrandbits(64)]
    for _ in range(200):
        chain.append(
            chain[-1] ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
        )
    fingerprints = to_signed_int64(cluster + chain).tolist()
    df = create_small_df(spark, zip(fingerprints), "fingerprint long")
    edges = simhash.spanning_links(df, distance).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == find_connected_components({v: v for v in fingerprints}, distance)
    assert len(edges) < 8 * len(fingerprints)


def test_groups_match_reference_for_near_duplicates_edge_cases_and_long_texts(spark):
    rng = random.Random(2)
    original = random_text(rng, 400)
    texts = [replace_random_words(rng, original, rng.randrange(8)) for _ in range(60)]
    texts += [*EDGE_CASE_TEXTS, original.upper(), random_text(rng, 30_000)]
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    groups = simhash.near_duplicate_groups(
        make_corpus(spark, enumerate(texts))
    ).collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in groups} == fingerprints
    assert {
        row.doc_id: row.component_id for row in groups
    } == find_connected_components(fingerprints)


def test_assigns_groups_without_broadcast_join(spark):
    docs = make_corpus(spark, [(n, f"text number {n % 5}") for n in range(100)])
    groups = simhash.near_duplicate_groups(docs)
    assert "Broadcast" not in get_executed_plan(groups)
    actual = {row.doc_id: row.component_id for row in groups.collect()}
    assert actual == {n: n % 5 for n in range(100)}


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (5, "a b c"),
        (2, "A B  C"),
        (2, "A B  C"),
        (None, "a b c"),
        (None, "other words"),
    ]
    rows += [(5, "same id, other text"), (9, None), (8, " ")]
    docs = with_conflicting_columns(
        make_corpus(spark, rows), "document", "row", "fingerprint", "first"
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [rows[n] for n in (1, 4, 5, 7)]
    )


def test_empty_corpus_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(make_corpus(spark, [])).collect() == []
