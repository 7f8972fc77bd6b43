"""Tests for source mixing with a low-discrepancy schedule."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from ordermart.llm.mixing import measure, plan_mix, interleave_blocks
from ordermart.session import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_text,
    with_conflicting_columns,
)

WEIGHTS = {"big": 1.0, "tiny": 5.0, None: 2.0, "blank": 4.0, "unwanted": 0.0}
BLOCK_SIZE = 64


def size(text):
    return len((text or "").encode().split())


def reference_targets(sizes, weights):
    """Compute expected targets by repeatedly capping sources and redistributing the excess."""
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weights.get(source, 0)
            for source in sizes
            if source not in capped_targets
        }
        scale = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            s: 3 * sizes[s]
            for s, weight in uncapped_weights.items()
            if weight * scale > 3 * sizes[s]
        }
        if not newly_capped:
            return capped_targets | {
                source: weight * scale for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


def build_mix_plan(spark, docs_df):
    weights_df = create_small_df(spark, WEIGHTS.items(), "source string, weight double")
    return plan_mix(measure(docs_df), weights_df, block_size=BLOCK_SIZE)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = ["big"] * 120 + ["tiny"] * 3 + [None] * 90 + ["unwanted", "unlisted"]
    rows = [
        (n, random_text(rng, rng.randrange(1, 150)), source)
        for n, source in enumerate(sources)
    ]
    rows += [(500 + n, text, "tiny") for n, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *rows,
        (600, random_text(rng, 5000), "big"),
        (601, " ", "blank"),
        (None, "no id", "tiny"),
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    with_duplicates_df = make_corpus(spark, rows + rows[118:124], ", source string")
    return with_conflicting_columns(
        with_duplicates_df, "size", "document", "row", "place", "epoch"
    )


@pytest.fixture(scope="module")
def mix(spark, docs):
    return build_mix_plan(spark, docs)


def test_schedule_follows_van_der_corput_sequence(spark):
    block_counts = {None: 3, "a": 700, "b": 0, "c": 41, "d": 290}
    block_sources = [
        source for source, count in block_counts.items() for _ in range(count)
    ]
    points = [int(f"{step:011b}"[::-1], 2) for step in range(2048)]
    scheduled_counts, expected = Counter(), []
    for slot, source in enumerate(
        block_sources[point] for point in points if point < len(block_sources)
    ):
        expected.append((slot, source, scheduled_counts[source]))
        scheduled_counts[source] += 1
        assert all(
            abs(scheduled_counts[s] - (slot + 1) * n / len(block_sources)) < 4
            for s, n in block_counts.items()
        )
    sources_df = create_small_df(
        spark, block_counts.items(), "source string, blocks long"
    )
    assert sorted(interleave_blocks(sources_df).collect()) == expected


def test_each_source_meets_capped_target(mix, rows):
    usage = mix.usage().collect()
    assert {row.doc_id: row.size for row in usage} == {
        doc_id: size(text) for doc_id, text, _ in rows
    }
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in usage:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        assert row.taken <= 3 * row.size
    targets = reference_targets(source_sizes, WEIGHTS)
    assert {row.source: row.target for row in usage} == pytest.approx(targets)
    assert sampled_sizes == pytest.approx(targets, abs=0.5)
    assert sampled_sizes["tiny"] == 3 * source_sizes["tiny"] and len(usage) == len(rows)


def test_blocks_are_full_except_last_per_source(mix):
    block_sizes = Counter()
    slots_by_source = defaultdict(set)
    for chunk in sorted(mix.pieces.collect()):
        assert chunk.offset == block_sizes[chunk.slot]
        block_sizes[chunk.slot] += chunk.length
        slots_by_source[chunk.source].add(chunk.slot)
    assert sorted(slot for slots in slots_by_source.values() for slot in slots) == [
        *range(len(block_sizes))
    ]
    for slots in slots_by_source.values():
        assert {block_sizes[slot] for slot in sorted(slots)[:-1]} == {BLOCK_SIZE}


@pytest.mark.usefixtures("many_partitions")
def test_plan_is_independent_of_row_order_and_partitioning(spark, mix, rows):
    reordered_mix = build_mix_plan(
        spark, make_corpus(spark, rows[::-1], ", source string").repartition(7)
    )
    assert sorted(reordered_mix.pieces.collect()) == sorted(mix.pieces.collect())


def test_mixed_corpus_contains_sampled_words_in_slot_order(mix, docs, rows):
    mixed = mix.apply(docs)
    assert mixed.columns == docs.columns
    mixed, texts, word_counts = (
        mixed.collect(),
        {doc_id: text for doc_id, text, _ in rows},
        Counter(),
    )
    for row in mixed:
        assert texts[row.doc_id].startswith(row.text)
        word_counts[row.doc_id] += size(row.text)
    assert word_counts == {
        row.doc_id: row.taken for row in mix.usage().filter("taken > 0").collect()
    }
    first_chunks = sorted(mix.pieces.filter("start = 0").collect())
    assert [row.doc_id for row in mixed] == [
        chunk.document.doc_id for chunk in first_chunks
    ]
