"""Substring deduplication with a De Bruijn graph matches a brute-force sliding-window reference."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col
from ordermart.llm.de_bruijn import DeBruijnGraph
from ordermart.llm.substring_dedup import remove_duplicate_substrings
from ordermart.scratch import store
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)


def assert_matches_brute_force(spark, texts, window, block_bytes):
    docs = make_corpus(spark, list(enumerate(texts))[::-1])
    rows = sorted(remove_duplicate_substrings(docs, window, block_bytes).collect())
    seen = set()
    for text, row in zip(texts, rows, strict=True):
        words, removed = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        expected_words = [word for pos, word in enumerate(words) if pos not in removed]
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert {pos for span in row.removed for pos in range(*span)} == removed
        assert (row.text or "").encode().split() == expected_words
        assert removed or row.text == text


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("window, letters", [(1, "abcdefgh"), (4, "abcde"), (9, "ab")])
def test_handles_graphs_with_many_branches_and_cycles(spark, window, letters):
    rng = random.Random(window)
    texts = [" ".join(rng.choices(letters, k=rng.randrange(25))) for _ in range(80)]
    assert_matches_brute_force(
        spark, texts + EDGE_CASE_TEXTS * 2, window, block_bytes=200
    )


@pytest.mark.parametrize("block_bytes", [3000, 1 << 22])
def test_handles_duplicates_shared_passages_and_long_texts(spark, block_bytes):
    rng = random.Random(1)
    passage = random_text(rng, 60)
    original = random_text(rng, 300)
    texts = [
        f"{random_text(rng, 30)}\n{passage}\t{random_text(rng, rng.randrange(9))}"
        for _ in range(30)
    ]
    texts += [replace_random_words(rng, original, rng.randrange(4)) for _ in range(30)]
    texts += [" ".join(original.split()[n : n + 19 + n % 3]) for n in range(20)]
    texts += [
        "la " * 5000,
        "tick tock " * 40,
        f"{random_text(rng, 30_000)} {passage}",
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, texts, 20, block_bytes)


def test_shared_passage_compacts_into_one_path_between_two_junctions(spark):
    docs = make_corpus(spark, [(1, "x a b c d e f y"), (2, "p a b c d e f q")])
    blocks = docs.withColumns({"block": col("doc_id"), "row": col("doc_id")})
    graph = DeBruijnGraph(k=2, buckets=3)
    junctions = store(graph.junctions(blocks, partitions=2))
    paths = graph.paths(blocks, junctions).groupBy("path", "start", "end").count()
    shared_paths = paths.filter("count = 2").select("start", "end")
    assert sorted(shared_paths.collect()) == [(1, 3), (2, 6), (5, 7)]


def test_handles_whitespace_extra_columns_null_ids_and_duplicate_rows(spark):
    rows = [(None, "a b c"), (7, " x\na  b c\ty\n"), (3, "a b c"), (3, "a b c")]
    docs = with_conflicting_columns(
        make_corpus(spark, rows), "block", "row", "others", "n_words"
    )
    result = remove_duplicate_substrings(docs, window=3).collect()
    assert Counter((row.doc_id, row.text, row.n_words) for row in result) == Counter(
        [(3, "a b c", 3), (3, "", 3), (7, " x\ny\n", 5), (None, "", 3)]
    )
    assert {
        row[name] for row in result for name in ("block", "others", "odd.name")
    } == {"clutter"}


def test_empty_corpus_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_corpus(spark, [])).collect() == []
