"""Test spot signatures and pruned similarity search against a set-based reference."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from ordermart.llm.spot_signatures import ANCHOR_RUN, SpotSigs, common_words, digest
from ordermart.session import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    replace_random_words,
    random_text,
    uses_python_worker,
    reference_connected_components,
    with_conflicting_columns,
)

ANCHORS = ("the", "of", "and", "to")


def signatures(text, length=2, distance=1):
    words = re.findall(r"\w+", (text or "").lower())
    chains, last_anchor = set(), -1
    for pos, word in enumerate(words):
        previous_word = words[pos - 1] if pos else None
        if word in ANCHORS:
            last_anchor = pos
            run = words[pos : pos + ANCHOR_RUN]
            if len(run) == ANCHOR_RUN and set(run) <= set(ANCHORS):
                chains.add(tuple(run))
        elif previous_word in (*ANCHORS, None) or pos - last_anchor > length * distance:
            content_words = [
                word for word in words[pos : pos + 200] if word not in ANCHORS
            ]
            chains.add(
                (previous_word, *content_words[distance - 1 :: distance][:length])
            )
    return chains or {text or ""}


def jaccard(left, right):
    return len(left & right) / len(left | right)


@pytest.mark.parametrize("length, distance, threshold", [(2, 1, 0.05), (3, 2, 0.6)])
def test_compare_returns_jaccard_similarity_of_signatures(
    spark, length, distance, threshold
):
    rng = random.Random(1)
    texts = [random_text(rng, rng.randrange(20, 200)) for _ in range(60)] + [
        random_text(rng, 50_000)
    ]
    pairs = [
        (text, replace_random_words(rng, text, 5)[: rng.randrange(2 * len(text))])
        for text in texts
    ]
    pairs += [("b c d e f", "b c d e g"), ("The Cat, sat!", "the cat sat")]
    pairs += [("of", "to"), (None, "")]
    df = with_conflicting_columns(
        create_small_df(spark, pairs, "text string, other string"), "signatures"
    )
    compared_df = SpotSigs(ANCHORS, length, distance).compare(df, ["other"], threshold)
    result = compared_df.select(
        "near_other", digest("signatures"), digest("other_signatures")
    )
    assert not uses_python_worker(result)
    for pair, (similarity, *digests) in zip(pairs, result.collect(), strict=True):
        expected = jaccard(*(signatures(text, length, distance) for text in pair))
        assert similarity == (expected if expected >= threshold else 0)
        assert (digests[0] == digests[1]) == (expected == 1)


@pytest.mark.usefixtures("many_partitions")
def test_classes_match_connected_components_of_similar_pairs(spark):
    rng = random.Random(2)
    original = random_text(rng, 120)
    texts = [replace_random_words(rng, original, rng.randrange(14)) for _ in range(80)]
    for _ in range(12):
        texts.append(random_text(rng, rng.randrange(15, 90)))
        for _ in range(6):
            texts.append(
                f"{replace_random_words(rng, texts[-1], 1)} {random_text(rng, rng.randrange(12))}"
            )
    texts += EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    signature_sets = [signatures(text) for text in texts]
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if jaccard(signature_sets[a], signature_sets[b]) >= 0.8
    ]
    expected = [*reference_connected_components(ids, edges).items(), (0, 0), (None, 0)]

    docs = make_corpus(spark, [*enumerate(texts), (0, texts[0]), (None, texts[0])])
    classes = SpotSigs(ANCHORS).classes(
        with_conflicting_columns(docs, "node", "signatures", "class_id")
    )
    assert Counter(map(tuple, classes.collect())) == Counter(expected)


def test_inserting_anchor_among_content_words_changes_only_nearby_signatures(spark):
    words = [f"w{number}" for number in range(60)]
    variants = [" ".join([*words[:pos], "the", *words[pos:]]) for pos in (0, 1, 30, 60)]
    docs = make_corpus(spark, enumerate([" ".join(words), *variants]))
    assert [row.class_id for row in SpotSigs(ANCHORS).classes(docs, 0.9).collect()] == [
        0
    ] * 5


def test_inserting_content_word_among_anchors_changes_only_nearby_signatures(spark):
    words = random.Random(4).choices(ANCHORS, k=100)
    pair = " ".join(words), " ".join([*words[:50], "cat", *words[50:]])
    df = create_small_df(spark, [pair], "text string, other string")
    assert 0.85 < SpotSigs(ANCHORS).compare(df, ["other"]).first().near_other < 1


def test_anchors_are_ranked_by_document_frequency(spark):
    docs = make_corpus(
        spark, enumerate(["The end", "the b, a", "z z z z THE b a", None])
    )
    assert common_words(with_conflicting_columns(docs, "word", "count"), 2) == [
        "the",
        "a",
    ]


def test_selects_anchors_for_every_language_in_skewed_corpus(spark):
    # Synthetic languages, distinguished by a suffix on each word.
    rng = random.Random(3)

    def random_text_in_language(lang, num_words):
        return " ".join(
            f"{word}{lang}".lower() for word in random_text(rng, num_words, 400).split()
        )

    rows = []
    for lang in ["big"] * 300 + ["small", None] * 12:
        prefix, suffix, edited_suffix = (
            random_text_in_language(lang, num_words) for num_words in (200, 100, 100)
        )
        rows.append(
            (len(rows), f"{prefix} {suffix}", lang, f"{prefix} {edited_suffix}")
        )
    docs = make_corpus(spark, rows, ", lang string, edited string")
    anchors = common_words(docs)
    assert {
        word + lang for word in ANCHORS for lang in ("big", "small", "none")
    } <= set(anchors)
    for row in SpotSigs(anchors).compare(docs, ["edited"], 0.05).collect():
        assert len(row.signatures) > 50 and 0.35 < row.near_edited < 0.65


def test_rare_language_label_adds_no_anchors(spark):
    rows = [(1, "the cat", "en"), (2, "the dog", "en"), (3, "the rare bird", "enn")]
    assert common_words(make_corpus(spark, rows, ", lang string")) == ["the"]


def test_empty_corpus_returns_no_rows(spark):
    docs = make_corpus(spark, [])
    assert SpotSigs(common_words(docs)).classes(docs).collect() == []
