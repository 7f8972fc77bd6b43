"""Tests for language identification with bit-sliced Bloom filters."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import broadcast
from ordermart.llm.language_id import (
    LANGUAGES_PER_PASS,
    SLOT_BITS,
    LanguageModel,
    train_language_model,
)
from tests.llm.corpora import make_corpus, with_conflicting_columns

# Synthetic languages, too many for a one-byte bitmask. Each has its own eight-letter alphabet.
LETTERS = {
    f"l{n:02}": [chr(0x4E00 + 8 * n + offset) for offset in range(8)] for n in range(11)
}
HANGUL = range(0xAC00, 0xD000)


def random_text_from_alphabet(rng, alphabet, num_words):
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 4))) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (0, random_text_from_alphabet(rng, alphabet, 8000), lang)
        for lang, alphabet in LETTERS.items()
    ]
    rows += [
        (1, None, "l00"),
        (2, "unlabelled text", None),
        (3, "123", "digits"),
        rows[4],
    ]
    rows += [(4, random_text_from_alphabet(rng, LETTERS["l10"], 300), "l00")]
    return train_language_model(
        with_conflicting_columns(
            make_corpus(spark, rows, ", lang string"), "ngram", "count"
        )
    )


def make_corpus_with_conflicts(spark, texts):
    return with_conflicting_columns(
        make_corpus(spark, enumerate(texts)), "score", "lang", "row"
    )


def predict_languages(spark, model, texts):
    rows = sorted(model.identify(make_corpus_with_conflicts(spark, texts)).collect())
    return [(row.lang_pred, row.score) for row in rows]


def test_filters_are_independent_of_corpus_size(spark):
    rng, alphabet = random.Random(8), LETTERS["l00"]
    long_text = random_text_from_alphabet(rng, alphabet, 12_000)
    short_text = random_text_from_alphabet(rng, alphabet[:3], 1000)
    docs_df = make_corpus(
        spark, [(0, long_text, "big"), (1, short_text, "small")], ", lang string"
    )
    replicated_df = spark.range(620).crossJoin(broadcast(docs_df))
    original_filters, replicated_filters = (
        sorted(train_language_model(df).filters.collect())
        for df in (docs_df, replicated_df)
    )
    assert original_filters == replicated_filters


def test_identifies_all_languages_despite_label_noise(spark, model):
    rng = random.Random(2)
    predictions = predict_languages(
        spark,
        model,
        [random_text_from_alphabet(rng, alphabet, 30) for alphabet in LETTERS.values()],
    )
    trained_languages = sorted(row.lang for row in model.filters.collect())
    assert (
        [language for language, _ in predictions] == trained_languages == list(LETTERS)
    )
    assert min(score for _, score in predictions) > 0.8


def test_multi_pass_matches_single_pass(spark, model):
    rng = random.Random(6)
    texts = [
        random_text_from_alphabet(rng, alphabet, 30) for alphabet in LETTERS.values()
    ]
    texts += [f"{first} {second}" for first, second in zip(texts, reversed(texts))]
    docs_df = make_corpus_with_conflicts(spark, [*texts, None, "", "12 + 3", "xyz"])
    single_pass_df = model.identify(docs_df)
    multi_pass_df = model.identify(docs_df, languages_per_pass=4)
    assert multi_pass_df.columns == single_pass_df.columns
    assert sorted(multi_pass_df.collect()) == sorted(single_pass_df.collect())


def test_fit_score_excludes_unigrams_in_every_pass(spark, model):
    docs_df = make_corpus_with_conflicts(
        spark, ["x".join(LETTERS["l09"]), " ".join(LETTERS["l09"])]
    )
    unknown_lang_row, known_lang_row = sorted(
        model.identify(docs_df, languages_per_pass=4, fit=True).collect()
    )
    assert unknown_lang_row.lang_pred == known_lang_row.lang_pred == "l09"
    assert (
        unknown_lang_row.fit < 0.05 < unknown_lang_row.score
        and known_lang_row.fit > 0.8
    )


def test_handles_more_languages_than_per_pass_limit(spark):
    letters = [chr(0x4E00 + offset) for offset in range(LANGUAGES_PER_PASS + 50)]
    model = train_language_model(
        make_corpus(
            spark, [(0, letter * 5, letter) for letter in letters], ", lang string"
        )
    )
    predictions = predict_languages(
        spark, model, [letter * 9 for letter in letters[::-40]]
    )
    assert [language for language, _ in predictions] == letters[::-40]


def test_model_round_trips_through_parquet(spark, model, tmp_path):
    model.filters.write.parquet(str(tmp_path / "model"))
    loaded_model = LanguageModel(spark.read.parquet(str(tmp_path / "model")))
    texts = [random_text_from_alphabet(random.Random(7), LETTERS["l05"], 30), "xyz"]
    assert predict_languages(spark, loaded_model, texts) == predict_languages(
        spark, model, texts
    )


def test_scores_long_text_without_truncation(spark, model):
    rng = random.Random(3)
    first, second = (
        random_text_from_alphabet(rng, LETTERS[lang], 1000) + " "
        for lang in ("l01", "l09")
    )
    [(language, score)] = predict_languages(spark, model, [first * 350 + second * 450])
    assert language == "l09" and 0.45 < score < 0.6


def test_handles_non_alphabetic_text_ties_and_duplicates(spark, model):
    predictions = predict_languages(spark, model, [None, "", "12 + 3 😀", "xyz", "xyz"])
    assert predictions == [("und", 0.0)] * 3 + [("l04", 0.0)] * 2


def test_saturated_filter_false_positives_do_not_bias_prediction(spark, model):
    bits = np.packbits(np.random.default_rng(4).random(1 << SLOT_BITS) < 0.9).tobytes()
    saturated_filter_df = spark.createDataFrame(
        [("noise", bits, len(LETTERS) + 1)], model.filters.schema
    )
    noisy_model = LanguageModel(model.filters.union(saturated_filter_df))
    rng = random.Random(5)
    text = f"{random_text_from_alphabet(rng, LETTERS['l03'], 300)} {random_text_from_alphabet(rng, [*map(chr, HANGUL)], 300)}"
    assert predict_languages(spark, noisy_model, [text])[0][0] == "l03"


def test_empty_tables(spark, model):
    assert predict_languages(spark, model, []) == []
    empty_model = train_language_model(make_corpus(spark, [], ", lang string"))
    assert predict_languages(spark, empty_model, ["some text"]) == [("und", 0.0)]
