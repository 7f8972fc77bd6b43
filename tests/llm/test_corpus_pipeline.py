"""Integration tests for the corpus pipeline stages."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from ordermart.llm import simhash
from ordermart.scratch import store
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    get_executed_plan,
    read_stored_rows,
    with_conflicting_columns,
)

EXTRA_FIELDS = ", lang string, source string, n_chars long"

# Fake credential for testing.
PASSWORD = "correct-horse-battery"

COPY = 10_000
LEAKY = 10_001
FOREIGN = 10_002
FIRST_ODD = 10_010


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    """Return the input documents, including injected test rows, and each stage's output."""
    rows = [tuple(row.values()) for row in read_stored_rows(small_dir, "documents")]
    longest_text = max((row[1] for row in rows), key=len)
    text_with_secret = " ".join(
        [*longest_text.split()[::-1] * 20, f"password={PASSWORD}"]
    )
    injected_rows = [
        (COPY, longest_text + " more"),
        (LEAKY, text_with_secret),
        (FOREIGN, "совсем другой язык " * 9),
    ]
    injected_rows += [*enumerate(EDGE_CASE_TEXTS, FIRST_ODD), (None, longest_text)]
    docs_df = make_corpus(
        spark,
        [*rows, rows[0], *((*row, None, None, None) for row in injected_rows)],
        EXTRA_FIELDS,
    )
    tables = {
        "documents": with_conflicting_columns(
            docs_df, "score", "row", "secrets", "size", "token_ids"
        )
    }
    for name, stage in corpus_pipeline.STAGES:
        tables[name] = store(stage(spark, [*tables.values()][-1], small_dir))
    return {name: df.collect() for name, df in tables.items()}


def doc_id_counts(rows):
    return Counter(row.doc_id for row in rows)


def test_all_stages_except_last_preserve_columns(tables):
    for rows in [*tables.values()][:-1]:
        assert rows[0].__fields__ == tables["documents"][0].__fields__
        assert {row[name] for row in rows for name in ("score", "secrets", "size")} == {
            "clutter"
        }


def test_language_filter_rejects_only_unknown_languages(tables):
    rejected_ids = set(
        doc_id_counts(tables["documents"]) - doc_id_counts(tables["language_id"])
    )
    assert {FOREIGN, FIRST_ODD, FIRST_ODD + 1, FIRST_ODD + 5} <= rejected_ids
    assert min(rejected_ids) == FOREIGN
    assert all(row.lang for row in tables["language_id"])


def test_rejects_unlabelled_language_in_known_alphabet(spark, small_dir):
    rows = read_stored_rows(small_dir, "documents")
    expected_languages = {
        row["doc_id"]: row["lang"] for row in rows if row["lang"] != "de"
    }
    labels = {doc_id: lang for doc_id, lang in expected_languages.items() if doc_id % 4}
    partly_labelled = [
        (row["doc_id"], row["text"], labels.get(row["doc_id"])) for row in rows
    ]
    docs_df = make_corpus(spark, partly_labelled, ", lang string")
    filtered_rows = corpus_pipeline.filter_by_language(
        spark, docs_df, small_dir
    ).collect()
    assert {row.doc_id: row.lang for row in filtered_rows} == expected_languages


def test_deduplication_keeps_one_document_per_cluster(tables):
    deduped_rows = tables["simhash_near_dedup"]
    assert (
        len({row.text for row in deduped_rows})
        == len(doc_id_counts(deduped_rows))
        == len(deduped_rows)
    )
    assert {0, LEAKY} <= set(doc_id_counts(deduped_rows)) and not {COPY, None} & set(
        doc_id_counts(deduped_rows)
    )


def test_deduplication_does_not_broadcast_keys_or_texts(spark):
    docs_df = store(
        make_corpus(spark, [(n, f"text number {n % 50}") for n in range(100)])
    )
    fingerprints_df = store(simhash.with_fingerprints(docs_df).drop("text"))
    assert "Broadcast" not in get_executed_plan(simhash.spanning_links(fingerprints_df))

    deduped_df = corpus_pipeline.deduplicate_documents(spark, docs_df, "")
    text_join_node = next(
        node for node in get_executed_plan(deduped_df).splitlines() if "Join" in node
    )
    assert "Broadcast" not in text_join_node
    assert doc_id_counts(deduped_df.collect()) == Counter(range(50))


def test_redacts_secrets_without_dropping_documents(tables):
    assert doc_id_counts(tables["secret_scan"]) == doc_id_counts(
        tables["simhash_near_dedup"]
    )
    [redacted_row] = [row for row in tables["secret_scan"] if row.doc_id == LEAKY]
    assert redacted_row.text.endswith(
        "password=[SECRET]"
    ) and redacted_row.n_chars == len(redacted_row.text)


def test_source_mix_does_not_truncate_documents(tables):
    texts = {row.doc_id: row.text for row in tables["secret_scan"]}
    assert [
        row.doc_id for row in tables["source_mix"] if row.text != texts[row.doc_id]
    ] == []


def test_every_mixed_row_is_encoded(tables):
    assert doc_id_counts(tables["byte_bpe"]) == doc_id_counts(tables["source_mix"])
    assert all(
        row.round_trips and len(row.token_ids) == row.n_tokens
        for row in tables["byte_bpe"]
    )


def test_handles_empty_corpus(spark, tmp_path):
    make_corpus(spark, [], EXTRA_FIELDS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "name, expected",
    [
        ("language_id", {3: 2, 4: 1, None: 1}),
        ("simhash_near_dedup", {1: 1, 3: 1, 4: 1}),
        ("secret_scan", {1: 1, 2: 1, 3: 2, 4: 1, None: 1}),
        ("source_mix", {3: 1, 4: 1, None: 1}),
        ("byte_bpe", {1: 1, 2: 1, 3: 2, 4: 1, None: 1}),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, name, expected):
    rows = [(1, None), (2, ""), (3, "word for word"), (3, "word for word")]
    rows += [(None, "word for word"), (4, "one more word for the road " * 40_000)]
    docs_df = make_corpus(
        spark, [(*row, row[0] and "en", None, None) for row in rows], EXTRA_FIELDS
    )
    input_df = with_conflicting_columns(
        docs_df, "row", "document", "score", "secrets", "size", "decoded"
    )
    assert (
        doc_id_counts(dict(corpus_pipeline.STAGES)[name](spark, input_df, "").collect())
        == expected
    )
