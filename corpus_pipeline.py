"""Corpus preprocessing pipeline: language filtering, deduplication, redaction, mixing, tokenization.

Every stage takes (spark, docs, sf_dir). All but the last preserve the columns of ``docs``,
including extra columns with any name. Texts are never truncated, and an empty corpus produces no
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct

from ordermart.llm.jobs import default_mix, default_tokenizer, read
from ordermart.llm.language_id import train_with_fit_thresholds
from ordermart.llm.secret_scan import find_secrets, redact_spans
from ordermart.llm.simhash import drop_near_duplicates
from ordermart.operators.joins import splittable_join
from ordermart.scratch import scratch_tables, store

# Minimum fraction of a text's n-grams that a known language must match.
MIN_LANGUAGE_SCORE = 0.3


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the labelled languages, and fill in missing labels.

    A known alphabet is not enough: a text's fit score must be at least half that of held-out texts
    in its language. Null texts and texts without letters are dropped; duplicate rows are kept or
    dropped together. A corpus with no labels is returned unchanged.
    """
    model, fit_thresholds = train_with_fit_thresholds(docs)
    if model.filters.isEmpty():
        return docs
    scored = splittable_join(
        model.identify(_pack_other_columns(docs), fit=True), fit_thresholds, "lang_pred"
    )
    matched = scored.filter(col("score") >= MIN_LANGUAGE_SCORE).filter(
        "fit >= least_fit"
    )
    return _unpack_columns(
        matched, text=col("text"), lang=coalesce("row.lang", "lang_pred")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates.

    Null and blank texts form one group. Duplicate rows are reduced to one, and null ids sort last.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential with a placeholder. All rows are kept, and null texts stay null."""
    scanned = find_secrets(_pack_other_columns(docs))
    return _recompute_n_chars(
        _unpack_columns(scanned, text=redact_spans("text", col("secrets")))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, and interleave the documents.

    Documents are never split, so a source may miss its target by half of its last document.
    Null is treated as a separate source. Duplicate rows count as one document, and texts without
    words are dropped.
    """
    return _recompute_n_chars(default_mix(docs).apply(docs, whole=True))


def tokenize_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``; ``round_trips`` flags whether they decode back to it.

    All rows are kept, and a null text has no tokens. Input columns with the same name as an added
    column are overwritten, and any ``decoded`` column is dropped.
    """
    encoded = default_tokenizer(spark).encode(docs, decoded=True)
    original = coalesce("text", lit("")).cast("binary")
    return encoded.withColumn("round_trips", col("decoded") == original).drop(
        "text", "decoded"
    )


STAGES = [
    ("language_id", filter_by_language),
    ("simhash_near_dedup", deduplicate_documents),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("byte_bpe", tokenize_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing the output of each as Parquet."""
    docs = read(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_tables(spark) as materialize:
        for stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return store(final_stage(spark, docs, sf_dir))


def _pack_other_columns(docs: DataFrame) -> DataFrame:
    """Nest the columns other than ``text`` in a struct, so operators cannot overwrite them."""
    return docs.select(struct("*").withField("text", lit("")).alias("row"), "text")


def _unpack_columns(packed: DataFrame, **overrides: Column) -> DataFrame:
    row = col("row")
    for name, value in overrides.items():
        row = row.withField(name, value)
    return packed.select(row.alias("row")).select("row.*")


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))
