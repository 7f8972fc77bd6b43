"""Identify languages with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash
functions and are bit-sliced, with one bit per language in every slot. ANDing an n-gram's slots
thus gives a bitmask of all languages that contain it. A text's hits are counted per language and
corrected for each filter's false positive rate, and the highest-scoring language is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    least,
    lit,
    median,
    struct,
    when,
    xxhash64,
)

from ordermart.llm.batches import (
    SLICE_LENGTH,
    BatchFunction,
    as_strings,
    value_lengths,
    slice_by_weight,
    window_hashes,
    with_computed_columns,
)
from ordermart.operators.joins import splittable_join
from ordermart.operators.ordered import ordered_scan
from ordermart.scratch import scratch_tables, store

UNDETERMINED = "und"

NGRAM_LENGTHS = (1, 3, 4)
SLOT_BITS = 18
PROBES = 3

# Minimum relative frequency for an n-gram to be included in a language's filter. This caps each
# filter at 50,000 n-grams regardless of corpus size.
MIN_SHARE = 2e-5

# Exclude an n-gram if another language uses it more than this many times as often. This keeps
# quotations, boilerplate and mislabelled texts from polluting every language's filter.
MAX_RIVAL_RATIO = 3.0

# Every n-gram is frequent in a small sample, so a spurious label could displace the true language.
# A language gets full weight at this fraction of the largest language's n-gram count. Below that,
# both its weight against other languages and its tolerance for them scale down proportionally.
MIN_ATTESTATION_RATIO = 0.1

# Languages share letters, so a text's fit excludes unigrams. A text is accepted for a language
# if its fit reaches this fraction of the median fit of that language's held-out texts.
MIN_RELATIVE_FIT = 0.5
HOLDOUT_ONE_IN = 5

# A filter takes 32 KiB, so no broadcast exceeds 64 MiB. More languages require additional passes.
LANGUAGES_PER_PASS = 2048

# Filter slots (one row of bytes per eight languages), false positive rates and language labels.
_SlicedFilters = tuple[np.ndarray, np.ndarray, list[str]]

_FIELDS = {"lang_pred": "string", "score": "double", "fit": "double"}

_BLANK = ord(" ")
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


@dataclass(frozen=True)
class LanguageModel:
    """A table of Bloom ``filters``: ``lang``, ``bits`` and ``rank`` by amount of training text.

    To reuse a model, save that table and construct a new model from it.
    """

    filters: DataFrame

    def identify(
        self,
        docs: DataFrame,
        languages_per_pass: int = LANGUAGES_PER_PASS,
        *,
        fit: bool = False,
    ) -> DataFrame:
        """Add ``lang_pred`` and ``score``, the fraction of the text's n-grams in that language.

        Predictions depend only on the text, which is never truncated, so duplicate rows get the
        same result. Ties go to the language with the most training text. Texts that are null, empty
        or have no letters get ``und`` with score 0, as do all texts if the model has no languages.
        Input columns are preserved unless their names clash. An empty corpus returns no rows.

        If ``fit`` is true, also add a ``fit`` column with that language's score excluding unigrams.
        ``languages_per_pass`` only limits memory use and does not affect the result.
        """
        if languages_per_pass < 1:
            raise ValueError("languages_per_pass must be at least 1")
        filters_bc = self._broadcast(0, languages_per_pass)
        output_cols = [name for name in _FIELDS if fit or name != "fit"]
        predictions = _predict_languages(docs, filters_bc, output_cols)
        for offset in range(
            languages_per_pass, self.filters.count(), languages_per_pass
        ):
            predictions = store(predictions)
            filters_bc.destroy()
            filters_bc = self._broadcast(offset, languages_per_pass)
            predictions = _update_predictions(predictions, filters_bc, output_cols)
        return predictions

    def _broadcast(self, offset: int, count: int) -> Broadcast[_SlicedFilters]:
        """Bit-slice and broadcast the filters of the ``count`` languages after ``offset``."""
        rows = self.filters.filter(
            col("rank").between(offset + 1, offset + count)
        ).collect()
        rows.sort(key=lambda row: row["rank"])
        slots = np.zeros((-(-len(rows) // 8), 1 << SLOT_BITS), np.uint8)
        fp_rates = np.zeros(len(rows))
        for i, row in enumerate(rows):
            bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8))
            slots[i // 8] |= bits << (7 - i % 8)
            fp_rates[i] = bits.mean() ** PROBES
        labels = [*(row["lang"] for row in rows), UNDETERMINED]
        return self.filters.sparkSession.sparkContext.broadcast(
            (slots, fp_rates, labels)
        )


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model on the full ``text`` of all rows that have a ``lang`` label.

    Supports any number of languages. Rows with no label or no letters are ignored; duplicate rows
    count each time. A label with very little text, such as a misspelt one, has little effect on
    the other filters. Only relative frequencies matter, not the size of the corpus.
    """
    return _build_model(_build_ngram_counts(_select_labelled(docs)))


def train_with_fit_thresholds(docs: DataFrame) -> tuple[LanguageModel, DataFrame]:
    """Return the ``train_language_model`` result and a ``least_fit`` threshold per ``lang_pred``.

    A holdout set is scored by a model trained on the remaining texts. A language's baseline is the
    median fit of its correctly classified texts. Duplicates are held out together and count once.
    A language with no such texts falls back to the median across languages, then to a fit of 1.0.
    """
    labelled = _select_labelled(docs)
    is_held_out = xxhash64("text") % HOLDOUT_ONE_IN == 0
    with scratch_tables(docs.sparkSession) as materialize:
        held_out = labelled.filter(is_held_out)
        train_counts = materialize(_build_ngram_counts(labelled.filter(~is_held_out)))
        model = _build_model(
            _sum_counts(train_counts.union(_build_ngram_counts(held_out)))
        )
        correct = (
            _build_model(train_counts)
            .identify(held_out, fit=True)
            .filter("lang = lang_pred")
        )
        fits = correct.select("lang_pred", "fit", xxhash64("text")).distinct()
        medians = materialize(
            fits.groupBy("lang_pred").agg(median(F.round("fit", 3)).alias("fit"))
        )
        default_fit = medians.agg(coalesce(median("fit"), lit(1.0))).first()[0]
        threshold = MIN_RELATIVE_FIT * coalesce("fit", lit(default_fit))
        languages = model.filters.selectExpr("lang AS lang_pred").join(
            medians, "lang_pred", "left"
        )
        return model, store(languages.select("lang_pred", threshold.alias("least_fit")))


def _select_labelled(docs: DataFrame) -> DataFrame:
    return docs.select(col("lang").alias("lang"), col("text").alias("text")).dropna()


def _build_ngram_counts(labelled: DataFrame) -> DataFrame:
    return _sum_counts(
        labelled.mapInArrow(_count_ngrams, "lang string, ngram long, count long")
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "ngram").agg(F.sum("count").alias("count"))


def _build_model(counts: DataFrame) -> LanguageModel:
    with scratch_tables(counts.sparkSession) as materialize:
        counts = materialize(counts)
        totals = materialize(counts.groupBy("lang").agg(F.sum("count").alias("total")))
        max_total = totals.agg(F.max("total")).first()[0] or 1
        support_weight = least(
            col("total") / max_total / MIN_ATTESTATION_RATIO, lit(1.0)
        )
        top_share = F.max(support_weight * col("share"))
        tolerance = 1 + (MAX_RIVAL_RATIO - 1) * support_weight
        profiles = (
            splittable_join(counts, totals, "lang")
            .withColumn("share", col("count") / col("total"))
            .filter(col("share") >= MIN_SHARE)
            .withColumn("top_share", top_share.over(Window.partitionBy("ngram")))
            .filter(col("share") * tolerance >= col("top_share"))
        )
        filters = profiles.groupBy("lang").applyInArrow(
            _build_bloom_filter, "lang string, bits binary"
        )
        trained = materialize(filters.join(totals, "lang")).withColumn(
            "filters", lit(1)
        )
        ranked = ordered_scan(trained, [], [desc("total"), "lang"], sums=["filters"])
        return LanguageModel(
            store(ranked.selectExpr("lang", "bits", "filters_so_far AS rank"))
        )


def _predict_languages(
    docs: DataFrame, filters_bc: Broadcast[_SlicedFilters], output_cols: list[str]
) -> DataFrame:
    def make_classifier() -> BatchFunction:
        return lambda texts: _classify_texts(texts, *filters_bc.value)[
            : len(output_cols)
        ]

    fields = ", ".join(f"{name} {_FIELDS[name]}" for name in output_cols)
    return with_computed_columns(docs, "text", fields, make_classifier)


def _update_predictions(
    predictions: DataFrame,
    filters_bc: Broadcast[_SlicedFilters],
    output_cols: list[str],
) -> DataFrame:
    """Replace a row's prediction only if a language in this pass scores higher."""
    row = struct("*").withField("text", lit(""))
    candidates = _predict_languages(
        predictions.select(row.alias("row"), "text"), filters_bc, output_cols
    )
    updated = current = col("row").withField("text", col("text"))
    for name in output_cols:
        updated = updated.withField(name, col(name))
    best = when(col("score") > col("row.score"), updated).otherwise(current)
    return candidates.select(best.alias("row")).select("row.*")


def _ngrams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield all n-grams in bounded chunks of (n-gram length, hashes, text indices).

    Texts are lowercased, and each run of non-letter characters is collapsed to a single space.
    """
    padded = [f" {text.lower()} " for text in as_strings(texts)]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    text_ids = np.repeat(np.arange(len(padded), dtype=np.int32), [*map(len, padded)])
    is_letter = np.char.isalpha(code_points.view("<U1"))
    mask = np.ones(len(code_points), bool)
    mask[1:] = is_letter[1:] | is_letter[:-1] | (text_ids[1:] != text_ids[:-1])
    chars = np.where(is_letter, code_points, np.uint32(_BLANK))[mask]
    text_ids = text_ids[mask]

    for start in range(0, len(chars), SLICE_LENGTH):
        for length in NGRAM_LENGTHS:
            chunk = slice(start, start + SLICE_LENGTH + length - 1)
            hashes = window_hashes(chars[chunk], length)
            start_ids = text_ids[chunk][: len(hashes)]
            end_ids = text_ids[chunk][length - 1 :]
            is_valid = start_ids == end_ids if length > 1 else chars[chunk] != _BLANK
            yield length, hashes[is_valid], start_ids[is_valid]


def _probed_slots(hashes: np.ndarray) -> list[np.ndarray]:
    signed = hashes.view(np.int64)
    return [
        (signed >> (probe * SLOT_BITS)) & ((1 << SLOT_BITS) - 1)
        for probe in range(PROBES)
    ]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in slice_by_weight(value_lengths(texts), SLICE_LENGTH):
                for _, hashes, _ in _ngrams(texts[chunk]):
                    ngrams, counts = np.unique(
                        hashes.view(np.int64), return_counts=True
                    )
                    columns = [pa.repeat(language, len(ngrams)), ngrams, counts]
                    yield pa.record_batch(columns, ["lang", "ngram", "count"])


def _build_bloom_filter(profile: pa.Table) -> pa.Table:
    bits = np.zeros(1 << SLOT_BITS, bool)
    bits[np.concatenate(_probed_slots(profile["ngram"].to_numpy()))] = True
    return pa.table(
        {"lang": profile["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
    )


def _classify_texts(
    texts: pa.Array, slots: np.ndarray, fp_rates: np.ndarray, labels: Sequence[str]
) -> list[pa.Array]:
    """Return each text's predicted language, score and fit. The last label means undetermined."""
    # Index 0 holds the counts for unigrams, and index 1 those for all longer n-grams.
    totals = np.zeros((2, len(texts)))
    hits = np.zeros((2, len(texts), len(slots), 8))
    for length, hashes, text_ids in _ngrams(texts):
        group = int(length > 1)
        totals[group] += np.bincount(text_ids, minlength=len(texts))
        probes = _probed_slots(hashes)
        for row, packed_filters in enumerate(slots):
            masks = np.bitwise_and.reduce([packed_filters[slot] for slot in probes])
            mask_counts = np.bincount(
                text_ids * 256 + masks, minlength=256 * len(texts)
            )
            hits[group, :, row] += mask_counts.reshape(-1, 256) @ _BITS_OF_BYTE

    scores = _ngram_coverage(hits.sum(axis=0), totals.sum(axis=0), fp_rates)
    label_ids = np.where(totals.any(axis=0), scores.argmax(axis=1), len(fp_rates))
    fits = _ngram_coverage(hits[1], totals[1], fp_rates)[
        np.arange(len(texts)), label_ids
    ]
    return [
        pa.array(labels).take(label_ids),
        pa.array(scores.max(axis=1)),
        pa.array(fits),
    ]


def _ngram_coverage(
    hits: np.ndarray, totals: np.ndarray, fp_rates: np.ndarray
) -> np.ndarray:
    """Return each text's n-gram coverage per language, with a trailing 0 for undetermined."""
    # Correct for Bloom filter false positives on n-grams that the language does not contain.
    observed = (
        hits.reshape(len(totals), -1)[:, : len(fp_rates)]
        / np.maximum(totals, 1)[:, None]
    )
    coverage = np.clip((observed - fp_rates) / (1 - fp_rates), 0, 1)
    return np.column_stack([coverage, np.zeros(len(totals))])
