"""Fingerprint documents with spot signatures (Theobald et al., 2008) using only SQL functions.

Stopwords are frequent in prose and serve as anchors: the chains of content words after them
characterize a page. Where anchors are sparse, as in lists, the words in between also start chains.
Two signature sets can only be similar if their sizes are, so sets are partitioned by length and
most pairs are pruned before their intersection is computed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    concat,
    desc,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    ln,
    lower,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from ordermart.llm.classes import with_component, with_canonical_document
from ordermart.llm.columns import bind, null_to_empty
from ordermart.llm.documents import document_key
from ordermart.operators.joins import splittable_join
from ordermart.scratch import store

WORD = r"[\p{L}\p{M}\p{N}]+"

# This many consecutive anchors form their own signature, since no chain covers such a passage.
ANCHOR_RUN = 5

# Tolerance on the pruning bounds, so that rounding never drops a pair exactly at the threshold.
_EPSILON = 1e-9


def common_words(docs: DataFrame, count: int = 100) -> list[str]:
    """Return the top ``count`` lowercased words by document frequency for each ``lang``.

    Ranking per language keeps large languages from dominating small ones. Documents with a null
    ``lang``, or all documents if the column is missing, count as one language. Words found in only
    one of a language's documents are excluded. The result is deduplicated and sorted by best rank,
    with ties broken by code point.
    """
    lang = col("lang") if "lang" in map(str.lower, docs.columns) else lit("")
    words = docs.select(lang.alias("lang"), explode(array_distinct(_words("text"))))
    doc_frequencies = (
        words.toDF("lang", "word").groupBy("lang", "word").count().filter("count > 1")
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    top_words = doc_frequencies.withColumn("rank", rank).filter(col("rank") <= count)
    best_ranks = (
        top_words.groupBy("word")
        .agg(F.min("rank").alias("rank"))
        .select("rank", "word")
    )
    return [word for _, word in sorted(best_ranks.collect())]


@dataclass(frozen=True)
class SpotSigs:
    """A signature is an anchor and ``chain_length`` content words, ``spot_distance`` apart.

    Fingerprints are only comparable if they were computed with the same three settings.
    """

    anchors: Sequence[str]
    chain_length: int = 2
    spot_distance: int = 1

    def signatures(self, text: Column | str) -> Column:
        """Compute a text's fingerprint: the sorted, non-empty set of its signature hashes.

        Words are lowercased runs of letters and digits. Only the last of several consecutive
        anchors starts a chain, and the start of the text acts as an anchor. Chains are truncated
        at the end of the text. A word beyond the last anchor's chain also starts a chain, anchored
        by the preceding word, and every ``ANCHOR_RUN`` consecutive anchors form a signature.
        Editing a word therefore affects only nearby signatures. A text too short for any signature
        falls back to a hash of the whole text. Null is treated as empty.
        """

        def extract_signatures(words: Column) -> Column:
            def get_content_position(word: Column, position: Column) -> Column:
                return when(~word.isin(list(self.anchors)), position)

            def hash_signatures(content_positions: Column) -> Column:
                return concat(
                    self._chains(words, content_positions),
                    _anchor_runs(words, content_positions),
                )

            return bind(
                array_compact(transform(words, get_content_position)), hash_signatures
            )

        def to_signature_set(hashes: Column) -> Column:
            distinct = sort_array(array_distinct(hashes))
            fallback = array(xxhash64(null_to_empty(text)))
            return when(size(hashes) > 0, distinct).otherwise(fallback)

        return bind(bind(_words(text), extract_signatures), to_signature_set)

    def compare(
        self, df: DataFrame, other_columns: Sequence[str], threshold: float = 0.8
    ) -> DataFrame:
        """Fingerprint each row's ``text`` and compare it with other text columns of the same row.

        Adds ``signatures`` and, for each ``x`` in ``other_columns``, ``x_signatures`` and
        ``near_x`` (their ``pruned_jaccard``). Rows are processed independently, so duplicate rows
        get the same result, other columns are preserved, and empty input returns no rows.
        """
        other_signatures = {
            f"{name}_signatures": self.signatures(name) for name in other_columns
        }
        similarities = {
            f"near_{name}": pruned_jaccard(
                "signatures", f"{name}_signatures", threshold
            )
            for name in other_columns
        }
        fingerprinted = df.withColumns(
            {"signatures": self.signatures("text"), **other_signatures}
        )
        return fingerprinted.withColumns(similarities)

    def classes(self, docs: DataFrame, threshold: float = 0.8) -> DataFrame:
        """Return each ``doc_id`` with its ``class_id``, the minimum id in its connected component.

        Documents are connected if their Jaccard similarity is at least ``threshold``, with no
        false negatives. All rows are returned and other columns are ignored. ``class_id`` is null
        only if every id in the component is null. Empty input returns no rows.
        """
        fingerprinted = docs.select(
            document_key("text").alias("document"),
            self.signatures("text").alias("signatures"),
        )
        fingerprinted = store(
            fingerprinted.withColumn("node", unhex(digest("signatures")))
        )
        signature_sets = store(
            fingerprinted.select("node", "signatures").dropDuplicates(["node"])
        )
        clustered = with_canonical_document(
            fingerprinted.select("document", "node"), _links(signature_sets, threshold)
        )
        return clustered.select(
            "document.doc_id", col("first.doc_id").alias("class_id")
        )

    def _chains(self, words: Column, content_positions: Column) -> Column:
        """Hash the chains, given the positions of the content words."""
        chain_span = self.chain_length * self.spot_distance

        def hash_chain(position: Column, index: Column) -> Column:
            follows_anchor = (index == 0) | (
                position > get(content_positions, index - 1) + 1
            )
            is_beyond_chain = (
                get(content_positions, index - chain_span) == position - chain_span
            )
            offsets = [
                i * self.spot_distance - 1 for i in range(1, self.chain_length + 1)
            ]
            chain_words = [
                get(words, get(content_positions, index + offset)) for offset in offsets
            ]
            signature = xxhash64(get(words, position - 1), *chain_words)
            return when(follows_anchor | is_beyond_chain, signature)

        return array_compact(transform(content_positions, hash_chain))


def digest(signatures: str) -> Column:
    """Return a compact id for a fingerprint: the SHA-256 hex digest of its signatures."""
    return sha2(col(signatures).cast("string"), 256)


def length_partition(signatures: Column | str, threshold: float) -> Column:
    """Bucket sets by size so that similar sets fall in the same or adjacent partitions."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return floor(ln(size(signatures)) / (_EPSILON - math.log(threshold)))


def pruned_jaccard(left: Column | str, right: Column | str, threshold: float) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 0 if it is below ``threshold``.

    The intersection is only computed for sets that pass the partition and size-ratio filters.
    """
    partition_distance = F.abs(
        length_partition(left, threshold) - length_partition(right, threshold)
    )
    sizes = size(left), size(right)
    is_candidate = (partition_distance <= 1) & (
        least(*sizes) / greatest(*sizes) >= threshold
    )

    def compute_similarity(overlap: Column) -> Column:
        jaccard = overlap / (sizes[0] + sizes[1] - overlap)
        return when(jaccard >= threshold, jaccard).otherwise(0.0)

    return when(
        is_candidate, bind(size(array_intersect(left, right)), compute_similarity)
    ).otherwise(0.0)


def _words(text: Column | str) -> Column:
    return regexp_extract_all(lower(null_to_empty(text)), lit(WORD), 0)


def _anchor_runs(words: Column, content_positions: Column) -> Column:
    """Hash every ``ANCHOR_RUN`` consecutive anchors, given the positions of the content words."""

    def hash_run(start: Column) -> Column:
        return xxhash64(*(get(words, start + offset) for offset in range(ANCHOR_RUN)))

    def hash_runs_before(end: Column, index: Column) -> Column:
        start = coalesce(get(content_positions, index - 1) + 1, lit(0))
        last_start = end - ANCHOR_RUN
        return when(
            start <= last_start, transform(sequence(start, last_start), hash_run)
        )

    ends = array_append(content_positions, size(words))
    return flatten(array_compact(transform(ends, hash_runs_before)))


def _links(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Return edges that give the same connected components as all similar pairs.

    The first pass compares each set with one pivot per posting list, which connects a large
    cluster of near duplicates at linear cost. The second compares only pairs not yet connected.
    """
    postings = store(_build_inverted_index(signature_sets, threshold))
    pivots = postings.groupBy("list").agg(F.min("node").alias("other"))
    pivot_pairs = splittable_join(
        postings.withColumnRenamed("node", "one"), pivots, "list"
    )
    pivot_edges = store(_verify_pairs(pivot_pairs, signature_sets, threshold))

    members = store(with_component(postings, pivot_edges))
    component_sizes = members.groupBy("list", "component").count()
    largest = component_sizes.groupBy("list").agg(
        F.max(struct("count", "component")).alias("top")
    )
    largest = largest.select("list", "top.component")
    remaining_members = splittable_join(
        members, largest, ["list", "component"], "left_anti"
    )
    renamed = remaining_members.withColumnsRenamed({"node": "one", "component": "own"})
    pairs = splittable_join(renamed, members.withColumnRenamed("node", "other"), "list")
    return pivot_edges.union(
        _verify_pairs(pairs.filter("own != component"), signature_sets, threshold)
    )


def _build_inverted_index(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Build (list, node) rows, with one posting list per signature and adjacent partition pair.

    Uses prefix filtering: similar sets must overlap in the rarest (1 - threshold) fraction of
    their signatures, so only those are indexed.
    """
    postings = signature_sets.select(
        "node",
        size("signatures").alias("size"),
        length_partition("signatures", threshold).alias("partition"),
        explode("signatures").alias("signature"),
    )
    shared_signatures = postings.groupBy("signature").count().filter("count > 1")
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "signature")
    rare_postings = (
        splittable_join(postings, shared_signatures, "signature")
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") >= col("size") * threshold - _EPSILON)
    )
    partitions = explode(array("partition", col("partition") + 1))
    replicated = rare_postings.withColumn("partition", partitions)
    return replicated.select(xxhash64("signature", "partition").alias("list"), "node")


def _verify_pairs(
    pairs: DataFrame, signature_sets: DataFrame, threshold: float
) -> DataFrame:
    pairs = pairs.select(
        least("one", "other").alias("one"), greatest("one", "other").alias("other")
    )
    pairs = pairs.filter("one != other").distinct()
    for endpoint in ("one", "other"):
        pairs = splittable_join(
            pairs, signature_sets.toDF(endpoint, f"{endpoint}_set"), endpoint
        )
    return pairs.filter(pruned_jaccard("one_set", "other_set", threshold) > 0).select(
        "one", "other"
    )
