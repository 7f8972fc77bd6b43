"""Find near duplicates by Hamming distance between SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated and joined on the blocking keys from ``golay``, and candidate pairs
are verified by exact distance. Hot keys are split into tiles to spread them across tasks. Each
task emits a spanning forest of its edges, so a large cluster never expands into all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    concat,
    count_if,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from ordermart.llm.batches import (
    BatchFunction,
    as_bytes,
    value_lengths,
    slice_by_weight,
    with_computed_columns,
)
from ordermart.llm.classes import with_canonical_document
from ordermart.llm.documents import document_key, join_corpus_row
from ordermart.llm.golay import LEFT, MAX_DISTANCE, RIGHT, GolayCode
from ordermart.operators.joins import splittable_join
from ordermart.scratch import store
from ordermart.session import shuffle_partitions

HASH_SEED = 42

# Approximate number of fingerprints on each side of a tile.
TILE_SIZE = 512

# Limits on how much a task processes at once.
FINGERPRINT_BATCH_SIZE = 4096
PAIR_BATCH_SIZE = 1 << 20

_SIDES = {"left": LEFT, "right": RIGHT}


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint``, a 64-bit SimHash: the bitwise strict majority of the shingle hashes.

    Text is split on ASCII whitespace, with A to Z lowercased. A shingle is ``shingle_words``
    words joined by spaces, or the whole text if it is shorter. Every shingle occurrence
    contributes its XXH64 hash. Null or blank texts have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def make_batch_function() -> BatchFunction:
        return lambda texts: [
            pa.array(
                [_fingerprint(text, shingle_words) for text in as_bytes(texts)],
                pa.int64(),
            )
        ]

    return with_computed_columns(docs, "text", "fingerprint long", make_batch_function)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its cluster's minimum id).

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits,
    including those with null or blank text. Duplicate rows are preserved and other columns are
    ignored. ``component_id`` is null only if every id in the cluster is null. Empty input returns
    no rows.
    """
    return _cluster_documents(docs, shingle_words, max_distance).select(
        "document.doc_id",
        col("node").alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per ``near_duplicate_groups`` cluster."""
    clustered = _cluster_documents(docs, shingle_words, max_distance)
    canonical_keys = clustered.filter(col("document") == col("first")).select(
        "document"
    )
    return join_corpus_row(
        canonical_keys.distinct(), docs, document_key("text")
    ).select("row.*")


def spanning_links(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges (one, other) giving the same components as all pairs within ``max_distance``."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the keys cover distances from 0 to {MAX_DISTANCE}")
    distinct = fingerprints.select("fingerprint").dropna().distinct()
    # Each fingerprint expands to about 50 rows, so Spark must not coalesce these small partitions.
    num_partitions = shuffle_partitions(distinct.sparkSession)
    repartitioned = distinct.repartition(num_partitions, xxhash64("fingerprint"))
    keyed = repartitioned.mapInArrow(
        _with_keys, "fingerprint long, key long, sides byte"
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        forest = np.empty((2, 0), np.int64)
        for batch in batches:
            pair_counts = value_lengths(batch["left"]).astype(np.int64) * value_lengths(
                batch["right"]
            )
            for chunk in slice_by_weight(pair_counts, PAIR_BATCH_SIZE):
                edges = _close_pairs(
                    batch["left"][chunk], batch["right"][chunk], max_distance
                )
                forest = _spanning_forest(np.hstack([forest, edges]))
                if forest.shape[1] > PAIR_BATCH_SIZE:
                    yield pa.record_batch([*forest], ["one", "other"])
                    forest = forest[:, :0]
        yield pa.record_batch([*forest], ["one", "other"])

    return _build_tiles(keyed).mapInArrow(verify_candidates, "one long, other long")


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    keyed = docs.select(document_key("text").alias("document"), "text")
    fingerprints = store(with_fingerprints(keyed, shingle_words).drop("text"))
    edges = spanning_links(fingerprints, max_distance)
    return with_canonical_document(
        fingerprints.withColumnRenamed("fingerprint", "node"), edges
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)))
    bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
    majority = 2 * bits.sum(axis=0, dtype=np.uint32) > len(bits)
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    code = GolayCode()
    for batch in batches:
        values = batch[0].to_numpy()
        for start in range(0, len(values), FINGERPRINT_BATCH_SIZE):
            for fingerprints, keys, sides in code.keys(
                values[start : start + FINGERPRINT_BATCH_SIZE]
            ):
                columns = [fingerprints, keys, np.full(len(keys), sides, np.int8)]
                yield pa.record_batch(columns, ["fingerprint", "key", "sides"])


def _build_tiles(keyed: DataFrame) -> DataFrame:
    """Build rows of ``left`` and ``right`` fingerprint arrays covering each key's candidate pairs.

    Keys are counted first, and those without a pair are dropped. Both sides of a hot key are
    salted into bands, with one tile for each combination of a left and a right band.
    """

    def is_on_side(side: str) -> Column:
        return col("sides").bitwiseAND(_SIDES[side]) != 0

    def assign_tiles(side: str, opposite: str) -> Column:
        """Return the tiles a fingerprint is replicated to on the given side."""
        salt = pmod(xxhash64("fingerprint"), col(f"{side}_bands"))

        def build_tile(band: Column) -> Column:
            bands = {side: salt, opposite: band}
            tile_id = bands["left"] * col("right_bands") + bands["right"]
            return struct(tile_id.alias("tile"), lit(_SIDES[side]).alias("sides"))

        tiles = transform(sequence(lit(0), col(f"{opposite}_bands") - 1), build_tile)
        return when(is_on_side(side), tiles).otherwise(array())

    def collect_fingerprints(side: str) -> Column:
        return collect_list(when(is_on_side(side), col("fingerprint"))).alias(side)

    key_stats = keyed.groupBy("key").agg(
        (F.min("fingerprint") < F.max("fingerprint")).alias("is_shared"),
        *(
            ceil(count_if(is_on_side(side)) / TILE_SIZE).alias(f"{side}_bands")
            for side in _SIDES
        ),
    )
    candidate_keys = key_stats.filter(
        "is_shared and left_bands > 0 and right_bands > 0"
    )
    tile_assignments = inline(
        concat(assign_tiles("left", "right"), assign_tiles("right", "left"))
    )
    # Force a sort-merge join: Spark estimates the keys to be no larger than the input
    # fingerprints, and would otherwise collect them on the driver for a broadcast.
    joined = splittable_join(keyed.hint("merge"), candidate_keys, "key")
    tiled = joined.select("key", "fingerprint", tile_assignments)
    return (
        tiled.groupBy("key", "tile")
        .agg(*map(collect_fingerprints, _SIDES))
        .select(*_SIDES)
    )


def _close_pairs(
    left: pa.ListArray, right: pa.ListArray, max_distance: int
) -> np.ndarray:
    """Compare each row's arrays and return unequal pairs within ``max_distance``, shaped (2, n)."""
    left_sizes = value_lengths(left)
    right_sizes = value_lengths(right)
    pair_counts = np.repeat(right_sizes, left_sizes)
    right_starts = np.repeat(np.cumsum(right_sizes) - right_sizes, left_sizes)
    offsets = right_starts - (np.cumsum(pair_counts) - pair_counts)
    left_values = np.repeat(left.flatten().to_numpy(), pair_counts)
    right_values = right.flatten().to_numpy()[
        np.arange(len(left_values)) + np.repeat(offsets, pair_counts)
    ]
    distances = np.bitwise_count((left_values ^ right_values).view(np.uint64))
    is_close = (distances > 0) & (distances <= max_distance)
    return np.stack([left_values[is_close], right_values[is_close]])


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce the edges to one per non-root node, pointing to its component's smallest node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = roots != np.arange(len(nodes))
    return np.stack([nodes[is_leaf], nodes[roots[is_leaf]]])
