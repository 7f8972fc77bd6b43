"""Compacted De Bruijn graph of a corpus, with word k-grams as edges.

Every document is a walk in the graph. An edge is a junction if it has more than one predecessor
or successor, counting document boundaries. The graph does not branch between junctions, so all
walks that share an edge there share the whole path. Compaction therefore needs no traversal:
find the junctions in one shuffle, join them back to the walks, and split the walks at them
(as in Minkin et al., 2017). Each junction forms its own path.

Documents are processed in blocks. Each block deduplicates its edges before the shuffle, so even a
passage making up a third of the corpus creates no hot key. Edges are packed into ten bytes each.

A key collision between two edges only causes an unnecessary split. A junction is missed if the
48-bit hashes of its contexts collide, which can hide a duplicate but never gives a false positive.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermart.llm.batches import as_bytes, splitmix64, window_hashes

# An edge's key within its bucket, and its context: a hash of the words before and after it.
PACKED_EDGE = np.dtype(
    [("key", "<u4"), ("context_low", "<u4"), ("context_high", "<u2")]
)

# Sentinel context for an edge that already has multiple contexts within a single block.
BRANCHING = 0

PATH_DIGEST_BYTES = 16

_HALF = np.uint64(32)


@dataclass(frozen=True)
class DeBruijnGraph:
    """A graph of ``k``-word windows, with its edges hashed into ``buckets`` buckets."""

    k: int
    buckets: int

    def junctions(self, blocks: DataFrame, partitions: int) -> DataFrame:
        """Return the packed junction ``edges`` that occur in each ``block`` of texts.

        Buckets are equally sized, so they are assigned to ``partitions`` round-robin, not by hash.
        """

        def emit_edges(block_key: tuple, docs: pa.Table) -> pa.Table:
            edges, contexts, _ = self._walks(as_bytes(docs["text"]))
            return _pack_edges_by_bucket(
                block_key[0].as_py(), *_merge_contexts(edges, contexts)
            )

        by_block = blocks.select("block", "text").groupBy("block")
        packed_edges = by_block.applyInArrow(
            emit_edges, "bucket int, block long, edges binary"
        )
        by_bucket = packed_edges.repartitionById(partitions, "bucket")
        return by_bucket.groupBy("bucket").applyInArrow(
            _find_junctions, "block long, edges binary"
        )

    def paths(self, blocks: DataFrame, junctions: DataFrame) -> DataFrame:
        """Split all walks into non-branching paths: (block, row, doc_id, start, end, path).

        ``start`` and ``end`` are word offsets into the document in ``row``. ``path`` is a digest of
        the actual words in that span, so text equality never relies on edge hashes. It is null for
        spans whose paths occur earlier in the block and are therefore known duplicates.
        """
        fields = StructType.fromDDL("start int, end int, path binary")
        schema = StructType([*blocks.select("block", "row", "doc_id").schema, *fields])
        arrow_schema = to_arrow_schema(schema)

        def split_into_paths(docs: pa.Table, block_junctions: pa.Table) -> pa.Table:
            docs = docs.sort_by([("doc_id", "ascending"), ("row", "ascending")])
            junction_edges = np.frombuffer(
                b"".join(block_junctions["edges"].to_pylist()), "<u8"
            )
            spans = list(
                _merge_known_repeats(self._cut(as_bytes(docs["text"]), junction_edges))
            )
            indices, starts, ends, paths = zip(*spans) if spans else ([],) * 4
            doc_keys = docs.select(["block", "row", "doc_id"]).take(
                pa.array(indices, pa.int64())
            )
            return pa.table(
                [*doc_keys.columns, starts, ends, paths], schema=arrow_schema
            )

        by_block = blocks.select("block", "row", "doc_id", "text").groupBy("block")
        return by_block.cogroup(junctions.groupBy("block")).applyInArrow(
            split_into_paths, schema
        )

    def _walks(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated edges of all texts, their contexts, and per-text edge offsets.

        An edge is encoded with its bucket in the high 32 bits and its key in the low 32 bits.
        """
        separator = np.zeros(1, np.uint64)
        parts = [separator]
        start_masks = [np.zeros(1, bool)]
        for text in texts:
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
            parts += [hashes, separator]
            start_masks.append(np.arange(len(hashes) + 1) <= len(hashes) - self.k)
        words = np.concatenate(parts)
        starts = np.flatnonzero(np.concatenate(start_masks))

        edges = window_hashes(words, self.k)[starts] % (
            np.uint64(self.buckets) << _HALF
        )
        contexts = (
            splitmix64(words[starts - 1]) + words[starts + self.k]
        ) >> np.uint64(16)
        offsets = np.cumsum([np.count_nonzero(mask) for mask in start_masks])
        return edges, np.maximum(contexts, np.uint64(BRANCHING + 1)), offsets

    def _cut(
        self, texts: list[bytes], junctions: np.ndarray
    ) -> Iterator[tuple[int, int, int, bytes]]:
        """Split texts at junctions and yield (text index, start, end, digest) in walk order."""
        edges, _, offsets = self._walks(texts)
        is_junction = _is_in(edges, junctions)
        for text_index, (first, last) in enumerate(pairwise(offsets.tolist())):
            words = texts[text_index].split()
            positions = np.flatnonzero(is_junction[first:last])
            boundaries = sorted(
                {0, *positions.tolist(), *(positions + 1).tolist(), last - first}
            )
            for start, stop in pairwise(boundaries):
                end = stop + self.k - 1
                digest = hashlib.sha256(b" ".join(words[start:end])).digest()
                yield text_index, start, end, digest[:PATH_DIGEST_BYTES]


def _merge_contexts(
    edges: np.ndarray, contexts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct edges, each with its context, or ``BRANCHING`` if it has several."""
    order = np.argsort(edges)
    edges, contexts = edges[order], contexts[order]
    starts = _run_starts(edges)
    min_ctx = np.minimum.reduceat(contexts, starts)
    max_ctx = np.maximum.reduceat(contexts, starts)
    return edges[starts], np.where(min_ctx == max_ctx, min_ctx, np.uint64(BRANCHING))


def _pack_edges_by_bucket(
    block: int, edges: np.ndarray, contexts: np.ndarray
) -> pa.Table:
    """Pack the sorted edges of a block into one row per bucket."""
    packed = np.empty(len(edges), PACKED_EDGE)
    packed["key"], packed["context_low"] = edges, contexts
    packed["context_high"] = contexts >> _HALF
    buckets = (edges >> _HALF).astype(np.int32)
    starts = _run_starts(buckets)
    return pa.table(
        {
            "bucket": buckets[starts],
            "block": np.full(len(starts), block, np.int64),
            "edges": _as_binary(packed, starts),
        }
    )


def _find_junctions(bucket: tuple, block_edges: pa.Table) -> pa.Table:
    """Find the junction edges in one bucket and return them grouped by block."""
    payloads = block_edges["edges"].to_pylist()
    packed = np.frombuffer(b"".join(payloads), PACKED_EDGE)
    edges = np.uint64(bucket[0].as_py()) << _HALF | packed["key"].astype(np.uint64)
    contexts = packed["context_high"].astype(np.uint64) << _HALF | packed["context_low"]
    distinct_edges, merged_contexts = _merge_contexts(edges, contexts)
    is_junction = _is_in(edges, distinct_edges[merged_contexts == BRANCHING])

    sizes = [len(payload) // PACKED_EDGE.itemsize for payload in payloads]
    blocks = np.repeat(block_edges["block"].to_numpy(), sizes)[is_junction]
    junctions = edges[is_junction]
    starts = _run_starts(blocks)
    return pa.table({"block": blocks[starts], "edges": _as_binary(junctions, starts)})


def _merge_known_repeats(
    paths: Iterator[tuple[int, int, int, bytes]],
) -> Iterator[tuple[int, int, int, bytes | None]]:
    """Yield each path's first occurrence, then duplicates as merged spans with a null digest."""
    seen: set[bytes] = set()
    duplicates: list[list[int]] = []
    for text_index, start, end, digest in paths:
        if digest not in seen:
            seen.add(digest)
            yield text_index, start, end, digest
        elif (
            duplicates
            and duplicates[-1][0] == text_index
            and start <= duplicates[-1][2]
        ):
            duplicates[-1][2] = end
        else:
            duplicates.append([text_index, start, end])
    yield from ((*span, None) for span in duplicates)


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def _as_binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array with one element per run of values."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)
