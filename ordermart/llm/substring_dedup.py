"""Remove duplicate substrings across the corpus, keeping the first occurrence.

A window of words repeats if and only if the nonbranching De Bruijn graph path containing it does.
The corpus is therefore split into such paths, each path is joined with its first occurrence, and
later occurrences are removed by position. Texts are stored once, bucketed by block, and never
shuffled.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    monotonically_increasing_id,
    octet_length,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermart.llm.batches import as_bytes, value_lengths, slice_by_weight
from ordermart.llm.de_bruijn import DeBruijnGraph
from ordermart.operators.joins import splittable_join
from ordermart.scratch import store, store_bucketed
from ordermart.session import shuffle_partitions

# A task keeps one block of text in memory at a time or, on average, half a block's edges.
BLOCK_BYTES = 6 << 20

RESULT_FIELDS = "text string, n_words long, n_removed long, removed array<struct<start:int,end:int>>"

_SPACED_WORD = re.compile(rb"\S+\s*")


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 20, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier.

    Earlier means a smaller ``doc_id``, or a smaller start offset in the same document. Words are
    split on ASCII whitespace and compared exactly; windows are matched on the original input. The
    output ``text`` omits the removed words and their trailing whitespace, ``n_words`` and
    ``n_removed`` count the input and removed words, and ``removed`` lists the (start, end) word
    ranges, end exclusive.

    All rows are returned, and other columns are preserved unless they have one of these names.
    Null texts and texts shorter than a window are unchanged, and a very long text gets its own
    block. Null ids sort last and ties on id are broken by read order, so only one of several
    duplicate rows keeps its text. Empty input returns no rows.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    result_schema = StructType.fromDDL(RESULT_FIELDS)
    blocks = store_bucketed(
        _assign_blocks(docs, result_schema.names, block_bytes), "block"
    )
    total_bytes = blocks.agg(F.sum("bytes")).first()[0] or 0
    num_partitions = shuffle_partitions(docs.sparkSession)

    graph = DeBruijnGraph(
        window, buckets=max(math.ceil(2 * total_bytes / block_bytes), num_partitions)
    )
    paths = store(graph.paths(blocks, store(graph.junctions(blocks, num_partitions))))
    return _remove_spans(blocks, _find_duplicate_occurrences(paths), result_schema)


def _assign_blocks(
    docs: DataFrame, replaced_columns: list[str], block_bytes: int
) -> DataFrame:
    """Assign row ids and group rows into blocks of about ``block_bytes``, keyed by first row id."""
    rows = docs.select(
        monotonically_increasing_id().alias("row"),
        col("doc_id").alias("doc_id"),
        col("text").alias("text"),
        octet_length("text").alias("bytes"),
        struct("*").dropFields(*replaced_columns).alias("others"),
    )

    def add_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_weight(value_lengths(batch["text"]), block_bytes):
                block = batch[chunk]
                yield block.append_column(
                    "block", pa.repeat(block["row"][0], len(block))
                )

    return rows.mapInArrow(
        add_block_ids, StructType([*rows.schema]).add("block", "long")
    )


def _find_duplicate_occurrences(paths: DataFrame) -> DataFrame:
    """Return the (block, row, start, end) span of every occurrence of a path except the first."""
    sort_key = struct(isnull("doc_id").alias("anonymous"), "doc_id", "row", "start")
    candidates = paths.where(col("path").isNotNull())
    duplicate_paths = (
        candidates.groupBy("path")
        .agg(F.min(sort_key).alias("first"), count("*").alias("blocks"))
        .where(col("blocks") > 1)
    )
    duplicates = splittable_join(candidates, duplicate_paths, "path").where(
        sort_key > col("first")
    )
    span_columns = ["block", "row", "start", "end"]
    return duplicates.select(span_columns).union(
        paths.where(isnull("path")).select(span_columns)
    )


def _remove_spans(
    blocks: DataFrame, spans: DataFrame, result_schema: StructType
) -> DataFrame:
    arrow_schema = to_arrow_schema(result_schema)

    def deduplicate_block(docs: pa.Table, duplicate_spans: pa.Table) -> pa.Table:
        spans_by_row = defaultdict(list)
        for span in duplicate_spans.to_pylist():
            spans_by_row[span["row"]].append(slice(span["start"], span["end"]))
        rows = zip(as_bytes(docs["text"]), docs["row"].to_pylist())
        results = [
            _remove_spans_from_text(text, spans_by_row[row_id]) for text, row_id in rows
        ]
        for index in np.flatnonzero(docs["text"].is_null()):
            results[index]["text"] = None
        return pa.Table.from_pylist(results, arrow_schema).append_column(
            "others", docs["others"]
        )

    docs_by_block = blocks.select("block", "row", "text", "others").groupBy("block")
    schema = StructType([*result_schema, blocks.schema["others"]])
    deduplicated = docs_by_block.cogroup(spans.groupBy("block")).applyInArrow(
        deduplicate_block, schema
    )
    return deduplicated.select("others.*", *result_schema.names)


def _remove_spans_from_text(text: bytes, spans: list[slice]) -> dict:
    """Remove possibly overlapping word ranges from one text and return its result columns."""
    keep_mask = np.ones(len(text.split()), bool)
    for span in spans:
        keep_mask[span] = False
    if spans:
        indent = text[: len(text) - len(text.lstrip())]
        text = indent + b"".join(
            compress(_SPACED_WORD.findall(text), keep_mask.tolist())
        )
    removed_ranges = np.flatnonzero(
        np.diff(keep_mask, prepend=True, append=True)
    ).reshape(-1, 2)
    return {
        "text": text.decode(errors="replace"),
        "n_words": len(keep_mask),
        "n_removed": np.count_nonzero(~keep_mask),
        "removed": [*map(tuple, removed_ranges.tolist())],
    }
