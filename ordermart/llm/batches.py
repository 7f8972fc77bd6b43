"""Run NumPy code over Arrow batches in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Keep slices small: an operator's intermediate arrays can be 100 times the size of its input.
SLICE_LENGTH = 1 << 18

BatchFunction = Callable[[pa.Array], Sequence[pa.Array]]


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total weight up to ``limit``. Oversized items get their own."""
    cumulative_weights = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(cumulative_weights):
        cutoff = np.searchsorted(
            cumulative_weights,
            cumulative_weights[start] - weights[start] + limit,
            side="right",
        )
        stop = max(start + 1, int(cutoff))
        yield slice(start, stop)
        start = stop


def value_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list; 0 for null."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert each text to UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def as_strings(texts: pa.Array) -> list[str]:
    """Convert each text to ``str``, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def with_computed_columns(
    df: DataFrame,
    column: str,
    fields_ddl: str,
    make_batch_fn: Callable[[], BatchFunction],
) -> DataFrame:
    """Add the columns declared in ``fields_ddl``, replacing any with the same name.

    ``make_batch_fn`` runs once per task and returns a function that computes the new columns from
    a slice of ``column``.
    """
    added_schema = StructType.fromDDL(fields_ddl)
    lowercase_names = [name.lower() for name in df.columns]
    input_index = lowercase_names.index(column.lower())
    passthrough_indices = [
        i for i, name in enumerate(lowercase_names) if name not in added_schema.names
    ]
    positional_df = df.toDF(*(f"_{i}" for i in range(len(lowercase_names))))
    schema = StructType(
        [*(positional_df.schema[i] for i in passthrough_indices), *added_schema]
    )

    def compute_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_fn = make_batch_fn()
        for batch in batches:
            for row_slice in slice_by_weight(
                value_lengths(batch[input_index]), SLICE_LENGTH
            ):
                chunk = batch[row_slice]
                columns = [
                    *chunk.select(passthrough_indices).columns,
                    *batch_fn(chunk[input_index]),
                ]
                yield pa.record_batch(columns, schema.names)

    output_names = [*(df.columns[i] for i in passthrough_indices), *added_schema.names]
    return positional_df.mapInArrow(compute_batches, schema).toDF(*output_names)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` unsigned integers."""
    n_windows = max(len(symbols) - width + 1, 0)
    hashes = np.full(n_windows, width, np.uint64)
    for offset in range(width):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += symbols[offset : offset + n_windows]
    return splitmix64(hashes)
