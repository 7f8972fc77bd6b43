"""Encode and decode text with a byte-level BPE vocabulary, using tiktoken.

Long texts are first chunked at positions where the split pattern ends a match regardless of
context. The token ids therefore match those of the full text, while tiktoken only processes one
short chunk at a time. Decoding returns raw bytes, since a token sequence may end in the middle of
a character. No shuffle is required.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from ordermart.llm.batches import BatchFunction, as_strings, with_computed_columns

# Pre-tokenization pattern for GPT-2-style vocabularies. BPE merges never cross match boundaries.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# No match crosses from non-whitespace to whitespace, or from a letter or digit to punctuation.
# Letters are limited to those in every Unicode version: Latin, kana and common Han.
SAFE_BOUNDARY = r"(?<=\S)(?=[ \t\r\n])|(?<=[0-9A-Za-zぁ-ん一-龥])(?=\p{P})"

CHUNK_CHARS = 16_384

# The ranks are broadcast to every executor. A 200,000-token vocabulary takes under 4 MB.
MAX_RANK_FILE_BYTES = 64 << 20

_ID = np.dtype("<u4")


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """Read BPE ranks from a local file with one base64-encoded token and its rank per line."""
    path = Path(rank_file)
    if path.stat().st_size > MAX_RANK_FILE_BYTES:
        raise ValueError(f"{rank_file} is too large for a file of ranks")
    lines = (line.split() for line in path.read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{rank_file} lacks single bytes, so it cannot encode every text"
        )
    return ranks


class Codec:
    """Per-task BPE encoder and decoder."""

    def __init__(
        self, ranks: Mapping[bytes, int], chunk_chars: int = CHUNK_CHARS
    ) -> None:
        self._ranks = ranks
        self._chunk_chars = chunk_chars
        self._boundary = regex.compile(SAFE_BOUNDARY)
        self._splitting = self._encoding(SPLIT_PATTERN)
        self._unsplitting: tiktoken.Encoding | None = None

    def encode(self, text: str) -> np.ndarray:
        """Encode a text as token ids, treating special-token strings as ordinary text."""
        encoded_chunks = [self._encode_chunk(chunk) for chunk in self.chunks(text)]
        return np.concatenate(encoded_chunks, dtype=_ID)

    def decode(self, ids: list[int | None]) -> bytes | None:
        """Decode token ids to bytes, or return None if any id is null or out of vocabulary."""
        try:
            return self._splitting.decode_bytes(ids)
        except (KeyError, OverflowError, TypeError):
            return None

    def chunks(self, text: str) -> Iterator[str]:
        """Split a text at the first safe boundary after every ``chunk_chars`` characters."""
        start = 0
        while boundary := self._boundary.search(text, start + self._chunk_chars):
            yield text[start : boundary.start()]
            start = boundary.start()
        yield text[start:]

    def _encode_chunk(self, chunk: str) -> np.ndarray:
        if len(chunk) <= 2 * self._chunk_chars:
            return np.array(self._splitting.encode_ordinary(chunk), _ID)
        # Pre-tokenize here: a very long chunk with no boundary overflows tiktoken's regex stack.
        self._unsplitting = self._unsplitting or self._encoding("(?s).+")
        pieces = (match[0] for match in regex.finditer(SPLIT_PATTERN, chunk))
        return np.fromiter(
            chain.from_iterable(map(self._unsplitting.encode_ordinary, pieces)), _ID
        )

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


@dataclass(frozen=True)
class Tokenizer:
    """Encodes and decodes DataFrames with a broadcast BPE vocabulary.

    Rows are processed independently and never truncated, so duplicate rows get identical results.
    Input columns are preserved unless they share a name with an added column. Empty input produces
    no rows.
    """

    ranks: Broadcast

    @classmethod
    def from_rank_file(cls, spark: SparkSession, rank_file: str) -> Tokenizer:
        """Read the ranks on the driver and broadcast them, so executors do not need the file."""
        return cls(spark.sparkContext.broadcast(read_ranks(rank_file)))

    def encode(
        self, docs: DataFrame, *, packed: bool = False, decoded: bool = False
    ) -> DataFrame:
        """Add ``n_tokens`` and ``token_ids``. A null or empty text has no tokens.

        ``token_ids`` is an array or, if ``packed`` is set, a binary value of little-endian unsigned
        32-bit integers. Set ``decoded`` to also add the output of ``decode`` in the same pass.
        """
        fields_ddl = f"n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
        ranks = self.ranks

        def make_encoder() -> BatchFunction:
            codec = Codec(ranks.value)

            def encode_batch(texts: pa.Array) -> list[pa.Array]:
                encoded = [codec.encode(text) for text in as_strings(texts)]
                columns = [
                    pa.array(map(len, encoded), pa.int64()),
                    _to_id_column(encoded, packed),
                ]
                if decoded:
                    decoded_bytes = [codec.decode(ids.tolist()) for ids in encoded]
                    columns.append(pa.array(decoded_bytes, pa.binary()))
                return columns

            return encode_batch

        return with_computed_columns(
            docs, "text", fields_ddl + ", decoded binary" * decoded, make_encoder
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Add ``decoded``, the raw bytes decoded from array or packed ``token_ids``.

        The result is null if ``token_ids`` is null or contains an invalid id.
        """
        ranks = self.ranks

        def make_decoder() -> BatchFunction:
            codec = Codec(ranks.value)
            return lambda column: [
                pa.array(
                    [codec.decode(_to_id_list(ids)) for ids in column.to_pylist()],
                    pa.binary(),
                )
            ]

        return with_computed_columns(df, "token_ids", "decoded binary", make_decoder)


def _to_id_column(encoded: list[np.ndarray], packed: bool) -> pa.Array:
    if packed:
        return pa.array([ids.tobytes() for ids in encoded], pa.binary())
    return pa.array([ids.view("<i4") for ids in encoded], pa.list_(pa.int32()))


def _to_id_list(ids: list[int | None] | bytes | None) -> list[int | None]:
    if isinstance(ids, list):
        return ids
    has_valid_length = ids is not None and len(ids) % _ID.itemsize == 0
    return np.frombuffer(ids, _ID).tolist() if has_valid_length else [None]
