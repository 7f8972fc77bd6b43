"""An incremental streaming sink table that writes only the rows changed by each micro-batch."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    desc,
    lit,
    pmod,
    rank,
    xxhash64,
)

from ordermart import files
from ordermart.operators.joins import is_broadcastable, splittable_join
from ordermart.scratch import scratch_tables

# Batch ID for the initial data loaded before the stream starts.
BEFORE_FIRST_BATCH = -1

# Segments of at least this size are hash-partitioned by key into a power-of-two number of buckets.
BUCKET_BYTES = 16 << 20
MAX_BUCKETS = 1 << 16

_BATCH, _BUCKET = "_batch_id", "key_bucket"


class _BatchRange(NamedTuple):
    """A segment: the directory covering batches ``first`` to ``last``, inclusive."""

    first: int
    last: int


class BatchTable:
    """A table with one Parquet directory (segment) per batch, overwritten idempotently on replay.

    Writes are upserts: a batch's rows replace all earlier rows with the same ``keys``. Without
    keys, or if ``accumulates`` is set, rows are appended. Every ``fan_in`` batches are compacted
    into one segment, every ``fan_in`` of those are compacted again, and so on. Read and write
    amplification therefore grow only logarithmically with the number of batches. In large
    compacted segments, key lookups read only the matching buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        keys: Sequence[str] = (),
        *,
        accumulates: bool = False,
        fan_in: int = 8,
    ) -> None:
        self.spark = spark
        self.folder = base_path
        self.keys = list(keys)
        self.accumulates = accumulates or not keys
        self.fan_in = fan_in
        self._own_parts: set[_BatchRange] = set()

    def exists(self, through: int | None = None) -> bool:
        """Return whether any batch has been committed, optionally as of batch ``through``."""
        return bool(self._live_parts(through))

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append or upsert rows, and return them read back from storage."""
        segment = _BatchRange(batch_id, batch_id)
        self._write(df, segment)
        compaction_span = 1
        while (batch_id + 1) % (compaction_span * self.fan_in) == 0:
            compaction_span *= self.fan_in
        self._merge(
            [*self._live_parts(batch_id - 1), segment],
            since=batch_id + 1 - compaction_span,
        )
        return self.spark.read.schema(df.schema).parquet(self._path(segment))

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the entire table with ``df`` as of this batch."""
        full_range = _BatchRange(BEFORE_FIRST_BATCH, batch_id)
        if self.keys:
            with scratch_tables(self.spark) as materialize:
                staged_df = materialize(df)
                self._write(
                    staged_df,
                    full_range,
                    self._bytes([*map(unquote, staged_df.inputFiles())]),
                )
        else:
            self._write(df, full_range)
        self._remove_superseded(batch_id)

    def read(
        self, through: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its contents as of batch ``through``.

        To filter by key, pass a materialized DataFrame containing the key columns as ``matching``.
        """
        segments = self._live_parts(through)
        if not segments:
            raise LookupError(f"no batch has been written to {self.folder}")
        return self._read(
            segments, None if matching is None else matching.select(self.keys)
        )

    def with_earlier_rows(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Union ``df`` with the rows stored for its keys as of the previous batch."""
        if not self.exists(batch_id - 1):
            return df
        return df.unionByName(self.read(batch_id - 1, matching=df))

    def _read(
        self, segments: list[_BatchRange], keys_df: DataFrame | None = None
    ) -> DataFrame:
        paths = (
            list(map(self._path, segments))
            if keys_df is None
            else self._paths_of_keys(segments, keys_df)
        )
        df = self.spark.read.parquet(*paths, recursiveFileLookup=True)
        if keys_df is not None:
            lookup_keys = (
                broadcast(keys_df) if is_broadcastable(keys_df) else keys_df.distinct()
            )
            df = splittable_join(
                df, lookup_keys, self.keys, "left_semi", nulls_match=True
            )
        if not self.accumulates and len(segments) > 1:
            recency_rank = rank().over(
                Window.partitionBy(self.keys).orderBy(desc(_BATCH))
            )
            df = (
                df.withColumn("_age", recency_rank)
                .filter(col("_age") == 1)
                .drop("_age")
            )
        return df.drop(_BATCH)

    def _paths_of_keys(
        self, segments: list[_BatchRange], keys_df: DataFrame
    ) -> list[str]:
        """Return the paths of all unbucketed segments and of the buckets that the keys hash to."""
        paths, hashes = [], None
        for path in map(self._path, segments):
            buckets = [
                entry
                for entry in files.list_folder(self.spark, path)
                if entry.is_folder
            ]
            if not buckets:
                paths.append(path)
                continue
            if hashes is None:
                hashes = keys_df.select(self._bucket(MAX_BUCKETS)).distinct().collect()
            num_buckets = int(buckets[0].name.rpartition("-")[2])
            target_buckets = {
                f"{_BUCKET}={key_hash % num_buckets}-of-{num_buckets}"
                for (key_hash,) in hashes
            }
            # Always read at least one bucket, since the schema is inferred from the files.
            paths += [
                entry.path for entry in buckets if entry.name in target_buckets
            ] or [buckets[0].path]
        return paths

    def _write(self, df: DataFrame, segment: _BatchRange, size_bytes: int = 0) -> None:
        """Write a segment. If ``size_bytes`` is known, rebalance into fewer files or into buckets."""
        tagged_df = df.withColumn(_BATCH, lit(segment.last).cast("bigint"))
        num_buckets = min(1 << (size_bytes // BUCKET_BYTES).bit_length(), MAX_BUCKETS)
        if self.keys and num_buckets > 1:
            bucket = concat(self._bucket(num_buckets), lit(f"-of-{num_buckets}"))
            bucketed_df = tagged_df.withColumn(_BUCKET, bucket).hint(
                "rebalance", _BUCKET
            )
            writer = bucketed_df.write.partitionBy(_BUCKET).option(
                "partitionOverwriteMode", "static"
            )
        else:
            writer = (tagged_df.hint("rebalance") if size_bytes else tagged_df).write
        writer.parquet(self._path(segment), mode="overwrite")
        self._own_parts.add(segment)

    def _merge(self, live_segments: list[_BatchRange], since: int) -> None:
        segments = [segment for segment in live_segments if segment.first >= since]
        if len(segments) > 1:
            size_bytes = self._bytes([self._path(segment) for segment in segments])
            self._write(
                self._read(segments),
                _BatchRange(segments[0].first, segments[-1].last),
                size_bytes,
            )
            self._remove_superseded(segments[-1].last)

    def _remove_superseded(self, batch_id: int) -> None:
        """Delete segments written by this instance that no batch replay or slow reader still needs.

        Segments from earlier runs are left to expire.
        """
        retained = self._live_parts(batch_id - 1)
        for segment in [
            s for s in self._own_parts if s.last < batch_id and s not in retained
        ]:
            fs, segment_path = files.hadoop_path(self.spark, self._path(segment))
            fs.delete(segment_path, True)
            self._own_parts.remove(segment)

    def _live_parts(self, through: int | None) -> list[_BatchRange]:
        """Return the fewest committed segments covering all batches up to ``through``, oldest first."""
        if not files.exists(self.spark, self.folder):
            return []
        names = (entry.name for entry in files.list_folder(self.spark, self.folder))
        matches = (re.fullmatch(r"batches_(-?\d+)_(-?\d+)", name) for name in names)
        segments = (
            _BatchRange(int(match[1]), int(match[2])) for match in matches if match
        )
        live_segments = []
        for segment in sorted(
            segments, key=lambda segment: (-segment.last, segment.first)
        ):
            in_range = through is None or segment.last <= through
            if in_range and files.is_committed(self.spark, self._path(segment)):
                live_segments.append(segment)
                through = segment.first - 1
        return live_segments[::-1]

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(*self.keys), lit(num_buckets))

    def _bytes(self, paths: Sequence[str]) -> int:
        return sum(files.total_bytes(self.spark, path) for path in paths)

    def _path(self, segment: _BatchRange) -> str:
        return f"{self.folder}/batches_{segment.first}_{segment.last}"
