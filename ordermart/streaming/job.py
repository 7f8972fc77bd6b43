"""Base class for checkpointed streaming jobs, and exact stream deduplication."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from ordermart.session import session_settings
from ordermart.streaming.table import BatchTable

# Late rows must never be dropped, so state is never evicted and has to be stored on disk.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under one shared directory.

    Restarting a job with the same directory resumes from its checkpoint.
    """

    sources: ClassVar[tuple[str, ...]]
    output_mode: ClassVar[str] = "update"

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.spark = spark
        self.folder = base_path.rstrip("/")

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming query from one input stream per entry in ``sources``."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the query's output. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has published so far."""

    def start(
        self,
        *streams: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``"1 minute"``.

        Without an interval, the query processes all available input and stops. The number of
        state partitions is fixed on the first start and defaults to the session's shuffle
        partitions.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        settings = dict(ROCKSDB_STATE_CONF)
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self.store)
        )
        with session_settings(self.spark, settings):
            return writer.start()

    def table(self, name: str, *keys: str, accumulates: bool = False) -> BatchTable:
        """Return the named table under the job's directory."""
        return BatchTable(
            self.spark, f"{self.folder}/{name}", keys, accumulates=accumulates
        )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas partial
    aggregation combines duplicates before the shuffle. The batch timestamp is checkpointed, so
    a replay sees the same value.
    """
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_new"))
        .filter("_new")
        .drop("_new")
    )
