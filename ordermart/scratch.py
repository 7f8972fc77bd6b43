"""Materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ordermart.files import hadoop_path
from ordermart.session import is_local, session_settings, shuffle_partitions

# Once a result is written, its shuffle files only waste executor disk space.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory configured by ``spark.checkpoint.dir``.

    The checkpoint directory may be unset only in local mode, which needs no shared storage.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="ordermart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid4().hex}"


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint, retained while the result is referenced."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the scratch directory and return a DataFrame that reads them back.

    This gives the optimizer accurate size statistics and allows column pruning.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def store_bucketed(rows: DataFrame, bucket_col: str) -> DataFrame:
    """Like ``store``, but bucketed so joins and aggregations on ``bucket_col`` avoid a shuffle."""
    spark = rows.sparkSession
    table_name = f"bucketed_{uuid4().hex}"
    writer = rows.write.bucketBy(shuffle_partitions(spark), bucket_col).option(
        "compression", "zstd"
    )
    writer.saveAsTable(table_name, "parquet", path=new_scratch_path(spark, "table"))
    bucketed_df = spark.table(table_name)
    # Bucketing requires a catalog table. The resolved DataFrame and its files survive the drop.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes DataFrames to files that are deleted on exit.

    Unlike a checkpoint, a written table gives the optimizer accurate size statistics, so a small
    table is broadcast before the other side of a join is shuffled.
    """
    temp_dir = new_scratch_path(spark, "scratch")

    def materialize(rows: DataFrame) -> DataFrame:
        path = f"{temp_dir}/{uuid4().hex}"
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    try:
        yield materialize
    finally:
        fs, temp_path = hadoop_path(spark, temp_dir)
        fs.delete(temp_path, True)
