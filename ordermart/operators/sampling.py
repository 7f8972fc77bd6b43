"""Reproducible samples of an exact size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    least,
    lit,
    row_number,
    shiftright,
    xxhash64,
)

from ordermart.operators.joins import splittable_join

# The leading bits of a key's hash assign it to one of 65,536 bins.
_BIN_BITS = 16


def stratified_sample(
    df: DataFrame, key: str, stratum: str, quota: Callable[[Column], Column], seed: int
) -> DataFrame:
    """Sample ``quota(n)`` keys uniformly without replacement from each stratum of ``n`` keys.

    The keys with the lowest seeded hashes are selected. A histogram of the hashes identifies the
    bins needed to fill the quota; only those are ranked, each separately, so no stratum needs a
    full sort. Returns the key, the stratum, ``stratum_size`` and the sampling ``weight``, which is
    the number of keys each sampled key represents.
    """
    hashed_keys = (
        df.select(key, stratum)
        .distinct()
        .withColumn("lot", xxhash64(lit(seed), key))
        .withColumn("bin", shiftright("lot", 64 - _BIN_BITS))
    )
    stratum_window = Window.partitionBy(stratum)
    bins = (
        hashed_keys.groupBy(stratum, "bin")
        .agg(count("*").alias("keys"))
        .withColumn("stratum_size", F.sum("keys").over(stratum_window))
        .withColumn(
            "before", F.sum("keys").over(stratum_window.orderBy("bin")) - col("keys")
        )
        .withColumn("quota", least(quota(col("stratum_size")), "stratum_size"))
        .filter(col("before") < col("quota"))
    )
    bin_window = Window.partitionBy(stratum, "bin").orderBy("lot", key)
    return (
        splittable_join(hashed_keys, bins, [stratum, "bin"], nulls_match=True)
        .withColumn("place", col("before") + row_number().over(bin_window))
        .filter(col("place") <= col("quota"))
        .withColumn("weight", col("stratum_size") / col("quota"))
        .select(key, stratum, "stratum_size", "weight")
    )
