"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter,
and the number of edges never grows. A step needs only each node's smallest neighbour, so no
task collects all neighbours of a high-degree node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from ordermart.operators.joins import splittable_join
from ordermart.scratch import cut_lineage, scratch_tables


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the component's smallest node.

    The smallest nodes themselves are omitted, as are isolated nodes.
    """
    oriented_edges = edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    with scratch_tables(edges.sparkSession) as materialise:
        oriented_edges = materialise(oriented_edges.distinct())
        while not _is_star_forest(oriented_edges):
            oriented_edges = materialise(_small_star(_large_star(oriented_edges)))
        return cut_lineage(oriented_edges.toDF("node", "component"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = splittable_join(edges, min_neighbours, "low", "left")
    return joined.select("high", coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = splittable_join(edges, _min_neighbours(edges), "high")
    node = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined.select(node.alias("high"), col("smallest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("links"), count_if(col("end") == "high").alias("down")
    )
    return degrees.filter((col("down") > 0) & (col("links") > 1)).isEmpty()
