"""Cluster duplicate documents using the connected components of a fingerprint graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from ordermart.operators.components import connected_components
from ordermart.operators.joins import splittable_join


def with_component(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the connected ``component`` of each row's ``node``, given (``one``, ``other``) edges."""
    components = connected_components(edges, "one", "other")
    joined = splittable_join(df, components.hint("merge"), "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def with_canonical_document(doc_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``first``, the smallest ``document`` in each document's connected component.

    Documents with the same ``node`` are duplicates and share a single vertex in the graph. Their
    rows compress so well that Spark would broadcast millions of them, hence the sort-merge join
    hints.
    """
    nodes = with_component(
        doc_nodes.groupBy("node").agg(F.min("document").alias("first")), edges
    )
    canonical_docs = nodes.groupBy("component").agg(F.min("first").alias("first"))
    canonical_by_node = splittable_join(
        nodes.drop("first").hint("merge"), canonical_docs, "component"
    )
    return splittable_join(
        doc_nodes.hint("merge"), canonical_by_node.drop("component"), "node"
    )
