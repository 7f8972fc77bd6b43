"""Select documents by a compact key and join their full rows back only at the end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct, xxhash64


def document_key(*content_cols: str) -> Column:
    """Build a composite key of id and content hash that tolerates null or duplicate ids.

    The key is never null, and sorts by id with null ids last.
    """
    return struct(
        isnull("doc_id").alias("anonymous"),
        col("doc_id").alias("doc_id"),
        xxhash64(*content_cols).alias("content"),
    )


def join_corpus_row(selected: DataFrame, docs: DataFrame, key: Column) -> DataFrame:
    """Join each selected ``document`` key to one matching corpus row, added as a ``row`` struct.

    The join key is cast to the exact type of the stored key, including nullability, so that the
    deduplication and the join share one shuffle of the texts. The texts are never broadcast
    because compressed file size is a poor estimate of their size in memory.
    """
    join_key = key.cast(selected.schema["document"].dataType).alias("document")
    rows = docs.select(join_key, struct("*").alias("row")).dropDuplicates(["document"])
    return rows.hint("merge").join(selected, "document")
