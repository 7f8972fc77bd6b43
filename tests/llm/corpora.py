"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ordermart.session import create_small_df
from ordermart.sources.parquet import table_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two Words ",
    "12345 !!! 678",
    "no\u00a0break\u2003here \x1c \x85 \x00 end",
    "İstanbul ÉCOLE ǅ \u212a 😀 𝒳 e\u0301 漢字、かな。",
]


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple], extra_fields: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text, ...) tuples."""
    return create_small_df(
        spark, rows, f"doc_id long, text string{extra_fields}"
    ).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal names, plus one that needs quoting."""
    return df.select(
        "*", *(lit("clutter").alias(name) for name in (*names, "odd.name"))
    )


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random text in which about a third of the words are stop words."""
    stop_words = ("the", "of", "and", "to")
    return " ".join(
        (
            rng.choice(stop_words)
            if rng.random() < 0.33
            else f"w{rng.randrange(vocab_size)}"
        )
        for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Replace randomly chosen words in ``text`` with random tokens."""
    words = text.split()
    for _ in range(num_replacements):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def read_stored_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_worker(df: DataFrame) -> bool:
    plan = get_executed_plan(df)
    return any(name in plan for name in ("Python", "Pandas", "Arrow"))
