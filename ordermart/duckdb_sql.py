"""Reference implementations of the jobs, in plain DuckDB SQL over the source tables.

Each package keeps these statements in its ``sql`` folder. They favour clarity over scalability and
are only used to test the Spark code; no job runs them.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def load_statements() -> dict[str, str]:
    """Load every SQL statement, keyed by name."""
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text("utf-8") for path in paths}


def inline_dependencies(sql: str) -> str:
    """Prepend the statements that ``sql`` depends on as common table expressions (CTEs)."""
    ctes: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query):
            if name in load_statements() and name not in ctes:
                collect_dependencies(load_statements()[name])
                ctes[name] = f"{name} AS (\n{load_statements()[name]})"

    collect_dependencies(sql)
    definitions = ",\n".join(ctes.values())
    return f"WITH {definitions}\nSELECT * FROM (\n{sql})" if ctes else sql


def build_statement(name: str) -> str:
    """Return the named statement with dependencies inlined, so it needs only the source tables."""
    return inline_dependencies(load_statements()[name])
