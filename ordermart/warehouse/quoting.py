"""Quote identifiers and literals for DDL statements, which do not support bound parameters."""

from __future__ import annotations


def quote_identifier(*parts: str) -> str:
    """Return a backtick-quoted identifier, qualified if multiple parts are given."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def quote_literal(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
