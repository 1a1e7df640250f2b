"""Helpers for reference SQL text kept beside the queries."""

from __future__ import annotations


def sql_string(value: str) -> str:
    """``value`` as a single-quoted SQL string literal."""
    return "'" + value.replace("'", "''") + "'"


def with_marts(body: str, *marts: tuple[str, str]) -> str:
    """Prefix ``body`` with ``WITH name AS (sql)`` for each (name, sql) pair."""
    ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in marts)
    return f"WITH {ctes}\n{body}"
