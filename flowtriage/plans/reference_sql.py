"""Collects the reference SQL constants (``<QUERY>_SQL``) of the plan modules by query name."""

from __future__ import annotations

from flowtriage.plans import audit_sql, feed_sql, models_sql, preparation_sql, review_sql

MODULES = (preparation_sql, models_sql, feed_sql, review_sql, audit_sql)
# Query names whose constant exists only as a building block of another statement.
_NOT_QUERIES = {"features_sql_list"}


def all_sql() -> dict[str, str]:
    """``{query name: DuckDB statement}`` over tables registered as views under their names."""
    out: dict[str, str] = {}
    for mod in MODULES:
        for name, value in vars(mod).items():
            if name.endswith("_SQL") and isinstance(value, str):
                key = name[: -len("_SQL")].lower()
                if key not in _NOT_QUERIES:
                    out[key] = value
    return out
