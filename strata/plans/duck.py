"""Snippets shared by the reference SQL statements (DuckDB dialect)."""

from __future__ import annotations

_ISO = r"'^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2})?(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?$'"


def iso_timestamp(col: str) -> str:
    """DuckDB expression parsing ISO text like ``strata.functions.parse_iso_timestamp`` (naive UTC result)."""

    def g(i: int) -> str:
        return f"regexp_extract({col}, {_ISO}, {i})"

    return (
        f"(CASE WHEN regexp_full_match({col}, {_ISO}) THEN try_cast({g(1)} || ' ' || "
        f"coalesce(nullif({g(2)}, ''), '00:00') || coalesce(nullif({g(3)}, ''), ':00') || {g(4)} || "
        f"replace(coalesce(nullif({g(5)}, ''), 'Z'), 'Z', '+00:00') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END)"
    )
