"""Text predicates and transformations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_blank_ws(col: Column | str) -> Column:
    """True when the text is NULL or holds nothing but white space (spaces, tabs, line breaks)."""
    c = _c(col)
    return c.isNull() | (F.regexp_replace(c, r"\s", "") == "")


def is_int_text(col: Column | str) -> Column:
    """Whole text is an optional '-' followed by ASCII digits."""
    return _c(col).rlike(r"^-?[0-9]+\z")


def is_decimal_text(col: Column | str) -> Column:
    """Whole text is an optional '-', ASCII digits, and optionally '.' and more digits."""
    return _c(col).rlike(r"^-?[0-9]+(\.[0-9]+)?\z")


def is_non_positive_int_text(col: Column | str) -> Column:
    """Text (trimmed of spaces) is an integer whose value is <= 0; exact for any number of digits."""
    t = F.trim(_c(col))
    return t.rlike(r"^-[0-9]+\z") | t.rlike(r"^0+\z")


def mask_email(col: Column | str, reader_groups: list[str] | None = None, unmasked_group: str = "pii-readers") -> Column:
    """Replace the local part of an email (the leading run of non-'@' characters) with '***'.

    Members of ``unmasked_group`` see the value unchanged. An address starting with '@' is unchanged, one
    without '@' becomes '***', NULL stays NULL.
    """
    c = _c(col)
    if reader_groups and unmasked_group in reader_groups:
        return c
    return F.regexp_replace(c, r"^[^@]+", "***")
