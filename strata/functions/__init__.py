"""Column expressions shared by the jobs. All run inside the JVM (no Python UDFs)."""
from strata.functions.hashing import change_hash, surrogate_key
from strata.functions.text import (
    is_blank_ws,
    is_decimal_text,
    is_int_text,
    mask_email,
)
from strata.functions.timestamps import parse_iso_timestamp

__all__ = [
    "change_hash",
    "is_blank_ws",
    "is_decimal_text",
    "is_int_text",
    "parse_iso_timestamp",
    "surrogate_key",
]
