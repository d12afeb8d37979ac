"""Change hashes and stable surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIT_SEPARATOR = "\u001f"


def change_hash(*cols: str | Column) -> Column:
    """First 32 lower-case hex digits of SHA-256 over the columns joined by U+001F, NULL taken as ''.

    Values are hashed as given (no trimming or case folding), so NULL and '' hash alike.
    """
    parts = [F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("")) for c in cols]
    return F.substring(F.sha2(F.concat_ws(UNIT_SEPARATOR, *parts), 256), 1, 32)


def surrogate_key(*cols: str | Column) -> Column:
    """A stable 60-bit key: the first 15 hex digits of SHA-256 over the columns' text, as a bigint.

    The same inputs give the same key on every run, so reruns keep keys stable.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols]
    digest = F.sha2(F.concat_ws(UNIT_SEPARATOR, *parts), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
