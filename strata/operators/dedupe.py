"""Deterministic deduplication.

Top-1-per-key is written as an aggregation (``min_by``/``max_by`` over a struct), not a window: the
aggregation combines map-side before the shuffle, so a key holding a large share of all rows is reduced in
every task instead of being sorted in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], latest: bool) -> DataFrame:
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    ordering = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    pick = F.max_by(row, ordering) if latest else F.min_by(row, ordering)
    return df.groupBy(*keys).agg(pick.alias("_row")).select("_row.*")


def keep_first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the one with the smallest ``order`` tuple (NULLs rank first)."""
    return _pick_per_key(df, keys, order, latest=False)


def keep_latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the one with the greatest ``order`` tuple (NULLs rank last)."""
    return _pick_per_key(df, keys, order, latest=True)


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols``; NULL equals NULL and NaN equals NaN."""
    return df.select(*cols).distinct()


def duplicate_keys(df: DataFrame, key: str, count_name: str = "cnt") -> DataFrame:
    """Non-NULL key values occurring in more than one row, with their row count."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )
