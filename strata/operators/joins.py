"""Joins of facts to dimension versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_as_of(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    event_date: str,
    version_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Attach the version valid on each fact's date: ``valid_from <= date < valid_to``.

    Planned as an equi-join on ``key`` with the range as a residual, so each fact meets only its own key's
    versions (one per change, never a cartesian product). With ``how="left"`` unmatched facts keep NULLs
    and the row count equals the fact count; adaptive execution splits a key holding many facts.
    """
    v = versions.select(F.col(key).alias("_vk"), "valid_from", "valid_to", *[c for c in version_cols
                                                                       if c not in ("valid_from", "valid_to")])
    cond = (
        (F.col(key) == F.col("_vk"))
        & (F.col("valid_from") <= F.col(event_date))
        & (F.col(event_date) < F.col("valid_to"))
    )
    return facts.join(v, cond, how).drop("_vk")


def missing_current(keys: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Distinct keys with no current version in the dimension."""
    current = dimension.where(F.col("is_current")).select(key)
    return keys.select(key).distinct().join(current, key, "left_anti")
