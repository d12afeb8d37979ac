"""Row-level table changes as pure DataFrame functions: insert, update, merge-update and upsert."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class AmbiguousMergeError(RuntimeError):
    """Two source rows match the same target row."""


def insert_rows(spark: SparkSession, target: DataFrame, rows: Sequence[Mapping[str, object]]) -> DataFrame:
    """Append literal rows given by column name; columns a row omits are NULL."""
    literal = spark.createDataFrame([tuple(r.get(c) for c in target.columns) for r in rows], target.schema)
    return target.unionByName(literal)


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns where ``predicate`` is true (NULL counts as false); other rows are unchanged."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def assert_unique_source(source: DataFrame, keys: Sequence[str]) -> None:
    dup = source.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise AmbiguousMergeError(f"several source rows match one target row, e.g. {dup[0].asDict()}")


def merge_update(
    target: DataFrame, source: DataFrame, keys: Sequence[str], condition: Column, set_cols: Sequence[str]
) -> DataFrame:
    """Update matched target rows where ``condition`` (over ``t.`` and ``s.`` columns) holds; insert nothing.

    Fails before producing anything when two source rows match one target row.
    """
    assert_unique_source(source, keys)
    t = target.alias("t")
    s = source.select(*keys, *set_cols, *[c for c in source.columns if c not in keys and c not in set_cols]).alias("s")
    on = reduce(lambda a, b: a & b, [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys])
    joined = t.join(s, on, "left")
    hit = F.coalesce(condition, F.lit(False))
    out = [
        (F.when(hit, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")) if c in set_cols else F.col(f"t.{c}")).alias(c)
        for c in target.columns
    ]
    return joined.select(*out)


def upsert(
    target: DataFrame | None, source: DataFrame, keys: Sequence[str], update_cols: Sequence[str]
) -> DataFrame:
    """Merge ``source`` into ``target`` by ``keys``: matches update only ``update_cols``, others insert.

    One full outer join with presence flags; nothing is deleted. ``target`` None creates the table.
    """
    assert_unique_source(source, keys)
    if target is None:
        return source
    t = target.select(*target.columns, F.lit(True).alias("_in_t")).alias("t")
    s = source.select(*target.columns, F.lit(True).alias("_in_s")).alias("s")
    joined = t.join(s, list(keys), "full_outer")
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in update_cols:
            out.append(F.when(F.col("_in_s").isNotNull(), F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.when(F.col("_in_t").isNotNull(), F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
    return joined.select(*out)
