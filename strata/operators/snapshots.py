"""Versioned tables kept as plain Parquet partitioned by ``_version``.

Each version is a full copy of the table, appended as a new partition with ``_snapshot_ts`` and
``_operation``; earlier versions are never rewritten. Reading "as of" a time picks the greatest version not
after it. There is no transaction log: a single writer appends versions in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

VERSION = "_version"
SNAPSHOT_TS = "_snapshot_ts"
OPERATION = "_operation"


def fill_forward_versions(
    rows: DataFrame, key: str, version_col: str, last_version: Column, value_cols: Sequence[str]
) -> DataFrame:
    """Upsert history in one pass: a key's row from version v stays until its next row's version.

    ``rows`` holds at most one row per (key, version). Each row is repeated for the versions from its own
    up to (not including) the key's next row, or through ``last_version``; nothing is ever deleted.
    """
    w = F.lead(version_col).over(Window.partitionBy(key).orderBy(version_col))
    spans = rows.withColumn("_until", F.coalesce(w - 1, last_version))
    return spans.select(
        F.explode(F.sequence(F.col(version_col), F.col("_until"))).alias(VERSION), key, *value_cols
    )


def version_at(snapshots: DataFrame, ts: str) -> int:
    """Greatest version whose snapshot time is not after ``ts``; an error when ``ts`` precedes them all."""
    v = snapshots.where(F.col(SNAPSHOT_TS) <= F.lit(ts).cast("timestamp")).agg(F.max(VERSION)).first()[0]
    if v is None:
        raise ValueError(f"no version of the table exists at {ts}")
    return int(v)


def read_version(snapshots: DataFrame, version: int, cols: Sequence[str]) -> DataFrame:
    return snapshots.where(F.col(VERSION) == version).select(*cols)


def history(snapshots: DataFrame) -> DataFrame:
    """One row per version: time, operation and row count, newest first."""
    return (
        snapshots.groupBy(VERSION, SNAPSHOT_TS, OPERATION)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(
            F.col(VERSION).alias("version"), F.col(SNAPSHOT_TS).alias("snapshot_ts"),
            F.col(OPERATION).alias("operation"), "row_count",
        )
        .orderBy(F.col("version").desc())
    )


def append_version(spark: SparkSession, path: str, rows: DataFrame, operation: str, cols: Sequence[str]) -> int:
    """Append ``rows`` to the table at ``path`` as its next version and return that version's number."""
    version = spark.read.parquet(path).agg(F.max(VERSION)).first()[0] + 1
    rows.select(
        F.lit(version).alias(VERSION), *cols, F.current_timestamp().alias(SNAPSHOT_TS), F.lit(operation).alias(OPERATION)
    ).write.mode("append").partitionBy(VERSION).parquet(path)
    return version


def version_changes(snapshots: DataFrame, key: str, value_cols: Sequence[str]) -> DataFrame:
    """What every version changed: its rows, and the keys inserted, updated and deleted since the version before.

    ``key`` is unique within a version and versions follow each other without gaps. Values are compared exactly;
    NULL equals NULL. All rows of the first version count as inserted.
    """
    history = Window.partitionBy(key).orderBy(VERSION)
    values = F.struct(*value_cols)
    kept = F.coalesce(F.lag(VERSION).over(history) == F.col(VERSION) - 1, F.lit(False))
    stays = F.coalesce(F.lead(VERSION).over(history) == F.col(VERSION) + 1, F.lit(False))
    marked = snapshots.select(
        VERSION, OPERATION, kept.alias("_kept"), stays.alias("_stays"),
        (~values.eqNullSafe(F.lag(values).over(history))).alias("_differs"),
    )
    versions = marked.groupBy(VERSION, OPERATION).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(~F.col("_kept")).alias("inserted_rows"),
        F.count_if(F.col("_kept") & F.col("_differs")).alias("updated_rows"),
        F.count_if(~F.col("_stays")).alias("_gone"),
    )
    before = F.lag("_gone", 1, 0).over(Window.orderBy(VERSION))  # one row per version
    return versions.select(
        F.col(VERSION).alias("version"), F.col(OPERATION).alias("operation"), "row_count", "inserted_rows",
        "updated_rows", before.alias("deleted_rows"),
    )


def change_feed(old: DataFrame, new: DataFrame, key: str, value_cols: Sequence[str]) -> DataFrame:
    """Inserted, deleted and updated (pre- and post-image) rows between two versions, NULL-safe."""
    o = old.select(key, *[F.col(c).alias(f"o_{c}") for c in value_cols], F.lit(True).alias("_in_old"))
    n = new.select(key, *[F.col(c).alias(f"n_{c}") for c in value_cols], F.lit(True).alias("_in_new"))
    j = o.join(n, key, "full_outer")
    differs = None
    for c in value_cols:
        d = ~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
        differs = d if differs is None else (differs | d)
    pre = F.struct(*[F.col(f"o_{c}").alias(c) for c in value_cols])
    post = F.struct(*[F.col(f"n_{c}").alias(c) for c in value_cols])

    def label(img: Column, name: str) -> Column:
        return F.struct(img.alias("img"), F.lit(name).alias("change_type"))

    images = (
        F.when(F.col("_in_old").isNull(), F.array(label(post, "insert")))
        .when(F.col("_in_new").isNull(), F.array(label(pre, "delete")))
        .when(differs, F.array(label(pre, "update_preimage"), label(post, "update_postimage")))
        .otherwise(F.array())
    )
    out = j.select(key, F.explode(images).alias("_c"))
    return out.select(key, *[F.col(f"_c.img.{c}").alias(c) for c in value_cols], F.col("_c.change_type").alias("change_type"))


def rows_not_in(newer: DataFrame, older: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct rows of ``newer`` absent from ``older`` (EXCEPT DISTINCT, NULL equals NULL)."""
    return newer.select(*cols).subtract(older.select(*cols))
