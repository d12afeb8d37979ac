"""Writes that replace parts of a Parquet table: dynamic partition overwrite and partition clearing.

A Parquet table cannot be overwritten while it is being read, so replacements are staged: the new contents
of the affected partitions are written to a staging folder first, then copied over the target partitions.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import setting


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def move_into_place(spark: SparkSession, written: str, path: str) -> None:
    """Rename a folder that was just written, so that readers of the parent see all of its files at once.

    A folder that is already at ``path`` stays, and ``written`` is left where it is.
    """
    source, target = (spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p) for p in (written, path))
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(target.getParent())
    if not files.exists(target) and not files.rename(source, target):
        raise OSError(f"{written} could not be renamed to {path}")


def finished_parts(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders right below ``path`` whose writes were finished, in order; none if there is no ``path``."""
    jvm = spark.sparkContext._jvm
    parent = jvm.org.apache.hadoop.fs.Path(path)
    files = parent.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in files.listStatus(parent)] if files.exists(parent) else []
    return sorted(name for name in names if path_exists(spark, f"{path}/{name}/_SUCCESS"))


def read_parquet_if_any(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing with rows was ever written there."""
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None  # the folder holds no file yet


def write_partitions(df: DataFrame, path: str, partition_cols: Sequence[str], rebalance: bool = True) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite by path).

    Rows are rebalanced on the partition columns first; adaptive execution splits a partition value that
    holds a large share of the rows over several tasks instead of one. Batches that fill few partitions can go without.
    """
    (
        (df.hint("rebalance", *partition_cols) if rebalance else df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def split_by(df: DataFrame, column: str, path: str, rows_per_file: int = 50_000) -> DataFrame:
    """``df`` stored at ``path`` with a folder for each value of ``column``, so that jobs that take one value read no other.

    Each task writes the values it meets side by side, so no row is shuffled. Small files let several tasks read one value.
    """
    with setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", 100):
        df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(column).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def clear_partitions(spark: SparkSession, path: str, schema_df: DataFrame, partition_col: str, values: list) -> None:
    """Empty the listed partitions of a table: a static-partition ``INSERT OVERWRITE`` of zero rows.

    Dynamic overwrite cannot empty a partition (no rows means nothing is replaced), so each emptied
    partition value is overwritten statically through a catalog table over the same location.
    """
    name = f"strata_clear_{uuid.uuid4().hex[:10]}"
    cols = [c for c in schema_df.columns if c != partition_col]
    typed_nulls = ", ".join(
        f"CAST(NULL AS {schema_df.schema[c].dataType.simpleString()}) AS `{c}`" for c in cols)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema_df.schema.fields)
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet PARTITIONED BY (`{partition_col}`) LOCATION '{path}'")
    try:
        ptype = schema_df.schema[partition_col].dataType.simpleString()
        for v in sorted(set(values), key=str):
            if v is None:
                continue
            if ptype in ("date", "timestamp"):
                literal = f"{ptype.upper()} '{v}'"
            elif ptype in ("int", "bigint", "smallint", "tinyint"):
                literal = str(int(v))
            else:
                literal = "'" + str(v).replace("'", "''") + "'"
            spark.sql(
                f"INSERT OVERWRITE TABLE {name} PARTITION (`{partition_col}` = {literal}) "
                f"SELECT {typed_nulls} WHERE false"
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def replace_rows_by_key(
    spark: SparkSession,
    target_path: str,
    batch: DataFrame,
    key: str,
    partition_col: str,
    staging_path: str,
) -> DataFrame:
    """Upsert ``batch`` (one row per ``key``) into a table partitioned by ``partition_col``.

    Only partitions that hold an old or a new version of a batch key are rewritten; a partition left
    without rows is cleared. Running the same batch again leaves the table unchanged, and so does an empty batch.
    """
    current = read_parquet_if_any(spark, target_path)
    if batch.isEmpty():
        return batch if current is None else current
    if current is None:
        write_partitions(batch, target_path, [partition_col])
        return spark.read.parquet(target_path)
    keys = batch.select(key)
    old_parts = current.join(keys, key, "left_semi").select(partition_col)
    affected = old_parts.unionByName(batch.select(partition_col)).distinct()
    kept = current.join(affected, partition_col, "left_semi").join(keys, key, "left_anti")
    new_content = kept.unionByName(batch.select(*current.columns))
    staging_path = f"{staging_path}/{uuid.uuid4().hex}"  # a rerun must not find what an earlier run staged
    write_partitions(new_content, staging_path, [partition_col])
    staged = spark.read.parquet(staging_path)
    # partition values touched by one batch are few (its dates); they are listed before the target changes
    touched = {r[0] for r in affected.collect()}
    refilled = {r[0] for r in staged.select(partition_col).distinct().collect()}
    write_partitions(staged, target_path, [partition_col])
    emptied = [v for v in touched if v not in refilled]
    if emptied:
        clear_partitions(spark, target_path, staged, partition_col, emptied)
    return spark.read.parquet(target_path)


def non_zero(df: DataFrame, col: str) -> bool:
    return df.where(F.col(col) != 0).limit(1).count() > 0
