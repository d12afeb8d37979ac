"""File layout rewrites: compaction to a target file size, and range or Z-order clustering for data skipping."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.platform import file_stats
from strata.session import materialize

TARGET_FILE_BYTES = 128 * 1024 * 1024


def files_needed(spark: SparkSession, path: str, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Number of files of about ``target_bytes`` that the table at ``path`` fills (the files are only listed)."""
    return max(1, math.ceil(file_stats(spark, path).first()["total_bytes"] / target_bytes))


def compact(spark: SparkSession, source: str, path: str, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Rewrite the table at ``source`` as few files of about ``target_bytes`` at ``path``; rows unchanged.

    The rows are cut, in the order in which they are read, into ranges of about equal length, one for each output file.
    Neighbours stay together, so the files compress as well as those of ``source``, and no row is sorted on the way.
    """
    n = files_needed(spark, source, target_bytes)
    rows = spark.read.parquet(source).withColumn("_position", F.monotonically_increasing_id())
    rows.repartitionByRange(n, "_position").drop("_position").write.mode("errorifexists").parquet(path)


def cluster_by(df: DataFrame, cols: Sequence[str], path: str, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Range-partition rows by ``cols`` and sort each file by them, so file statistics skip well.

    The range boundaries come from Spark's sampling of the data, so the layout does not depend on how the
    input happened to be partitioned. The rows are written once beside ``path`` first, and the number of files
    follows from their size.
    """
    unclustered = f"{path.rstrip('/')}-unclustered"
    rows = materialize(df, unclustered, mode="errorifexists")
    n = files_needed(df.sparkSession, unclustered, target_bytes)
    keys = [F.col(c).asc_nulls_last() for c in cols]
    rows.repartitionByRange(n, *keys).sortWithinPartitions(*keys).write.mode("errorifexists").parquet(path)


def _rank(column: str, boundaries: Sequence) -> Column:
    """How many of the ascending ``boundaries`` a value exceeds, plus one; 0 for null."""
    if not boundaries:
        return F.lit(0)
    below = F.filter(F.array(*map(F.lit, boundaries)), lambda bound: bound < F.col(column))
    return F.when(F.col(column).isNull(), 0).otherwise(F.size(below) + 1)


def curve_position(cols: Sequence[str], boundaries: Sequence[Sequence], bits: int) -> Column:
    """Place on a space-filling curve: the bits of each column's rank among its ``boundaries``, interleaved."""
    ranks = [_rank(c, own) for c, own in zip(cols, boundaries)]
    places = [
        F.shiftleft(F.shiftright(rank, bit).bitwiseAND(F.lit(1)), bit * len(cols) + len(cols) - 1 - i).cast("long")
        for i, rank in enumerate(ranks) for bit in range(bits)
    ]
    return reduce(lambda a, b: a + b, places)


def zorder_by(df: DataFrame, cols: Sequence[str], path: str, files: int, bits: int = 6) -> None:
    """Write ``df`` as ``files`` files of about equal size, so that a filter on any one of ``cols`` reads only few of them.

    Each column is ranked by its quantiles, which come from one aggregation, and rows are cut into ranges along the curve
    through all ranks. Rows at the same place are dealt by a hash of the row, so that no frequent value fills a file.
    """
    shares = [n / (1 << bits) for n in range(1, (1 << bits) - 1)]
    quantiles = df.agg(*[F.percentile_approx(c, shares, 10_000).alias(f"q{i}") for i, c in enumerate(cols)]).first()
    place = curve_position(cols, [sorted(set(own or [])) for own in quantiles], bits)
    df.repartitionByRange(files, place, F.xxhash64(*df.columns)).write.mode("errorifexists").parquet(path)


def with_file_number(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path`` with ``file_no``, the number that Spark gave to the file of each row."""
    number = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int")
    return spark.read.parquet(path).select("*", number.alias("file_no"))
