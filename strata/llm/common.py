"""Steps that several corpus operators share: words, written tables, runs of sorted rows, connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import run_dir

#: A word is a run of anything but space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text with A-Z in lower case; other letters keep their case. None has no words."""
    return (text or b"").lower().split()


def word_count(text: Column) -> Column:
    """Number of words of a text column as a long; null counts 0."""
    parts = F.split(F.coalesce(text, F.lit("")), SPACES)
    return F.size(F.array_remove(parts, "")).cast("long")


def bytes_column(batch: pa.RecordBatch, name: str) -> list[bytes | None]:
    """A string column as UTF-8 bytes, without decoding it first."""
    return batch.column(name).cast(pa.binary()).to_pylist()


def written(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write to a fresh folder below the shared checkpoint folder and read back.

    This cuts the lineage: a lost executor costs the tasks it ran, not the work before the table.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Name of the added column by which rows of documents are found again.
ROW_HASH = "hash_of_id_and_text"


def row_hash() -> Column:
    return F.xxhash64("doc_id", "text")


def one_row_per_hash(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    """One whole row of ``documents`` for each ``row_hash`` in ``chosen(row_hash, rows_alike)``, with ``ROW_HASH``.

    ``rows_alike`` tells how many rows share the hash; only where there are several are rows compared.
    """
    rows = documents.withColumn(ROW_HASH, row_hash())
    chosen = chosen.select(F.col("row_hash").alias(ROW_HASH), "rows_alike")
    once = rows.join(chosen.where("rows_alike = 1"), ROW_HASH, "left_semi")
    again = rows.join(chosen.where("rows_alike > 1"), ROW_HASH, "left_semi").dropDuplicates([ROW_HASH])
    return once.unionByName(again)


def sorted_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Runs of rows with equal ``key`` out of batches sorted by it; a run may span batches."""
    held: list[pa.RecordBatch] = []
    last: Any = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        bounds = [0, *starts.tolist(), batch.num_rows]
        for start, end in zip(bounds, bounds[1:]):
            if held and keys[start] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = keys[start]
    if held:
        yield pa.Table.from_batches(held)


def linked_groups(n: int, links: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Group number of ``n`` items, by breadth-first search over the items not reached yet.

    ``links(i, rest)`` tells which of ``rest`` item ``i`` is linked to. Every pair is looked at unless one of the
    two was already reached, so dense groups cost little more than one pass.
    """
    group = np.full(n, -1, dtype=np.int64)
    rest = np.arange(n)
    while rest.size:
        start = rest[0]
        rest = rest[1:]
        group[start] = start
        queue = [start]
        for item in queue:
            if not rest.size:
                break
            hit = links(item, rest)
            found = rest[hit]
            group[found] = start
            queue.extend(found.tolist())
            rest = rest[~hit]
    return group


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node reachable) for the undirected ``edges(a, b)``.

    Alternates between linking every larger neighbour to a node's smallest neighbour and linking the smaller ones,
    until nothing changes. Each round is two equi-joins of pairs, written below the checkpoint folder.
    """
    pairs = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = written(pairs.distinct(), name)
    before = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = larger.unionByName(least.where("low < a").select("a", F.col("low").alias("b"))).distinct()
        low = stars.groupBy("a").agg(F.min("b").alias("low"))
        smaller = stars.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = written(smaller.unionByName(low.select("a", F.col("low").alias("b"))).distinct(), name)
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    found = pairs.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    return found.unionByName(pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
