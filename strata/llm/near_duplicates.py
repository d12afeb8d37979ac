"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its distinct five-word shingles. Documents with equal sets form one class. The classes are
then branched recursively: each tree picks, level by level, the shingle that is least under a hash function of its
own, and a document goes on with those that picked the same. Nodes small enough are compared exhaustively on their
sketches, and independent trees are repeated until the target recall is reached. What the sketches hold for possibly
similar is confirmed on the full sets, read again from the texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import (
    ROW_HASH,
    bytes_column,
    connected_components,
    linked_groups,
    one_row_per_hash,
    row_hash,
    sorted_runs,
    words_of,
    written,
)
from strata.session import read_table, ship_package

WIDTH = 5
MINIMA = 64
LEVELS = 4
#: Nodes up to this size branch no further.
SMALL_NODE = 200
#: Nodes that no level splits are dealt out in parts of about this size, and every two parts are compared.
LARGE_NODE = 10_000
#: Shingles that one task holds at a time when it confirms links.
BLOCK_SHINGLES = 20_000_000

_numbers = np.random.default_rng(20240501)
_FACTORS = _numbers.integers(1, 2**63, size=(MINIMA, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _numbers.integers(0, 2**63, size=(MINIMA, 1), dtype=np.uint64)


class _WordHashes(dict):
    """64-bit hashes of words, kept for the frequent ones; emptied when it has grown large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 400_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_word_hashes = _WordHashes()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct five-word shingles of a text.

    A text of one to four words has its whole sequence as its only shingle; without words the set is empty.
    """
    words = words_of(text)
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(_word_hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    width = min(WIDTH, len(words))
    n = len(words) - width + 1
    shingles = np.full(n, width, dtype=np.uint64)
    for k in range(width):
        shingles = _mixed(shingles ^ hashes[k : k + n])
    return np.unique(shingles)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The upper 32 bits of the least value of the set under each of ``MINIMA`` hash functions."""
    least = np.full(MINIMA, 2**64 - 1, dtype=np.uint64)
    for start in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[start : start + 4096] * _FACTORS + _OFFSETS).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sets, sketches = [], [], []
        for text in bytes_column(batch, "text"):
            shingles = shingle_set(text)
            sizes.append(len(shingles))
            sets.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            sketches.append(minima(shingles).tobytes() if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("row_hash"),
                pa.array(sizes, pa.int64()),
                pa.array(sets, pa.binary()),
                pa.array(sketches, pa.binary()),
            ],
            names=["doc_id", "row_hash", "n_shingles", "set_id", "sketch"],
        )


def sketch_floor(percent: int) -> int:
    """Equal minima from which a pair is confirmed on the full sets: five deviations below a similarity of ``percent``."""
    similarity = percent / 100
    return max(1, math.floor(MINIMA * similarity - 5 * math.sqrt(MINIMA * similarity * (1 - similarity))))


def _matrix(sketches: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), dtype=np.uint32).reshape(-1, MINIMA)


def _compare_nodes(floor: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each node, links between its documents with similar sketches and the first of their group."""
        a: list[bytes] = []
        b: list[bytes] = []
        for members in sorted_runs(batches, "node"):
            if members.num_rows < 2:
                continue
            sketches = _matrix(members.column("sketch"))
            group = linked_groups(len(sketches), lambda i, rest: (sketches[rest] == sketches[i]).sum(axis=1) >= floor)
            ids = members.column("set_id").to_pylist()
            for i, first in enumerate(group.tolist()):
                if i != first:
                    a.append(ids[i])
                    b.append(ids[first])
            if len(a) > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary())], names=["a", "b"])
                a, b = [], []
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary())], names=["a", "b"])

    return run


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Group number of each set, where sets with 100 * intersection >= percent * union are linked."""
    sketches = np.stack([minima(s) for s in sets])
    common = np.zeros(len(sets))
    for column in sketches.T:
        _, inverse, counts = np.unique(column, return_inverse=True, return_counts=True)
        common += counts[inverse]
    order = np.argsort(-common, kind="stable")  # texts that the others were made from come first and link the most
    sizes = np.array([len(sets[i]) for i in order])
    sketches = sketches[order]
    floor = sketch_floor(percent)

    def links(i: int, rest: np.ndarray) -> np.ndarray:
        hit = np.zeros(len(rest), dtype=bool)
        near = np.flatnonzero((sketches[rest] == sketches[i]).sum(axis=1) >= floor)
        own = sets[order[i]]
        for start in range(0, len(near), 2000):
            part = near[start : start + 2000]
            others = rest[part]
            values = np.concatenate([sets[order[j]] for j in others])
            at = np.minimum(np.searchsorted(own, values), len(own) - 1)
            starts = np.concatenate([[0], np.cumsum(sizes[others])[:-1]])
            shared = np.add.reduceat((own[at] == values).astype(np.int64), starts)
            hit[part] = 100 * shared >= percent * (sizes[others] + len(own) - shared)
        return hit

    group = np.empty(len(sets), dtype=np.int64)
    group[order] = order[linked_groups(len(sets), links)]
    return group


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in sorted_runs(batches, "part"):
            sets: dict[bytes, np.ndarray] = {}
            for text in rows.column("text").cast(pa.binary()).to_pylist():
                shingles = shingle_set(text)
                sets.setdefault(xxhash.xxh3_128_digest(shingles.tobytes()), shingles)
            ids = list(sets)
            group = similar_sets(list(sets.values()), percent)
            pairs = [(ids[i], ids[g]) for i, g in enumerate(group.tolist()) if i != g]
            yield pa.RecordBatch.from_arrays(
                [pa.array([p[0] for p in pairs], pa.binary()), pa.array([p[1] for p in pairs], pa.binary())],
                names=["a", "b"],
            )

    return run


def _candidate_links(classes: DataFrame, recall: float, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between classes that meet in a node of some tree and have similar sketches."""
    trees = max(1, math.ceil(math.log(1 - recall) / math.log(1 - (percent / 100) ** LEVELS)))
    if trees * LEVELS > MINIMA:
        raise ValueError(f"a recall of {recall} takes {trees} trees; the sketches serve {MINIMA // LEVELS}")

    def picked(tree: int, level: int):
        return F.substring("sketch", 4 * (tree * LEVELS + level) + 1, 4)

    paths = F.array(
        *[F.struct(F.lit(t).alias("tree"), F.array(*[picked(t, k) for k in range(LEVELS)]).alias("path")) for t in range(trees)]
    )
    members = classes.select("set_id", F.explode(paths).alias("p")).select(
        "set_id", "p.tree", "p.path", F.xxhash64("p.tree", F.col("p.path")[0]).alias("node")
    )
    leaves = []
    for level in range(1, LEVELS + 1):
        sizes = members.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
        members = written(members.join(sizes, "node"), "near-duplicate-nodes")
        last = level == LEVELS
        leaf = members if last else members.where(F.col("size") <= SMALL_NODE)
        if last:
            parts = F.ceil(F.col("size") / LARGE_NODE)
            part = F.pmod(F.xxhash64("set_id", "tree"), parts)
            other = F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
            leaf = leaf.select("set_id", "node", part.alias("part"), other.alias("other")).select(
                "set_id", F.xxhash64("node", F.least("part", "other"), F.greatest("part", "other")).alias("node")
            )
        leaves.append(leaf.select("set_id", "node"))
        members = members.where(F.col("size") > SMALL_NODE)
        if last or members.isEmpty():
            break
        members = members.select(
            "set_id", "tree", "path", F.xxhash64("node", F.col("path")[level]).alias("node")
        )
    nodes = leaves[0]
    for more in leaves[1:]:
        nodes = nodes.unionByName(more)
    return (
        nodes.join(classes.select("set_id", "sketch"), "set_id")
        .repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(_compare_nodes(sketch_floor(percent)), "a binary, b binary")
    )


def near_duplicates(documents: DataFrame, percent: int = 85, recall: float = 0.999) -> DataFrame:
    """Near-duplicate components of ``documents(doc_id, text)``; other columns are left out.

    Returns for each row ``doc_id``, ``n_shingles`` (distinct five-word shingles), ``component_id`` (the smallest
    doc_id reachable over links with 100 * intersection >= percent * union), ``kept`` (it is the smallest itself) and
    ``row_hash`` (of doc_id and text). Null and empty texts have no shingles and stand alone. Rows with a null doc_id
    take part; they are kept only where no row of their component has an id. Repeated rows share a component.

    ``recall`` is the chance that the trees bring a pair at the threshold together; groups have many such pairs.
    """
    ship_package(documents.sparkSession)
    rows = documents.select("doc_id", "text", row_hash().alias("row_hash"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    sketched = written(
        rows.mapInArrow(_sketch, f"doc_id {kind}, row_hash long, n_shingles long, set_id binary, sketch binary"),
        "near-duplicate-sketches",
    )
    classes = written(
        sketched.where("set_id is not null")
        .groupBy("set_id")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.min(F.struct("doc_id", "row_hash"))["row_hash"].alias("row_hash"),
            F.max("sketch").alias("sketch"),
            F.max("n_shingles").alias("n_shingles"),
        ),
        "near-duplicate-classes",
    )
    clusters = connected_components(_candidate_links(classes, recall, percent), "near-duplicate-clusters")
    clusters = written(
        clusters.join(classes.select(F.col("set_id").alias("node"), "row_hash", "n_shingles"), "node"),
        "near-duplicate-clusters",
    )
    blocks = clusters.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks")
    )
    # A cluster beyond one block goes to every pair of its blocks, so that each pair of its texts still meets.
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.greatest(F.col("blocks") - 1, F.lit(0))))
    parts = (
        clusters.join(blocks, "component")
        .select("row_hash", "component", block.alias("block"), other.alias("other"))
        .select("row_hash", F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("part"))
    )
    confirmed = (
        rows.select("row_hash", "text")
        .join(parts, "row_hash")
        .select("part", "text")
        .repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(_confirm(percent), "a binary, b binary")
    )
    linked = connected_components(confirmed, "near-duplicate-links")
    named = classes.select("set_id", "first_id").join(
        linked.withColumnRenamed("node", "set_id"), "set_id", "left"
    ).withColumn("component", F.coalesce("component", "set_id"))
    firsts = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    component = written(named.join(firsts, "component").select("set_id", "component_id"), "near-duplicate-components")
    return (
        sketched.join(component, "set_id", "left")
        .withColumn("component_id", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
        .select(
            "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "row_hash"
        )
    )


def deduplicated(documents: DataFrame, percent: int = 85, recall: float = 0.999) -> DataFrame:
    """``documents`` with one row of each near-duplicate component, all its columns as they are.

    Rows without words all stay, but exact repeats of a row with the same id and text leave one row.
    """
    found = near_duplicates(documents, percent, recall).where("kept")
    chosen = written(found.groupBy("row_hash").agg(F.count("*").alias("rows_alike")), "near-duplicate-kept")
    return one_row_per_hash(documents, chosen).drop(ROW_HASH)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of near-duplicate texts of every document: doc_id, n_shingles, component_id, kept."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", "kept")
