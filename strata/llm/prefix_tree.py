"""Prefix tree of conversations: which beginnings are shared, by whom, and what sharing them saves.

Every beginning of a conversation has a digest. A count-min sketch over all digests tells most beginnings that only one
conversation has: an estimate of one is proof. As all longer ones are then its own too, they are nodes as they stand.
Only beginnings that may be shared are shuffled and grouped exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import sorted_runs, written
from strata.session import ship_package

#: Rows of the sketch, and the bits that number the counters of one row at most (8 MB of flags a row).
SKETCH_ROWS, MOST_BITS = 4, 26
CHUNK_BITS = 16
#: Ids that are joined into one piece of text at a time.
PIECE = 50_000
_FACTORS = np.random.default_rng(9).integers(1, 2**63, size=SKETCH_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _counters(digests: np.ndarray, bits: int) -> np.ndarray:
    """Number of the counter in each row of the sketch, for each digest; rows follow each other."""
    own = (digests.view(np.uint64)[None] * _FACTORS[:, None]) >> np.uint64(64 - bits)
    return own + (np.arange(SKETCH_ROWS, dtype=np.uint64) << np.uint64(bits))[:, None]


def _count(bits: int):
    """Counters that a task hits, in chunks of 2^16; as counts stop at two, none is named more than twice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hit, times = np.unique(_counters(batch.column("low").to_numpy(), bits), return_counts=True)
            hit = np.repeat(hit, np.minimum(times, 2))
            chunks, starts = np.unique(hit >> np.uint64(CHUNK_BITS), return_index=True)
            places = [part.astype(np.uint16).tobytes() for part in np.split(hit, starts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(chunks.astype(np.int64)), pa.array(places, pa.binary())], names=["chunk", "places"])

    return run


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each chunk, a bit per counter that reached two."""
    for rows in sorted_runs(batches, "chunk"):
        counts = np.zeros(1 << CHUNK_BITS, dtype=np.int64)
        for places in rows.column("places"):
            counts += np.bincount(np.frombuffer(places.as_buffer(), np.uint16), minlength=len(counts))
        yield pa.RecordBatch.from_arrays(
            [pa.array([rows.column("chunk")[0].as_py()]), pa.array([np.packbits(counts > 1).tobytes()])], names=["chunk", "shared"]
        )


def screened(prefixes: DataFrame) -> DataFrame:
    """``prefixes``, a stored table with the digest ``low``, with ``single``: the sketch proves that no other row has it.

    The sketch grows with the table up to ``MOST_BITS``. Beyond that it proves less, and more is grouped exactly.
    """
    bits = min(MOST_BITS, max(CHUNK_BITS, (8 * prefixes.count()).bit_length()))
    chunks = (
        prefixes.select("low").mapInArrow(_count(bits), "chunk long, places binary")
        .repartition("chunk").sortWithinPartitions("chunk")
        .mapInArrow(_merge, "chunk long, shared binary").toArrow()
    )
    flags = np.zeros((SKETCH_ROWS << bits) // 8, dtype=np.uint8)
    size = (1 << CHUNK_BITS) // 8
    for chunk, shared in zip(chunks.column("chunk").to_pylist(), chunks.column("shared")):
        flags[chunk * size : (chunk + 1) * size] = np.frombuffer(shared.as_buffer(), np.uint8)
    sketch = prefixes.sparkSession.sparkContext.broadcast(flags)

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _counters(batch.column("low").to_numpy(), bits)
            hit = sketch.value[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8) & 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(hit.min(axis=0) == 0)], names=[*batch.schema.names, "single"]
            )

    return prefixes.mapInArrow(estimate, prefixes.withColumn("single", F.lit(True)).schema)


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each beginning of each conversation, the empty one included, with its digest of twice 64 bits."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.lit(False).alias("top"), "turn",
        F.xxhash64(role, text).alias("a"), F.xxhash64(text, role).alias("b"),
        F.octet_length(text).cast("long").alias("n_bytes"),
    )
    tops = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct().select(
        "conv_id", F.lit(True).alias("top"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
        *[F.lit(0).cast("long").alias(c) for c in ("a", "b", "n_bytes")],
    )
    order = Window.partitionBy("conv_id").orderBy(F.desc("top"), "turn", "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)

    def digest(of: str):
        return F.bit_xor(F.when(F.col("top"), F.lit(0).cast("long")).otherwise(F.xxhash64("depth", of))).over(so_far)

    return (
        said.unionByName(tops)
        .withColumn("depth", (F.row_number().over(order) - 1).cast("long"))
        .withColumns({"low": digest("a"), "high": digest("b"), "ends": F.lead("conv_id").over(order).isNull()})
        .select("conv_id", "depth", "n_bytes", "ends", "low", "high")
    )


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of comma-joined ids for each run of rows with equal digest; rows come sorted by digest and id."""
    for batch in batches:
        if not batch.num_rows:
            continue
        low, high, ids = (batch.column(name).to_numpy() for name in ("low", "high", "conv_id"))
        changes = np.flatnonzero((np.diff(low) != 0) | (np.diff(high) != 0)) + 1
        starts = np.union1d(changes, np.arange(0, len(ids), PIECE))
        pieces = [",".join(map(str, part.tolist())) for part in np.split(ids, starts[1:])]
        yield pa.RecordBatch.from_arrays(
            [pa.array(low[starts]), pa.array(high[starts]), pa.array(ids[starts]), pa.array(pieces)],
            names=["low", "high", "conv_id", "ids"],
        )


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined pieces of each digest, read piece by piece."""
    last, running = None, None
    for batch in batches:
        done = []
        for low, high, ids in zip(*(batch.column(name).to_pylist() for name in ("low", "high", "ids"))):
            if (low, high) == last:
                running.update(b",")
            else:
                if last:
                    done.append((*last, running.hexdigest()))
                last, running = (low, high), hashlib.sha256()
            running.update(ids.encode())
        yield _named(done)
    if last:
        yield _named([(*last, running.hexdigest())])


def _named(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    low, high, digest = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(low, pa.int64()), pa.array(high, pa.int64()), pa.array(digest, pa.string())], names=["low", "high", "ends_sha256"]
    )


def _subtree_sums(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``nodes(low, high, up_low, up_high, depth)`` with each of ``values`` summed over a node's subtree.

    After k steps a node has the sums over fewer than 2^k levels and knows the node 2^k levels above, which it then adds
    to. So the number of steps is the logarithm of the depth.
    """
    above = F.struct("up_low", "up_high")
    state = nodes.select("low", "high", F.when(F.col("up_low").isNotNull(), above).alias("up"), *values)
    for _ in range((nodes.agg(F.max("depth")).first()[0] or 0).bit_length()):
        state = written(state, "prefix-tree-sums")
        below = state.where("up is not null").groupBy("up.up_low", "up.up_high").agg(*[F.sum(v).alias(f"more_{v}") for v in values])
        below = below.withColumnsRenamed({"up_low": "low", "up_high": "high"})
        next_up = state.where("up is not null").select(F.struct(F.col("low").alias("up_low"), F.col("high").alias("up_high")).alias("up"), F.col("up").alias("next"))
        state = (
            state.join(below, ["low", "high"], "left")
            .join(next_up, "up", "left")
            .select("low", "high", F.col("next").alias("up"), *[(F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in values])
        )
    return state.drop("up")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The prefix tree of ``turns(conv_id, turn, role, text)``; other columns are left out.

    Turns are ordered by ``turn``, null first; ties go by a hash of role and text. Null roles and texts count as empty,
    rows without a conv_id are left out, and repeated rows are turns of their own. ``conversations(conv_id)`` names all
    conversations, so that those without turns count at the root; by default those that occur in ``turns``.

    A node is a sequence of turns that some conversation begins with; the root is the empty one. Returns for each node
    ``conv_id`` (the smallest that begins so), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes in its subtree, itself included), ``saved_tokens`` (bytes of text that
    sharing saves in its subtree: each node's last text for every conversation but one) and ``ends_sha256``, a digest of
    the ascending ids of the conversations that end there. Without conversations there is no node.
    """
    ship_package(turns.sparkSession)
    prefixes = written(_prefixes(turns, turns if conversations is None else conversations), "conversation-prefixes")
    own = Window.partitionBy("conv_id")
    down = own.orderBy("depth")
    marked = written(
        screened(prefixes).withColumns({
            "left_at": F.min(F.when(F.col("single") & (F.col("depth") > 0), F.col("depth"))).over(own),
            "up_low": F.lag("low").over(down), "up_high": F.lag("high").over(down),
        }).drop("single"),
        "conversation-prefixes",
    )
    shared = marked.where("left_at is null or depth < left_at")
    nodes = written(
        shared.groupBy("low", "high").agg(
            F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"),
            F.min("n_bytes").alias("n_bytes"), F.min("up_low").alias("up_low"), F.min("up_high").alias("up_high"),
        ),
        "prefix-tree-nodes",
    )
    tails = marked.where("depth >= left_at")
    up = ["up_low", "up_high"]
    children = (
        nodes.where("depth > 0").select(*up, F.lit(0).alias("single"))
        .unionByName(tails.where("depth = left_at").select(*up, F.lit(1).alias("single")))
        .groupBy(F.col("up_low").alias("low"), F.col("up_high").alias("high"))
        .agg(F.count("*").alias("n_children"), F.sum("single").alias("single_children"))
    )
    counted = nodes.join(children, ["low", "high"], "left").na.fill(0, ["n_children", "single_children"]).withColumns({
        "n_leaves": F.col("single_children") + (F.col("n_children") == 0).cast("long"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("n_bytes"),
    })
    counted = written(counted, "prefix-tree-nodes")
    sums = _subtree_sums(counted, ["n_leaves", "saved_tokens"])
    ends = (
        shared.where("ends").select("low", "high", "conv_id")
        .repartitionByRange("low", "high", "conv_id").sortWithinPartitions("low", "high", "conv_id")
        .mapInArrow(_join_ids, "low long, high long, conv_id long, ids string")
        .repartition("low", "high").sortWithinPartitions("low", "high", "conv_id")
        .mapInArrow(_hash_ids, "low long, high long, ends_sha256 string")
    )
    parents = nodes.select(F.col("low").alias("up_low"), F.col("high").alias("up_high"), F.col("conv_id").alias("parent_conv_id"))
    nothing = hashlib.sha256().hexdigest()
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    forks = (
        counted.drop("n_leaves", "saved_tokens").join(sums, ["low", "high"]).join(ends, ["low", "high"], "left")
        .join(parents, up, "left").na.fill(nothing, ["ends_sha256"]).select(columns)
    )
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    first = tails.where("depth = left_at").join(parents, up, "left")
    later = tails.where("depth > left_at").withColumn("parent_conv_id", F.col("conv_id"))
    singles = first.unionByName(later).select(
        "conv_id", "depth", "parent_conv_id", one.alias("n_convs"), F.when(F.col("ends"), none).otherwise(one).alias("n_children"),
        one.alias("n_leaves"), none.alias("saved_tokens"),
        F.when(F.col("ends"), F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(F.lit(nothing)).alias("ends_sha256"),
    )
    return forks.unionByName(singles)
