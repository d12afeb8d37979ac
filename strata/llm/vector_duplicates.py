"""Near-duplicate embeddings by an inverted multi-index.

Each half of a vector has a codebook of its own, fitted on a bounded sample; the pairs of codewords form a grid of
cells. A vector is stored in the cell of its nearest codewords and visits other cells nearest first, in the order of the
summed margins of both halves, until what is left could hold only a small share of its duplicates. Vectors that meet in
a cell are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import connected_components, linked_groups, written
from strata.session import read_table, ship_package

#: Vectors that the codebooks are fitted on, at most; all vectors are indexed.
SAMPLE = 10_000
#: Vectors of a cell, about, and codewords of one half, at most.
CELL_SIZE, CODEWORDS = 500, 512
#: Cells that hold more vectors are compared in parts of this size.
PART = 2_000


def codebook(points: np.ndarray, size: int, rounds: int = 8, seed: int = 7) -> np.ndarray:
    """Up to ``size`` codewords for ``points`` by Lloyd's algorithm."""
    points = np.unique(points, axis=0)
    words = points[np.random.default_rng(seed).permutation(len(points))[:size]]
    for _ in range(rounds):
        own = _squares(points, words).argmin(axis=1)
        counts = np.bincount(own, minlength=len(words))
        sums = np.zeros_like(words)
        np.add.at(sums, own, points)
        words = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], words)
    return words


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0)


def margins(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    """How far each point is from the region of each codeword, at least; 0 for its nearest."""
    away = _squares(points, words)
    near = away.argmin(axis=1)
    gaps = 2 * np.sqrt(_squares(words, words))[near]
    over = away - np.take_along_axis(away, near[:, None], axis=1)
    found = np.divide(over, gaps, out=np.zeros_like(over), where=gaps > 0)
    found[np.arange(len(points)), near] = 0
    return found


class Grid:
    """Codebooks of both halves, and the cells that a vector visits.

    Duplicates lie up to ``radius`` apart. In a random direction, that rarely leads far towards any one cell: the chance
    of a step of ``m`` or more is below exp(-m^2 d / 2 radius^2) / 2 in ``d`` dimensions. Cells are visited until
    the chances of all the others add up to less than 1 - ``recall``.
    """

    def __init__(self, sample: np.ndarray, size: int, radius: float, recall: float) -> None:
        self.half = sample.shape[1] // 2
        self.words = codebook(sample[:, : self.half], size), codebook(sample[:, self.half :], size)
        self.spread = 2 * radius**2 / sample.shape[1]
        self.missed = (1 - recall) / 2

    def visits(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The home cell of each vector, and as pairs of row and cell what else it visits."""
        sides = [margins(part, words) for part, words in zip((units[:, : self.half], units[:, self.half :]), self.words)]
        width = len(self.words[1])
        limit = self.spread * math.log(len(self.words[0]) * width / self.missed)
        orders, nearest = [], []
        for side in sides:
            order = np.argsort(side, axis=1, kind="stable")
            steps = np.take_along_axis(side, order, axis=1) ** 2
            reach = int((steps <= limit).sum(axis=1).max(initial=1))
            orders.append(order[:, :reach])
            nearest.append(steps[:, :reach])
        home = orders[0][:, 0] * width + orders[1][:, 0]
        sums = (nearest[0][:, :, None] + nearest[1][:, None, :]).reshape(len(units), -1)
        cells = (orders[0][:, :, None] * width + orders[1][:, None, :]).reshape(len(units), -1)
        order = np.argsort(sums, axis=1, kind="stable")
        chance = np.exp(-np.take_along_axis(sums, order, axis=1) / self.spread) / 2
        left = np.cumsum(chance[:, ::-1], axis=1)[:, ::-1]
        rows, places = np.nonzero(left > self.missed)
        return home, rows, cells[rows, order[rows, places]]


def _units(vectors: pa.Array) -> np.ndarray:
    points = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    points /= np.abs(points).max(axis=1, keepdims=True, initial=1e-300)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _to_cells(grid: Grid):
    """Each vector in its home cell, and in those visited cells that come after it: a pair need not meet twice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                home, rows, cells = grid.visits(_units(part.column("vector")))
                later = cells > home[rows]
                rows = np.concatenate([np.arange(len(home)), rows[later]])
                taken = part.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([home, cells[later]])), pa.array(np.arange(len(rows)) < len(home)), *taken.columns],
                    names=["cell", "home", *taken.schema.names],
                )

    return run


class _Cell:
    """Vectors stored in one part of a cell, with the weight of the others that each is linked to."""

    def __init__(self, rows: pa.Table, cosine: float) -> None:
        self.cosine = cosine
        self.nodes, self.copies = (rows.column(name).to_numpy() for name in ("node", "copies"))
        self.units = _units(rows.column("vector").combine_chunks())
        near = self.units @ self.units.T >= cosine
        np.fill_diagonal(near, False)
        self.links = near @ self.copies
        self.group = linked_groups(len(near), lambda i, rest: near[i, rest])

    def visited(self, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Node, weight of its links and a linked node, for visitors; once for each group of stored vectors."""
        near = _units(rows.column("vector")) @ self.units.T >= self.cosine
        self.links += rows.column("copies").to_numpy() @ near
        visitor, stored = np.nonzero(near)
        pairs = np.unique(visitor * len(self.nodes) + self.group[stored])
        visitor, group = np.divmod(pairs, len(self.nodes))
        first = np.diff(visitor, prepend=-1) != 0
        return rows.column("node").to_numpy()[visitor], (near @ self.copies)[visitor] * first, self.nodes[group]

    def stored(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        linked = np.flatnonzero(self.links)
        return self.nodes[linked], self.links[linked], self.nodes[self.group[linked]]


def _compare(cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by part, stored vectors first; visitors are compared as they pass."""
        part: int | None = None
        stored: list[pa.RecordBatch] = []
        cell: _Cell | None = None

        def rows(columns: tuple[np.ndarray, ...]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["node", "links", "other"])

        for batch in batches:
            keys = batch.column("part").to_numpy() * 2 + ~batch.column("home").to_numpy(zero_copy_only=False)
            bounds = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), batch.num_rows]
            for start, end in zip(bounds, bounds[1:]):
                if start == end:
                    continue
                if batch.column("part")[start].as_py() != part:
                    if stored:
                        yield rows((cell or _Cell(pa.Table.from_batches(stored), cosine)).stored())
                    part, stored, cell = batch.column("part")[start].as_py(), [], None
                if batch.column("home")[start].as_py():
                    stored.append(batch.slice(start, end - start))
                    continue
                if not stored:
                    continue
                cell = cell or _Cell(pa.Table.from_batches(stored), cosine)
                for at in range(start, end, 1000):
                    yield rows(cell.visited(batch.slice(at, min(1000, end - at))))
        if stored:
            yield rows((cell or _Cell(pa.Table.from_batches(stored), cosine)).stored())

    return run


def duplicate_vectors(vectors: DataFrame, cosine: float = 0.98, recall: float = 0.999) -> DataFrame:
    """Near-duplicate components of ``vectors(vec_id, embedding, label)``; other columns are left out.

    Two vectors are linked where their labels are equal and not null and their cosine, in double precision, is at least
    ``cosine``, which must be positive. Returns for each row ``vec_id``, ``n_links`` (other rows linked to it),
    ``component_id`` (the smallest vec_id reachable by links, itself included) and ``kept`` (whether it is that itself).
    Vectors that are null, zero, of another length than most, or hold null or non-finite components are linked with
    nothing. Every row counts, also where ids or whole rows repeat.

    ``recall`` is the share of links at the threshold that the index finds at least; closer pairs are found more surely.
    A link found is always right. Equal vectors are compared once; the work for a group of different vectors that are
    all linked grows with its links, which are counted but never written out.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select("vec_id", "label", F.col("embedding").alias("vector")).withColumns({
        "low": F.xxhash64("label", "vector"), "high": F.xxhash64("vector", "label"),
    })
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    sizes = usable.groupBy(F.size("vector").alias("length"), "label").count()
    common = sizes.groupBy("length").agg(F.sum("count").alias("rows"), F.max("count").alias("largest"))
    common = common.orderBy(F.desc("rows"), "length").first()
    alone = rows.select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
    )
    if common is None:
        return alone
    classes = written(
        usable.where(F.size("vector") == common["length"])
        .groupBy("low", "high")
        .agg(
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first(F.xxhash64("label")).alias("label"),
            F.first("vector").alias("vector"),
        )
        .withColumn("node", F.monotonically_increasing_id()),
        "vector-classes",
    )
    sample = _units(classes.orderBy("low", "high").limit(SAMPLE).select("vector").toArrow().column("vector").combine_chunks())
    size = max(1, min(CODEWORDS, math.isqrt(common["largest"] // CELL_SIZE)))
    grid = Grid(sample, size, math.sqrt(2 - 2 * cosine), recall)
    vector = f"vector {classes.schema['vector'].dataType.simpleString()}"
    cells = written(
        classes.select("label", "node", "copies", "vector")
        .mapInArrow(_to_cells(grid), f"cell long, home boolean, label long, node long, copies long, {vector}")
        .select(F.xxhash64("label", "cell").alias("cell"), "home", "node", "copies", "vector"),
        "vector-cells",
    )
    # A stored vector goes to its own part and, as a visitor, to the parts before it; a visitor goes to all parts.
    parts = cells.where("home").groupBy("cell").agg(F.ceil(F.count("*") / PART).alias("parts"))
    own = F.when(F.col("home"), F.pmod(F.xxhash64("node"), "parts")).otherwise(F.col("parts") - 1)
    dealt = (
        cells.join(parts, "cell")
        .withColumn("own", own)
        .withColumn("to", F.explode(F.sequence(F.lit(0).cast("long"), "own")))
        .select(
            F.xxhash64("cell", "to").alias("part"), (F.col("home") & (F.col("to") == F.col("own"))).alias("home"),
            "node", "copies", "vector",
        )
    )
    found = written(
        dealt.repartition("part").sortWithinPartitions("part", F.desc("home"))
        .mapInArrow(_compare(cosine), "node long, links long, other long"),
        "vector-links",
    )
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")), "vector-components")
    known = classes.join(links, "node", "left").join(components, "node", "left").select(
        "low", "high", "first_id", F.coalesce("component", "node").alias("component"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
    firsts = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = written(known.join(firsts, "component").select("low", "high", "n_links", "component_id"), "vector-components")
    counted = F.col("n_links").isNotNull()
    component = F.when(counted, F.col("component_id")).otherwise(F.col("vec_id"))
    return rows.select("vec_id", "low", "high").join(known, ["low", "high"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component and number of links of every embedding."""
    return duplicate_vectors(read_table(spark, data_dir, "embeddings"))
