"""Approximate nearest neighbours with balanced posting lists.

A bounded sample is halved again and again along its widest direction into clusters of equal size, whose centroids are
searched through an in-memory neighbour graph. Every vector goes to the list of its nearest centroid, and vectors near
a border also to the lists beyond it. A query reads the lists of the nearest centroids, a fixed share of all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import written
from strata.session import read_table, ship_package

#: Vectors that the clusters are fitted on, at most; all vectors are indexed.
SAMPLE = 20_000
#: Vectors of one list, about, until the sample allows no more lists.
LIST_SIZE = 200
#: A query reads this share of the lists, and ``LEAST_READ`` where that is more. Vectors that are all about equally far apart
#: need it: a fixed number of lists finds ever fewer of the nearest as the table grows. So do vectors in small groups: where a
#: group holds fewer than the wanted neighbours, the others are much farther away than the nearest centroid.
READ_SHARE, LEAST_READ = 0.2, 48
#: Lists beyond these sizes are searched in parts.
PART_VECTORS, PART_QUERIES = 20_000, 2_000


@dataclass
class Centroids:
    """Cluster centres with a graph that links each to its nearest ones."""

    points: np.ndarray
    graph: np.ndarray
    entries: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, clusters: int, links: int = 16) -> Centroids:
        """Halve the sample at the median of its widest direction until there are ``clusters`` parts."""
        parts = [np.unique(sample, axis=0)]
        while len(parts) < clusters and max(map(len, parts)) > 1:
            parts.sort(key=len)
            part = parts.pop()
            centred = part - part.mean(axis=0)
            axis = centred[np.argmax((centred**2).sum(axis=1))]
            for _ in range(5):
                axis = centred.T @ (centred @ axis)
                axis /= max(np.linalg.norm(axis), 1e-300)
            order = np.argsort(centred @ axis, kind="stable")
            parts += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
        points = np.array([part.mean(axis=0) for part in parts])
        n = len(points)
        away = ((points[:, None] - points[None]) ** 2).sum(axis=2) if n <= 1000 else _squares(points, points)
        graph = np.argsort(away, axis=1, kind="stable")[:, : min(links, n)]
        return cls(points, graph, _spread_out(points, 512))

    def nearest(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``width`` near centroids of each vector, nearest first, with distances: a walk along the graph.

        A walk starts at the nearest entries. All vectors walk together; each step looks at the neighbours of the best
        found so far, until none is better. Where one step would look at as many centroids as there are, all are compared
        instead.
        """
        width = min(width, len(self.points))
        if width * self.graph.shape[1] >= len(self.points):
            away = _squares(vectors, self.points)
            order = np.argsort(away, axis=1, kind="stable")[:, :width]
            return order, np.sqrt(np.take_along_axis(away, order, axis=1))
        beam = max(width, 8)
        found = self.entries[np.argsort(_squares(vectors, self.points[self.entries]), axis=1, kind="stable")[:, :beam]]
        best = None
        while True:
            found = np.sort(found, axis=1)
            away = ((self.points[found] - vectors[:, None]) ** 2).sum(axis=2)
            away[:, 1:][found[:, 1:] == found[:, :-1]] = np.inf
            order = np.argsort(away, axis=1, kind="stable")[:, :beam]
            now = np.take_along_axis(found, order, axis=1)
            if best is not None and np.array_equal(now, best):
                return now[:, :width], np.sqrt(np.take_along_axis(away, order[:, :width], axis=1))
            best = now
            found = np.concatenate([now, self.graph[now].reshape(len(now), -1)], axis=1)


def _spread_out(points: np.ndarray, most: int) -> np.ndarray:
    """Places of up to ``most`` points, each the farthest from those before it, so that every separate group has one."""
    chosen, away = [0], ((points - points[0]) ** 2).sum(axis=1)
    while len(chosen) < most and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
    return np.array(chosen)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _to_lists(centroids: Centroids, ratio: float, most: int):
    """Rows of (id, vector) with each of its ``most`` nearest lists that is at most ``ratio`` times as far as the nearest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                lists, away = centroids.nearest(_matrix(part.column("vector")), most)
                near = True if ratio == math.inf else away <= ratio * away[:, :1] + 1e-12
                rows, places = np.nonzero(near & np.isfinite(away))
                taken = part.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lists[rows, places].astype(np.int32)), taken.column("id"), taken.column("vector")],
                    names=["list", "id", "vector"],
                )

    return run


def _compare(neighbours: int):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        """The nearest vectors of a part for each of its queries, by exact distance and then by id."""
        out: list[tuple[np.ndarray, ...]] = []
        if queries.num_rows and vectors.num_rows:
            points = _matrix(vectors.column("vector").combine_chunks())
            ids = vectors.column("id").to_numpy()
            order = np.argsort(ids, kind="stable")
            points = points[order]
            ids, starts = np.unique(ids[order], return_index=True)
            for query, at in zip(queries.column("id").to_pylist(), _matrix(queries.column("vector").combine_chunks())):
                # Repeated ids count once, at their nearest, so that copies take no other neighbour's place.
                away = np.minimum.reduceat(np.sqrt(((points - at) ** 2).sum(axis=1)), starts)
                away[ids == query] = np.inf
                if len(away) > neighbours:
                    limit = np.partition(away, neighbours - 1)[neighbours - 1]
                    near = np.flatnonzero(away <= limit)
                else:
                    near = np.arange(len(away))
                near = near[np.isfinite(away[near])]
                near = near[np.lexsort((ids[near], away[near]))][:neighbours]
                out.append((np.full(len(near), query), ids[near], away[near]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return run


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, neighbours: int = 10, spread: float = 1.1, share: float = READ_SHARE
) -> DataFrame:
    """The nearest ``vectors(vec_id, embedding)`` of each of the ``queries``, which have the same columns.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance in double precision; ties go
    to the smaller vec_id. A query's own vec_id is no neighbour. Vectors that are null, zero, of another length than
    most, or hold null or non-finite components take no part, nor do rows without an id; repeated ids count once.
    ``spread`` is how much farther than the nearest centroid the other lists of a vector may be, ``share`` the part of all
    lists that a query reads, if that is more than ``LEAST_READ``.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def usable(rows: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        rows = rows.select(F.col("vec_id").cast("long").alias("id"), vector.alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))

    points = usable(vectors)
    common = points.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    same = F.size("vector") == common["length"]
    sample = points.where(same).orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()
    sample = _matrix(sample.column("vector").combine_chunks())
    clusters = max(1, min(common["count"] // LIST_SIZE, len(sample) // 8))
    centroids = Centroids.fit(sample, clusters)
    lists = max(LEAST_READ, math.ceil(share * len(centroids.points)))
    schema = "list int, id long, vector array<double>"
    postings = written(points.where(same).mapInArrow(_to_lists(centroids, spread, 4), schema), "vector-lists")
    asked = written(usable(queries).where(same).mapInArrow(_to_lists(centroids, math.inf, lists), schema), "vector-queries")

    def parts(rows: DataFrame, size: int, name: str) -> DataFrame:
        return rows.groupBy("list").agg(F.ceil(F.count("*") / size).cast("int").alias(name))

    sizes = parts(postings, PART_VECTORS, "vector_parts").join(parts(asked, PART_QUERIES, "query_parts"), "list")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one part of its own kind and in all of the other kind."""
        rows = rows.join(F.broadcast(sizes), "list")  # a row per centroid, of which the sample bounds the number
        return rows.withColumn(own, F.pmod(F.xxhash64("id"), F.col(own))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - F.lit(1).cast("long")))
        )

    keys = ["list", "vector_parts", "query_parts"]
    found = (
        dealt(asked, "query_parts", "vector_parts")
        .groupBy(*keys)
        .cogroup(dealt(postings, "vector_parts", "query_parts").groupBy(*keys))
        .applyInArrow(_compare(neighbours), "query_id long, vec_id long, score double")
    )
    ranked = (
        found.groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .groupBy("query_id")
        .agg(F.slice(F.sort_array(F.collect_list(F.struct("score", "vec_id"))), 1, neighbours).alias("near"))
    )
    return ranked.select("query_id", F.posexplode("near").alias("place", "n")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "n.vec_id", "n.score"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest embeddings of every hundredth one, out of all."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
