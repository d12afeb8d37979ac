"""Vector and text search against scoring everything."""

import math
import random
from collections import Counter

import numpy as np

from strata.llm import nearest_vectors as nearest_vectors_module
from strata.llm.nearest_vectors import nearest_vectors
from strata.llm.text_search import build_index, search

VECTORS = "vec_id long, embedding array<float>, score string"


def test_recall_of_vector_search(spark):
    random = np.random.default_rng(3)
    points = (random.normal(size=(40, 16))[random.integers(0, 40, 3000)] + 0.4 * random.normal(size=(3000, 16))).astype(np.float32)
    points[1000:1600] = points[0]  # one vector stands for a fifth of all
    rows = [(i, p.tolist(), "clash") for i, p in enumerate(points)]
    rows += [(5000, None, None), (5100, [0.0] * 16, None), (5200, [math.nan] * 16, None), (5300, [1.0, None] * 8, None), (5400, [1.0], None)]
    frame = spark.createDataFrame(rows, VECTORS)
    found = nearest_vectors(frame, frame.where("vec_id % 100 = 0")).collect()
    near = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        near.setdefault(r.query_id, []).append((r.score, r.vec_id))
    exact = points.astype(np.float64)
    hits = 0
    for query in range(0, 3000, 100):
        away = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        away[query] = np.inf
        best = [int(i) for i in np.lexsort((np.arange(3000), away))[:10]]
        hits += len({i for _, i in near[query]} & set(best))
        assert len(near[query]) == 10 and near[query] == sorted(near[query])
        assert all(score == away[i] for score, i in near[query])
    assert set(near) == set(range(0, 3000, 100))
    assert hits >= 0.95 * 300
    assert [i for _, i in near[0]] == list(range(1000, 1010))


def test_recall_holds_with_many_lists(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors_module, "LIST_SIZE", 8)
    points = np.random.default_rng(5).normal(size=(8000, 24))  # no clusters: all about equally far apart
    frame = spark.createDataFrame([(i, p.tolist(), None) for i, p in enumerate(points)], VECTORS)
    near = {}
    for r in nearest_vectors(frame, frame.where("vec_id % 100 = 0")).collect():
        near.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for query in range(0, 8000, 100):
        away = ((points - points[query]) ** 2).sum(axis=1)
        away[query] = np.inf
        hits += len(near[query] & set(np.argsort(away)[:10].tolist()))
    assert hits >= 0.95 * 800


def test_recall_holds_for_vectors_in_small_groups(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors_module, "LIST_SIZE", 8)
    random = np.random.default_rng(5)
    points = np.repeat(random.normal(size=(1600, 2)), 5, axis=0) + 1e-4 * random.normal(size=(8000, 2))
    frame = spark.createDataFrame([(i, p.tolist(), None) for i, p in enumerate(points)], VECTORS)
    exact = points.astype(np.float32).astype(np.float64)
    near = {}
    for r in nearest_vectors(frame, frame.where("vec_id % 100 = 0")).collect():
        near.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for query in range(0, 8000, 100):
        away = ((exact - exact[query]) ** 2).sum(axis=1)
        away[query] = np.inf
        hits += len(near[query] & set(np.argsort(away)[:10].tolist()))
    assert hits >= 0.95 * 800


def test_a_walk_reaches_centroids_in_separate_groups():
    random = np.random.default_rng(2)
    vectors = random.normal(size=(100, 32))[random.integers(0, 100, 16_000)] + 0.05 * random.normal(size=(16_000, 32))
    centroids = nearest_vectors_module.Centroids.fit(vectors, 2000)
    _, away = centroids.nearest(vectors[::40], 4)
    least = nearest_vectors_module._squares(vectors[::40], centroids.points).min(axis=1)
    assert np.mean(away[:, 0] ** 2 <= least + 1e-9) >= 0.95


def test_vector_search_in_small_tables(spark):
    frame = spark.createDataFrame([(1, [1.0, 0.0], None), (2, [0.0, 1.0], None), (2, [0.0, 1.0], None)], VECTORS)
    assert [tuple(r)[:3] for r in nearest_vectors(frame, frame.where("vec_id = 1")).collect()] == [(1, 1, 2)]
    assert nearest_vectors(frame.limit(0), frame).count() == 0


def test_copies_of_a_vector_take_one_place(spark):
    rows = [(1, [1.0, 0.0], None)] + [(2, [1.0, 0.1], None)] * 15 + [(i, [1.0, i / 10], None) for i in range(3, 14)]
    frame = spark.createDataFrame(rows, VECTORS)
    found = nearest_vectors(frame, frame.where("vec_id = 1")).orderBy("rank").collect()
    assert [r.vec_id for r in found] == list(range(2, 12))


def test_text_search_equals_scoring_every_document(spark):
    random.seed(6)
    words = [f"t{int(random.paretovariate(0.7))}" for _ in range(60_000)]
    texts = [" ".join(random.choices(words, k=random.randint(1, 80))) for _ in range(1500)]
    rows = [(i, text, "clash") for i, text in enumerate(texts)] + [(8000, None, None), (8001, "", None), (None, texts[0], None), (3000, texts[3], None)]
    index = build_index(spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3))
    queries = [(n, " ".join(random.choices(words, k=12))) for n in range(8)] + [(20, None), (21, "nowhere"), (None, "t1"), (22, texts[3])]
    found = {}
    for r in search(index, spark.createDataFrame(queries, "query_id long, text string")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((round(r.score, 9), r.doc_id))
    bags = [(i, Counter((text or "").split())) for i, text, _ in rows]
    mean = sum(sum(bag.values()) for _, bag in bags) / len(bags)
    frequency = Counter(word for _, bag in bags for word in bag)
    for query, text in queries:
        best = []
        for i, bag in bags:
            score = sum(
                n * math.log(1 + (len(bags) - frequency[w] + 0.5) / (frequency[w] + 0.5)) * 2.2 * bag[w]
                / (bag[w] + 1.2 * (0.25 + 0.75 * sum(bag.values()) / mean))
                for w, n in Counter((text or "").split()).items() if bag[w]
            )
            if score:
                best.append((-round(score, 9), i is None, i))
        expected = [(-score, i) for score, _, i in sorted(best)[:10]]
        assert found.get(query, []) == (expected if query is not None else [])


def test_text_search_in_an_empty_table(spark):
    index = build_index(spark.createDataFrame([], "doc_id long, text string"))
    assert search(index, spark.createDataFrame([(1, "a")], "query_id long, text string")).count() == 0
