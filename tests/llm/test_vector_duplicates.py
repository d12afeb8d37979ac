"""Near-duplicate embeddings against a comparison of all pairs, on made-up vectors."""

import math

import numpy as np
import pytest

from strata.llm import vector_duplicates as module
from strata.llm.vector_duplicates import duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, component_id string, n_links string"


def _expected(rows, cosine=0.98):
    usable = {}
    for place, (_, vector, label, *_) in enumerate(rows):
        if label is not None and vector and len(vector) == 16 and None not in vector:
            point = np.array(vector, dtype=np.float32).astype(np.float64)
            if np.isfinite(point).all() and point.any():
                usable[place] = point / np.linalg.norm(point)
    links = {place: set() for place in range(len(rows))}
    for a in usable:
        for b in usable:
            if a != b and rows[a][2] == rows[b][2] and usable[a] @ usable[b] >= cosine:
                links[a].add(b)
    out = []
    for place, row in enumerate(rows):
        seen, todo = {place}, [place]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out.append((row[0], len(links[place]), min(rows[i][0] for i in seen)))
    return sorted(out)


@pytest.mark.parametrize("cell, part", [(500, 2000), (20, 7)])
def test_links_and_components_equal_those_of_all_pairs(spark, monkeypatch, cell, part):
    monkeypatch.setattr(module, "CELL_SIZE", cell)
    monkeypatch.setattr(module, "PART", part)
    random = np.random.default_rng(2)
    rows = []
    for group in range(150):
        centre = random.normal(size=16)
        for _ in range(random.choice([1, 1, 2, 4, 60 if group < 3 else 1])):
            noise = random.normal(size=16) * random.choice([0.02, 0.08, 0.12])
            rows.append((len(rows) * 3, (random.uniform(0.1, 9) * (centre + noise)).tolist(), int(random.integers(0, 3)) if group % 9 == 0 else 1, None, None))
    rows += [(i, rows[5][1], 1, "clash", "clash") for i in range(1000, 1012)]  # one vector many times
    rows += [rows[5], (2000, None, 1, None, None), (2001, [0.0] * 16, 1, None, None), (2002, [math.nan] * 16, 1, None, None)]
    rows += [(2003, [1.0, None] * 8, 1, None, None), (2004, rows[5][1], None, None, None), (2005, [1.0], 1, None, None), (2006, [1.0], 1, None, None)]
    found = duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == _expected(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_empty_tables_and_unusable_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert duplicate_vectors(empty).count() == 0
    found = duplicate_vectors(spark.createDataFrame([(None, None, 1, None, None), (4, [], 1, None, None)], SCHEMA)).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in found) == [(0, 0, 0, True), (4, 0, 4, True)]
