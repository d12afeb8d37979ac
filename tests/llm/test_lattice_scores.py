"""Lattice scores: sums over all segmentations, counts and base scores recomputed in Python."""

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm.lattice_scores import Lattice, score_documents


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_probability_sums_over_all_segmentations(path):
    with open(path, "rb") as file:
        lattice = Lattice(file.read(), np.zeros(32_000))

    def total(text):
        if not text:
            return 1.0
        return sum(math.exp(lattice.weights[text[:n]]) * total(text[n:]) for n in range(1, len(text) + 1) if text[:n] in lattice.weights)

    for word in ("the", "mother", "untied", "a"):
        assert lattice.log_probability(word) == pytest.approx(math.log(total("▁" + word)))
    assert math.isfinite(lattice.log_probability("\U0001f9ff" * 50))


def test_counts_and_base_scores(spark, path):
    rows = [
        (1, "The cat the dog", "x"), (2, "a cat\tsat", None), (2, "a cat\tsat", None), (3, None, None), (4, "", None),
        (10, "the unseenword É", None), (11, None, None), (None, "cat", None), (5, "long " * 100_000, None),
    ]
    frame = spark.createDataFrame(rows, "doc_id long, text string, score string")
    found = score_documents(frame, F.col("doc_id") >= 10, path).collect()
    tokens = [(i, (text or "").lower().split() + ["<end>"]) for i, text, _ in rows]
    counts = Counter(w for i, words in tokens if i is None or i < 10 for w in words)
    n, v = sum(counts.values()), len(counts)
    expected = sorted(
        (i or 0, len(words), sum(counts[w] > 0 for w in words), n, round(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words), 3))
        for i, words in tokens
    )
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3)) for r in found) == expected
    assert all(r.score < 0 for r in found)


def test_empty_table(spark, path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert score_documents(empty, F.lit(False), path).count() == 0
