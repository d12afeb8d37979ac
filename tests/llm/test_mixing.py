"""Source mix: targets by hand, takes near them, reruns, odd rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.llm.mixing import fair_queue, mixed

SCHEMA = "doc_id long, text string, source string, size string"


def _documents(spark):
    rows = [(i, "w " * 10, "a", "clash") for i in range(300)]  # 3000 words, weight 1
    rows += [(1000 + i, "w\tw " * 5, "b", None) for i in range(20)]  # 200 words, weight 2: stops at 600
    rows += [(2000 + i, "w " * 10, None, None) for i in range(100)]  # 1000 words, weight 3: gets the rest up to 3000
    rows += [(5000, None, "a", None), (5001, "", None, None), (None, "x y", "b", None), (7, "w " * 10, "a", "clash")]
    return spark.createDataFrame(rows, SCHEMA)


def test_targets_and_takes(spark):
    queue, level = fair_queue(_documents(spark))
    targets = {r.source: r.target for r in queue.select("source", "target").distinct().collect()}
    total = 3010 + 202 + 1000
    assert targets["b"] == 606
    assert targets["a"] == pytest.approx((total - 606) / 4)
    assert targets[None] == pytest.approx((total - 606) * 3 / 4)
    assert level == pytest.approx((total - 606) / 4)
    taken = Counter()
    for row in mixed(_documents(spark)).collect():
        taken[row.source] += len((row.text or "").split())
    assert all(abs(taken[s] - targets[s]) <= 10 for s in targets)


def test_reruns_agree_and_no_document_comes_more_than_three_times(spark):
    first, second = (mixed(_documents(spark)).collect() for _ in range(2))
    assert first == second
    times = Counter(r.doc_id for r in first)
    assert times.pop(7, 0) <= 6  # stands twice in the table
    assert max(times.values()) == 3
    assert times[5000] == times[5001] == 1


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mixed(empty).count() == 0
    assert mixed(_documents(spark).where(F.col("doc_id") == 5000)).count() == 1
