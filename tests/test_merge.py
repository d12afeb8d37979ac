"""Merges on made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.operators.merge import AmbiguousMergeError, merge_update, upsert


def test_two_source_rows_for_one_target_row_fail(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "id string, amount int")
    source = spark.createDataFrame([("a", 5), ("a", 6)], "id string, amount int")
    with pytest.raises(AmbiguousMergeError):
        merge_update(target, source, ["id"], F.col("s.amount") > 0, ["amount"])
    with pytest.raises(AmbiguousMergeError):
        upsert(target, source, ["id"], ["amount"])


def test_upsert_updates_named_columns_and_inserts_the_rest(spark):
    target = spark.createDataFrame([("a", 1, "old"), ("b", 2, "old")], "id string, amount int, note string")
    source = spark.createDataFrame([("a", 5, "new"), ("c", 7, "new")], "id string, amount int, note string")
    rows = sorted(tuple(r) for r in upsert(target, source, ["id"], ["amount"]).collect())
    assert rows == [("a", 5, "old"), ("b", 2, "old"), ("c", 7, "new")]
