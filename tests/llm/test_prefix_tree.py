"""Prefix tree against one built in plain Python; the chat turns are made up for the test."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from strata.llm import prefix_tree as module
from strata.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def _expected(conversations):
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    found = []
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = ",".join(map(str, sorted(c for c in own if len(conversations[c]) == len(node))))
        parents = {n[:-1] for n in members if n}
        found.append((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
            sum(len(n) == len(node) + 1 for n in below), sum(n not in parents for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(found, key=str)


@pytest.mark.parametrize("proven", ["true", "high % 3 = 0", "false"])
def test_equals_a_tree_built_from_all_prefixes(spark, monkeypatch, proven):
    exact = module.screened  # a sketch that is too small proves less, and the result is the same
    monkeypatch.setattr(module, "screened", lambda prefixes: exact(prefixes).withColumn("single", F.expr(f"single and {proven}")))
    random.seed(6)
    texts = ["hello", "è vero", "", "no"]
    conversations = {i * 2: [(random.choice("ua"), random.choice(texts)) for _ in range(random.randint(0, 5))] for i in range(120)}
    conversations |= {300 + i: [("u", "same"), ("a", "long")] * 9 + [("u", str(i % 4))] * (i % 3) for i in range(20)}
    rows = [(c, None if not n else n, r, t, "clash") for c, turns in conversations.items() for n, (r, t) in enumerate(turns)]
    rows = [(c, n, r, t or None, x) for c, n, r, t, x in rows] + [(None, 1, "u", "without id", None)]
    random.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_tree(spark.createDataFrame(rows, SCHEMA), ids).collect()
    assert sorted(map(tuple, found), key=str) == _expected(conversations)


def test_no_conversations_and_one(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
    found = prefix_tree(spark.createDataFrame([(7, 1, "user", "x" * 300_000, None), (7, 1, "user", "x" * 300_000, None)], SCHEMA))
    assert sorted((r.depth, r.n_convs, r.n_leaves, r.saved_tokens) for r in found.collect()) == [(0, 1, 1, 0), (1, 1, 1, 0), (2, 1, 1, 0)]
