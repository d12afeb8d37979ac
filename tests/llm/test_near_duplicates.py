"""Near duplicates against a comparison of all pairs, on made-up texts."""

import random

from corpus_pipeline import drop_near_duplicates
from strata.llm import near_duplicates as near_duplicates_module
from strata.llm.near_duplicates import deduplicated, near_duplicates

SCHEMA = "doc_id long, text string, source string, component_id string"


def _shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _texts():
    random.seed(4)
    vocabulary = [f"w{i}" for i in range(3000)]
    rows = []
    for group in range(12):
        base = random.choices(vocabulary, k=random.choice([6, 40, 300, 2500]))
        for _ in range(random.choice([1, 2, 9])):
            words = list(base)
            for _ in range(random.randint(0, max(1, len(words) // 45))):
                words[random.randrange(len(words))] = random.choice(vocabulary)
            rows.append(" ".join(words))
    rows += ["only three words", "ONLY three\twords", "other three words", "", None, "  \n ", "", None]
    return rows


def test_components_equal_those_of_all_pairs(spark):
    texts = _texts()
    rows = [(i * 3 + 1, text, None, "clash") for i, text in enumerate(texts)]
    found = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    sets = {i: _shingles(text.lower() if text else text) for i, text, _, _ in rows}
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 85 * len(sets[a] | sets[b]) and component[b] > component[a]:
                    component[b], changed = component[a], True
    assert {i: r.component_id for i, r in found.items()} == component
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_one_row_of_each_group_stays_whole(spark):
    text = "one two three four five six seven"
    rows = [(5, text, "a", "x"), (5, text, "a", "x"), (9, text.upper(), "b", "y"), (7, None, None, None), (None, "a b", "c", "z")]
    kept = deduplicated(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(kept, key=str) == sorted(
        spark.createDataFrame([rows[0], rows[3], rows[4]], SCHEMA).collect(), key=str
    )


def test_pipeline_drops_copies_from_80_percent_on(spark):
    rows = []
    for n in range(40):
        words = [f"w{n}x{i}" for i in range(204)]
        rows.append((2 * n, " ".join(words), "a", None))
        words[50] = words[100] = words[150] = words[180] = "other"  # 180 of 220 shingles stay common: 82 percent
        rows.append((2 * n + 1, " ".join(words), "a", None))
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted(r.doc_id for r in kept) == list(range(0, 80, 2))


def test_texts_in_different_parts_of_a_large_node_are_compared(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates_module, "SMALL_NODE", 1)
    monkeypatch.setattr(near_duplicates_module, "LARGE_NODE", 1)
    rows = []
    for n in range(40):
        text = " ".join(f"w{n}x{i}" for i in range(2000))
        rows += [(2 * n, text, None, None), (2 * n + 1, text + " more", None, None)]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA), recall=0.5)  # a single tree
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i - i % 2 for i in range(80)}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
