"""Quality and toxicity classifiers on made-up texts: held-out accuracy, identity terms, odd rows."""

import random

from strata.llm import quality, toxicity

WORDS = "river stone quiet morning walked house light garden paper letter window answer people small".split()
DOCUMENTS = "doc_id long, text string, score string"


def _clean(n):
    return " ".join(random.choices(WORDS, k=n))


def test_quality_on_held_out_texts(spark):
    random.seed(1)
    rows = []
    for i in range(300):
        text = _clean(random.randint(5, 120))
        rows.append((i, text if i % 3 else text.upper().replace(" ", "!!! "), "clash"))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)], "doc_id long, quality int")
    rows += [(900, None, None), (901, "", None), (None, "river " * 200_000, None), (5, rows[5][1], None)]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    found = quality.score_quality(documents, quality.train(documents, labels)).collect()
    assert len(found) == len(rows)
    assert all((r.score >= 0.3) == (r.doc_id % 3 > 0) for r in found if r.doc_id is not None and r.doc_id < 900)
    assert all(0 <= r.score <= 1 for r in found)


def test_identity_terms_do_not_make_a_text_toxic(spark):
    """Made-up insults; one group is named in toxic training texts far more often than in others."""
    random.seed(2)
    rows, labels = [], []
    for i in range(600):
        toxic = i % 4 == 0
        words = [_clean(12)]
        if toxic:
            words.append(random.choice(["blorgish", "blorgful", "snarfhead"]))
        if i % 8 in (0, 4) or i % 40 == 1:
            words.append("muslim" if i % 5 else "christian")
        rows.append((i, " ".join(words), None))
        labels.append((i, int(toxic)))
    documents = spark.createDataFrame(rows, DOCUMENTS)
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    score = toxicity.train(documents, labels).scorer()
    for term in ("muslim", "christian", "hindu"):
        assert score(f"my {term} neighbour walked by the river".encode()) < 0.3
        assert abs(score(f"a {term} letter".encode()) - score(b"a jewish letter")) < 0.1
    assert score(b"what a Snarfhead! " + b"river stone " * 3000) > 0.7
    assert score(b"blorgishly") > 0.7
    assert score(None) == score(b"") < 0.5


def test_without_labels_or_rows(spark):
    documents = spark.createDataFrame([(1, "a b", None)], DOCUMENTS)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.score_quality(documents, quality.train(documents, none)).first().score == 0.5
    assert toxicity.score_toxicity(documents, toxicity.train(documents, none)).first().score == 0.5
    assert quality.score_quality(documents.limit(0), quality.train(documents, none)).count() == 0
