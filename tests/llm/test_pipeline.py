"""All stages of the corpus pipeline on made-up documents with odd rows and a clashing column."""

import random

import corpus_pipeline


def test_all_stages_keep_clean_documents_and_their_columns(spark, scratch):
    random.seed(2)
    good, bad = [f"plain{i}" for i in range(300)], [f"junk{i}" for i in range(20)]
    rows, labels = [], []
    for i in range(240):
        kind = "bad" if i % 4 == 1 else "toxic" if i % 4 == 2 else "good"
        words = random.choices(bad if kind == "bad" else good, k=60) + ["vile", "scum"] * (kind == "toxic")
        random.shuffle(words)
        rows.append((i, " ".join(words), "en", f"s{i % 2}", 1, 100.0 + i))
        labels.append((i, int(kind != "bad"), int(kind == "toxic")))
    rows += [(500, rows[0][1], "en", "s0", 1, 600.0), (501, None, None, None, None, None), (502, "", None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.written(stage(spark, docs, scratch), name.replace(" ", "-"))
        kept.append({r.doc_id: r.score for r in docs.collect()})
    clean = {i for i in range(240) if i % 4 in (0, 3)}
    assert clean <= set(kept[0]) and not any(i % 4 == 1 for i in kept[0] if i < 240)
    assert clean <= set(kept[1]) and not any(i % 4 == 2 for i in kept[1] if i < 240)
    assert clean <= set(kept[2]) and 500 not in kept[2]
    assert all(score == 100.0 + i for i, score in kept[2].items() if i < 240)
    mixed = corpus_pipeline.mix_sources(spark, docs, scratch)
    assert mixed.columns == docs.columns
    assert corpus_pipeline.encode_tokens(spark, mixed, scratch).where("n_tokens > 0").count() > 0
