"""Mixing sources to target weights by weighted fair queueing.

Every source queues its documents in a shuffled order. A document's virtual finish time is the number of words its
source has sent up to and including it, divided by the source's weight. Serving documents in the order of that time,
until the total budget is used up, gives every source its share; a source that has sent everything three times drops
out and the others go on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import ROW_HASH, one_row_per_hash, row_hash, word_count, written
from strata.session import read_table

#: Documents that one task queues at a time, about.
QUEUE_PART = 10_000


def source_targets(sizes: DataFrame, weights: Sequence[int], repeats: int) -> tuple[DataFrame, float]:
    """Word target per source, and the virtual time at which the sources together have sent the total budget.

    ``sizes(source, size)``. The budget is the sum of all sizes. A target stops at ``repeats`` times the size of its
    source, and what is above is shared out again by weight until none is above.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    cycle = F.array(*[F.lit(w) for w in weights])
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(order))
        .withColumn("weight", F.element_at(cycle, (F.col("source_no") - 1) % len(weights) + 1).cast("double"))
    )
    sources = written(sources, "mixing-sources")
    limit = F.col("source_size") * repeats
    level = 0.0
    while True:
        full = F.col("weight") * level > limit
        left = sources.agg(
            F.sum("source_size").alias("budget"),
            F.coalesce(F.sum(F.when(full, limit)), F.lit(0)).alias("used"),
            F.sum(F.when(~full, F.col("weight"))).alias("weight"),
        ).first()
        if not left["weight"] or not left["budget"]:
            break
        risen = (left["budget"] - left["used"]) / left["weight"]
        if risen <= level:
            break
        level = risen
    target = F.least(F.col("weight") * level, limit.cast("double"))
    return sources.withColumn("target", target), level


def fair_queue(
    documents: DataFrame, weights: Sequence[int] = (1, 2, 3), repeats: int = 3, seed: int = 7
) -> tuple[DataFrame, float]:
    """Queue ``documents(doc_id, text, source)``; returns one row per document and the virtual time of the budget.

    Sources in code point order, null last, take the ``weights`` in turn. Columns: ``doc_id``, ``source``,
    ``row_hash`` (of id and text), ``size`` (words; null and empty texts have none), ``source_size``, ``target``,
    ``weight`` and ``sent``, the words its source has sent once this document is through for the first time. The order
    within a source depends on the ids, texts and ``seed`` alone, so reruns agree. Repeated rows queue separately.
    """
    queued = written(
        documents.select(
            "doc_id",
            "source",
            word_count(F.col("text")).alias("size"),
            row_hash().alias("row_hash"),
        ).withColumn("ticket", F.xxhash64("row_hash", F.lit(seed))),
        "mixing-documents",
    )
    sources, level = source_targets(queued, weights, repeats)
    parts = max(1, queued.count() // QUEUE_PART)
    queued = queued.withColumn("part", F.pmod(F.shiftrightunsigned("ticket", 20), F.lit(parts))).join(
        F.broadcast(sources) if sources.count() <= 10_000 else sources, queued["source"].eqNullSafe(sources["source"])
    ).drop(sources["source"])
    before = (
        queued.groupBy("source_no", "part")
        .agg(F.sum("size").alias("part_size"))
        .withColumn(
            "before",
            F.sum("part_size").over(Window.partitionBy("source_no").orderBy("part")) - F.col("part_size"),
        )
        .drop("part_size")
    )
    order = Window.partitionBy("source_no", "part").orderBy("ticket", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sent = queued.withColumn("within", F.sum("size").over(order)).join(before, ["source_no", "part"])
    return (
        sent.select(
            "doc_id", "source", "row_hash", "size", "source_size", "target", "weight",
            (F.col("before") + F.col("within")).alias("sent"),
        ),
        level,
    )


def _takes(turn: Column, level: float) -> Column:
    """Whether the mix takes a document in its ``turn`` (from 0) before the budget runs out.

    A document under way at that time is taken if at least half of it fits, so a source misses its target by half a
    document at most. Documents without words cost nothing and are taken once.
    """
    sent = turn * F.col("source_size") + F.col("sent")
    return F.when(F.col("size") == 0, turn == 0).otherwise((sent - F.col("size") / 2) / F.col("weight") <= level)


def mixed(
    documents: DataFrame, weights: Sequence[int] = (1, 2, 3), repeats: int = 3, seed: int = 7
) -> DataFrame:
    """The mix: rows of ``documents``, each up to ``repeats`` times, range-sorted by virtual finish time.

    Columns are those of ``documents``. Rows with equal ids and texts queue separately but carry the other columns of
    one of them.
    """
    queue, level = fair_queue(documents, weights, repeats, seed)
    finish = (F.col("turn") * F.col("source_size") + F.col("sent")) / F.col("weight")
    served = (
        queue.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
        .where(_takes(F.col("turn"), level))
        .select("row_hash", finish.alias("virtual_finish"))
    )
    copies = queue.groupBy("row_hash").agg(F.count("*").alias("rows_alike"))
    rows = one_row_per_hash(documents, written(copies, "mixing-rows"))
    names = [F.col(f"d.`{name}`") for name in documents.columns]
    return (
        rows.alias("d")
        .join(served.alias("s"), F.col(f"d.{ROW_HASH}") == F.col("s.row_hash"))
        .orderBy("s.virtual_finish", "s.row_hash")
        .select(*names)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all documents takes of each document, with the size and word target of its source."""
    repeats = 3
    queue, level = fair_queue(read_table(spark, data_dir, "documents"), repeats=repeats)
    turns = sum((_takes(F.lit(turn), level).cast("long") for turn in range(repeats)), F.lit(0))
    return queue.select("doc_id", "size", "source_size", "target", (F.col("size") * turns).alias("taken"), "source")
