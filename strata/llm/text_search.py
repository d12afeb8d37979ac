"""Exact top-k text search by BM25 over a sharded inverted index.

Each shard holds the postings of some thousand documents in blocks, with the greatest term count and the least document
length of every block. A search looks up its terms in all shards, takes document counts and the average length from the
whole index, and runs block-max WAND in each shard: a document is scored only where the bounds of its blocks could still
bring it among the best. The best of all shards are then merged, so the result is that of scoring every document.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import bytes_column, words_of, written
from strata.session import read_table, ship_package

SATURATION, LENGTH_SHARE = 1.2, 0.75
BLOCK = 64
SHARD_DOCUMENTS = 10_000
#: Queries searched at a time.
QUERY_BLOCK = 1_000

_INDEX = (
    "shard long, term string, documents long, postings array<int>, counts array<int>, block_counts array<int>, "
    "block_lengths array<int>, ids array<long>"
)


def _index_shard(shard: int, ids: list[int | None], texts: list[bytes | None]) -> pa.RecordBatch:
    """A row for each term of the shard, and one without a term that lists the documents and their lengths."""
    numbers: dict[bytes, int] = {}
    words = [words_of(text) for text in texts]
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    terms = np.fromiter((numbers.setdefault(w, len(numbers)) for own in words for w in own), np.int64, int(lengths.sum()))
    pairs, counts = np.unique(terms * len(texts) + np.repeat(np.arange(len(texts)), lengths), return_counts=True)
    of_term, postings = np.divmod(pairs, max(len(texts), 1))
    starts = np.searchsorted(of_term, np.arange(len(numbers) + 1))
    sizes = np.diff(starts)
    blocks = -(-sizes // BLOCK)
    first_block = np.concatenate([[0], np.cumsum(blocks)])
    at = np.repeat(starts[:-1] - first_block[:-1] * BLOCK, blocks) + np.arange(first_block[-1]) * BLOCK
    most = np.maximum.reduceat(counts, at) if len(at) else counts
    least = np.minimum.reduceat(lengths[postings], at) if len(at) else counts

    def lists(values: np.ndarray, offsets: np.ndarray, last: np.ndarray) -> pa.Array:
        """One list per term and a last one for the row of documents."""
        offsets = np.append(offsets, len(values) + len(last)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([values, last]).astype(np.int32)))

    none = np.zeros(0, dtype=np.int64)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(len(numbers) + 1, shard)),
            pa.array([*numbers, None], pa.binary()).cast(pa.string()),
            pa.array(np.append(sizes, len(texts))),
            lists(postings, starts, none),
            lists(counts, starts, lengths),
            lists(most, first_block, none),
            lists(least, first_block, none),
            pa.array([None] * len(numbers) + [ids], pa.list_(pa.int64())),
        ],
        names=[part.split()[0] for part in _INDEX.split(", ")],
    )


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId() << 32
    for batch in batches:
        for start in range(0, batch.num_rows, SHARD_DOCUMENTS):
            part = batch.slice(start, SHARD_DOCUMENTS)
            yield _index_shard(shard, part.column("doc_id").to_pylist(), bytes_column(part, "text"))
            shard += 1


def build_index(documents: DataFrame) -> DataFrame:
    """Inverted index of ``documents(doc_id, text)``, written below the shared folder. Null texts have no words."""
    ship_package(documents.sparkSession)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return written(rows.mapInArrow(_index, _INDEX), "text-index")


@dataclass
class Postings:
    """The postings of one term in a shard, read from front to back."""

    weight: float
    documents: list[int]
    counts: list[int]
    bounds: list[float]
    at: int = 0

    def __post_init__(self) -> None:
        self.bound = max(self.bounds)
        self.now = self.documents[0]

    def go_to(self, document: int) -> None:
        """Move to the first posting at or after ``document``."""
        self.at = bisect_left(self.documents, document, self.at)
        self.now = self.documents[self.at] if self.at < len(self.documents) else -1

    def block(self, document: int) -> tuple[float, int]:
        """Bound and last document of the block that would hold ``document``."""
        block = min(bisect_left(self.documents, document, self.at), len(self.documents) - 1) // BLOCK
        return self.bounds[block], self.documents[min((block + 1) * BLOCK, len(self.documents)) - 1]


def best_in_shard(terms: list[Postings], ids: list[int | None], score, k: int) -> list[tuple[float, int | None]]:
    """The ``k`` best documents of a shard by block-max WAND, ties to the smaller id, null last.

    ``score(document, postings)`` is what a term adds at its current posting.
    """
    best: list[tuple[float, float, int]] = []
    slack = 1 + 1e-9  # bounds are summed in another order than scores
    open_terms = list(terms)
    while open_terms:
        open_terms.sort(key=lambda t: t.now)
        least = best[0][0] if len(best) == k else -math.inf
        total, pivot = 0.0, -1
        for i, term in enumerate(open_terms):
            total += term.bound
            if total * slack >= least:
                pivot = i
                break
        if pivot < 0:
            break
        document = open_terms[pivot].now
        while pivot + 1 < len(open_terms) and open_terms[pivot + 1].now == document:
            pivot += 1
        ahead = open_terms[: pivot + 1]
        blocks = [term.block(document) for term in ahead]
        if sum(bound for bound, _ in blocks) * slack >= least:
            here = [term for term in ahead if term.now == document]
            if len(here) == len(ahead):
                found = math.fsum(score(document, term) for term in here)
                entry = (found, -math.inf if ids[document] is None else -ids[document], document)
                if len(best) < k:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)
                target = document + 1
            else:
                target = document
        else:
            target = min(last for _, last in blocks) + 1
            if pivot + 1 < len(open_terms):
                target = min(target, open_terms[pivot + 1].now)
            target = max(target, document + 1)
        for term in ahead:
            if term.now < target:
                term.go_to(target)
        open_terms = [term for term in open_terms if term.now >= 0]
    return [(found, ids[document]) for found, _, document in sorted(best, reverse=True)]


def _search(queries: list[tuple[int, Counter]], frequency: dict[str, int], documents: int, average: float, k: int):
    def length_part(length: int) -> float:
        return SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * length / average)

    def run(shard: pa.Table) -> pa.Table:
        rows = {row["term"]: row for row in shard.to_pylist()}
        own = rows.pop(None)
        ids, lengths = own["ids"], [length_part(n) for n in own["counts"]]

        def score(document: int, term: Postings) -> float:
            count = term.counts[term.at]
            return term.weight * count / (count + lengths[document])

        out: list[tuple] = []
        for query, words in queries:
            terms = []
            for word, times in words.items():
                row = rows.get(word)
                if row:
                    n = frequency[word]
                    weight = times * (SATURATION + 1) * math.log(1 + (documents - n + 0.5) / (n + 0.5))
                    bounds = [
                        weight * count / (count + length_part(length))
                        for count, length in zip(row["block_counts"], row["block_lengths"])
                    ]
                    terms.append(Postings(weight, row["postings"], row["counts"], bounds))
            out += [(query, doc, found) for found, doc in best_in_shard(terms, ids, score, k)]
        queries_found, docs, scores = zip(*out) if out else ((), (), ())
        return pa.table(
            [pa.array(queries_found, pa.int64()), pa.array(docs, pa.int64()), pa.array(scores, pa.float64())],
            names=["query_id", "doc_id", "score"],
        )

    return run


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each of ``queries(query_id, text)`` by BM25 over the whole ``index``.

    Returns ``query_id``, ``rank`` from 1, ``doc_id`` and ``score``; ties go to the smaller doc_id, null last. Only
    documents that share a word with the query are found. Rows with a null id or without words find nothing; of
    repeated query ids one counts.
    """
    ship_package(index.sparkSession)
    whole = index.where("term is null").agg(F.sum("documents"), F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)))
    documents, tokens = whole.first()
    schema = "query_id long, doc_id long, score double"
    found = index.sparkSession.createDataFrame([], schema)
    asked = queries.where("query_id is not null").groupBy(F.col("query_id").cast("long").alias("query_id")).agg(F.min("text").alias("text"))
    after = None
    while documents and tokens:
        rest = asked if after is None else asked.where(F.col("query_id") > after)
        block = rest.orderBy("query_id").limit(QUERY_BLOCK).collect()
        if not block:
            break
        after = block[-1]["query_id"]
        words = [(row["query_id"], Counter(w.decode() for w in words_of((row["text"] or "").encode()))) for row in block]
        terms = sorted({word for _, own in words for word in own})
        if not terms:
            continue
        lookup = index.sparkSession.createDataFrame([(t,) for t in terms], "term string")
        postings = index.where("term is not null").join(F.broadcast(lookup), "term", "left_semi")
        frequency = dict(postings.groupBy("term").agg(F.sum("documents")).collect())
        run = _search(words, frequency, documents, tokens / documents, k)
        rows = postings.select(index.columns).unionByName(index.where("term is null"))
        found = found.unionByName(rows.groupBy("shard").applyInArrow(run, schema))
    order = F.struct((-F.col("score")).alias("worse"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "score")
    ranked = found.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(order)), 1, k).alias("best"))
    return ranked.select("query_id", F.posexplode("best").alias("place", "b")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "b.doc_id", "b.score"
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best documents for every twentieth benchmark passage, out of all documents."""
    index = build_index(read_table(spark, data_dir, "documents"))
    passages = read_table(spark, data_dir, "benchmark").where("item_id % 20 = 0")
    return search(index, passages.select(F.col("item_id").alias("query_id"), "text"))
