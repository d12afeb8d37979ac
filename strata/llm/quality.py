"""Document quality from supervised subword embeddings.

Every word and every three- and four-byte piece of a text has a learned vector by its hash. A document is their
average, and a softmax layer turns it into the probability of good quality. The vectors are trained by stochastic
gradient descent in numpy on a bounded sample of labelled documents. As the layer is linear, scoring needs only one
number per hash: what its vector adds to the log-odds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import bytes_column
from strata.session import read_table, ship_package

BUCKET_BITS = 18
PIECES = (3, 4)
#: Labelled documents that the classifier is fitted on, at most.
SAMPLE = 4_000
#: Words whose hashes are computed at a time; a text of any length is read whole, part by part.
PART_WORDS = 100_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_SPREAD = np.uint64(0xD6E8FEB86659FD93)
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def _bucket(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _SPREAD
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def features(text: bytes | None) -> Iterator[np.ndarray]:
    """Buckets of the words and pieces of a text, with repeats. A word equal to the one before it adds bucket 0."""
    words = (text or b"").split()
    for start in range(0, len(words), PART_WORDS):
        data = np.frombuffer(b" " + b" ".join(words[start : start + PART_WORDS]) + b" ", dtype=np.uint8)
        powers, inverses = _powers_to(len(data) + 1)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(data * powers[:-1], out=sums[1:])
        for size in PIECES:
            if len(data) >= size:
                yield _bucket((sums[size:] - sums[:-size]) * inverses[: len(data) - size + 1])
        spaces = np.flatnonzero(data == 32)
        begins = spaces[:-1] + 1
        hashes = (sums[spaces[1:]] - sums[begins]) * inverses[begins]
        yield _bucket(~hashes)
        yield np.zeros(np.count_nonzero(hashes[1:] == hashes[:-1]), dtype=np.int64)


@dataclass
class QualityModel:
    """What each bucket adds to the log-odds of good quality when averaged, and the log-odds of a text without any."""

    weights: np.ndarray
    bias: float

    def score(self, text: bytes | None) -> float:
        total, n = 0.0, 0
        for buckets in features(text):
            total += float(self.weights[buckets].sum(dtype=np.float64))
            n += len(buckets)
        return float(1 / (1 + np.exp(-np.clip(total / max(n, 1) + self.bias, -50, 50))))


def fit(
    examples: list[tuple[int, np.ndarray, np.ndarray]], size: int = 8, epochs: int = 8, rate: float = 0.3, seed: int = 5
) -> QualityModel:
    """Train on (label, buckets, shares of the text) by stochastic gradient descent.

    A step is scaled so that a document's average moves equally far whatever its length. Without examples every text
    scores one half.
    """
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, size=(1 << BUCKET_BITS, size)).astype(np.float32)
    output = np.zeros((2, size + 1), dtype=np.float32)
    steps = max(1, epochs * len(examples))
    done = 0
    for _ in range(epochs):
        for i in random.permutation(len(examples)):
            label, buckets, shares = examples[i]
            now = rate * (1 - done / steps)
            done += 1
            hidden = np.append(shares @ vectors[buckets], np.float32(1))
            odds = np.exp(output @ hidden - (output @ hidden).max())
            error = odds / odds.sum()
            error[label] -= 1
            back = error @ output[:, :-1]
            output -= now * np.outer(error, hidden)
            if len(buckets):
                vectors[buckets] -= np.outer(shares * (now / float(shares @ shares)), back)
    good = output[1] - output[0]
    return QualityModel((vectors @ good[:-1]).astype(np.float32), float(good[-1]))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of up to ``limit`` labelled documents, chosen by a hash of their ids."""
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets, shares = [], []
        for text in bytes_column(batch, "text"):
            found = [np.zeros(0, dtype=np.int64), *features(text)]
            distinct, counts = np.unique(np.concatenate(found), return_counts=True)
            buckets.append(distinct.astype(np.int32).tobytes())
            shares.append((counts / max(counts.sum(), 1)).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.string()), batch.column("label"), pa.array(buckets, pa.binary()), pa.array(shares, pa.binary())],
            names=["doc_id", "label", "buckets", "shares"],
        )


def collected_examples(rows: DataFrame, kinds: dict[str, type]) -> list[tuple]:
    """``label`` and the binary columns ``kinds`` of sampled rows, by doc_id; arrays share the memory of what Spark sent."""
    table = rows.toArrow()
    order = pc.sort_indices(table, sort_keys=[("doc_id", "ascending")]).to_pylist()
    chunks = [(batch, i) for batch in table.to_batches() for i in range(batch.num_rows)]
    return [
        (batch.column("label")[i].as_py(), *[np.frombuffer(batch.column(name)[i].as_buffer(), kind) for name, kind in kinds.items()])
        for batch, i in (chunks[at] for at in order)
    ]


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit on ``labels(doc_id, quality)`` joined with ``documents(doc_id, text)``; at most ``sample`` documents."""
    ship_package(documents.sparkSession)
    rows = labelled_sample(documents, labels, "quality", sample).mapInArrow(
        _examples, "doc_id string, label int, buckets binary, shares binary"
    )
    return fit(collected_examples(rows, {"buckets": np.int32, "shares": np.float32}))


def score_quality(documents: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """All columns of ``documents`` with ``column``, the probability of good quality by the whole ``text``.

    Null and empty texts get the score of a text without words. A column of that name is replaced.
    """
    ship_package(documents.sparkSession)
    return with_scores(documents, model.score, column)


def with_scores(documents: DataFrame, score, column: str = "score") -> DataFrame:
    """``documents`` with ``column``, a function of the text's UTF-8 bytes."""
    kept = documents.drop(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([score(text) for text in bytes_column(batch, "text")], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, column])

    schema = kept.select(*kept.columns, F.lit(0.0).alias(column)).schema
    return kept.mapInArrow(run, schema)


def held_out(parts: int, part: int) -> Column:
    """Whether the CRC-32 of the doc_id as text leaves ``part`` when divided by ``parts``; null ids are not held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, by a classifier that never saw the labels of the held-out fifth."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    model = train(documents, labels.where(~held_out(5, 0)))
    return score_quality(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
