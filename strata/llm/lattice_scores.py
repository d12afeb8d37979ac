"""Document likelihood over a subword lattice.

The pieces of a published vocabulary are weighted by how often its own segmentation of the training words uses them.
The probability of a word is then the sum over all its segmentations, by forward recursion in log space. Words seen in
training have an arc of their own through the lattice, with a discount that pays for words never seen.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import bytes_column, words_of, written
from strata.llm.quality import held_out
from strata.session import read_table, ship_package

#: Words that make up at least one in so many tokens are scored in memory; there can't be more of them than that.
FREQUENT = 200_000
DISCOUNT = 0.75
#: Distinct words that a task counts before it passes the counts on.
COUNTED_WORDS = 300_000


class Lattice:
    """Weights of the pieces of a SentencePiece vocabulary, and the probability that they spell a word."""

    def __init__(self, vocabulary: bytes, counts: np.ndarray) -> None:
        pieces = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
        n = pieces.get_piece_size()
        usable = [i for i in range(n) if not pieces.is_control(i) and not pieces.is_unknown(i)]
        total = math.log(float(counts[usable].sum()) + 0.5 * len(usable))
        weight = {i: math.log(counts[i] + 0.5) - total for i in usable}
        self.bytes = {int(pieces.id_to_piece(i)[3:5], 16): w for i, w in weight.items() if pieces.is_byte(i)}
        self.weights = {pieces.id_to_piece(i): w for i, w in weight.items() if not pieces.is_byte(i)}
        self.longest = max(map(len, self.weights), default=1)

    def log_probability(self, word: str) -> float:
        """Natural logarithm of the summed probability of all segmentations of ``word``."""
        text = "▁" + word
        weights, longest = self.weights, self.longest
        forward = [0.0]
        for end in range(1, len(text) + 1):
            terms = []
            for start in range(max(0, end - longest), end):
                weight = weights.get(text[start:end])
                if weight is not None:
                    terms.append(forward[start] + weight)
            if not terms:  # a character outside the vocabulary is spelled in bytes
                terms = [forward[-1] + sum(self.bytes.get(b, -20.0) for b in text[end - 1].encode())]
            most = max(terms)
            forward.append(most if len(terms) == 1 else most + math.log(sum([math.exp(t - most) for t in terms])))
        return forward[-1]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    train: Counter = Counter()
    other: Counter = Counter()

    def counted() -> pa.RecordBatch:
        words = [*train, *other]
        counts = [*train.values(), *[0] * len(other)], [*[0] * len(train), *other.values()]
        train.clear()
        other.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(words, pa.binary()).cast(pa.string()), *(pa.array(c, pa.int64()) for c in counts)],
            names=["word", "train", "other"],
        )

    for batch in batches:
        for text, out in zip(bytes_column(batch, "text"), batch.column("held_out").to_pylist()):
            (other if out else train).update(words_of(text))
            if len(train) + len(other) > COUNTED_WORDS:
                yield counted()
    yield counted()


def _piece_counts(words: DataFrame, vocabulary: bytes) -> np.ndarray:
    """How often the vocabulary's own segmentation of the distinct training words uses each piece.

    Every word counts once, however frequent: the pieces have to spell new words, and those are like rare ones.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
        totals = np.zeros(pieces.get_piece_size())
        for batch in batches:
            found = pieces.encode(batch.column("word").to_pylist(), num_threads=1)
            totals += np.bincount(np.array([i for ids in found for i in ids], dtype=np.int64), minlength=len(totals))
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["piece", "n"])

    size = sentencepiece.SentencePieceProcessor(model_proto=vocabulary).get_piece_size()
    rows = words.where("train > 0").select("word").mapInArrow(count, "piece long, n double")
    totals = np.zeros(size)
    for piece, n in rows.groupBy("piece").agg(F.sum("n")).collect():  # a row for each piece of the vocabulary at most
        totals[piece] = n
    return totals


def score_documents(documents: DataFrame, held_out: Column, vocabulary: str) -> DataFrame:
    """Score ``documents(doc_id, text)`` by a model learned from the rows for which ``held_out`` is false.

    ``vocabulary`` is the path of a SentencePiece file. Returns for each row ``doc_id``, ``held_out``, ``n_tokens``
    (words and one end), ``n_known`` (those seen in training), ``train_tokens``, ``base_score`` (log10 probability
    under word counts with one half added) and ``score`` (log10 marginal probability under the lattice). Null and
    empty texts have the end only. Repeated rows are scored each.
    """
    ship_package(documents.sparkSession)
    with open(vocabulary, "rb") as file:
        model = file.read()
    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    words = written(
        rows.select("text", "held_out")
        .mapInArrow(_count_words, "word string, train long, other long")
        .groupBy("word")
        .agg(F.sum("train").alias("train"), F.sum("other").alias("other")),
        "word-counts",
    )
    ends = rows.where("not held_out").count()
    sums = words.agg(F.sum("train"), F.sum("other"), F.count_if(F.col("train") > 0)).first()
    seen, unseen, distinct = (int(x or 0) for x in sums)
    total, distinct = seen + ends, distinct + (ends > 0)
    lattice_counts = _piece_counts(words, model)
    spare = DISCOUNT * distinct / total if total else 1.0
    base_total = total + 0.5 * (distinct + 1)

    def base(count: int) -> float:
        return math.log10((count + 0.5) / base_total)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(model, lattice_counts)
        for batch in batches:
            scores = []
            for word, count in zip(batch.column("word").to_pylist(), batch.column("train").to_pylist()):
                own = max(count - DISCOUNT, 0) / total if total else 0.0
                inner = math.log(spare) + lattice.log_probability(word)
                if own:
                    inner = math.log(own) + math.log1p(math.exp(min(inner - math.log(own), 700)))
                scores.append(inner / math.log(10))
            plain = pc.log10(pc.divide(pc.add(batch.column("train").cast(pa.float64()), 0.5), base_total))
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), batch.column("train"), batch.column("uses"), plain, pa.array(scores, pa.float64())],
                names=["word", "train", "uses", "base", "inner"],
            )

    weighed = written(
        words.select("word", "train", (F.col("train") + F.col("other")).alias("uses")).mapInArrow(
            weigh, "word string, train long, uses long, base double, inner double"
        ),
        "word-scores",
    )
    frequent = F.col("uses") >= max(2, (seen + unseen) / FREQUENT)
    table = {
        word.encode(): (int(train > 0), plain, inner)
        for word, train, plain, inner in weighed.where(frequent).select("word", "train", "base", "inner").collect()
    }
    shared = documents.sparkSession.sparkContext.broadcast(table)
    end = (int(ends > 0), base(ends), math.log10(max(ends - DISCOUNT, 0.25) / total) if total else 0.0)
    names = ["row", "doc_id", "held_out", "n_tokens", "word", "uses", "n_known", "base_score", "score"]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per document with the sums over its frequent words, and one for each of its rare words."""
        known_words = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                totals: list[tuple] = []
                owners: list[int] = []
                rare: list[bytes] = []
                uses: list[int] = []
                for text in bytes_column(part, "text"):
                    row += 1
                    n_known, plain, inner = end
                    size = 1
                    for word, n in Counter(words_of(text)).items():
                        size += n
                        found = known_words.get(word)
                        if found:
                            n_known += n * found[0]
                            plain += n * found[1]
                            inner += n * found[2]
                        else:
                            owners.append(row)
                            rare.append(word)
                            uses.append(n)
                    totals.append((row, size, n_known, plain, inner))
                rows, sizes, known, plains, inners = zip(*totals)
                none = pa.nulls(len(totals))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(rows, pa.int64()), part.column("doc_id"), part.column("held_out"), pa.array(sizes, pa.int64()),
                        none.cast(pa.string()), none.cast(pa.int64()), pa.array(known, pa.int64()),
                        pa.array(plains, pa.float64()), pa.array(inners, pa.float64()),
                    ],
                    names=names,
                )
                none = pa.nulls(len(rare))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(owners, pa.int64()), none.cast(part.column("doc_id").type), none.cast(pa.bool_()),
                        none.cast(pa.int64()), pa.array(rare, pa.binary()).cast(pa.string()), pa.array(uses, pa.int64()),
                        none.cast(pa.int64()), none.cast(pa.float64()), none.cast(pa.float64()),
                    ],
                    names=names,
                )

    parts = written(
        rows.mapInArrow(
            split,
            f"row long, doc_id {kind}, held_out boolean, n_tokens long, word string, uses long, n_known long, "
            "base_score double, score double",
        ),
        "document-word-parts",
    )
    rare = (
        parts.where("word is not null")
        .select("row", "word", "uses")
        .join(weighed.where(~frequent).select("word", "train", "base", "inner"), "word")
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("train") > 0, F.col("uses")).otherwise(0)).alias("more_known"),
            F.sum(F.col("uses") * F.col("base")).alias("more_base"),
            F.sum(F.col("uses") * F.col("inner")).alias("more_score"),
        )
    )
    none = F.lit(0)
    return (
        parts.where("word is null")
        .drop("word", "uses")
        .join(rare, "row", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (F.col("n_known") + F.coalesce("more_known", none)).alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            (F.col("base_score") + F.coalesce("more_base", none)).alias("base_score"),
            (F.col("score") + F.coalesce("more_score", none)).alias("score"),
        )
    )


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of every document under a lattice model that never saw the held-out fifth."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return score_documents(read_table(spark, data_dir, "documents"), held_out(5, 1), vocabulary)
