"""Alignment of two tokenizers over the same texts.

Both token sequences spell the same bytes, so places where both have a token end cut a text into groups that correspond.
They are found by divide and conquer: a common end near the middle is located by bisection, and both halves are treated
alike; what has no common end inside is a group. Two tokens of a group whose bytes overlap are linked, and how many
documents hold a pair of linked tokens tells how well the two vocabularies match there.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.byte_pairs import WORDS, byte_symbols
from strata.llm.common import written
from strata.session import read_table, ship_package

#: Pairs whose counts every task holds, the most frequent ones; the others are joined.
KNOWN_PAIRS = 1 << 20
KEPT_WORDS = 200_000
#: Both tokenizers begin a token at a space before a word, but not at spaces like these.
_LOOSE_SPACE = regex.compile(r"^ | (?=\s|$)|▁")


def shared_cuts(a_ends: list[int], b_ends: list[int]) -> list[tuple[int, int]]:
    """Numbers of ``a`` and ``b`` tokens up to each offset where both have a token end; both reach the same last one."""
    cuts: list[tuple[int, int]] = []
    todo = [(0, len(a_ends), 0, len(b_ends))]
    while todo:
        a_from, a_to, b_from, b_to = todo.pop()
        middle = (a_from + a_to + 1) // 2
        for step in range(1, a_to - a_from):  # from the middle outwards: each inner end of the interval once
            at = middle + (step // 2 if step % 2 else -(step // 2))
            place = bisect_left(b_ends, a_ends[at - 1], b_from, b_to - 1)
            if place < b_to - 1 and b_ends[place] == a_ends[at - 1]:
                todo += [(at, a_to, place + 1, b_to), (a_from, at, b_from, place + 1)]
                break
        else:
            cuts.append((a_to, b_to))
    return cuts


def overlaps(a_ends: list[int], b_ends: list[int]) -> list[tuple[int, int]]:
    """Positions of all pairs of tokens whose byte ranges overlap."""
    found = []
    j = 0
    for i, end in enumerate(a_ends):
        found.append((i, j))
        while b_ends[j] < end:
            j += 1
            found.append((i, j))
        j += b_ends[j] == end
    return found


#: What the alignment of a stretch of text adds to that of the whole: numbers of tokens of both kinds and of groups, the
#: groups as text, and the linked pairs. A plain tuple, which Python's garbage collector need not visit.
Piece = tuple[int, int, int, str, bytes]


class Aligner:
    """Aligns the tokens of a byte-level BPE tokenizer (JSON file) with those of a SentencePiece model."""

    def __init__(self, byte_level: bytes, pieces: bytes) -> None:
        stored, symbols = json.loads(byte_level), byte_symbols()
        special = {t["content"] for t in stored.get("added_tokens", [])}
        labels = {bytes(symbols[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
        self.first = tiktoken.Encoding("byte level", pat_str=WORDS.pattern, mergeable_ranks=labels, special_tokens={})
        self.a_labels = {i: label for label, i in labels.items()}
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.b_labels = [
            bytes([int(name[3:5], 16)]) if self.second.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(map(self.second.id_to_piece, range(self.second.get_piece_size())))
        ]
        self.names = [str(i) for i in range(max(len(self.b_labels), *self.a_labels) + 1)]
        #: Aligned words: those met lately, and those from before, which are dropped when the first are many.
        self.recent: dict[str, Piece] = {}
        self.older: dict[str, Piece] = {}

    def piece(self, text: str, a: list[int], b: list[int]) -> Piece | None:
        """Align the tokens of a stretch that begins with a space, which is not in ``text``; None if their bytes differ."""
        a_labels, b_labels = [self.a_labels[i] for i in a], [self.b_labels[i] for i in b]
        if not b"".join(a_labels) == b"".join(b_labels) == b" " + text.encode():
            return None
        a_ends, b_ends = list(accumulate(map(len, a_labels))), list(accumulate(map(len, b_labels)))
        names, groups, i, j = self.names, [], 0, 0
        for a_to, b_to in shared_cuts(a_ends, b_ends):
            groups.append(",".join([names[i] for i in a[i:a_to]]) + "|" + ",".join([names[j] for j in b[j:b_to]]))
            i, j = a_to, b_to
        pairs = array("q", [a[i] << 32 | b[j] for i, j in overlaps(a_ends, b_ends)])
        return len(a), len(b), len(groups), ";".join(groups), pairs.tobytes()

    def align(self, text: str | None) -> list[Piece]:
        """Pieces that together align a text; none if it is empty or a tokenizer changes its bytes.

        Texts are cut before words first, since both tokenizers begin a token there, and known words are not aligned
        again.
        """
        if not text:
            return []
        words = [text] if _LOOSE_SPACE.search(text) else text.split(" ")
        recent, older = self.recent, self.older
        if len(recent) > KEPT_WORDS:
            self.recent, self.older = recent, older = {}, recent
        missing = []
        for word in {word for word in words if word not in recent}:
            if word in older:
                recent[word] = older[word]
            else:
                missing.append(word)
        new: dict[str, Piece] = {}
        for word, b in zip(missing, self.second.encode(missing, num_threads=1) if missing else []):
            piece = self.piece(word, self.first.encode_ordinary(" " + word), b)
            if piece is None:
                return []
            (recent if len(word) < 60 else new)[word] = piece
        return [recent.get(word) or new[word] for word in words] if new else [recent[word] for word in words]


@functools.lru_cache(maxsize=1)
def _aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def _align(byte_level: bytes, pieces: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level, pieces)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                columns: list[list] = [[] for _ in range(7)]
                for text in part.column("text").to_pylist():
                    found = aligner.align(text)
                    n_a, n_b, n_groups, groups, linked = zip(*found) if found else ((), (), (), (), ())
                    pairs, times = np.unique(np.frombuffer(b"".join(linked), np.int64), return_counts=True)
                    values = (
                        sum(n_a), sum(n_b), sum(n_groups), int(times.sum()),
                        hashlib.sha256(";".join(groups).encode()).hexdigest() if found else "",
                        pairs.tobytes(), times.astype(np.int32).tobytes(),
                    )
                    for column, value in zip(columns, values):
                        column.append(value)
                rows = pa.array(np.arange(row, row + part.num_rows))
                row += part.num_rows
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), rows, *map(pa.array, columns)], names=_ALIGNED)

    return run


_ALIGNED = ["doc_id", "row", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of a batch each pair occurs."""
    for batch in batches:
        pairs, counts = np.unique(np.frombuffer(b"".join(batch.column("pairs").to_pylist()), np.int64), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "documents"])


def _rate(known):
    """Sums over the links of each document whose counts are known, and the other pairs with how often they occur."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, counts, best = known.value
        for batch in batches:
            totals, bests, others = [], [], []
            for pairs, times in zip(batch.column("pairs").to_pylist(), batch.column("times").to_pylist()):
                pairs, times = np.frombuffer(pairs, np.int64), np.frombuffer(times, np.int32)
                at = np.minimum(np.searchsorted(names, pairs), len(names) - 1) if len(names) else np.zeros(len(pairs), int)
                hit = names[at] == pairs if len(names) else np.zeros(len(pairs), bool)
                totals.append(int((counts[at[hit]] * times[hit]).sum()))
                bests.append(int(times[hit][best[at[hit]]].sum()))
                others.append([{"pair": int(p), "times": int(n)} for p, n in zip(pairs[~hit], times[~hit])])
            kind = pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int64())]))
            kept = [batch.column(name) for name in _ALIGNED[:-2]]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(bests, pa.int64()), pa.array(totals, pa.int64()), pa.array(others, kind)],
                names=[*_ALIGNED[:-2], "n_best", "count_sum", "others"],
            )

    return run


def aligned_tokens(documents: DataFrame, byte_level: str, pieces: str) -> tuple[DataFrame, DataFrame]:
    """Align ``documents(doc_id, text)`` under the tokenizer files at two paths on Spark's driver.

    The first is a byte-level BPE in JSON, whose ids follow its merges, and encodes a space and the text; the second is
    a SentencePiece model, which adds the space itself. Special tokens within texts are plain text.

    Returns two tables. Pairs: ``a`` and ``b`` (ids of linked tokens), ``documents`` (how many rows hold them linked) and
    ``best`` (whether no other pair of that ``a`` has more). Documents, one row for each input row: ``doc_id``; ``n_a``,
    ``n_b`` and ``n_groups``; ``n_links``; ``groups_sha256``, a digest of the groups as ``a1,a2|b1;a3|b2``; ``n_best``,
    the links whose pair is a best one; ``count_sum``, the pairs' ``documents`` summed over links. Null and empty texts,
    and those whose bytes a tokenizer changes, have no tokens: zeros and an empty digest.
    """
    spark = documents.sparkSession
    ship_package(spark)
    with open(byte_level, "rb") as first, open(pieces, "rb") as second:
        run = _align(first.read(), second.read())
    kind = documents.schema["doc_id"].dataType.simpleString()
    numbers = "row long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    aligned = written(
        documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {numbers}, pairs binary, times binary"), "aligned-documents"
    )
    counts = written(
        aligned.select("pairs").mapInArrow(_count_pairs, "pair long, documents long").groupBy("pair").agg(F.sum("documents").alias("documents")),
        "token-pairs",
    )
    first_id = F.shiftright("pair", 32)
    most = counts.groupBy(first_id.alias("a")).agg(F.max("documents").alias("most"))
    # At most one row for each id of the first vocabulary.
    rated = written(
        counts.withColumn("a", first_id).join(F.broadcast(most), "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best")),
        "token-pairs",
    )
    sizes = rated.groupBy(F.length(F.bin("documents")).alias("bits")).count().orderBy(F.desc("bits")).collect()  # 64 at most
    held = [size for size, so_far in zip(sizes, accumulate(size["count"] for size in sizes)) if so_far <= KNOWN_PAIRS]
    least = 1 << held[-1]["bits"] - 1 if held else 1 << 62
    top = rated.where(F.col("documents") >= least).toArrow().sort_by("pair")
    known = spark.sparkContext.broadcast(tuple(top.column(name).to_numpy() for name in ("pair", "documents", "best")))
    sums = written(
        aligned.mapInArrow(
            _rate(known), f"doc_id {kind}, {numbers}, n_best long, count_sum long, others array<struct<pair: long, times: long>>"
        ),
        "aligned-documents",
    )
    rest = (
        sums.select("row", F.inline("others")).join(rated, "pair").groupBy("row")
        .agg(F.sum(F.col("times") * F.col("documents")).alias("more"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"))
    )
    found = sums.drop("others").join(rest, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups_sha256",
    )
    pairs = rated.select(first_id.cast("int").alias("a"), F.col("pair").cast("int").alias("b"), "documents", "best")
    return pairs, found


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers in the folder TOKENIZER_DIR align over every document."""
    folder = os.environ["TOKENIZER_DIR"]
    documents = read_table(spark, data_dir, "documents")
    return aligned_tokens(documents, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))[1]
