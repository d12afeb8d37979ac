"""Toxicity from a counterfactually regularised classifier.

A logistic model over the words of a document and their beginnings. For labelled documents that mention a group of
people, a copy with the group swapped for another one is made, and training penalises any change of the score between
the two. So naming a group does not by itself make a text toxic.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import bytes_column
from strata.llm.quality import collected_examples, held_out, labelled_sample, with_scores
from strata.session import read_table, ship_package

#: Terms for groups of people; a term is swapped for the next one of its row.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("black", "white", "asian", "latino"),
    ("immigrants", "locals", "refugees", "foreigners"),
    ("immigrant", "local", "refugee", "foreigner"),
    ("disabled", "deaf", "blind"),
    ("mujeres", "hombres"),
    ("femmes", "hommes"),
    ("frauen", "männer"),
)
#: Labelled documents that the classifier is fitted on, at most.
SAMPLE = 10_000
PREFIXES = (4, 5, 6)
HASH_BITS = 24
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def distinct_words(text: bytes | None) -> set[bytes]:
    """Distinct runs of letters in lower case; other ASCII characters separate words."""
    return set((text or b"").decode("utf-8", "replace").lower().encode().translate(_LETTERS).split())


def word_features(word: bytes) -> list[int]:
    """Hashes of a word and of its beginnings, of ``HASH_BITS`` bits each."""
    parts = [word + b"$", *(word[:n] for n in PREFIXES if len(word) >= n)]
    return [xxhash.xxh32_intdigest(part) >> (32 - HASH_BITS) for part in parts]


def _features(words: Iterable[bytes]) -> set[int]:
    return {f for word in words for f in word_features(word)}


def swapped(words: set[bytes], terms: tuple[tuple[str, ...], ...]) -> set[bytes]:
    """The words with each identity term replaced by the next of its row."""
    following = {a.encode(): b.encode() for row in terms for a, b in zip(row, row[1:] + row[:1])}
    return {following.get(word, word) for word in words}


@dataclass
class ToxicityModel:
    """Weight per feature that has any, and the log-odds of a text without such features."""

    weights: dict[int, float]
    bias: float

    def scorer(self):
        """A function from a text in UTF-8 to its probability of being toxic; it remembers words it has seen."""
        weights, bias = self.weights, self.bias

        class Known(dict):
            def __missing__(self, word: bytes) -> tuple[int, ...]:
                if len(self) > 300_000:
                    self.clear()
                found = self[word] = tuple(f for f in word_features(word) if f in weights)
                return found

        known = Known()

        def score(text: bytes | None) -> float:
            found = {f for own in map(known.__getitem__, distinct_words(text)) if own for f in own}
            return float(1 / (1 + np.exp(-np.clip(bias + sum(weights[f] for f in sorted(found)), -50, 50))))

        return score


def _descend(
    labels: np.ndarray, rows: np.ndarray, columns: np.ndarray, n: int, copies: np.ndarray, changed: np.ndarray,
    signs: np.ndarray, fairness: float, sparsity: float, rounds: int,
) -> tuple[np.ndarray, float]:
    """Weights and bias by accelerated proximal gradient descent; both classes weigh the same.

    Example ``rows[i]`` has feature ``columns[i]``. Copy ``copies[i]`` gains (sign 1) or loses (-1) ``changed[i]``.
    """
    rate = labels.mean()
    balance = np.where(labels == 1, 0.5 / rate, 0.5 / (1 - rate)) / len(labels)
    pairs = len(np.unique(copies))
    weights, bias = np.zeros(n), 0.0

    def slopes(weights: np.ndarray, bias: float) -> tuple[np.ndarray, float]:
        odds = np.bincount(rows, weights[columns], len(labels)) + bias
        error = balance * (1 / (1 + np.exp(-np.clip(odds, -50, 50))) - labels)
        slope = np.bincount(columns, error[rows], n)
        if pairs:
            change = np.bincount(copies, signs * weights[changed])
            slope += 2 * fairness / pairs * np.bincount(changed, signs * change[copies], n)
        return slope, error.sum()

    # The largest curvature, by power iteration on the quadratic bound of the loss.
    probe, curve = np.ones(n + 1), 1.0
    for _ in range(20):
        probe /= np.linalg.norm(probe)
        odds = balance / 4 * (np.bincount(rows, probe[:-1][columns], len(labels)) + probe[-1])
        new = np.append(np.bincount(columns, odds[rows], n), odds.sum())
        if pairs:
            change = np.bincount(copies, signs * probe[:-1][changed])
            new[:-1] += 2 * fairness / pairs * np.bincount(changed, signs * change[copies], n)
        curve, probe = float(np.linalg.norm(new)), new
    step = 1 / (1.1 * curve)
    ahead, ahead_bias, pace = weights, bias, 1.0
    for _ in range(rounds):
        slope, bias_slope = slopes(ahead, ahead_bias)
        moved = ahead - step * slope
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * sparsity, 0)
        new_bias = ahead_bias - step * bias_slope
        next_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = new + (pace - 1) / next_pace * (new - weights)
        ahead_bias = new_bias + (pace - 1) / next_pace * (new_bias - bias)
        weights, bias, pace = new, new_bias, next_pace
    return weights, bias


def fit(
    examples: list[tuple[int, np.ndarray, np.ndarray]], fairness: float = 10.0, sparsity: float = 2e-3,
    features: int = 5_000, rounds: int = 300,
) -> ToxicityModel:
    """Train on (label, features, features of the counterfactual copy or none).

    A first pass with the ``sparsity`` penalty picks the few features that tell the classes apart, out of the
    ``features`` with the greatest contrast; a second pass fits their weights almost freely. ``fairness`` weighs the
    squared change of the log-odds between a text and its copy. With one class only, the bias alone is learned.
    """
    labels = np.array([label for label, _, _ in examples], dtype=np.float64)
    if not len(labels) or labels.min() == labels.max():
        return ToxicityModel({}, 0.0 if not len(labels) else (6.0 if labels[0] else -6.0))
    # Counts per hash and class, example by example, so that only the chosen features are held for all examples.
    seen, positive = (np.zeros(1 << HASH_BITS, dtype=np.min_scalar_type(len(labels))) for _ in range(2))
    for label, own, _ in examples:
        seen[own] += 1
        if label:
            positive[own] += 1
    rate = labels.mean()
    common = np.flatnonzero(seen >= 3)
    seen, positive = seen[common], positive[common]
    contrast = np.abs(positive - seen * rate) / np.sqrt(seen * rate * (1 - rate) + 1)
    names = np.sort(common[np.argsort(-contrast, kind="stable")[:features]])
    chosen = np.zeros(1 << HASH_BITS, dtype=bool)
    chosen[names] = True
    held = [own[chosen[own]] for _, own, _ in examples]
    changes: list[tuple[int, int, float]] = []
    for n, (_, own, copy) in enumerate(e for e in examples if len(e[2])):
        for ids, sign in ((np.setdiff1d(copy, own), 1.0), (np.setdiff1d(own, copy), -1.0)):
            changes += [(n, int(f), sign) for f in ids[chosen[ids]]]
    weights, bias = np.zeros(0), 0.0
    for penalty in (sparsity, sparsity / 100):
        chosen[:] = False
        chosen[names] = True
        own = [ids[chosen[ids]] for ids in held]
        rows = np.repeat(np.arange(len(own)), [len(ids) for ids in own])
        columns = np.searchsorted(names, np.concatenate(own))
        left = [(n, np.searchsorted(names, f), sign) for n, f, sign in changes if chosen[f]]
        copies, changed, signs = (np.array(c) for c in zip(*left)) if left else (np.zeros(0, int),) * 3
        weights, bias = _descend(labels, rows, columns, len(names), copies, changed, signs, fairness, penalty, rounds)
        names, weights = names[weights != 0], weights[weights != 0]
    return ToxicityModel({int(name): float(weight) for name, weight in zip(names, weights)}, float(bias))


def train(
    documents: DataFrame, labels: DataFrame, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS, sample: int = SAMPLE
) -> ToxicityModel:
    """Fit on ``labels(doc_id, toxic)`` joined with ``documents(doc_id, text)``; at most ``sample`` documents."""
    ship_package(documents.sparkSession)

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, copies = [], []
            for text in bytes_column(batch, "text"):
                words = distinct_words(text)
                copy = swapped(words, terms)
                own.append(np.array(sorted(_features(words)), dtype=np.uint32).tobytes())
                copies.append(np.array(sorted(_features(copy)) if copy != words else [], dtype=np.uint32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.string()), batch.column("label"), pa.array(own, pa.binary()), pa.array(copies, pa.binary())],
                names=["doc_id", "label", "features", "copy"],
            )

    rows = labelled_sample(documents, labels, "toxic", sample).mapInArrow(
        examples, "doc_id string, label int, features binary, copy binary"
    )
    return fit(collected_examples(rows, {"features": np.uint32, "copy": np.uint32}))


def score_toxicity(documents: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """All columns of ``documents`` with ``column``, the probability that the whole ``text`` is toxic.

    Null and empty texts get the score of a text without words. A column of that name is replaced.
    """
    ship_package(documents.sparkSession)
    scorers: list = []

    def score(text: bytes | None) -> float:
        if not scorers:
            scorers.append(model.scorer())
        return scorers[0](text)

    return with_scores(documents, score, column)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, by a classifier that never saw the labels of the held-out third."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    model = train(documents, labels.where(~held_out(3, 1)))
    return score_toxicity(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
