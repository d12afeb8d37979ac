"""Byte-pair encoding and decoding with a token automaton.

The merges of a published tokenizer are compiled into a deterministic automaton whose arcs are tokens and whose paths
are exactly the token sequences that the tokenizer gives. It starts with one arc for each byte. Building in the merge of
``u`` and ``v`` takes the arc ``v`` away behind ``u``, and adds an arc ``uv`` beside every arc ``u``, leading to a state
like the one behind ``v``. So a state is known by its last arc, and each merge stores only what it changes: the arc taken
away, and the state and the arc that the new ones were copied from.

Encoding reads a word once from left to right by a table that tells which tokens end at each byte. Every beginning of a
word is spelled by one path, whose last arc follows from the paths of shorter beginnings, so no path is ever taken back.
Decoding emits the labels of the arcs.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from strata.session import read_table, ship_package

#: The split into words that byte-level vocabularies of this kind are defined with.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_LOOSE_SPACE = regex.compile(r" (?:\s|$)")
KEPT_WORDS = 300_000


def byte_symbols() -> dict[str, int]:
    """Characters that stand for bytes in the vocabulary: printable ones for themselves, the others from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenAutomaton:
    """Encodes and decodes as the byte-level BPE tokenizer whose JSON file is given."""

    def __init__(self, definition: bytes) -> None:
        stored = json.loads(definition)
        symbols = byte_symbols()
        ids = stored["model"]["vocab"]
        self.labels: dict[int, bytes] = {i: bytes(symbols[c] for c in token) for token, i in ids.items()}
        self.tokens = {label: i for i, label in self.labels.items() if len(label) == 1}
        self.special = {t["content"]: t["id"] for t in stored.get("added_tokens", [])}
        self.labels |= {i: content.encode() for content, i in self.special.items()}
        #: For each merge built in: its place in the order, by the state and the arc it took away there.
        self.removed: dict[tuple[int, int], int] = {}
        #: When a token came, and the tokens whose arc and whose state its own were copied from.
        self.born = dict.fromkeys(self.labels, -1)
        self.beside: dict[int, int] = {}
        self.like: dict[int, int] = {}
        #: Transitions looked up so far.
        self.arcs: dict[tuple[int, int], bool] = {}
        for rank, merge in enumerate(stored["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self._build_in(rank, ids[left], ids[right], ids[left + right])
        #: Rows of the table that reading follows, by place: next place for each byte, and the tokens that end there.
        self.places: dict[bytes, int] = {b"": 0}
        self.beginnings = {label[:n] for label in self.tokens for n in range(1, len(label) + 1)}
        self.rows: list[dict[int, int]] = [_Row(self, b"")]
        self.ends: list[list[tuple[int, int]]] = [[]]
        self.special_split = (
            regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
            if self.special
            else None
        )
        self.packed = {i: i.to_bytes(4, "little") for i in self.labels}
        self.words: dict[str, bytes] = _Paths(self)
        self.after_space: dict[str, bytes] = _Words(self, " ")
        self.plain: dict[str, bytes] = _Words(self, "")

    def _build_in(self, rank: int, left: int, right: int, whole: int) -> None:
        """Build in the next merge. Where no arc ``right`` is left behind ``left``, its token never comes about."""
        if self.has_arc(left, right):
            self.tokens[self.labels[whole]] = whole
        self.arcs.pop((left, right), None)
        self.removed[left, right] = rank
        self.born[whole], self.beside[whole], self.like[whole] = rank, left, right

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow ``state``.

        The younger of the two was copied from an older one; what had been taken away by then is missing in the copy.
        """
        known = self.arcs.get((state, token))
        if known is not None:
            return known
        left, right, until = state, token, len(self.removed)
        while True:
            if self.removed.get((left, right), until) < until:
                found = False
                break
            if self.born[left] > self.born[right]:
                until, left = self.born[left], self.like[left]
            elif self.born[right] >= 0:
                until, right = self.born[right] + 1, self.beside[right]
            else:
                found = True
                break
        if len(self.arcs) > 2_000_000:
            self.arcs.clear()
        self.arcs[state, token] = found
        return found

    def path(self, word: bytes) -> list[int]:
        """The one path whose labels spell ``word``."""
        whole = self.tokens.get(word)
        if whole is not None:
            return [whole]
        arcs, rows, ends, place = self.arcs, self.rows, self.ends, 0
        last = [-1]  # the last arc of the path that spells the bytes before each place
        for end, byte in enumerate(word, 1):
            place = rows[place][byte]
            for token, length in ends[place]:
                if length == end:
                    break
                state = last[end - length]
                arc = arcs.get((state, token))
                if arc or arc is None and self.has_arc(state, token):
                    break
            last.append(token)
        path: list[int] = []
        end = len(word)
        while end:
            path.append(last[end])
            end -= len(self.labels[last[end]])
        return path[::-1]

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers. Special tokens in the text are taken as such."""
        if self.special_split is None or not self.special_split.search(text):
            return self._encode(text)
        return b"".join(
            self.special[part].to_bytes(4, "little") if part in self.special else self._encode(part)
            for part in self.special_split.split(text)
        )

    def _encode(self, text: str) -> bytes:
        if _LOOSE_SPACE.search(text):
            return b"".join(map(self.plain.__getitem__, WORDS.findall(text)))
        first, *rest = text.split(" ")  # a space before anything but white space begins a word
        return self.plain[first] + b"".join(map(self.after_space.__getitem__, rest))

    def decode(self, ids: bytes) -> str:
        labels = self.labels
        return b"".join([labels[i] for i in np.frombuffer(ids, dtype="<u4").tolist()]).decode("utf-8", "replace")


class _Row(dict):
    """Where each next byte leads after ``read``, the longest beginning of a token that the bytes so far end with."""

    def __init__(self, automaton: TokenAutomaton, read: bytes) -> None:
        super().__init__()
        self.automaton, self.read = automaton, read

    def __missing__(self, byte: int) -> int:
        automaton, read = self.automaton, self.read + bytes([byte])
        while read not in automaton.beginnings:
            read = read[1:]
        place = automaton.places.get(read)
        if place is None:
            place = automaton.places[read] = len(automaton.rows)
            automaton.rows.append(_Row(automaton, read))
            found = [(automaton.tokens.get(read[start:]), len(read) - start) for start in range(len(read))]
            automaton.ends.append([(token, length) for token, length in found if token is not None])
        self[byte] = place
        return place


class _Words(dict):
    """Ids of pieces of text, each read behind ``lead``; emptied when it has grown large."""

    def __init__(self, automaton: TokenAutomaton, lead: str) -> None:
        super().__init__()
        self.automaton, self.lead = automaton, lead

    def __missing__(self, piece: str) -> bytes:
        found = b"".join(map(self.automaton.words.__getitem__, WORDS.findall(self.lead + piece)))
        if len(piece) < 100:
            if len(self) > KEPT_WORDS:
                self.clear()
            self[piece] = found
        return found


class _Paths(dict):
    """Ids of single words; emptied when it has grown large."""

    def __init__(self, automaton: TokenAutomaton) -> None:
        super().__init__()
        self.automaton = automaton

    def __missing__(self, word: str) -> bytes:
        packed = self.automaton.packed
        found = b"".join([packed[i] for i in self.automaton.path(word.encode())])
        if len(word) < 100:
            if len(self) > KEPT_WORDS:
                self.clear()
            self[word] = found
        return found


@functools.lru_cache(maxsize=2)
def _automaton(definition: bytes) -> TokenAutomaton:
    return TokenAutomaton(definition)


def encode_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Encode ``documents(doc_id, text)`` with the tokenizer file at the path ``tokenizer`` on Spark's driver.

    Returns for each row ``doc_id``, ``n_tokens``, ``token_ids`` (little-endian unsigned 32-bit integers) and
    ``decoded``, the text that these ids decode to. A null text counts as empty and has no tokens. Rows repeat as they
    do in the input; other columns are left out.
    """
    ship_package(documents.sparkSession)
    with open(tokenizer, "rb") as file:
        definition = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(definition)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = [automaton.encode(text or "") for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array([len(i) // 4 for i in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                        pa.array([automaton.decode(i) for i in ids], pa.string()),
                    ],
                    names=["doc_id", "n_tokens", "token_ids", "decoded"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, n_tokens long, token_ids binary, decoded string"
    )


def token_digests(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Token count of each document with SHA-256 digests of its ids and of the text they decode to."""
    return encode_documents(documents, tokenizer).selectExpr(
        "doc_id", "n_tokens", "sha2(token_ids, 256) ids_sha256", "sha2(cast(decoded as binary), 256) decoded_sha256"
    )


def byte_pair_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token digests of all documents under the byte-level vocabulary in the folder TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_digests(read_table(spark, data_dir, "documents"), tokenizer)
