"""Token automaton against the tokenizers library, and round trips."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm.byte_pairs import TokenAutomaton, encode_documents

PIECES = [
    "a", "aa", " ", "  ", "\n", "\t", "\x1c", " ", "é", "ß", "中", "12", "'s", "'ll", "'", "!!", "%%%", "<|endoftext|>", "the",
    " ing", "😀", "́", "\x00", "\r\n", "²", "​", "----",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_same_ids_as_the_library(path):
    with open(path, "rb") as file:
        automaton = TokenAutomaton(file.read())
    library = Tokenizer.from_file(path)
    random.seed(8)
    texts = ["".join(random.choices(PIECES, k=random.randint(0, 14))) for _ in range(3000)]
    texts += ["".join(random.choices("abdeinorst ", k=40)) for _ in range(2000)] + ["a" * 3000, "=" * 500]
    for text in texts:
        ids = automaton.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)
        assert automaton.decode(ids) == text


def test_documents_with_odd_rows(spark, path):
    rows = [(1, "Hello world", "x"), (1, "Hello world", "x"), (None, None, None), (3, "", "y"), (4, "word " * 50_000, "z")]
    found = encode_documents(spark.createDataFrame(rows, "doc_id long, text string, decoded string"), path).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in found)[:4] == [(0, 0), (1, 2), (1, 2), (3, 0)]
    assert {r.decoded for r in found} == {text or "" for _, text, _ in rows}
