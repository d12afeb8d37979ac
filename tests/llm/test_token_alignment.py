"""Token alignment against comparing all pairs of tokens that the two libraries give."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from strata.llm import token_alignment as module
from strata.llm.token_alignment import aligned_tokens, overlaps, shared_cuts

PIECES = ["straw", "berry", " ", "  ", "\n", "\t", "é", "中文", "12", "'s", "!!", "<|endoftext|>", "<s>", " the", " ing", "😀", "▁", "\r\n", " ", "\x00"]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def test_cuts_are_all_common_ends():
    random.seed(1)
    for _ in range(500):
        last = random.randint(1, 60)
        a, b = (sorted({*random.choices(range(1, last + 1), k=random.randint(0, 30)), last}) for _ in range(2))
        assert shared_cuts(a, b) == [(a.index(x) + 1, b.index(x) + 1) for x in a if x in b]
        spans = [list(zip([0, *ends], ends)) for ends in (a, b)]
        links = [(i, j) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if s < f and t < e]
        assert overlaps(a, b) == links


def _expected(texts, files):
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    found, holding = [], Counter()
    for text in texts:
        encoded = first.encode(" " + (text or ""), add_special_tokens=False)
        a, b = encoded.ids, second.encode(text or "")
        a_bytes = [bytes(module.byte_symbols()[c] for c in token) for token in encoded.tokens]
        b_bytes = [
            bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, second.id_to_piece(i)) for i in b)
        ]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            found.append((0, 0, 0, "", []))
            continue
        owner = [[i for i, label in enumerate(labels) for _ in label] for labels in (a_bytes, b_bytes)]
        links = [(a[i], b[j]) for i, j in sorted(set(zip(*owner)))]
        ends = [{n for n in range(1, len(o) + 1) if n == len(o) or o[n] != o[n - 1]} for o in owner]
        groups, start = [], 0
        for end in sorted(ends[0] & ends[1]):
            groups.append("|".join(",".join(str(ids[i]) for i in dict.fromkeys(o[start:end])) for o, ids in zip(owner, (a, b))))
            start = end
        found.append((len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest(), links))
        holding.update(set(links))
    most = {a: max(n for (x, _), n in holding.items() if x == a) for a, _ in holding}
    return [
        (*f[:3], len(f[4]), sum(holding[p] == most[p[0]] for p in f[4]), sum(holding[p] for p in f[4]), f[3]) for f in found
    ]


@pytest.mark.parametrize("known", [1 << 20, 40, 0])
def test_equals_comparing_all_tokens(spark, files, monkeypatch, known):
    monkeypatch.setattr(module, "KNOWN_PAIRS", known)
    random.seed(3)
    texts = ["".join(random.choices(PIECES, k=random.randint(1, 12))) for _ in range(150)]
    texts += ["".join(random.choices("abdeinorst  ", k=60)) for _ in range(100)] + ["strawberry fields", "strawberry fields", None, "", "word " * 3000 + "x" * 5000]
    rows = [(None if i == 3 else i, text, "clash") for i, text in enumerate(texts)]
    _, found = aligned_tokens(spark.createDataFrame(rows, "doc_id long, text string, row string"), *files)
    assert sorted(tuple(r)[1:] for r in found.collect()) == sorted(_expected(texts, files))


def test_empty_table(spark, files):
    pairs, found = aligned_tokens(spark.createDataFrame([], "doc_id long, text string"), *files)
    assert pairs.count() == found.count() == 0
