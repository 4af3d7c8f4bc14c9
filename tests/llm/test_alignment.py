"""Aligned tokens against a plain search for overlaps."""

from __future__ import annotations

import base64
import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from tallyloft.llm.alignment import align_tokens

TEXTS = [None, "", " ", "  ", "a", " a  b ", "The unbelievable truth", "The unbelievable truth", "tabs\tand\n lines \n", "▁ marker",
         "<|endoftext|> </s> <0x0A>", "naïve café 日本語 😀 I'll", "x" * 300, "word " * 50, "\x00\x1c zero"]


def plain(text, a, b, a_bytes, b_bytes):
    """Groups and links of a text, comparing all tokens of one side with those of the other."""
    spans = []
    for ids, spelling in ((a, a_bytes), (b, b_bytes)):
        end, side = 0, []
        for k in ids:
            side.append((end, end + len(spelling(k)), k))
            end += len(spelling(k))
        if b"".join(map(spelling, ids)) != f" {text}".encode():
            return [], []
        spans.append(side)
    links = [(x[2], y[2]) for x in spans[0] for y in spans[1] if x[0] < y[1] and y[0] < x[1]]
    cuts = [0, *sorted({x[1] for x in spans[0]} & {y[1] for y in spans[1]})]
    inside = lambda side, low, high: ",".join(str(k) for first, last, k in side if low <= first and last <= high)
    return [f"{inside(spans[0], *c)}|{inside(spans[1], *c)}" for c in zip(cuts, cuts[1:])], links


def test_alignment_equals_a_plain_search(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(f"{folder}/byte_bpe_50k.json") as a_file, open(f"{folder}/piece_bpe_32k.model", "rb") as b_file:
        byte_level, pieces = a_file.read(), b_file.read()
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(TEXTS)], "doc_id long, text string, digest string, copies string")
    got = {r.doc_id: r for r in align_tokens(docs, byte_level, pieces).collect()}

    a_side, b_side = tokenizers.Tokenizer.from_str(byte_level), sentencepiece.SentencePieceProcessor(model_proto=pieces)
    a_side.encode_special_tokens = True
    with open(f"{folder}/byte_bpe_50k.tiktoken", "rb") as ranks:
        spelt = {int(k): base64.b64decode(token) for token, k in map(bytes.split, ranks)}
    piece = lambda k: bytes([int(b_side.id_to_piece(k)[3:5], 16)]) if b_side.is_byte(k) else b_side.id_to_piece(k).replace("▁", " ").encode()
    found = []
    for text in TEXTS:
        a, b = (a_side.encode(f" {text}", add_special_tokens=False).ids, b_side.encode(text)) if text else ([], [])
        groups, links = plain(text, a, b, spelt.get, piece) if text else ([], [])
        found.append((len(a) if groups else 0, len(b) if groups else 0, groups, links))
    count = Counter(link for *_, links in found for link in links)
    most = {}
    for (_, b), n in count.items():
        most[b] = max(n, most.get(b, 0))
    for k, (n_a, n_b, groups, links) in enumerate(found):
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        assert tuple(got[k]) == (k, n_a, n_b, len(groups), len(links), sum(count[x] == most[x[1]] for x in links),
                                 sum(count[x] for x in links), digest), TEXTS[k]
    assert got[9].n_a == 0  # the marker is spelt as a space
    assert align_tokens(docs.limit(0), byte_level, pieces).count() == 0
