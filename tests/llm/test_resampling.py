"""Importance resampling against a plain version over made-up texts."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from tallyloft.llm.resampling import GramTable, ngrams, resample


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def test_ngrams_of_cut_texts_are_those_of_whole_ones():
    texts = ["One two-three, ÄÖ 4", None, "", "word", "a b " * 50, "x" * 40 + " y"]
    for limit in (1, 7, 1 << 20):
        found = [Counter() for _ in texts]
        for rows, grams in ngrams(texts, 2, limit):
            for row, gram in zip(rows, grams, strict=True):
                found[row][gram.decode()] += 1
        assert found == [Counter(features(t)) for t in texts]


def test_table_tells_ngrams_with_one_hash_apart():
    grams = [b"a", b"b", b"a", b"c", b"b", b"a"]
    for hash_of in (lambda g: 7, lambda g: (1 << 64) - 1 - g[0] % 2):
        table = GramTable(grams, 10_000, hash_of)
        assert table.count[table.slot].tolist() == [3, 2, 3, 1, 2, 3]
        assert table.bucket[table.slot].tolist() == [zlib.crc32(g) % 10_000 for g in grams]
    assert GramTable([]).count.sum() == 0


def test_draw_equals_a_plain_version(spark):
    rng = np.random.default_rng(3)
    texts = [None, "", "Too short"] + [" ".join(rng.choice(["Sea", "wind", "and", "bread", "wine"], n)) for n in range(15, 75)]
    target = ["sea wind sea wind", None, "wind and sea"]
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(texts)], "doc_id long, text string, score string, found string")
    got = {r.doc_id: tuple(r)[1:] for r in resample(docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()}

    own, wanted = (Counter(zlib.crc32(f.encode()) % 10_000 for t in side for f in features(t)) for side in (texts, target))
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (own.total() + 10_000) / ((own[b] + 1) * (wanted.total() + 10_000))))
            for b in own}
    want, eligible = {}, []
    for key, text in enumerate(texts):
        found = features(text)
        weight = sum(gain[zlib.crc32(f.encode()) % 10_000] for f in found) // max(1, len(found))
        part = int(hashlib.sha256(f"7:{key}".encode()).hexdigest()[:8], 16)
        want[key] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((part + 0.5) / 2**32))), None]
        eligible += [key] if len(found) >= 39 else []
    for rank, key in enumerate(sorted(eligible, key=lambda k: (-want[k][2], k))[:len(eligible) // 4]):
        want[key][3] = rank + 1
    assert got == {key: tuple(row) for key, row in want.items()}


def test_repeated_and_missing_keys_are_ranked_one_by_one(spark):
    docs = spark.createDataFrame([(k, "some words " * 20) for k in [1, 1, 1, None, None, 2, 3, 4]], "doc_id long, text string")
    ranks = [r.rank for r in resample(docs, docs, percent=100).collect()]
    assert sorted(ranks) == list(range(1, 9))
    assert resample(docs.limit(0), docs).count() == 0
