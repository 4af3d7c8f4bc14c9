"""Draw documents that resemble a target collection, by importance resampling.

Texts become counts of word n-grams in a fixed number of buckets. A bucket's
gain says how much more often the target holds it than the documents do; a
document's weight is the mean gain of its n-grams. Random noise is added to
the weights such that keeping the highest sums draws documents without
replacement, each in proportion to its likeness to the target.

Inside a task, the n-grams of a batch are interned in a table: its slots hold
each distinct n-gram's bucket and count, and the n-grams of all texts find their
gains through their slots.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

BUCKETS = 10_000
LONGEST = 2
#: Bytes of text whose n-grams are interned together.
GROUP_BYTES = 1 << 20
#: Letters in lower case, digits and all bytes of other characters; every other byte separates words.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def word_runs(text: str | None, limit: int = GROUP_BYTES) -> Iterator[list[bytes]]:
    """The text's words in order, as lists of about ``limit`` bytes together."""
    words, at = (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES), 0
    while at < len(words):
        end = words.find(b" ", at + limit)
        end = len(words) if end < 0 else end
        yield words[at:end].split()
        at = end


def ngrams(texts: Iterable[str | None], longest: int = LONGEST,
           limit: int = GROUP_BYTES) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """All runs of 1 to ``longest`` words of whole texts in bounded groups, each with its text's position."""
    rows, sizes, held, size = [], [], [], 0
    for row, text in enumerate(texts):
        before: list[bytes] = []
        for words in word_runs(text, limit):
            run = before + words
            start = len(held)
            held += words
            for n in range(2, longest + 1):
                first = max(0, len(before) - n + 1)
                held += map(b" ".join, zip(*[run[first + k:] for k in range(n)]))
            before = run[max(0, len(run) - longest + 1):] if longest > 1 else []
            rows.append(row)
            sizes.append(len(held) - start)
            size += sum(map(len, words))
            if size >= limit:
                yield np.repeat(rows, sizes), held
                rows, sizes, held, size = [], [], [], 0
    if held:
        yield np.repeat(rows, sizes), held


class GramTable:
    """Distinct n-grams in an open-addressed table.

    ``slot`` is every n-gram's place in it; ``bucket`` and ``count`` belong to
    places, and are 0 where nothing is. Places follow from 64-bit hashes;
    n-grams share one only if their bytes are equal.
    """

    def __init__(self, grams: list[bytes], buckets: int = BUCKETS,
                 hash_of: Callable[[bytes], int] = xxh64_intdigest) -> None:
        n = len(grams)
        size = 1 << (2 * n).bit_length()
        held = np.empty(n, object)
        held[:] = grams
        hashes = np.fromiter(map(hash_of, grams), np.uint64, n)
        self.slot = (hashes & np.uint64(size - 1)).astype(np.int64)
        owner = np.full(size, -1)  # the n-gram that took the place
        waiting = np.arange(n)
        while len(waiting):
            at = self.slot[waiting]
            free = owner[at] < 0
            owner[at[free]] = waiting[free]
            found = owner[at]
            same = hashes[found] == hashes[waiting]
            same[same] = held[found[same]] == held[waiting[same]]
            waiting = waiting[~same]
            self.slot[waiting] = (self.slot[waiting] + 1) & (size - 1)
        taken = np.flatnonzero(owner >= 0)
        self.bucket = np.zeros(size, np.int64)
        self.bucket[taken] = np.fromiter(map(zlib.crc32, held[owner[taken]]), np.int64, len(taken)) % buckets
        self.count = np.bincount(self.slot, minlength=size)


def bucket_counts(texts: DataFrame, text: str = "text", longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket; only these counts reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, grams in ngrams(batch.column(0).to_pylist(), longest):
                table = GramTable(grams, buckets)
                np.add.at(total, table.bucket, table.count)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    found = texts.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for bucket, n in found.collect():  # a row for each bucket at most
        counts[bucket] = n
    return counts


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the documents, rounded down.

    Every bucket counts once more than it was seen, so none has a share of zero.
    """
    own_all, target_all = float(own.sum() + len(own)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * own_all / ((s + 1.0) * target_all)))
                     for s, t in zip(own.tolist(), target.tolist())], np.int64)


def weight_of(text: Column, gains: np.ndarray, longest: int = LONGEST) -> Column:
    """Struct of a text's number of ``features`` (n-grams) and its ``weight``: their mean gain, rounded down.

    A text without words, or a null one, has weight 0.
    """

    @F.arrow_udf("features long, weight long")
    def apply(texts: pa.Array) -> pa.Array:
        features, gained = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        for rows, grams in ngrams(texts.to_pylist(), longest):
            table = GramTable(grams, len(gains))
            features += np.bincount(rows, minlength=len(texts))
            np.add.at(gained, rows, gains[table.bucket][table.slot])
        return pa.StructArray.from_arrays([pa.array(features), pa.array(gained // np.maximum(features, 1))],
                                          ["features", "weight"])

    return apply(text)


def noise_of(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, the same for a key whenever it is drawn."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    part = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((part + 0.5) / 4294967296.0)))


def ranked(scored: DataFrame, key: str, percent: int) -> DataFrame:
    """Adds ``rank`` to the best ``percent`` of the rows that are ``eligible``, ties going to the smaller key.

    Scores are whole numbers in a narrow range (some ten thousand values at any size), and noise spreads equal
    weights over them. So a count for each score gives the rank of its first row, and rows are put in order only
    within a score.
    """
    sizes = scored.where("eligible").groupBy("score").agg(F.count("*").alias("n"))
    order = Window.orderBy(F.desc("score"))
    drawn = sizes.agg(F.floor(F.sum("n") * percent / 100).alias("drawn"))
    before = sizes.select("score", F.lit(True).alias("eligible"), (F.sum("n").over(order) - F.col("n")).alias("before"))
    before = before.crossJoin(F.broadcast(drawn)).where(F.col("before") < F.col("drawn"))  # drawn is one row
    within = F.row_number().over(Window.partitionBy("score", "eligible").orderBy(F.asc_nulls_last(key)))
    rank = F.col("before") + within
    return scored.join(F.broadcast(before), ["score", "eligible"], "left").withColumn(
        "rank", F.when(rank <= F.col("drawn"), rank)).drop("before", "drawn")


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 25,
             least_words: int = 20, seed: int = 7, longest: int = LONGEST, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, by likeness to the texts of ``target``.

    Returns a row for every document: its key, ``n_features``, ``weight``, ``score`` and ``rank``, which is null for
    those not drawn. Null texts count as empty. Rows that share a key have the same noise and are ranked one by one;
    null keys come last among equal scores. Without target texts, the documents' rare n-grams have the higher gains.
    """
    gains = bucket_gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, text, longest, buckets))
    least_features = sum(max(0, least_words - n) for n in range(longest))  # those of least_words words
    found = docs.select(F.col(key).alias("key"), weight_of(F.col(text), gains, longest).alias("found"))
    scored = found.select("key", F.col("found.features").alias("n_features"), F.col("found.weight").alias("weight"),
                          (F.col("found.weight") + noise_of(F.col("key"), seed)).alias("score"),
                          (F.col("found.features") >= least_features).alias("eligible")).checkpoint()
    return ranked(scored, "key", percent).select(
        F.col("key").alias(key), "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"))
