"""Align the tokens of two tokenizers by the bytes they cover, and count which ids meet.

Copies of a text are tokenised and aligned once: texts are grouped by their
full content, and what a text adds to the counts is weighted by its number of
copies. The measures then go back to all documents.

Inside a task, texts are aligned many at a time: their tokens' ends are offsets
into one row of bytes, in which both tokenizers' tokens are looked up.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloft.llm.chars import whole_texts
from tallyloft.llm.joins import join_checked
from tallyloft.llm.tokens import MARKER
from tallyloft.session import shared_dir
from tallyloft.sources.tables import TableStore

#: A pair's first id counts so many times in its number; ids are below it.
PAIR = 1 << 32
#: Characters of texts that are aligned together.
GROUP_CHARS = 1 << 18
#: Distinct pairs up to which their counts are sent to every executor (about 16 bytes each).
BROADCAST_PAIRS = 2_000_000
MEASURES = ["n_a", "n_b", "n_groups", "n_links"]


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable characters of Latin-1 stand for themselves, the others are numbered from 256 on.
    """
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Side:
    """One tokenizer's vocabulary: the bytes of every id."""

    def __init__(self, spelling: list[bytes]) -> None:
        self.spelling = spelling
        self.lengths = np.array([len(s) for s in spelling], np.int64)
        #: Every id as text, followed by the sign for another token of its side, the other side's tokens or another group.
        self.names = np.array([[f"{k}{sign}" for k in range(len(spelling))] for sign in ",|;"], object)

    def spells(self, ids: list[int], text: bytes) -> bool:
        return b"".join([self.spelling[k] for k in ids]) == text


class Aligner:
    """Encodes texts with a byte-level and a SentencePiece tokenizer and aligns their tokens."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        self.first = tokenizers.Tokenizer.from_str(byte_level)
        self.first.encode_special_tokens = True  # their strings in a text are ordinary text
        alphabet, vocabulary = byte_alphabet(), self.first.get_vocab(with_added_tokens=False)
        spelling = [b""] * (max(vocabulary.values()) + 1)
        for token, k in vocabulary.items():
            spelling[k] = bytes(alphabet[c] for c in token)
        self.a = Side(spelling)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [self.second.id_to_piece(k) for k in range(self.second.get_piece_size())]
        self.b = Side([bytes([int(name[3:5], 16)]) if self.second.is_byte(k) else name.replace(MARKER, " ").encode()
                       for k, name in enumerate(names)])

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Both sides' ids of all texts after a space; none where a side's tokens do not spell the text exactly."""
        coded = self.first.encode_batch_fast([f" {t}" for t in texts], add_special_tokens=False)
        a, b = [c.ids for c in coded], self.second.encode(texts, num_threads=1)  # which puts the space itself
        for k, text in enumerate(texts):
            spelt = f" {text}".encode()
            if not text or not self.a.spells(a[k], spelt) or not self.b.spells(b[k], spelt):
                a[k], b[k] = [], []
        return a, b

    def aligned(self, texts: list[str]) -> Iterator[tuple[tuple[int, int, int, int], str, np.ndarray]]:
        """For every text its numbers of tokens, groups and links, its groups as text, and the pair of every link.

        A group ends where a token of both sides ends. A link is a stretch between neighbouring ends of either side:
        one token of each side covers it, and no two tokens share more than one.
        """
        split = self.encode(texts)
        count_a, count_b = (np.array([len(ids) for ids in side]) for side in split)
        a, b = (np.fromiter(chain.from_iterable(side), np.int64) for side in split)
        end_a, end_b = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        ends = np.sort(np.concatenate([end_a, end_b]), kind="stable")
        again = np.diff(ends, prepend=0) == 0  # ends of both sides stand here twice
        edges, shared = ends[~again], ends[again]
        pairs = a[np.searchsorted(end_a, edges)] * PAIR + b[np.searchsorted(end_b, edges)]

        # In the line of groups, a group's tokens of the first side stand before those of the second.
        group_a, group_b = np.searchsorted(shared, end_a), np.searchsorted(shared, end_b)
        b_until = np.concatenate(([0], np.searchsorted(end_b, shared, "right")))
        a_until = np.searchsorted(end_a, shared, "right")
        line = np.empty(len(a) + len(b), object)
        line[np.arange(len(a)) + b_until[group_a]] = self.a.names[np.where(shared[group_a] == end_a, 1, 0), a]
        line[np.arange(len(b)) + a_until[group_b]] = self.b.names[np.where(shared[group_b] == end_b, 2, 0), b]

        last_a = np.cumsum(count_a)
        text_end = np.concatenate(([0], end_a))[last_a]
        last_link, last_group = np.searchsorted(edges, text_end, "right"), np.searchsorted(shared, text_end, "right")
        last_token = last_a + np.cumsum(count_b)
        totals = np.stack([last_a, np.cumsum(count_b), last_group, last_link], axis=1)
        sizes = np.diff(totals, axis=0, prepend=0)
        for k, (tokens, links) in enumerate(zip(last_token, last_link)):
            own = line[tokens - count_a[k] - count_b[k]:tokens].tolist()
            yield tuple(sizes[k].tolist()), "".join(own)[:-1], pairs[links - sizes[k, 3]:links]


@functools.lru_cache(maxsize=2)
def load_aligner(byte_level: str, pieces: bytes) -> Aligner:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core; Spark runs tasks side by side
    return Aligner(byte_level, pieces)


def aligned_tokens_of(text: Column, byte_level: str, pieces: bytes) -> Column:
    """Struct of a text's ``n_a``, ``n_b``, ``n_groups``, ``n_links``, the digest of its groups, and its ``pairs``.

    ``byte_level`` is the content of a byte-level tokenizer's JSON file, ``pieces`` that of a SentencePiece model.
    ``pairs`` counts the links of each pair of ids. Texts that are null, empty or not spelt exactly by both sides'
    tokens have zeros, an empty digest and no pairs.
    """
    kind = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<struct<pair: long, links: long>>"

    @F.arrow_udf(kind)
    def apply(texts: pa.Array) -> pa.Array:
        aligner = load_aligner(byte_level, pieces)
        sizes, digests, ends = np.zeros((len(texts), 4), np.int64), [""] * len(texts), np.zeros(len(texts) + 1, np.int32)
        pairs, links = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for start, held in whole_texts((t.as_py() for t in texts), GROUP_CHARS):
            for k, (numbers, groups, met) in enumerate(aligner.aligned(held), start):
                if groups:
                    sizes[k], digests[k] = numbers, hashlib.sha256(groups.encode()).hexdigest()
                    own, counts = np.unique(met, return_counts=True)
                    pairs.append(own)
                    links.append(counts)
                    ends[k + 1] = len(own)
        counted = pa.StructArray.from_arrays([pa.array(np.concatenate(pairs)), pa.array(np.concatenate(links))], ["pair", "links"])
        return pa.StructArray.from_arrays(
            [*(pa.array(column) for column in np.ascontiguousarray(sizes.T)), pa.array(digests, pa.string()),
             pa.ListArray.from_arrays(pa.array(np.cumsum(ends, dtype=np.int32)), counted)],
            [*MEASURES, "groups_sha256", "pairs"])

    return apply(text)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links hold each ``pair`` of ids, copies included, and whether no other pair of its second id has more."""
    counts = (aligned.select("copies", F.inline("pairs")).groupBy("pair")
              .agg(F.sum(F.col("links") * F.col("copies")).alias("count")))
    counts = counts.withColumn("b", F.col("pair") % PAIR).checkpoint()
    most = counts.groupBy("b").agg(F.max("count").alias("most"))  # one row for each id of the vocabulary at most
    return counts.join(F.broadcast(most), "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def align_tokens(docs: DataFrame, byte_level: str, pieces: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token alignment measures of every document.

    Besides the measures of :func:`aligned_tokens_of` there are ``n_best``, the links whose pair is the most frequent
    one of its second id, and ``count_sum``, the sum of all links' pair counts; both counts cover all documents. Rows
    that repeat a key or a text each have their own row, and each counts. What is aligned is kept in the session's
    shared folder.
    """
    spark = docs.sparkSession
    digest = F.unhex(F.sha2(F.col("text"), 256))
    own = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    texts = own.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    found = texts.select(digest.alias("digest"), "copies", aligned_tokens_of(F.col("text"), byte_level, pieces).alias("found"))
    aligned = TableStore(spark, shared_dir(spark)).stage("aligned-texts", found.select("digest", "copies", "found.*"))
    met = join_checked(aligned.select("digest", F.inline("pairs")), pair_counts(aligned), "pair", rows=BROADCAST_PAIRS)
    sums = met.groupBy("digest").agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
                                     F.sum(F.col("links") * F.col("count")).alias("count_sum"))
    measures = aligned.select("digest", *MEASURES, "groups_sha256").join(sums, "digest", "left")
    joined = own.select("key", digest.alias("digest")).join(measures, "digest", "left")
    return joined.select(F.col("key").alias(key), *[F.coalesce(c, F.lit(0)).alias(c) for c in [*MEASURES, "n_best", "count_sum"]],
                         F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
