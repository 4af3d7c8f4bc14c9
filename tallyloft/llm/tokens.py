"""SentencePiece ids and decoded texts, segmenting each distinct word once.

When no piece of a model crosses the start of a marked word (a run of white
space markers and what follows it), a text's ids are those of its marked words
in order. A batch of texts then needs the segmentation of each distinct marked
word only; the ids of all texts follow by position.
"""

from __future__ import annotations

import functools
import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloft.llm import chars

MARKER = "▁"
MARKED_WORD = re.compile(f"{MARKER}+[^{MARKER}]*")
#: Has leading, repeated and trailing spaces, a ligature and a line end, which a normalising model changes.
PROBE = " a  ﬁ b\n "
#: Characters whose words are looked up together; few enough to stay in the cache.
GROUP_CHARS = 1 << 19


def spaces_marked(text: str) -> str:
    return (MARKER + text.replace(" ", MARKER)) if text else ""


@functools.lru_cache(maxsize=2)
def load_model(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, bool]:
    """The processor, and whether marked words can be segmented on their own."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = (processor.id_to_piece(k) for k in range(processor.get_piece_size()))
    apart = all(MARKER not in name.lstrip(MARKER) for name in names)
    same = processor.encode(PROBE, out_type=str) and "".join(processor.encode(PROBE, out_type=str)).replace(
        "<0x0A>", "\n") == spaces_marked(PROBE)
    return processor, apart and same and processor.piece_to_id(MARKER) != processor.unk_id()


class WordTable:
    """Ids of every distinct marked word met so far, one after the other."""

    def __init__(self, processor: sentencepiece.SentencePieceProcessor) -> None:
        self.processor = processor
        names = [processor.id_to_piece(k) for k in range(processor.get_piece_size())]
        self.opens = np.array([name.startswith(MARKER) for name in names])
        self.blank = np.array([not name.strip(MARKER) for name in names])
        self.rows: dict[str, int] = {}
        self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _add(self, words: list[str], ids: list[int], sizes: np.ndarray) -> None:
        self.rows.update(zip(words, range(len(self.rows), len(self.rows) + len(words))))
        self.ids = np.concatenate([self.ids, np.array(ids, np.int32)])
        self.sizes = np.concatenate([self.sizes, sizes])

    def look_up(self, words: list[str]) -> np.ndarray:
        """The table row of every word; new words are segmented and added."""
        new = [w for w in dict.fromkeys(words) if w not in self.rows]
        # The processor puts one marker before a text itself; of a marker alone nothing would be left.
        for word in [w for w in new if not w.strip(MARKER)]:
            ids = self.processor.encode(word[1:]) or [self.processor.piece_to_id(MARKER)]
            self._add([word], ids, np.array([len(ids)]))
        new = [w for w in new if w.strip(MARKER)]
        if new:
            ids = self.processor.encode("".join(new)[1:])
            # A word begins with a piece that opens with a marker, unless only markers stand before it.
            begins = np.flatnonzero(self.opens[ids] & ~np.append(False, self.blank[ids][:-1]))
            self._add(new, ids, np.diff(np.append(begins, len(ids))))
        return np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))

    def spread(self, rows: np.ndarray) -> np.ndarray:
        """The ids of all given rows in a line."""
        sizes = self.sizes[rows]
        ends = np.cumsum(sizes)
        first = (np.cumsum(self.sizes) - self.sizes)[rows]
        return self.ids[np.repeat(first - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]


def encode(texts: list[str | None], model: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a line, and how many each text has; a null text counts as empty."""
    processor, apart = load_model(model)
    ids, sizes = [np.zeros(0, np.int32)], np.zeros(len(texts), np.int64)
    table = WordTable(processor)
    for start, held in chars.whole_texts(texts, GROUP_CHARS):
        if apart:
            words = [MARKED_WORD.findall(spaces_marked(t)) for t in held]
            counts = np.fromiter(map(len, words), np.int64, len(words))
            rows = table.look_up([w for each in words for w in each])
            ids.append(table.spread(rows))
            before = np.concatenate(([0], np.cumsum(table.sizes[rows])))
            ends = np.cumsum(counts)
            sizes[start:start + len(held)] = before[ends] - before[ends - counts]
        else:
            found = processor.encode(held, num_threads=1)
            ids.append(np.fromiter((i for x in found for i in x), np.int32))
            sizes[start:start + len(held)] = list(map(len, found))
    return np.concatenate(ids), sizes


def decode(ids: np.ndarray, sizes: np.ndarray, model: bytes) -> list[str]:
    """The text of every run of ``sizes`` ids."""
    processor, _ = load_model(model)
    ends = np.cumsum(sizes)
    return [processor.decode(ids[end - size:end].tolist()) if size else "" for end, size in zip(ends, sizes)]


def read_model(path: str) -> bytes:
    """The model file's content, which travels with the job so that executors need no copy of the file."""
    with open(path, "rb") as file:
        return file.read()


def tokens_of(text: Column, model: bytes) -> Column:
    """Struct of ``ids`` (no begin or end ids) and ``decoded``, the text read back from them.

    A null or empty text has no ids and decodes to empty text.
    """

    @F.arrow_udf("ids array<int>, decoded string")
    def apply(texts: pa.Array) -> pa.Array:
        ids, sizes = encode(texts.to_pylist(), model)
        offsets = pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32())
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())),
                                           pa.array(decode(ids, sizes, model), pa.string())], ["ids", "decoded"])

    return apply(text)
