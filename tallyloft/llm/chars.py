"""Texts as arrays of code points, for vectorised work inside a task."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np

LETTER, UPPER, DIGIT, SPACE = 1, 2, 4, 8

#: Characters handled at once; longer texts are cut after white space.
BLOCK_CHARS = 1 << 19


@functools.cache
def char_classes() -> np.ndarray:
    """For every code point, its flags out of LETTER, UPPER, DIGIT and SPACE."""
    flags = np.zeros(0x110000, np.uint8)
    for code in range(0x33500):  # no letters, digits or spaces are assigned beyond
        c = chr(code)
        if c.isalpha():
            flags[code] = LETTER | (UPPER if c.isupper() else 0)
        elif c.isdigit():
            flags[code] = DIGIT
        elif c.isspace():
            flags[code] = SPACE
    return flags


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def pieces(text: str, limit: int = BLOCK_CHARS, by_letters: bool = False) -> Iterator[str]:
    """The text whole, or cut after white space into pieces of at most ``limit`` characters.

    With ``by_letters`` it is cut after any character that is no letter, so
    that no run of letters is cut in scripts without spaces. A word (or run)
    longer than ``limit`` is cut inside.
    """
    at = 0
    while len(text) - at > limit:
        if by_letters:
            cut = at + limit
            while cut > at and text[cut - 1].isalpha():
                cut -= 1
        else:
            cut = max(text.rfind(" ", at, at + limit), text.rfind("\n", at, at + limit)) + 1
        cut = cut if cut > at else at + limit
        yield text[at:cut]
        at = cut
    yield text[at:]


def blocks(texts: Iterable[str | None], limit: int = BLOCK_CHARS,
           by_letters: bool = False) -> Iterator[tuple[list[int], list[str]]]:
    """Positions of texts with their pieces, grouped to about ``limit`` characters; null counts as empty."""
    rows: list[int] = []
    held: list[str] = []
    size = 0
    for row, text in enumerate(texts):
        for piece in pieces(text or "", limit, by_letters):
            if held and size + len(piece) > limit:
                yield rows, held
                rows, held, size = [], [], 0
            rows.append(row)
            held.append(piece)
            size += len(piece)
    if held:
        yield rows, held


def whole_texts(texts: Iterable[str | None], limit: int = 4 * BLOCK_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of about ``limit`` characters together, uncut, with the first one's position."""
    start, held, size = 0, [], 0
    for k, text in enumerate(texts):
        text = text or ""
        if held and size + len(text) > limit:
            yield start, held
            start, held, size = k, [], 0
        held.append(text)
        size += len(text)
    if held:
        yield start, held


def joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, a line end after each, and where each text starts."""
    codes = code_points("\n".join(texts) + "\n")
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    return codes, np.cumsum(lengths) - lengths


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of every run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).view(np.int8)))
    return edges[::2], edges[1::2]


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values with their bits well mixed, for use as table positions."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def grams(letters: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and positions of the runs of ``size`` characters inside words.

    ``letters`` holds 0 outside words; a gram may begin or end with one such 0,
    which marks a word's edge.
    """
    n = len(letters) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    ids = letters[:n].astype(np.uint64)
    inner = np.ones(n, bool)
    for k in range(1, size):
        ids = ids * np.uint64(1_000_003) + letters[k:k + n]
        if k < size - 1:
            inner &= letters[k:k + n] != 0
    at = np.flatnonzero(inner)
    return mixed(ids[at] + np.uint64(size)), at
