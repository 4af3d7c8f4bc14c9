"""Text quality by a generalised additive model with pairwise interactions.

A text becomes a dozen measurements. Shallow trees, boosted feature by feature
in turn, add up to one lookup table for each measurement and one for each of a
few pairs; scoring is adding up table entries.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloft.llm import chars
from tallyloft.llm.sampling import labelled_texts

FEATURES = ("capitals", "symbols", "digits", "word length", "words", "line length", "distinct words",
            "distinct lines", "marks", "single letters")
COMMON_MARKS = ".,;:'\"-()?"


def _run_sums(codes: np.ndarray, begin: np.ndarray, end: np.ndarray, before: int = 0) -> np.ndarray:
    """A hash of every run of characters; the first run goes on after ``before`` characters, whose hash is to be added."""
    place = np.arange(len(codes)) - np.repeat(np.append(0, begin), np.diff(np.concatenate(([0], begin, [len(codes)]))))
    if before:
        place[:end[0]] += before
    terms = chars.mixed(codes + (place.astype(np.uint64) << np.uint64(32)))
    total = np.concatenate(([np.uint64(0)], np.cumsum(terms)))
    return total[end] - total[begin]


def _distinct(codes: np.ndarray, begin: np.ndarray, end: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Distinct runs of characters per text."""
    if not len(begin):
        return np.zeros(n)
    ids = chars.mixed(_run_sums(codes, begin, end)) >> np.uint64(20)
    return np.bincount((np.unique(ids | owner.astype(np.uint64) << np.uint64(44)) >> np.uint64(44)).astype(np.int64), minlength=n)


def _runs_of_long(text: str, inside: Callable[[np.ndarray], np.ndarray]) -> tuple[int, int, int]:
    """How many runs a text has, how many distinct ones, and how many of one character.

    The text is read piece by piece; runs that cross a cut stay whole.
    """
    sums, sizes, before = [], [], 0
    for at in range(0, len(text), chars.BLOCK_CHARS):
        codes = chars.code_points(text[at:at + chars.BLOCK_CHARS])
        begin, end = chars.runs(inside(codes))
        if not len(begin):
            before = 0
            continue
        before = before if begin[0] == 0 else 0
        found, size = _run_sums(codes, begin, end, before), end - begin
        if before:
            found[:1] += sums[-1][-1:]
            size[0] += before
            sums[-1], sizes[-1] = sums[-1][:-1], sizes[-1][:-1]
        before = int(size[-1]) if end[-1] == len(codes) else 0
        sums.append(found)
        sizes.append(size)
    if not sums:
        return 0, 0, 0
    lengths = np.concatenate(sizes)
    return len(lengths), len(np.unique(np.concatenate(sums))), int((lengths == 1).sum())


def measure(texts: pd.Series) -> np.ndarray:
    """The measurements of every text, in the order of FEATURES; a null text counts as empty."""
    counts = np.zeros((len(texts), 12))
    common = np.array([ord(c) for c in COMMON_MARKS], np.uint32)
    for rows, held in chars.blocks(texts):
        codes, starts = chars.joined(held)
        flags = chars.char_classes()[codes]
        letter, space = (flags & chars.LETTER) > 0, (flags & chars.SPACE) > 0
        other = flags == 0
        mark = other & np.isin(codes, common)
        begin, end = chars.runs(~space)
        owner = np.searchsorted(starts, begin, side="right") - 1
        line_begin, line_end = chars.runs(codes != 10)
        line_owner = np.searchsorted(starts, line_begin, side="right") - 1
        n = len(held)
        found = [np.add.reduceat(x, starts, dtype=np.int64) for x in
                 (letter, (flags & chars.UPPER) > 0, (flags & chars.DIGIT) > 0, other & ~mark, mark, ~space)]
        found += [np.bincount(owner, minlength=n), _distinct(codes, begin, end, owner, n),
                  np.bincount(line_owner, minlength=n), _distinct(codes, line_begin, line_end, line_owner, n),
                  np.bincount(owner, end - begin == 1, n), np.diff(np.append(starts, len(codes)))]
        np.add.at(counts, rows, np.stack(found, axis=1))
    for row, text in enumerate(texts):
        if text and len(text) > chars.BLOCK_CHARS:  # was cut, and with it words and lines
            words, distinct, single = _runs_of_long(text, lambda c: (chars.char_classes()[c] & chars.SPACE) == 0)
            lines, own_lines, _ = _runs_of_long(text, lambda c: c != 10)
            counts[row, 6:] = words, distinct, lines, own_lines, single, len(text) + 1
    letters, upper, digits, symbols, marks, solid, words, distinct, lines, own_lines, single, size = counts.T
    part = lambda a, b: a / np.maximum(b, 1)
    return np.stack([part(upper, letters), part(symbols, solid), part(digits, solid), part(solid, words), np.log1p(words),
                     np.log1p(part(size, lines)), part(distinct, words), part(own_lines, lines), part(marks, words),
                     part(single, words)], axis=1)


@dataclass
class AdditiveModel:
    """Bin edges of every feature, a table for each feature, and tables for pairs on coarser bins."""

    start: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    coarse: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Sum of the table entries of each row's bins, as a probability."""
        total = np.full(len(x), self.start)
        bins = [np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(self.edges)]
        for table, b in zip(self.tables, bins):
            total += table[b]
        for (i, j), table in self.pairs.items():
            total += table[self.coarse[i][bins[i]], self.coarse[j][bins[j]]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _leaf(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope / (weight + 1.0)


def _gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope ** 2 / (weight + 1.0)


def _grow(slope: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Leaf values by bin of the tree that splits ordered bins best, ``depth`` levels deep."""
    if depth and len(slope) > 1:
        left, left_weight = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
        gain = _gain(left, left_weight) + _gain(slope.sum() - left, weight.sum() - left_weight)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > _gain(slope.sum(), weight.sum()) + 1e-9:
            return np.concatenate([_grow(slope[:cut], weight[:cut], depth - 1), _grow(slope[cut:], weight[cut:], depth - 1)])
    return np.full(len(slope), _leaf(slope.sum(), weight.sum()))


def _quadrants(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree on two features with one cut on each: its gain and its table."""
    best, table = 0.0, np.zeros_like(slope)
    s, w = np.cumsum(np.cumsum(slope, 0), 1), np.cumsum(np.cumsum(weight, 0), 1)
    parts = [(s[:-1, :-1], w[:-1, :-1]), (s[:-1, -1:] - s[:-1, :-1], w[:-1, -1:] - w[:-1, :-1]),
             (s[-1:, :-1] - s[:-1, :-1], w[-1:, :-1] - w[:-1, :-1]),
             (s[-1, -1] - s[:-1, -1:] - s[-1:, :-1] + s[:-1, :-1], w[-1, -1] - w[:-1, -1:] - w[-1:, :-1] + w[:-1, :-1])]
    gain = sum(_gain(a, b) for a, b in parts) - _gain(s[-1, -1], w[-1, -1])
    if gain.size:
        i, j = np.unravel_index(gain.argmax(), gain.shape)
        best = float(gain[i, j])
        a, b, c, d = (_leaf(x[i, j], y[i, j]) for x, y in parts)
        table[:i + 1, :j + 1], table[:i + 1, j + 1:], table[i + 1:, :j + 1], table[i + 1:, j + 1:] = a, b, c, d
    return best, table


def fit_additive(x: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.1, bins: int = 32,
                 coarse_bins: int = 8, n_pairs: int = 5) -> AdditiveModel:
    """Boost the tables cyclically: all single features, then the pairs that still explain most."""
    labels = np.asarray(labels, float)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    if len(set(labels)) < 2:
        return model
    for k in range(x.shape[1]):
        edges = np.unique(np.quantile(x[:, k], np.linspace(0, 1, bins + 1)[1:-1]))
        model.edges.append(edges)
        model.tables.append(np.zeros(len(edges) + 1))
        model.coarse.append(np.arange(len(edges) + 1) * coarse_bins // (len(edges) + 1))
    binned = [np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(model.edges)]
    total = np.full(len(x), model.start)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for table, b in zip(model.tables, binned):
            slope, weight = slopes()
            step = rate * _grow(np.bincount(b, slope, len(table)), np.bincount(b, weight, len(table)), 2)
            table += step
            total += step[b]
    cells = {(i, j): model.coarse[i][binned[i]] * coarse_bins + model.coarse[j][binned[j]]
             for i, j in combinations(range(x.shape[1]), 2)}

    def best_tree(cell: np.ndarray) -> tuple[float, np.ndarray]:
        slope, weight = slopes()
        grid = [np.bincount(cell, v, coarse_bins ** 2).reshape(coarse_bins, -1) for v in (slope, weight)]
        return _quadrants(*grid)

    strongest = sorted(cells, key=lambda p: -best_tree(cells[p])[0])[:n_pairs]
    model.pairs = {p: np.zeros((coarse_bins, coarse_bins)) for p in strongest}
    for _ in range(rounds // 3):
        for pair, table in model.pairs.items():
            step = rate * best_tree(cells[pair])[1]
            table += step
            total += step.ravel()[cells[pair]]
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, learn: Column, per_label: int = 3000,
                  key: str = "doc_id", text: str = "text", label: str = "quality") -> AdditiveModel:
    """Fit on about ``per_label`` labelled texts of each label; ``learn`` marks the labels that may be used.

    Without labels of both kinds every text gets the share of good ones (0.5 without any).
    """
    sample = labelled_texts(docs, labels, label, learn, per_label, key, text)
    return fit_additive(measure(sample[text]), sample[label].to_numpy())


def quality_scorer(model: AdditiveModel) -> Callable[[pd.Series], pd.Series]:
    return lambda texts: pd.Series(model.score(measure(texts)))


def quality_of(text: Column, model: AdditiveModel) -> Column:
    """Probability that the text is good; a null text counts as empty."""
    score = quality_scorer(model)

    @F.pandas_udf("double")
    def apply(texts: pd.Series) -> pd.Series:
        return score(texts)

    return apply(text)
