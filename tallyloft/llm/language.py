"""Language identification by Bloom filters that answer for all languages at once.

Every slot of one hash table holds a bit for each language. A character n-gram
sets its languages' bits in a few slots; the bits common to those slots name
the languages that have the n-gram. Per language the hits of a text are
counted, corrected for the filter's known share of false positives, and the
language with most of them wins.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloft.llm import chars
from tallyloft.llm.sampling import sample_per_label

UNDETERMINED = "und"
GRAM_SIZES = (3, 4)
HASHES = 3


@dataclass
class LanguageFilter:
    """Bit-sliced Bloom filter: ``slots`` has a row of language bits for each position."""

    languages: list[str]
    slots: np.ndarray
    false_rate: np.ndarray

    def positions(self, ids: np.ndarray) -> list[np.ndarray]:
        step = (ids >> np.uint64(40)) | np.uint64(1)
        last = np.uint64(len(self.slots) - 1)
        return [((ids + np.uint64(k) * step) & last).astype(np.int64) for k in range(HASHES)]

    def members(self, ids: np.ndarray) -> np.ndarray:
        """For every n-gram the packed bits of all languages that have it."""
        first, *others = self.positions(ids)
        bits = self.slots[first]
        for at in others:
            bits &= self.slots[at]
        return bits


def _letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    codes, starts = chars.joined([t.lower() for t in texts])
    return np.where(chars.char_classes()[codes] & chars.LETTER, codes, 0), starts


def fit_language_filter(texts: list[str], languages: list[str], least: int = 3,
                        share: float = 0.3, slots_per_gram: int = 12) -> LanguageFilter:
    """Build the filter from sample texts.

    A language has an n-gram when the gram occurs there ``least`` times or more
    and at ``share`` or more of its highest rate in any language, so that stray
    foreign words in a text do not blur the languages.
    """
    names = sorted(set(languages))
    rates: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for k, name in enumerate(names):
        found = []
        for _, held in chars.blocks([t for t, x in zip(texts, languages) if x == name], by_letters=True):
            letters, _ = _letters(held)
            found += [np.unique(chars.grams(letters, n)[0], return_counts=True) for n in GRAM_SIZES]
        ids, inverse = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
        counts = np.bincount(inverse, np.concatenate([f[1] for f in found]), len(ids))
        kept = counts >= min(least, max(1, counts.max(initial=1)))
        rates[k] = ids[kept], counts[kept] / max(1, counts.sum())
    every = np.unique(np.concatenate([r[0] for r in rates.values()])) if rates else np.zeros(0, np.uint64)
    highest = np.zeros(len(every))
    for ids, rate in rates.values():
        at = np.searchsorted(every, ids)
        highest[at] = np.maximum(highest[at], rate)
    size = 1 << int(max(10, np.ceil(np.log2(max(1, len(every)) * slots_per_gram))))
    built = LanguageFilter(names, np.zeros((size, (len(names) + 7) // 8), np.uint8), np.zeros(len(names)))
    for k, (ids, rate) in rates.items():
        own = ids[rate >= share * highest[np.searchsorted(every, ids)]]
        for at in built.positions(own):
            built.slots[at, k // 8] |= np.uint8(128 >> k % 8)
    if names:
        filled = np.unpackbits(built.slots, axis=1, count=len(names)).mean(axis=0)
        built.false_rate = filled ** HASHES
    return built


def count_members(bits: np.ndarray, sizes: np.ndarray, n_languages: int) -> np.ndarray:
    """Per text (given by how many n-grams it has) the n-grams that each language has."""
    owner = np.repeat(np.arange(len(sizes)) * 256, sizes)
    of_byte = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
    counts = [np.bincount(owner + column, minlength=256 * len(sizes)).reshape(-1, 256) @ of_byte for column in bits.T]
    return np.concatenate(counts, axis=1)[:, :n_languages]


def language_scorer(model: LanguageFilter) -> Callable[[pd.Series], pd.DataFrame]:
    """A function from texts to ``language``, ``score``, ``known`` and ``grams``."""
    names = np.array([*model.languages, UNDETERMINED], object)
    n_languages = len(model.languages)

    def score(texts: pd.Series) -> pd.DataFrame:
        hits = np.zeros((len(texts), n_languages))
        seen = np.zeros(len(texts))
        lettered = np.zeros(len(texts), bool)
        for rows, held in chars.blocks(texts, by_letters=True):
            letters, starts = _letters(held)
            np.logical_or.at(lettered, rows, np.maximum.reduceat(letters, starts) > 0)
            for n in GRAM_SIZES if n_languages else ():
                ids, at = chars.grams(letters, n)
                if not len(ids):
                    continue
                sizes = np.diff(np.append(np.searchsorted(at, starts), len(at)))
                np.add.at(hits, rows, count_members(model.members(ids), sizes, n_languages))
                np.add.at(seen, rows, sizes)
        if not n_languages:
            return pd.DataFrame({"language": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts)),
                                 "known": np.zeros(len(texts)), "grams": np.zeros(len(texts), np.int64)})
        true = np.maximum(0, hits - seen[:, None] * model.false_rate) / (1 - np.minimum(model.false_rate, 0.999))
        best = true.argmax(axis=1)
        total = true.sum(axis=1)
        sure = np.divide(true.max(axis=1), total, out=np.zeros(len(texts)), where=total > 0)
        return pd.DataFrame({"language": names[np.where(lettered, best, n_languages)],
                             "score": np.where(lettered, sure, 0.0),
                             "known": true.max(axis=1) / np.maximum(seen, 1), "grams": seen.astype(np.int64)})

    return score


def learn_languages(docs: DataFrame, learn: Column, per_language: int = 1500,
                    key: str = "doc_id", text: str = "text", language: str = "lang") -> LanguageFilter:
    """Fit the filter on about ``per_language`` texts of every language given in ``docs``.

    ``learn`` marks the rows whose language may be used.
    """
    rows = docs.where(learn & F.col(text).isNotNull()).select(key, language, text)
    sample = sample_per_label(rows, key, language, per_language).toPandas()
    sample = sample.sort_values([key, language], kind="stable")
    return fit_language_filter(sample[text].tolist(), sample[language].tolist())


def language_of(text: Column, model: LanguageFilter) -> Column:
    """Struct of ``language``, ``score`` (0 to 1: the winner's share of all corrected hits), ``known`` and ``grams``.

    ``grams`` counts the text's n-grams; ``known`` is the share of them that the
    winner has, which is low for texts in none of the learned languages.

    A null text or one without a letter is ``und`` with score 0. A text whose
    n-grams are all unknown gets the first language with score 0. Ties go to
    the first language in alphabetical order.
    """
    score = language_scorer(model)

    @F.pandas_udf("language string, score double, known double, grams long")
    def apply(texts: pd.Series) -> pd.DataFrame:
        return score(texts)

    return apply(text)
