"""Toxicity scores from a recurrent network that reads whole texts window by window.

Each word enters with learned embeddings of the word itself and of the
characters at its ends, and with what the labelled texts say of the word and of
its character n-grams, so that unseen forms of known stems count too. The
network scores overlapping windows; the worst window decides the text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloft.llm import chars, recurrent
from tallyloft.llm.sampling import labelled_texts

WINDOW, STRIDE = 24, 12
GRAM_SIZES = (4, 5, 6)
SLOTS = 1 << 20
#: Embedding table: slots for words, then for each of the first and last CHAR_PLACES characters of a word.
WORD_ROWS, CHAR_ROWS, CHAR_PLACES = 1 << 13, 128, 4
TABLE = (WORD_ROWS + 2 * CHAR_PLACES * CHAR_ROWS, 6)


@dataclass
class ToxicityModel:
    """Evidence for words and character n-grams, the network, and the scale of its logits."""

    prior: float = 0.0
    words: np.ndarray = field(default_factory=lambda: np.zeros(SLOTS, np.float32))
    grams: np.ndarray = field(default_factory=lambda: np.zeros(SLOTS, np.float32))
    network: dict | None = None
    scale: tuple[float, float] = (1.0, 0.0)


def _slots(ids: np.ndarray) -> np.ndarray:
    return (ids & np.uint64(SLOTS - 1)).astype(np.int64)


@dataclass
class Words:
    """The words of several texts: slots of each word and of its n-grams, embedding rows, and words per text."""

    word: np.ndarray
    rows: np.ndarray
    gram: np.ndarray
    gram_owner: np.ndarray
    sizes: np.ndarray


def _embedding_rows(word: np.ndarray, codes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Rows of the embedding table for each word and its characters; a place beyond a short word has its first slot."""
    rows = np.zeros((len(word), 1 + 2 * CHAR_PLACES), np.int32)
    rows[:, 0] = word & (WORD_ROWS - 1)
    for k in range(CHAR_PLACES):
        real = begin + k < end
        for place, at in ((k, begin + k), (CHAR_PLACES + k, end - 1 - k)):
            slot = np.where(real, 1 + codes[np.where(real, at, begin)] % (CHAR_ROWS - 1), 0)
            rows[:, 1 + place] = WORD_ROWS + place * CHAR_ROWS + slot
    return rows


def read_words(texts: list[str]) -> Words:
    codes, starts = chars.joined([t.lower() for t in texts])
    inside = (chars.char_classes()[codes] & chars.LETTER) > 0
    letters = np.where(inside, codes, 0)
    begin, end = chars.runs(inside)
    if not len(begin):
        none = np.zeros(0, np.int64)
        return Words(none, np.zeros((0, 1 + 2 * CHAR_PLACES), np.int32), none, none, np.zeros(len(texts), np.int64))
    owner = np.cumsum(np.diff(inside, prepend=False) & inside) - 1
    place = np.arange(len(codes)) - begin[owner]
    weight = chars.mixed(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)
    terms = np.where(inside, letters * weight[place & 63], np.uint64(0))
    slots, owners, at = [], [], []
    for n in GRAM_SIZES:
        ids, where = chars.grams(letters, n)
        slots.append(_slots(ids))
        owners.append(owner[where + 1])
        at.append(where)
    order = np.argsort(np.concatenate(owners), kind="stable")
    word = _slots(chars.mixed(np.add.reduceat(terms, begin)))
    return Words(word, _embedding_rows(word, codes, begin, end), np.concatenate(slots)[order],
                 np.concatenate(owners)[order], np.diff(np.append(np.searchsorted(begin, starts), len(begin))))


def word_vectors(words: Words, word_evidence: np.ndarray, gram_evidence: np.ndarray) -> np.ndarray:
    """Per word: its own evidence, and the highest, lowest and mean evidence of its n-grams."""
    vectors = np.zeros((len(words.word), 4), np.float32)
    vectors[:, 0] = word_evidence[words.word]
    if len(words.gram):
        values = gram_evidence[words.gram]
        first = np.flatnonzero(np.diff(words.gram_owner, prepend=-1))
        who = words.gram_owner[first]
        vectors[who, 1] = np.maximum.reduceat(values, first)
        vectors[who, 2] = np.minimum.reduceat(values, first)
        vectors[who, 3] = np.add.reduceat(values, first) / np.diff(np.append(first, len(values)))
    return vectors


def cut_windows(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over all words: owner text, first word, length; at least one for each text."""
    counts = np.maximum(1, -(-(sizes - WINDOW) // STRIDE) + 1)
    owner = np.repeat(np.arange(len(sizes)), counts)
    within = (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * STRIDE
    return owner, within + (np.cumsum(sizes) - sizes)[owner], np.minimum(WINDOW, sizes[owner] - within)


def gather(vectors: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Word vectors (or rows) by place and window; zeros where a window has no word."""
    at = first + np.arange(WINDOW)[:, None]
    real = np.arange(WINDOW)[:, None] < lengths
    padded = np.concatenate([vectors, np.zeros((1, vectors.shape[1]), vectors.dtype)])
    return padded[np.where(real, at, len(vectors))]


def worst_windows(network: dict, vectors: np.ndarray, sizes: np.ndarray, batch: int = 4096) -> np.ndarray:
    """The highest logit of each text's windows."""
    owner, first, lengths = cut_windows(sizes)
    found = np.concatenate([
        recurrent.logits(network, gather(vectors, first[k:k + batch], lengths[k:k + batch]),
                         np.maximum(1, lengths[k:k + batch]))
        for k in range(0, len(owner), batch)])
    return np.maximum.reduceat(found, np.flatnonzero(np.diff(owner, prepend=-1)))


def toxicity_scorer(model: ToxicityModel) -> Callable[[pd.Series], pd.Series]:
    """A function from texts to scores between 0 and 1."""

    def score(texts: pd.Series) -> pd.Series:
        out = np.full(len(texts), model.prior)
        for start, group in chars.whole_texts(texts) if model.network else ():
            vectors, sizes = [], np.zeros(len(group), np.int64)
            for rows, held in chars.blocks(group, by_letters=True):
                words = read_words(held)
                vectors.append(np.concatenate([word_vectors(words, model.words, model.grams),
                                               recurrent.embedded(model.network, words.rows)], axis=1))
                np.add.at(sizes, rows, words.sizes)
            worst = worst_windows(model.network, np.concatenate(vectors), sizes)
            out[start:start + len(group)] = 1 / (1 + np.exp(-np.clip(model.scale[0] * worst + model.scale[1], -30, 30)))
        return pd.Series(out)

    return score


def _evidence(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Shrunken log ratio of how often toxic and clean texts have each slot."""
    clean, toxic = counts
    ratio = np.log((toxic + 0.5) / (totals[1] + 1)) - np.log((clean + 0.5) / (totals[0] + 1))
    known = clean + toxic
    return (ratio * known / (known + 3) / 3).astype(np.float32)


def _fit_scale(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn logits into probabilities, by a few Newton steps."""
    x = np.stack([logits, np.ones(len(logits))], axis=1)
    w = np.array([1.0, 0.0])
    for _ in range(20):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - labels) + 0.1 * (w - [1.0, 0.0])
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 0.1 * np.eye(2), slope)
    return (float(w[0]), float(w[1])) if np.isfinite(w).all() and w[0] > 0 else (1.0, 0.0)


def fit_toxicity(texts: list[str], labels: np.ndarray, seed: int = 7) -> ToxicityModel:
    """Learn evidence tables and network from labelled texts.

    The network learns from windows whose evidence comes from the other half
    of the texts, as it will meet new texts. A fifth of the texts is kept from
    it and gives the scale that turns its logits into probabilities. Without texts of both labels the
    model gives every text the share of toxic ones.
    """
    labels = np.asarray(labels, np.int64)
    if len(set(labels)) < 2:
        return ToxicityModel(prior=float(labels.mean()) if len(labels) else 0.0)
    order = np.random.default_rng(seed).permutation(len(texts))
    half, apart = order % 2, order % 5 == 0
    if len(set(labels[apart])) < 2 or len(set(labels[~apart])) < 2:
        apart[:] = False
    word_counts, gram_counts = np.zeros((2, 2, SLOTS), np.float32), np.zeros((2, 2, SLOTS), np.float32)
    for text, label, side in zip(texts, labels, half):
        words = read_words([text or ""])
        word_counts[side, label, np.unique(words.word)] += 1
        gram_counts[side, label, np.unique(words.gram)] += 1
    totals = np.array([[np.sum((half == s) & (labels == y)) for y in (0, 1)] for s in (0, 1)])
    other = [(_evidence(word_counts[1 - s], totals[1 - s]), _evidence(gram_counts[1 - s], totals[1 - s])) for s in (0, 1)]
    vectors, x, rows, lengths, y = [], [], [], [], []
    measured = apart if apart.any() else ~apart
    for k, (text, side) in enumerate(zip(texts, half)):
        # Read again: the n-grams of all texts together would take fifty times the memory of the texts.
        words = read_words([text or ""])
        evidence = word_vectors(words, *other[side])
        if measured[k]:
            vectors.append((evidence, words.rows))
        if apart[k]:
            continue
        _, first, length = cut_windows(np.array([len(words.word)]))
        found = gather(evidence, first, length)
        # A toxic text shows it in its worst windows; of a clean one, the worst are the hardest.
        chosen = np.argsort(-(found[:, :, 0] + found[:, :, 1]).max(axis=0), kind="stable")[:2 - labels[k]]
        x.append(found[:, chosen])
        rows.append(gather(words.rows, first[chosen], length[chosen]))
        lengths.append(np.maximum(1, length[chosen]))
        y.append(np.full(len(chosen), labels[k]))
    x, rows, lengths, y = np.concatenate(x, axis=1), np.concatenate(rows, axis=1), np.concatenate(lengths), np.concatenate(y)
    # Half of the windows hide what is known of whole words, so that n-grams alone can tell, as for unseen forms.
    x[:, ::2, 0] = np.minimum(x[:, ::2, 0], 0)
    rows[:, ::2, 0] = 0
    epochs = int(np.clip(400 * 256 // len(y), 8, 60))
    network = recurrent.train(x, lengths, y.astype(np.float32), epochs=epochs, batch=min(256, max(16, len(y) // 8)),
                              seed=seed, rows=rows, table=TABLE)
    worst = np.array([worst_windows(network, np.concatenate([v, recurrent.embedded(network, r)], axis=1),
                                    np.array([len(v)]))[0] for v, r in vectors])
    return ToxicityModel(float(labels.mean()), _evidence(word_counts.sum(0), totals.sum(0)),
                         _evidence(gram_counts.sum(0), totals.sum(0)), network, _fit_scale(worst, labels[measured]))


def learn_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, per_label: int = 2000,
                   key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Fit on about ``per_label`` labelled texts of each label; ``learn`` marks the labels that may be used."""
    sample = labelled_texts(docs, labels, label, learn, per_label, key, text)
    return fit_toxicity(sample[text].tolist(), sample[label].to_numpy())


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """Score of the text, 0 to 1; a null or empty text counts as one window without words."""
    score = toxicity_scorer(model)

    @F.pandas_udf("double")
    def apply(texts: pd.Series) -> pd.Series:
        return score(texts)

    return apply(text)
