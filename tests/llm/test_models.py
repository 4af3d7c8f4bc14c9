"""Language, toxicity and quality models on rows made up here and on held-out documents."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from tallyloft.llm import jobs, recurrent
from tallyloft.llm.language import UNDETERMINED, fit_language_filter, language_scorer
from tallyloft.llm.quality import fit_additive, measure
from tallyloft.llm.sampling import sample_per_label
from tallyloft.llm.toxicity import fit_toxicity, toxicity_scorer
from tests.conftest import data_root

ODD = pd.Series([None, "", "   \n", "12 34 !?", "x", "é" * 3, "word " * 150_000, "a" * 600_000, "\x00 😀"], dtype=object)


def test_languages_of_odd_texts():
    texts = ["the cat and the dog went home"] * 5 + ["der hund und die katze gehen heim"] * 5
    score = language_scorer(fit_language_filter(texts, ["en"] * 5 + ["de"] * 5))
    found = score(pd.Series(["the dog went", "die katze und", *ODD], dtype=object))
    assert found.language.tolist()[:6] == ["en", "de"] + [UNDETERMINED] * 4
    assert set(found.language[6:]) <= {"en", "de", UNDETERMINED} and found.score.between(0, 1).all()
    assert len(score(ODD[:0])) == 0
    assert set(language_scorer(fit_language_filter([], []))(ODD).language) == {UNDETERMINED}


def test_toxicity_finds_a_learned_word_anywhere_in_a_text():
    rng = np.random.default_rng(1)
    plain = [" ".join(rng.choice(["blue", "stone", "river", "walks", "over", "seven"], 60)) for _ in range(80)]
    bad = [t.replace("river", "grumblefoot", 1) for t in plain[:40]]  # an insult made up for this test
    score = toxicity_scorer(fit_toxicity(plain[40:] + bad, np.repeat([0, 1], 40)))
    long = "stone walks over " * 5000
    got = score(pd.Series([long, f"{long} grumblefoot {long}", f"{long} grumblefeet", *ODD], dtype=object))
    assert got[0] < 0.5 < got[1] and got[2] > 0.5 and got.between(0, 1).all()
    assert (toxicity_scorer(fit_toxicity(["a"], np.array([0])))(ODD) == 0).all()
    assert len(score(ODD[:0])) == 0


@pytest.mark.parametrize("table", [(0, 0), (6, 2)])
def test_network_gradients_equal_differences(table):
    rng = np.random.default_rng(3)
    x, lengths = rng.normal(size=(5, 4, 2)).astype(np.float32), np.array([5, 3, 1, 5])
    labels = np.array([1, 0, 1, 0], np.float32)
    weights = recurrent.new_network(2, hidden=3, table=table)
    rows = rng.integers(0, 6, (5, 4, 3)) if table[1] else None
    found = recurrent._gradients(weights, x, lengths, labels, rows)

    def loss(w):
        inputs = x if rows is None else np.concatenate([x, recurrent.embedded(w, rows)], axis=2)
        z = recurrent.logits(w, inputs, lengths).astype(float)
        return np.mean(np.log1p(np.exp(z)) - labels * z)

    for name, value in weights.items():
        at = tuple(0 for _ in value.shape)
        ends = []
        for step in (1e-2, -1e-2):
            moved = value.copy()
            moved[at] += step
            ends.append(loss(weights | {name: moved}))
        assert found[name][at] == pytest.approx((ends[0] - ends[1]) / 2e-2, abs=2e-3), name


def test_network_learns_what_only_words_together_tell():
    rng = np.random.default_rng(5)
    one, two = rng.integers(0, 2, (2, 1200))
    rows = rng.permuted(np.stack([one, one, one, one, 2 + two, 2 + two, 2 + two, 2 + two]), axis=0)[:, :, None]
    labels = (one == 1) & (two == 1)  # words 1 and 3 are harmless without each other
    nothing, lengths = np.zeros((8, 1200, 1), np.float32), np.full(1200, 8)
    network = recurrent.train(nothing, lengths, labels.astype(np.float32), epochs=40, batch=64, rows=rows, table=(4, 4))
    found = recurrent.logits(network, np.concatenate([nothing, recurrent.embedded(network, rows)], axis=2), lengths)
    assert ((found > 0) == labels).mean() > 0.9


def test_quality_measures_and_tables():
    x = measure(pd.Series(["AB c. d!", *ODD], dtype=object))
    assert np.isfinite(x).all() and x[0, 0] == 0.5 and (x[1] == x[2]).all()
    rng = np.random.default_rng(2)
    values = rng.uniform(size=(600, 3))
    labels = (values[:, 0] > 0.5) ^ (values[:, 1] > 0.5)  # only the pair tells
    model = fit_additive(values, labels, n_pairs=2)
    assert (0, 1) in model.pairs and ((model.score(values) > 0.5) == labels).mean() > 0.9
    assert fit_additive(values[:0], labels[:0]).score(values)[0] == 0.5


def test_words_and_lines_of_long_texts_are_counted_whole():
    passage = "".join(f"line {k} of the passage\n" for k in range(24_000))
    texts = [passage * 2, passage.replace("\n", " ") * 2, "a" * 1_200_000 + " a\nb", "\n" * 600_000 + "c c", "x y\n" * 400_000]
    for text, row in zip(texts, measure(pd.Series(texts))):
        words, lines = text.split(), [line for line in text.split("\n") if line]
        assert row[4:8] == pytest.approx([np.log1p(len(words)), np.log1p((len(text) + 1) / len(lines)),
                                          len(set(words)) / len(words), len(set(lines)) / len(lines)])
        assert row[9] == pytest.approx(sum(len(w) == 1 for w in words) / len(words))


def test_samples_are_bounded_for_every_label(spark):
    rows = spark.range(20_000).selectExpr("id", "if(id % 10 = 0, null, if(id % 100 = 1, 'rare', 'common')) AS label")
    got = {r[0]: r[1] for r in sample_per_label(rows, "id", "label", 500).groupBy("label").count().collect()}
    assert got["rare"] == 200 and 400 < got["common"] < 600 and None not in got
    assert sample_per_label(rows.limit(0), "id", "label", 5).count() == 0


def test_held_out_documents_are_judged_well(spark):
    base = str(data_root() / "sf0.1")
    docs, labels = (jobs.read(spark, base, t).toPandas().set_index("doc_id") for t in ("documents", "labels"))
    found = jobs.document_languages(spark, base).where("held_out").toPandas().set_index("doc_id")
    assert len(found) > 2000 and (found.lang_pred == docs.lang[found.index]).mean() > 0.98
    for job, label, least in ((jobs.toxicity_scores, "toxic", 0.96), (jobs.quality_scores, "quality", 0.98)):
        got = job(spark, base).where("held_out").toPandas().set_index("doc_id").join(labels, how="inner")
        assert (got.predicted == got[label]).mean() > least


@pytest.mark.parametrize("folder", ["odd"])
def test_pipeline_keeps_columns_and_clean_rows(spark, folder):
    base = str(data_root() / folder)
    docs = jobs.read(spark, base, "documents")
    for name, stage in corpus_pipeline.STAGES[:2]:
        kept = stage(spark, docs, base)
        assert kept.columns == docs.columns and 0.8 * docs.count() < kept.count() <= docs.count(), name
