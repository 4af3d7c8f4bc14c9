"""The corpus pipeline: its language stage, and runs that are stopped and started again."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyloft.llm import jobs
from tests.conftest import data_root

FOREIGN = ["Съешь же ещё этих мягких французских булок, да выпей чаю и позови друзей", "qzxv wkjh pplqz xxvbn mmqwz kjhgf zzxcv"]


def test_texts_in_unknown_languages_go(spark):
    base = str(data_root() / "sf0.01")
    docs = jobs.read(spark, base, "documents").where("text RLIKE '[a-z]'").withColumn("found", F.lit("own"))
    foreign = docs.limit(1).withColumn("text", F.explode(F.array(*map(F.lit, FOREIGN)))).withColumn("doc_id", F.lit(-1).cast("long"))
    kept = corpus_pipeline.keep_known_languages(spark, docs.unionByName(foreign), base)
    assert kept.columns == docs.columns and kept.where("doc_id = -1").count() == 0
    assert kept.count() == docs.count()


def test_a_stopped_run_goes_on_after_its_last_finished_stage(spark, monkeypatch):
    calls = []

    def stage(label, fails=False):
        def apply(spark, docs, base_dir):
            calls.append(label)
            if fails:
                raise RuntimeError("stopped for this test")
            return docs.withColumn("source", F.concat_ws("-", "source", F.lit(label)))
        return label, apply

    base, name = str(data_root() / "odd"), f"test-{uuid.uuid4().hex}"
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("a"), stage("b", fails=True), stage("c")])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, base, name)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("a"), stage("b"), stage("c")])
    for _ in range(2):
        got = corpus_pipeline.run(spark, base, name)
        assert got.count() == jobs.read(spark, base, "documents").count()
        assert got.where("source NOT LIKE '%a-b-c'").count() == 0
    assert calls == ["a", "b", "b", "c"]


def test_all_stages_run_on_odd_rows(spark):
    got = corpus_pipeline.run(spark, str(data_root() / "odd"))
    assert {"doc_id", "n_tokens"} <= set(got.columns) and got.count() > 0
