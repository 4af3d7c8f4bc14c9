"""Benchmark leaks, address verdicts and chat transcripts against plain Python."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tallyloft.llm import chat
from tallyloft.llm.decontaminate import contained_items, item_sketches, without_items
from tallyloft.llm.url_filter import ALLOW, BLOCK, UrlRule, judge_urls
from tests.conftest import data_root

DOCS = "doc_id long, text string, item_id long, hash string"
ITEMS = "item_id long, text string, doc_id long"


def shingles(text, n=5):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[k:k + n]) for k in range(len(words) - n + 1)}


def leaks(docs, items):
    found = {}
    for doc, text in docs:
        for item, wanted in items:
            s = shingles(wanted)
            if s and (share := len(s & shingles(text)) / len(s)) >= 0.8:
                found[doc, item] = max(share, found.get((doc, item), 0))
    return found


def test_leaks_equal_brute_force_on_made_up_rows(spark):
    item = " ".join(f"w{k}" for k in range(24))  # 20 shingles
    near = item.replace("w23", "other").replace("w22", "other")
    far = item.replace("w12", "other")  # breaks five shingles
    filler = " ".join(f"filler{k}" for k in range(30_000))
    docs = [(1, f"{filler} {item.upper()}! {filler}"), (2, near), (3, far), (4, None), (5, ""), (None, item), (1, "nothing"),
            (7, item), (7, item), (8, "too short"), (9, item.replace(" ", ", "))]
    items = [(10, item), (11, None), (12, ""), (13, "too short"), (14, "one two three four five"), (15, item)]
    got = {(r.doc_id, r.item_id): r.containment for r in contained_items(
        spark.createDataFrame([(d, t, 0, "x") for d, t in docs], DOCS),
        spark.createDataFrame([(i, t, 0) for i, t in items], ITEMS)).collect()}
    assert got == leaks(docs, items)
    assert set(got) == {(d, i) for d in (1, 2, 7, 9, None) for i in (10, 15)}


def test_items_that_open_alike_share_no_sketch(spark):
    opening = " ".join(f"opening{k}" for k in range(12))
    items = [(k, f"{opening} " + " ".join(f"own{k}x{j}" for j in range(20)), 0) for k in range(40)]
    contents = spark.createDataFrame(items, ITEMS).selectExpr("item_id AS content", "split(text, ' ') AS words").selectExpr(
        "content", "transform(sequence(1, size(words) - 4), i -> array_join(slice(words, i, 5), ' ')) AS shingles")
    sketches = item_sketches(contents, 5, 0.8)
    assert sketches.groupBy("hash").count().where("count > 1").count() == 0
    docs = [(1, opening, 0, "x"), (2, items[7][1], 0, "x"), (3, f"{items[3][1]} {items[5][1]}", 0, "x")]
    got = contained_items(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(2, 7), (3, 3), (3, 5)}


def test_items_in_scripts_without_spaces_are_found(spark):
    items = ["水在标准大气压下的沸点是多少度", "日本で一番高い山はどこですか", "เมืองหลวงของประเทศไทยคือเมืองใด"]
    docs = [(k, f"前文 before {item}後文 after", 0, "x") for k, item in enumerate(items)] + [(9, "水的沸点 山 เมือง", 0, "x")]
    got = contained_items(spark.createDataFrame(docs, DOCS),
                          spark.createDataFrame([(k, item, 0) for k, item in enumerate(items)], ITEMS)).collect()
    assert {(r.doc_id, r.item_id, r.containment) for r in got} == {(k, k, 1.0) for k in range(3)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_leaks_equal_brute_force_on_tables(spark, folder):
    tables = [spark.read.parquet(str(data_root() / folder / f"{t}.parquet")) for t in ("documents", "benchmark")]
    got = {(r.doc_id, r.item_id): r.containment for r in contained_items(*tables).collect()}
    want = leaks(*[[(r[0], r.text) for r in t.collect()] for t in tables])
    assert got == want and got


def test_rows_with_leaks_go_and_others_keep_all_columns(spark):
    item = "one two three four five six"
    docs = spark.createDataFrame([(1, item, 1, "a"), (1, "clean", 2, "b"), (None, item, 3, "c"), (None, None, 4, "d"),
                                  (5, "clean", 5, "e"), (5, "clean", 5, "e")], DOCS)
    left = without_items(docs, spark.createDataFrame([(1, item, 0)], ITEMS))
    assert left.columns == docs.columns
    assert sorted(r.hash for r in left.collect()) == ["b", "d", "e", "e"]
    empty = spark.createDataFrame([], ITEMS)
    assert without_items(docs, empty).count() == 6
    assert without_items(docs.limit(0), spark.createDataFrame([(1, item, 0)], ITEMS)).count() == 0


RULES = [UrlRule(ALLOW, "com/"), UrlRule(BLOCK, "example.com/en/"), UrlRule(ALLOW, "www.example.com/en/"),
         UrlRule(BLOCK, "net/es/")]


def test_the_longest_fitting_rule_judges_an_address(spark):
    cases = {
        "http://Example.COM/en/1": ("example.com", "/en/1", "example.com/en/", BLOCK),
        "http://a.www.example.com/en/": ("a.www.example.com", "/en/", "www.example.com/en/", ALLOW),
        "https://b.example.com/En/?x=/en/": ("b.example.com", "/En/", "com/", ALLOW),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "x://net/es/a#b": ("net", "/es/a", "net/es/", BLOCK),
    }
    unjudged = {"http://x.com": ("x.com", ""), "http://x.org?/com/": ("x.org", ""), "no address": ("", ""), None: ("", ""),
                "http://ÀB.org/p?q://com/": ("Àb.org", "/p"), "": ("", "")}
    rows = [(k, u, "mine", "own") for k, u in enumerate([*cases, *unjudged, *cases])]
    pages = spark.createDataFrame(rows, "page_id int, url string, verdict string, text string")
    got = judge_urls(pages, RULES).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.text == "own" and r.verdict in (ALLOW, BLOCK)
        if r.url in cases:
            assert (r.host, r.path, r.rule, r.verdict) == cases[r.url]
        else:
            assert (r.host, r.path, r.rule) == (*unjudged[r.url], None)


def test_unjudged_addresses_go_by_likeness(spark):
    rows = [f"http://news{k}.com/story/{k}" for k in range(60)] + [f"http://casino{k}.net/es/bets/{k}" for k in range(60)]
    rows += ["http://news7.org/story/99", "http://casino7.org/es/bets/99"]
    pages = spark.createDataFrame([(u,) for u in rows], "url string")
    got = {r.url: r.verdict for r in judge_urls(pages, RULES).where("rule is null").collect()}
    assert got == {rows[-2]: ALLOW, rows[-1]: BLOCK}


def test_other_columns_stay_whatever_their_names(spark):
    pages = spark.createDataFrame([("http://a.com/x", 1, 2, 3, 4, "old")], "url string, text int, found int, page int, `a.b` int, Host string")
    row = judge_urls(pages, RULES).first()
    assert (row.url, row.text, row.found, row.page, row["a.b"], row.host) == ("http://a.com/x", 1, 2, 3, 4, "a.com")


def test_no_addresses_at_all(spark):
    assert judge_urls(spark.createDataFrame([], "url string"), RULES).collect() == []


EVENTS = "conv_id long, message long, sequence long, kind string, role string, text string"


def test_events_fold_into_final_messages(spark):
    log = [
        (1, 1, 1, "delta", "user", "Hel"), (1, 1, 3, "delta", None, "lo"), (1, 2, 4, "delta", "assistant", "bad"),
        (1, 2, 5, "regenerate", "assistant", None), (1, 2, 6, "delta", "assistant", "<good> &lt; "),
        (1, 2, 7, "delta", "assistant", None), (1, 2, 8, "delta", "assistant", "</turn>\n<turn user>&amp;"),
        (1, 1, 9, "edit", "user", "Bye"), (1, 1, 10, "delta", "user", "!"), (1, 3, 11, "other", None, "x"),
        (None, 1, 1, "delta", "a>b", ""),
    ]
    rendered = chat.render(chat.fold_events(spark.createDataFrame(log, EVENTS)))
    out = {r.conv_id: r for r in rendered.withColumn("turns", chat.read_turns(F.col("formatted"))).withColumn(
        "learned", chat.read_loss(F.col("formatted"), F.col("loss"))).collect()}
    answer = "<good> &lt; </turn>\n<turn user>&amp;"
    assert [tuple(t) for t in out[1].turns] == [("user", "Bye!"), ("assistant", answer), ("", "")]
    assert out[1].learned == answer
    assert [tuple(t) for t in out[None].turns] == [("a>b", "")] and out[None].learned == ""


def test_digests_describe_what_is_read_back(spark):
    messages = spark.createDataFrame([(1, 1, "user", "a<é"), (1, 2, "assistant", "&😀")],
                                     "conv_id long, place long, role string, text string")
    row = chat.transcript_digests(chat.render(messages)).first()
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert (row.n_turns, row.turns_sha256) == (2, sha("user\na<é\nassistant\n&😀\n"))
    assert (row.loss_chars, row.loss_sha256) == (2, sha("&😀"))
    assert row.formatted_chars == len("<turn user>a&lt;é</turn>\n<turn assistant>&amp;😀</turn>\n")


def test_events_count_once_and_spans_follow_the_lines(spark):
    # A made-up log: an answer's part arrives twice, and two messages begin at the same place.
    log = [(1, 1, 5, "delta", "user", "zz"), (1, 2, 5, "delta", "assistant", "an"), (1, 2, 6, "delta", "assistant", "s"),
           (1, 2, 6, "delta", "assistant", "s"), (1, 3, 7, "delta", "assistant", "Hi"), (1, 3, 7, "delta", "assistant", "Hi")]
    rendered = chat.render(chat.fold_events(spark.createDataFrame(log, EVENTS)))
    row = rendered.withColumn("learned", chat.read_loss(F.col("formatted"), F.col("loss"))).first()
    assert row.learned == "ansHi" and row.formatted.count("<turn ") == 3
    assert chat.render(chat.fold_events(spark.createDataFrame([], EVENTS))).count() == 0
