"""Near copies, components, search, tokens and page texts against brute force."""

from __future__ import annotations

import html
import os
import re

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from tallyloft.llm import html_text, tokens, topk
from tallyloft.llm.components import components
from tallyloft.llm.jobs import token_model
from tallyloft.llm.simhash import near_duplicates, one_of_each_group
from tallyloft.llm.topk import search_block, top_products

from ..conftest import data_root


def groups(prints, keys, distance):
    """Smallest key reachable over links, by repeated spreading."""
    near = np.bitwise_count(prints[:, None] ^ prints) <= distance
    names = np.array(keys)
    while True:
        spread = np.where(near, names, names.max() + 1).min(axis=1)
        if (spread == names).all():
            return names.tolist()
        names = spread


def fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("tile", [16384, 7])
def test_near_copies_equal_brute_force(spark, tile):
    rng = np.random.default_rng(5)
    texts = [None, "", " \n", "One two", "one\ttwo", "ONE two three four"]
    for _ in range(12):
        words = rng.choice([f"w{k}" for k in range(500)], 300)
        for copy in range(5):
            words[rng.integers(300)] = f"edit{copy}"
            texts.append(" ".join(words))
    keys = rng.permutation(len(texts)).tolist()
    docs = spark.createDataFrame(list(zip(keys, texts, texts)), "doc_id long, text string, print string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs, tile=tile).collect()}
    prints = np.array([fingerprint(t) for t in texts], np.uint64)
    want = groups(prints, keys, 4)
    assert got == {k: (f"{int(p):016x}", g) for k, p, g in zip(keys, prints, want)}
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(want))


def test_one_row_stays_without_keys_or_among_repeats(spark):
    rows = [(None, "a b c d e"), (None, "a b c d e"), (3, "x y z"), (3, "x y z"), (3, "something else here now")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.text for r in one_of_each_group(docs).collect()) == ["a b c d e", "something else here now", "x y z"]
    assert one_of_each_group(docs.limit(0)).count() == 0


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(k, k + 1) for k in range(0, 40)] + [(100, k) for k in range(101, 160)] + [(200, 200)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert got == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 160)}


@pytest.mark.parametrize("blocks", [(16384, 1024), (40, 3)])
def test_search_equals_brute_force_with_ties(spark, blocks):
    rng = np.random.default_rng(4)
    vectors = rng.normal(0, 0.2, (150, 8)).astype(np.float32).tolist()
    vectors[10:60] = [vectors[0]] * 50
    vectors[70], vectors[71], vectors[80], vectors[81], vectors[82] = None, [], [None] * 8, [float("nan")] * 8, [float("inf")] * 8
    ids = (rng.permutation(150) * 2).tolist()
    frame = spark.createDataFrame(list(zip(ids, vectors, vectors)), "vec_id long, embedding array<float>, v array<float>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_products(
        frame, F.col("vec_id") % 20 == 0, k=20, candidates=blocks[0], queries=blocks[1]).collect()}
    usable = {i: np.floor(64 * np.array(v, float)) for i, v in zip(ids, vectors)
              if v and all(x is not None and np.isfinite(x) for x in v)}
    want = {}
    for q in (i for i in usable if i % 20 == 0):
        best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:20]
        want |= {(q, rank + 1): (i, -s) for rank, (s, i) in enumerate(best)}
    assert got == want
    assert top_products(frame.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_scores_beyond_64_bits_are_refused():
    large = np.full((2, 4), 2.0 ** 31)
    with pytest.raises(OverflowError):
        search_block(np.array([1, 2]), large, np.array([3, 4]), large, 1)


def test_search_stops_early_where_few_components_are_large():
    rng = np.random.default_rng(1)
    vectors = np.floor(64 * rng.exponential(0.01, (4000, 8)))
    vectors[:30, 0] += 5000
    read = []
    plain = topk._exact_products
    topk._exact_products = lambda q, v: read.append(len(v)) or plain(q, v)
    try:
        row, found, score = search_block(np.array([-1]), vectors[:1], np.arange(4000), vectors, 20)
    finally:
        topk._exact_products = plain
    best = vectors @ vectors[0]
    assert sorted(score, reverse=True) == sorted(best, reverse=True)[:20] and sum(read) < 1000


def test_tokens_equal_the_library(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    model = token_model()
    texts = [None, "", " ", "  ", "a  b", " a ", "a\n b\t", "▁", "a▁b ▁", "<s> </s><unk>", "ﬁ é 日本 語 😀", "x" * 3000 + "  ", "the the the"]
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", tokens.tokens_of(F.col("text"), model).alias("t"))
    for r in rows.collect():
        ids = library.encode(r.text or "")
        assert r.t.ids == ids and r.t.decoded == (library.decode(ids) if ids else "")


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("no markup &amp; more", "no markup & more"), ("<script>var a='<p>x</p>'</script>", ""),
    ("<nav><a href=/>Menu</a></nav><article><h1>Title</h1><p>One,\n two<br>three<p>Four &lt;b&gt;</article><footer>End</footer>",
     "Title\nOne, two three\nFour <b>"),
    ("<div id=main><header>Top</header><h2>Head</h2><p>Text, long enough.</p><aside>Side</aside>"
     "<div class='reader-comments'><p>Nice, nice, nice, nice, nice</p></div><form>Name</form></div>", "Head\nText, long enough."),
    ("<div class='cookie-notice'><p>We use cookies, many.</p></div><main><p>Body</main>", "Body"),
])
def test_main_text_of_made_up_pages(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize("page, text", [
    ('<article class="post category-social"><p>Body</article>', "Body"),
    ('<div class="content has-sidebar"><p>Body</div>', "Body"),
    ('<div><p>Body</p><section id="related-work"><p>Others, too, did this, and so on.</section></div>',
     "Body\nOthers, too, did this, and so on."),
    ('<div><h2 id="search">Search</h2><p>Body</div>', "Search\nBody"),
    ('<div><p id="7ad3">Body</div>', "Body"),
    ('<div class="widget"><article><p>Body</article></div>', "Body"),
    ('<main><div class="comments"><article><p>Body</article></div></main>', "Body"),
    ('<article><p>Body</p><div class="notice"><p>Mind this.</div><div class="share-bar">Send</div><p class="ad">Buy</article>',
     "Body\nMind this."),
    ('<article><p>Body</article><div id="comments"><article><p>Nice, nice, nice, nice</article></div>', "Body"),
    ('<div role="navigation">Top</div><div id="sidebar"><p>Side, side, side</div><div><p>Body</div>', "Body"),
])
def test_names_leave_out_side_parts_only(page, text):
    assert html_text.main_text(page) == text


LONG = "A long paragraph, with commas, that earns most points of the page. " * 8


@pytest.mark.parametrize("page, text", [
    (f"<div><h1>Title</h1></div><div><p>{LONG}<p>{LONG}</div><div><p>Short one</div><div><a href=/>Home</a></div>",
     f"Title\n{LONG.strip()}\n{LONG.strip()}\nShort one"),
    (f"<div><div><h1>Title</h1></div></div><div><div><div><p>{LONG}</div></div><div><div><p>Short one</div></div></div>",
     f"Title\n{LONG.strip()}\nShort one"),
    (f"<body>Loose words<div><p>{LONG}</div><a href=/>Home</a></body>", f"Loose words\n{LONG.strip()}"),
    (f"<article><p>{LONG}</article><article><p>Short one</article>", f"{LONG.strip()}\nShort one"),
])
def test_short_sections_beside_the_longest_stay(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize("page, text", [
    ("<ul><li><a>Home</a></ul><article><p>Body<h2>Sources</h2><ol><li><a>One</a><li><a>Two</a></ol></article><ul><li><a>Top</a></ul>",
     "Body\nSources\nOne\nTwo"),
    ("<article><ul><li><a>One</a></ul></article>", "One"),
    (f"<div><ul><li><a>Home</a></ul>{LONG}</div>", LONG.strip()),
    (f"<div><ul><li><a>Home</a></ul><p>{LONG}<h2>Sources</h2><ul><li><a>One</a></ul></div>", f"{LONG.strip()}\nSources\nOne"),
])
def test_link_lists_of_the_article_stay(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize("page, text", [
    ("<article><p>One <svg/> two</p><p>Three</p></article>", "One two\nThree"),
    ("<article><p>One <svg class='a>b' /> two <svg><title>Icon</title></svg></p><p>Three</p></article>", "One two\nThree"),
    *[(f"<article><p>Body</p><div {name}><p>Side, side</div><p>End</article>", "Body\nEnd") for name in (
        "id=disqus_thread", "class=wp-block-comments", "class='comment-body'", "class=sidebar", "class=cookie-notice",
        "class=newsletter-signup", "class=related-posts", "id=comments-2034", "class='x fb-comments'")],
    *[(f"<article><p>Body</p><div {name}><p>Part</div><p>End</article>", "Body\nPart\nEnd") for name in (
        "class=notice", "class='post comments-open'", "class=no-comments", "class=related-work", "class=cookies", "class=comment-is-free")],
    ("<div class='post has-comments'><p>Body</div>", "Body"),
])
def test_icons_and_unmistakable_side_parts(page, text):
    assert html_text.main_text(page) == text


def plain_article(source):
    """Blocks of pages whose only markup inside the article is that of the test tables."""
    body = re.search(r"<article\b[^>]*>(.*?)</article>", source or "", re.S)
    if not body:
        return ""
    inner = re.sub(r"<(script|style|aside|nav|form|footer)\b.*?</\1>|<!--.*?-->", "", body[1], flags=re.S)
    inner = re.sub(r"""<(div|p)\b[^>]*class=["']?ad["' >].*?</\1>""", "", inner, flags=re.S)
    blocks = re.split(r"</?(?:p|h[1-6]|li|ul|ol|div|section|blockquote|table|tr|td|th|figure|figcaption|pre)\b[^>]*>", inner)
    texts = [" ".join(html.unescape(re.sub(r"<br\b[^>]*>", " ", b) if "<br" in b else b).split()) for b in (
        re.sub(r"<(?!br\b)[^>]*>", "", b) for b in blocks)]
    return "\n".join(t for t in texts if t)


def test_main_text_of_whole_tables_is_the_article(spark):
    rows = spark.read.parquet(str(data_root() / "sf0.01" / "pages.parquet")).select("html").collect()
    assert rows and [r.html for r in rows if html_text.main_text(r.html) != plain_article(r.html)] == []
