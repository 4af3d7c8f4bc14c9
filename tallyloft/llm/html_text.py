"""The main text of web pages, found by scoring their element tree.

Every paragraph passes points for its length and commas to the elements around
it; links discount them. The best element, with the article it belongs to and
all that stands beside it, is the main text; side parts and parts that are
mostly links are not.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <svg\b(?:"[^"]*"|'[^']*'|[^<>"'])*+(?<=/)>
      | <(script|style|noscript|template|textarea|title|iframe|svg|select)\b[^>]*>.*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][a-z0-9:-]*)((?:"[^"]*"|'[^']*'|[^<>"'])*+)>
      | <(/?)([a-z][a-z0-9:-]*)([^<>]*+)>
      | <[!?/][^<>]*+>""", re.S | re.I | re.X)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
NAME_BREAK = re.compile(r"[-_]+|(?<=[a-z])(?=[A-Z])")

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements whose text makes a block of its own.
PARAGRAPHS = HEADINGS | {"p", "pre", "li", "dt", "dd", "td", "th", "caption", "figcaption", "summary"}
CONTAINERS = {"html", "body", "main", "article", "section", "div", "blockquote", "ul", "ol", "dl", "table", "thead",
              "tbody", "tfoot", "tr", "figure", "details", "center", "address", "hgroup", "fieldset"}
BOILERPLATE = {"head", "nav", "footer", "aside", "form", "menu", "dialog", "button"}
STRUCTURE = PARAGRAPHS | CONTAINERS | BOILERPLATE | {"header"}
VOID = {"br", "hr", "img", "input", "meta", "link", "source", "wbr", "area", "base", "col", "embed", "track", "param"}
ARTICLES = {"article", "main"}
REPLIES = {"comment", "comments", "disqus", "replies", "respond"}
#: Words of these names are about replies whatever stands beside them, as in wp-block-comments or disqus_thread ...
REPLY_LISTS = {"comments", "disqus", "replies"}
#: ... but for words that only say whether or how many there are.
REPLY_STATES = {"allow", "closed", "count", "disabled", "enabled", "has", "link", "no", "off", "on", "open", "with", "without"}
#: Words that make a comment one of a reader's, as in comment-body; others, like comment-page, may name an opinion column.
REPLY_PARTS = {"author", "avatar", "body", "content", "date", "item", "meta", "reply", "text", "thread"}
#: Class names and ids that never stand for a part of the article, not even inside it.
UNMISTAKABLE = REPLIES | {
    "ad", "ads", "adbox", "advert", "adverts", "advertisement", "advertising", "share", "sharing", "sidebar", "sponsor",
    "sponsored",
}
#: With these words, related names a list of other pages.
OTHER_PAGES = {"articles", "content", "links", "pages", "posts", "reading", "stories"}
#: Class names, ids and roles of what is not the article.
SIDE_NAMES = UNMISTAKABLE | {
    "alert", "banner", "breadcrumb", "breadcrumbs", "complementary", "consent", "contentinfo", "cookie", "cookies",
    "footer", "gdpr", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices",
    "pager", "pagination", "popup", "promo", "promotion", "related", "search", "sidebar", "signup", "social",
    "subscribe", "toolbar", "widget",
}
#: Roles that make any element a nav, aside or footer.
SIDE_ROLES = {"navigation", "complementary", "contentinfo"}
#: Words that leave a side name what it is, as in reader-comments or ad-slot; has-sidebar or related-work name other things.
NEUTRAL = {
    "area", "article", "bar", "block", "bottom", "box", "buttons", "container", "entry", "form", "google", "inner", "list",
    "main", "post", "posts", "reader", "readers", "section", "site", "slot", "top", "unit", "user", "wrap", "wrapper",
}
#: Ids of these are link targets named after their text.
ANCHORS = HEADINGS | {"p", "li", "dt", "dd"}
#: An opening tag ends these open elements, unless one of the second set lies between.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}


@dataclass
class Element:
    tag: str
    parent: int
    left_out: bool
    side_name: str = ""
    points: float = 0.0
    size: int = 0
    linked: int = 0

    def score(self) -> float:
        return self.points * (1 - self.linked / self.size) if self.size else 0.0


@dataclass
class Page:
    """Elements in page order, and the text blocks: the element each lies in, its text and how much of it is linked."""

    elements: list[Element] = field(default_factory=lambda: [Element("html", -1, False)])
    blocks: list[tuple[int, str, int]] = field(default_factory=list)

    def above(self, at: int) -> list[int]:
        """The element and all around it, innermost first."""
        found = []
        while at >= 0:
            found.append(at)
            at = self.elements[at].parent
        return found


def _side_tag(tag: str, attributes: str, inside_article: bool) -> bool:
    """Whether an element is no part of the article by its tag, or is hidden."""
    if tag in BOILERPLATE or tag == "header" and not inside_article:
        return True
    return bool(attributes) and tag not in ("html", "body") and HIDDEN.search(attributes) is not None


def _side_word(words: list[str], sure: bool, only_known: bool) -> str:
    """The word by which a name, given as its words, is that of a side part; empty if it is not.

    With ``sure``, as inside an article, the name must be unmistakable: by one word, or by two side words together,
    as in cookie-notice. With ``only_known``, no word may be unknown.
    """
    replies = [w for w in words if w in REPLIES]
    if replies and not only_known:
        if not REPLY_LISTS.isdisjoint(words) and REPLY_STATES.isdisjoint(words) or all(
                w in REPLIES or w in REPLY_PARTS or w in NEUTRAL for w in words):
            return replies[0]
    if "related" in words and not only_known and all(w == "related" or w in OTHER_PAGES or w in NEUTRAL for w in words[1:]) \
            and not OTHER_PAGES.isdisjoint(words):
        return "related"
    side = [w for w in words if w in SIDE_NAMES]
    if not side or any(w not in SIDE_NAMES and w not in NEUTRAL for w in words):
        return ""
    plain = [w for w in side if w in UNMISTAKABLE]
    return plain[0] if plain else side[0] if not sure or len(side) > 1 and not only_known else ""


def _side_name(tag: str, attributes: str, inside_article: bool) -> str:
    """The word by which a whole class name, id or role says that the element is a side part; empty if none does."""
    if not attributes or tag in ARTICLES or tag in ("html", "body"):
        return ""
    for m in NAMES.finditer(attributes):
        kind = m[1].lower()
        if kind == "id" and tag in ANCHORS:
            continue
        section_id = kind == "id" and tag == "section"
        for name in m[2].strip("\"'").split():
            if kind == "role" and name.lower() in SIDE_ROLES:
                return name.lower()
            words = [w.lower() for w in NAME_BREAK.split(name) if w and not w.isdigit()]
            found = _side_word(words, inside_article or section_id, section_id)
            if found:
                return found
    return ""


def _leave_out_named(page: Page) -> None:
    """Leave out side parts by name, but none around an article.

    Articles among the replies to another article are replies themselves and do not count.
    """
    elements = page.elements
    around = {k: page.above(k) for k, e in enumerate(elements) if e.tag in ARTICLES and not e.left_out}
    articles = [a for k, a in around.items() if elements[k].tag == "article"]
    own = [a for a in articles if not any(elements[k].side_name in REPLIES for k in a)]
    holders = {k for a in own or articles for k in a} | {
        k for at, a in around.items() if elements[at].tag == "main" for k in a}
    for k, e in enumerate(elements[1:], 1):
        e.left_out |= elements[e.parent].left_out or bool(e.side_name) and k not in holders
    page.blocks = [b for b in page.blocks if not elements[b[0]].left_out]


def parse(source: str) -> Page:
    """Elements and text blocks of a page; unclosed and stray tags are taken as browsers take them."""
    page, stack, linked = Page(), [0], 0
    elements = page.elements
    held: list[str] = []
    links = at = 0

    def text(part: str) -> None:
        nonlocal links
        if part and not elements[stack[-1]].left_out:
            part = html.unescape(part)
            held.append(part)
            if linked:
                links += len("".join(part.split()))

    def end_block() -> None:
        nonlocal links
        if held:
            block = " ".join("".join(held).split())
            if block:
                page.blocks.append((stack[-1], block, links))
            held.clear()
            links = 0

    def close(tags: set[str], until: set[str]) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            tag = elements[stack[depth]].tag
            if tag in tags:
                del stack[depth:]
                return
            if tag in until:
                return

    for m in TOKEN.finditer(source):
        text(source[at:m.start()])
        at = m.end()
        tag = (m[3] or m[6] or "").lower()
        closing = m[2] or m[5]
        if tag == "a":
            linked = 0 if closing else 1
        elif tag == "br":
            text(" ")
        elif tag in STRUCTURE or tag == "hr":
            end_block()
            if closing:
                close({tag}, set() if tag not in PARAGRAPHS else CONTAINERS | BOILERPLATE)
                continue
            if tag in ENDS:
                close(*ENDS[tag])
            else:
                close({"p"}, CONTAINERS | BOILERPLATE | {"li", "td", "th", "dd"})
            if tag not in VOID:
                above = elements[stack[-1]]
                in_article = any(elements[k].tag in ARTICLES for k in stack)
                attributes = m[4] or m[7] or ""
                side = above.left_out or _side_tag(tag, attributes, in_article)
                elements.append(Element(tag, stack[-1], side, _side_name(tag, attributes, in_article)))
                stack.append(len(elements) - 1)
    text(source[at:])
    end_block()
    _leave_out_named(page)
    for block in page.blocks:
        _pass_points(page, *block)
    return page


def _pass_points(page: Page, at: int, block: str, links: int) -> None:
    """Give a block's points to the container around it, half to the next, and less to those further out."""
    around = page.above(at)
    for k in around:
        page.elements[k].size += len(block)
        page.elements[k].linked += links
    if page.elements[at].tag in HEADINGS:
        return
    points = 1 + block.count(",") + min(len(block) / 100, 3)
    containers = [k for k in around if page.elements[k].tag not in PARAGRAPHS]
    for level, k in enumerate(containers):
        page.elements[k].points += points / (1, 2)[level] if level < 2 else points / (3 * level)


def _menus(page: Page, best: int) -> set[int]:
    """Lists that are mostly links, but not those of the article, such as its sources.

    Without an article element, a list belongs to the text if some of the text stands before it.
    """
    elements = page.elements
    lists = {k for k, e in enumerate(elements) if e.tag in ("ul", "ol") and e.linked > 0.75 * e.size}
    if not lists:
        return lists
    begun = elements[best].tag in ARTICLES
    own: set[int] = set()
    for at, _, links in page.blocks:
        around = page.above(at)
        if best in around:
            if lists.isdisjoint(around):
                begun = begun or not links
            elif begun:
                own.update(around[:around.index(best)])
    return lists - own


def main_text(source: str | None) -> str:
    """The article of a page, its blocks in page order with a line end between; empty if there is none."""
    if not source:
        return ""
    page = parse(source)
    if not page.blocks:
        return ""
    elements = page.elements
    best = max(range(len(elements)), key=lambda k: (
        elements[k].score(), elements[k].tag in ARTICLES and elements[k].size > 0, elements[k].size))
    article = [k for k in page.above(best) if elements[k].tag in ARTICLES]
    best = article[-1] if article else best
    # An article element says where the text ends; without one, sections may lie at any level around the best.
    outer = set(page.above(best)[1:2 if article else None])
    menus = _menus(page, best)
    found = []
    for at, block, links in page.blocks:
        around = page.above(at)
        if not menus.isdisjoint(around):
            continue
        if best not in around:
            level = next((n for n, k in enumerate(around) if k in outer), None)
            if level is None:
                continue
            size, linked = (elements[around[level - 1]].size, elements[around[level - 1]].linked) if level else (len(block), links)
            if linked >= size / 2:
                continue
        found.append(block)
    return "\n".join(found)


def main_text_of(source: Column) -> Column:
    """Main text of pages given as HTML; a null page has empty text."""

    @F.pandas_udf("string")
    def apply(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    return apply(source)
