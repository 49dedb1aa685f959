"""Main text of web pages by consensus of each host's pages.

Every page names the container that holds nearly all of its running text and the
headings and paragraphs beside it, as a path of tags and classes with numbers
generalised. Spark counts these votes per
host, and each page's text is then taken from its host's winning path. So a
page with a short article and much around it is read like its neighbours.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylanes.llm.text import stage, utf8_values
from skylanes.operators.joins import bounded_broadcast

# Share of a page's running text that its main container must hold.
LEAST_SHARE = 0.9
# Hosts whose paths are broadcast at most; more are joined by a shuffle.
BROADCAST_HOSTS = 500_000

# Elements that hold text of their own kind and no markup.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
    "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
    "tt", "u", "var", "wbr",
}
CONTAINERS = {"html", "body", "main", "article", "section", "div", "td", "center", "blockquote"}
# Elements around an article, by tag, by role and by words in class or id.
AROUND_TAGS = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog", "object"}
AROUND_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert"}
AROUND_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "consent", "cookie", "cookies", "disqus", "footer", "header", "login", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "pagination", "popup", "promo", "promotion", "recommended", "related",
    "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
# Words that only say what kind of box an element is, or where it stands.
BOX_WORDS = {
    "area", "bar", "block", "bottom", "box", "btn", "button", "buttons", "column", "container", "content", "form", "global",
    "inner", "item", "items", "left", "links", "list", "main", "outer", "page", "panel", "posts", "primary", "right",
    "secondary", "section", "site", "slot", "top", "unit", "wrap", "wrapper",
}
# Readers' texts, which are no part of the article however long they are.
COMMENT_WORDS = {"comment", "comments", "disqus"}
# Elements that no class or id marks as surroundings.
NEVER_AROUND = {"html", "body", "main", "article"}
# Elements whose text reads like a part of an article.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PROSE = HEADINGS | {"p", "blockquote", "pre", "figcaption"}
# Parts that may open an article itself.
TOP_PARTS = {"header", "banner"}

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""", re.S)
_ATTRIBUTE = re.compile(r"""(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>"']+)""", re.I)
_WORD = re.compile(r"[a-z]+")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")
_NUMBER = re.compile(r"\d+")


@dataclass
class Element:
    """An open element: its path, whether it stands around the article, and the containers it is in.

    ``marked`` numbers the elements from here upwards that a class or id marks as surroundings.
    """

    tag: str
    path: str
    around: bool
    inside: tuple[str, ...]
    marked: tuple[int, ...] = ()


@dataclass
class Block:
    """A text with the innermost block element around it and the containers it is in."""

    text: str
    tag: str
    inside: tuple[str, ...]
    marked: tuple[int, ...] = ()


def around_words(names: str) -> set[str]:
    """Words for surroundings in class names and ids; a name counts if it says nothing but such words and kinds of boxes."""
    found: set[str] = set()
    for name in names.split():
        words = set(_WORD.findall(_CAMEL.sub("-", name).lower()))
        if words <= AROUND_WORDS | BOX_WORDS:
            found |= words & AROUND_WORDS
    return found


def open_element(tag: str, attributes: str, parent: Element, number: int) -> Element:
    """The element that a start tag opens below ``parent``; ``number`` tells it from the page's others."""
    found = {name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(attributes)} if attributes else {}
    words = around_words(f"{found.get('class', '')} {found.get('id', '')}") if found and tag not in NEVER_AROUND else set()
    within = in_article(parent.inside)
    if within:
        words -= TOP_PARTS
    marked = parent.marked
    if words and tag not in INLINE and not words & COMMENT_WORDS:
        marked, words = (*marked, number), set()  # decided when the whole page is read
    around = parent.around or bool(words) or found.get("role", "").lower() in AROUND_ROLES
    around = around or (tag in AROUND_TAGS and not (within and tag in TOP_PARTS))
    if tag not in CONTAINERS:
        return Element(tag, parent.path, around, parent.inside, marked)
    classes = _NUMBER.sub("#", ".".join(sorted(found.get("class", "").replace("/", "|").split())))
    path = f"{parent.path}/{tag}.{classes}" if classes else f"{parent.path}/{tag}"
    return Element(tag, path, around, (*parent.inside, path), marked)


def page_blocks(html: str) -> list[Block]:
    """The page's blocks of text that do not belong to menus, adverts and the like, in page order.

    An element that a class or id marks as surroundings is kept if it holds
    most of the text and no article or main element stands outside of it.
    """
    blocks = list(running_blocks(html))
    sizes: Counter = Counter()
    for b in blocks:
        for number in b.marked:
            sizes[number] += len(b.text)
    if not sizes:
        return blocks
    total = sum(len(b.text) for b in blocks)
    most = {number for number, size in sizes.items() if 2 * size > total}
    if any(in_article(b.inside) and not most & set(b.marked) for b in blocks):
        most = set()
    return [b for b in blocks if most.issuperset(b.marked)]


def in_article(inside: tuple[str, ...]) -> bool:
    """Whether one of these containers is an article or main element."""
    return any(path.rpartition("/")[2].startswith(("article", "main")) for path in inside)


def running_blocks(html: str) -> Iterator[Block]:
    """The page's blocks of text outside of elements whose tag or role makes them surroundings."""
    stack = [Element("", "", False, ())]
    parts: list[str] = []
    at = 0

    def block() -> Iterator[Block]:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            tag = next((e.tag for e in reversed(stack) if e.tag not in INLINE), "")
            yield Block(text, tag, stack[-1].inside, stack[-1].marked)

    while True:
        token = _TOKEN.search(html, at)
        if not stack[-1].around:
            parts.append(html[at : token.start() if token else len(html)])
        if token is None:
            yield from block()
            return
        at = token.end()
        if token[2] is None:
            continue
        tag = token[2].lower()
        if tag in RAW and not token[1]:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if tag not in INLINE:
            yield from block()
        if token[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                if tag in INLINE and any(e.tag not in INLINE for e in stack[depth:]):
                    continue  # a stray end of text style closes no block
                del stack[depth:]
            continue
        if tag in VOID:
            continue
        if tag not in INLINE:  # a new block ends an open paragraph, and a list item the one before it
            same = {"li", "dt", "dd", "tr", "td", "th", "option"} & {tag}
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == "p" or stack[i].tag in same:
                    del stack[i:]
                    break
                if stack[i].tag in CONTAINERS or stack[i].tag in {"ul", "ol", "dl", "table"}:
                    break
        stack.append(open_element(tag, token[3], stack[-1], at))


def main_path(blocks: list[Block]) -> str | None:
    """Path of the innermost container with nearly all text, the first heading, and all prose beside them.

    From the container with nearly all text the way leads outwards for as long
    as the next one adds nothing but headings and paragraphs.
    """
    sizes: Counter = Counter()
    other: Counter = Counter()
    for b in blocks:
        for path in set(b.inside):
            sizes[path] += len(b.text)
            other[path] += b.tag not in PROSE
    total = sum(len(b.text) for b in blocks)
    heading = next((set(b.inside) for b in blocks if b.tag == "h1"), None)
    fit = [p for p, n in sizes.items() if n >= LEAST_SHARE * total and (heading is None or p in heading)]
    best = inner = max(fit, key=lambda p: (p.count("/"), p), default=None)
    while inner and (outer := inner.rpartition("/")[0]) in sizes and other[outer] == other[inner]:
        if sizes[outer] > sizes[inner]:
            best = outer
        inner = outer
    return best


def extract(html: str, path: str | None) -> str:
    """Text of the blocks below ``path``, or below the page's own main container if it has none there."""
    blocks = page_blocks(html)
    chosen = [b.text for b in blocks if path in b.inside]
    if not chosen:
        own = main_path(blocks)
        chosen = [b.text for b in blocks if own is None or own in b.inside]
    return "\n\n".join(chosen)


def host_of(url: Column) -> Column:
    """The host in a URL, in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def host_paths(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``host, path``: the main container that most pages of a host name; of equal ones the last in order."""

    @F.arrow_udf("string")
    def vote(column: pa.Array) -> pa.Array:
        return pa.array([main_path(page_blocks(t.decode("utf-8", "replace"))) for t in utf8_values(column)], pa.string())

    votes = pages.select(host_of(F.col(url)).alias("host"), vote(F.col(html)).alias("path")).where("path IS NOT NULL")
    counted = votes.groupBy("host", "path").agg(F.count("*").alias("votes"))
    return counted.groupBy("host").agg(F.max(F.struct("votes", "path")).alias("best")).select("host", "best.path")


def with_main_text(pages: DataFrame, url: str = "url", html: str = "html", out: str = "text") -> DataFrame:
    """Add column ``out``: the page's main text, blocks separated by an empty line.

    Null and empty pages have an empty text. All other columns stay; one
    already named ``out`` is replaced.
    """

    @F.arrow_udf("string")
    def read(htmls: pa.Array, paths: pa.Array) -> pa.Array:
        both = zip(utf8_values(htmls), paths.to_pylist())
        return pa.array([extract(h.decode("utf-8", "replace"), p) for h, p in both], pa.string())

    winners = bounded_broadcast(stage(host_paths(pages, url, html), "paths"), BROADCAST_HOSTS)
    winners = winners.select(F.col("host").alias("_host"), F.col("path").alias("_path"))
    joined = pages.withColumn("_key", host_of(F.col(url))).join(winners, F.col("_key") == F.col("_host"), "left")
    return joined.withColumn(out, read(F.col(html), F.col("_path"))).drop("_key", "_host", "_path")
