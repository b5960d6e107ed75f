"""The main text of web pages, found by composite text density."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fareline.llm.words import slices

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_HEADLINES = frozenset("h1 h2 h3 h4 h5 h6 hgroup header".split())
# Elements that are never part of an article.
_LEFT_OUT = frozenset(
    "script style template noscript head title nav footer aside button select option textarea input iframe object svg canvas audio video dialog menu".split()
)
# Whole classes and ids that mark something beside the article.
_BESIDE = re.compile(
    r"ads?|adverts?|advertisements?|(?:ads?|advert|advertisement|sponsor|promo)[_-](?:banner|block|box|container|slot|unit|wrapper)|banner[_-]ads?|sponsored|"
    r"nav|navbar|nav[_-]?(?:bar|links|menu)|(?:main|site|top|page|primary|secondary)[_-](?:nav|navigation|menu)|breadcrumbs?|(?:(?:left|right|site)[_-])?sidebar|"
    r"(?:site|page)[_-](?:header|footer)|footer|masthead|comments|comments?[_-](?:area|form|list|section|thread)|respond|disqus(?:[_-]thread)?|"
    r"(?:cookies?|consent|gdpr)[_-](?:alert|banner|bar|consent|message|notice|overlay|popup)|newsletter(?:[_-](?:box|form|signup))?|"
    r"(?:share|sharing|social)[_-](?:bar|buttons|icons|links|media[_-]links|tools)|(?:related|recommended)[_-](?:articles|links|posts|stories)|pagination|pager|toolbar",
    re.IGNORECASE,
)
# Words within classes and ids that do so only if most of the element's text are links.
_DOUBTFUL = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|advertising|sponsor(?:ed)?|promo(?:tion)?|banner|nav(?:bar|igation)?|menu|breadcrumbs?|sidebar|side|"
    r"widget|foot(?:er)?|masthead|comments?|respond|disqus|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|newsletter|"
    r"subscribe|signup|login|share|sharing|social|related|recommended|pagination|pager|toolbar)(?:$|[\s_-])",
    re.IGNORECASE,
)
_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar".split())
# An element of the first kind ends an open one of the second kind.
_CLOSES = {
    **dict.fromkeys(
        "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split(), {"p"}
    ),
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
}
#: A form is a part of the page, not its frame, unless it holds most of the text and a passage so long.
_PASSAGE_CHARS = 80
_SCOPES = frozenset("article section div main body table ul ol dl td th blockquote".split())


class Node:
    """An element with its text and elements in page order, and the counts below it."""

    __slots__ = ("tag", "parent", "content", "beside", "doubtful", "chars", "tags", "link_chars", "link_tags", "density", "density_sum")

    def __init__(self, tag: str, parent: Node | None, beside: bool = False):
        self.tag, self.parent, self.beside, self.doubtful = tag, parent, beside, False
        self.content: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.density_sum = 0.0


class _Tree(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("body", None)
        self.open: Counter[str] = Counter()
        self.forms: list[Node] = []

    def _leave(self, node: Node) -> None:
        """Close all elements up to this one."""
        while self.at is not node.parent:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body") or (tag == "form" and self.open[tag]):
            return
        closes = _CLOSES.get(tag, ())
        if any(self.open[t] for t in closes):
            node = self.at
            while node.parent and node.tag not in closes and (node.tag not in _SCOPES):
                node = node.parent
            if node.parent and node.tag in closes:
                self._leave(node)
        names = dict(attrs)
        marked = " ".join(names.get(k) or "" for k in ("class", "id"))
        beside = tag in _LEFT_OUT or "hidden" in names or names.get("role") in _ROLES or (tag == "header" and not self.open["article"] + self.open["main"])
        # Headlines have ids made of their own words.
        if marked and tag not in _HEADLINES and tag not in ("article", "main"):
            beside = beside or any(map(_BESIDE.fullmatch, marked.split()))
        node = Node(tag, self.at, beside)
        node.doubtful = tag not in _INLINE and tag not in ("article", "main") and bool(_DOUBTFUL.search(marked))
        self.at.content.append(node)
        if tag == "form":
            self.forms.append(node)
        if tag not in _VOID:
            self.at = node
            self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        node = self.at if self.open[tag] else self.root
        while node.parent and node.tag != tag:
            if tag in _INLINE and node.tag not in _INLINE:
                return
            node = node.parent
        if node.parent:
            self._leave(node)

    def handle_data(self, data: str) -> None:
        self.at.content.append(data)


def main_text(html: str | None) -> str:
    """The text of the article: blocks in page order, joined by one space."""
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    body = tree.root
    if tree.forms:
        lengths = lambda node: [len(part.strip()) for part in _text(node)]
        most = sum(lengths(body)) / 2
        for form in tree.forms:
            parts = lengths(form)
            form.beside = sum(parts) <= most or max(parts) < _PASSAGE_CHARS
    nodes = _measure(body)
    best = max(nodes, key=lambda n: n.density_sum, default=body)
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(n.density for n in path)
    # The article is the highest element that adds a part to the path to the core.
    top = next((up for below, up in reversed(list(pairwise(path))) if _adds(up, below, threshold)), best)
    return " ".join("".join(_text(top)).split())


def _adds(up: Node, below: Node, threshold: float) -> bool:
    """Whether an element holds a dense part besides the one below, or a headline before it."""
    before = True
    for node in _elements(up):
        if node is below:
            before = False
        elif node.density and (node.density >= threshold or (before and node.tag in _HEADLINES)):
            return True
    return False


def _elements(node: Node) -> list[Node]:
    return [n for n in node.content if isinstance(n, Node) and not n.beside]


def _measure(body: Node) -> list[Node]:
    """All elements that may hold the article, with their densities."""
    nodes = [body]
    for node in nodes:
        nodes.extend(_elements(node))
    for node in reversed(nodes):
        node.chars += sum(len(t.strip()) for t in node.content if isinstance(t, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        node.beside = node.doubtful and 2 * node.link_chars > node.chars
        if (parent := node.parent) and not node.beside:
            parent.chars += node.chars
            parent.tags += node.tags + 1
            parent.link_chars += node.link_chars
            parent.link_tags += node.link_tags
    nodes = [body]
    for node in nodes:
        nodes.extend(_elements(node))
    for node in reversed(nodes):
        node.density = _density(node, body)
        if node.parent:
            node.parent.density_sum += node.density
    return nodes


def _density(node: Node, body: Node) -> float:
    """Characters per tag, lowered where many of them are links."""
    if not node.chars:
        return 0.0
    tags, links, link_tags = max(node.tags, 1), max(node.link_chars, 1), max(node.link_tags, 1)
    plain = max(node.chars - node.link_chars, 1)
    base = math.log(node.chars / plain * node.link_chars + body.link_chars / max(body.chars, 1) * node.chars + math.e)
    ratio = node.chars / links * tags / link_tags
    return node.chars / tags * math.log(max(ratio, 1.0)) / max(math.log(base), 1.0) if ratio > 1 else 0.0


def _text(top: Node) -> Iterator[str]:
    stack: list[Node | str] = [top]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            yield item
        elif not item.beside:
            edge = "" if item.tag in _INLINE else " "
            stack.extend((edge, *reversed(item.content), edge))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of each page, without what stands beside the article.

    The page becomes a tree of elements.  Menus, headers, footers, sidebars, notices,
    adverts, forms, scripts and reader comments are left out by element, role or name; a form
    that frames the page, with most of its text, is kept without its controls.  A
    name counts if a whole class or id is a known one; if only a word in it is, the element
    is left out if most of its text are links.  For the others the composite text density is
    computed: characters per tag, lowered by links.
    The element whose children have the largest sum of densities is the core of the article.
    The lowest density on its path to the body is the threshold: the article is the highest
    element on the path that has another part as dense as that, or a headline before the
    core.  Whether a page uses <article> or <main> plays no part in this choice.

    Takes page_id, url and html; other columns are ignored.  Returns one row per input row:
    page_id, url, text (empty if there is none, or for a null page).
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            texts = [main_text(html) for html in part.column("html").to_pylist()]
            yield part.drop_columns(["html"]).append_column("text", pa.array(texts, pa.string()))

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")


def main_text_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet")).selectExpr("page_id", "url", "text", "cast(char_length(text) as long) as n_chars")
