"""Main text of web pages by scores that paragraphs pass up the tree.

A paragraph earns points for its length and its commas, less the share of its text that stands in
links. Its container gets all of them, the containers above get ever smaller parts. The best
container holds the article; all siblings whose text is mostly outside links belong to it.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from landfall.llm.batches import add_columns

# As in browsers, a quote opens a value only after an equals sign; any other one is part of the tag.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^>])*+)>|<[!?/][^>]*>",
    re.S | re.I,
)
#: Elements that run within a line of text and don't end a block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr img picture source".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never belong to an article.
_FOREIGN = frozenset("nav header footer aside button select option dialog menu object applet canvas audio video head".split())
#: Words that mark such parts in a class, id or role.
_FOREIGN_WORD = re.compile(
    r"ad|ads|adv|advert\w*|banner|breadcrumbs?|cookies?|consent|footer|header|masthead|menu|modal|nav|navbar|navigation|"
    r"newsletter|notice|popup|promo\w*|related|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget|"
    r"contentinfo|complementary|search|comments?|disqus|replies|reply|respond"
)
#: Those that name a kind of text, not a place: however much of it there is, it isn't the article.
_KIND_WORD = re.compile(
    r"ads?|adv|advert\w*|promo\w*|sponsor\w*|cookies?|consent|newsletter|notice|popup|related|signup|subscribe|comments?|"
    r"disqus|replies|reply|respond"
)
#: Words that may stand beside them in one name and only say which part it is, or where.
_BESIDE = re.compile(
    r"\d*|site|page|main|top|bottom|left|right|primary|secondary|global|mobile|sticky|list|box|bar|container|wrapper|wrap|"
    r"area|section|block|inner|outer|form|links?|items?|buttons?|icons?|posts?|entry|article|blog|user|reader|media|slot|unit|"
    r"thread|policy|stories|articles|us|the"
)
_ATTRIBUTE = re.compile(r"([^\s=\"'/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
_CLOSED_BY_BLOCK = frozenset(["p"])
_ITEMS = {"li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "td": ("tr",), "th": ("tr",), "tr": ("table",), "option": ("select",)}
_HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])


def _marks(attributes: str) -> tuple[bool, str]:
    """Whether an element is hidden, and its foreign names: those made up of foreign words and words beside them."""
    values = {name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(attributes)}
    hidden = values.get("hidden", "false").lower() != "false" or values.get("aria-hidden", "").lower() == "true"
    names = " ".join(values.get(k, "") for k in ("class", "id", "role")).lower().split()
    foreign = []
    for name in names:
        words = re.split("[-_]+", name)
        own = [x for x in words if _FOREIGN_WORD.fullmatch(x)]
        if own and all(x in own or _BESIDE.fullmatch(x) for x in words):
            foreign += own
    return hidden or bool(_NOT_SHOWN.search(values.get("style", ""))), " ".join(foreign)


class _Node:
    __slots__ = ("tag", "parent", "foreign", "names", "score", "length", "linked", "parts")

    def __init__(self, tag: str, parent: _Node | None, foreign: bool, names: str = "") -> None:
        self.tag, self.parent, self.foreign, self.names = tag, parent, foreign, names
        self.score, self.length, self.linked = 0.0, 0, 0
        self.parts: list[str] = []


def _parse(page: str) -> tuple[list[_Node], list[tuple[_Node, str]]]:
    """All elements, and the blocks of text in page order with the element that holds each."""
    root = _Node("html", None, False)
    nodes, blocks, here, in_link, at = [root], [], root, False, 0

    def end_block() -> None:
        if here.parts:
            text = " ".join(html.unescape("".join(here.parts)).split())
            here.parts = []
            if text and not here.foreign:
                blocks.append((here, text))

    def add(text: str) -> None:
        if text and not here.foreign:
            here.parts.append(text)
            if in_link:
                here.linked += len(text)

    for token in _TOKEN.finditer(page):
        add(page[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            add(" ")
        elif tag in _INLINE:
            in_link = not token[2] if tag == "a" else in_link
        elif token[2]:
            node = here
            while node is not None and node.tag != tag:
                node = node.parent
            if node is not None and node is not root:
                end_block()
                here, in_link = node.parent, False
        else:
            end_block()
            in_link = False
            if here.tag in _CLOSED_BY_BLOCK or (here.tag == tag and tag in _ITEMS):
                here = here.parent
            if tag in _VOID:
                continue
            # Names of the whole page's body say nothing about its parts.
            foreign, names = here.foreign or tag in _FOREIGN, ""
            if token[4] and tag not in ("html", "body", "main"):
                hidden, names = _marks(token[4])
                foreign = foreign or hidden
            if tag == "form":
                names += " form"  # some pages are one form as a whole
            if tag == "body":
                here, foreign = root, False  # a head without an end tag ends here
            here = _Node(tag, here, foreign, names)
            nodes.append(here)
    add(page[at:])
    while here is not None:
        end_block()
        here = here.parent
    return nodes, blocks


def _totals(nodes: list[_Node]) -> dict[int, list[int]]:
    """Length of the text in each element and of its part in links."""
    # Elements are in page order, so their totals go up from the last to the first.
    totals = {id(n): [n.length, n.linked] for n in nodes}
    for node in reversed(nodes[1:]):
        own, parent = totals[id(node)], totals[id(node.parent)]
        parent[0] += own[0]
        parent[1] += own[1]
    return totals


def _drop_foreign_names(nodes: list[_Node]) -> None:
    """Mark forms and elements with foreign names, but not a mere place that holds most of the page's text outside links."""
    totals = _totals(nodes)
    amount = {key: length - linked for key, (length, linked) in totals.items()}
    for node in nodes[1:]:
        if node.names and not node.foreign:
            most = amount[id(node)] * 2 > amount[id(nodes[0])]
            node.foreign = not most or any(map(_KIND_WORD.fullmatch, node.names.split()))
        node.foreign = node.foreign or node.parent.foreign and node.tag != "body"
        if node.foreign:
            node.length = node.linked = 0


def main_text(page: str | None) -> str:
    """The article's blocks, each with single spaces, joined by one space; empty if there is none."""
    if not page:
        return ""
    nodes, blocks = _parse(page)
    for node, text in blocks:
        node.length += len(text)
    _drop_foreign_names(nodes)
    blocks = [(node, text) for node, text in blocks if not node.foreign]
    for node, text in blocks:
        density = min(1.0, node.linked / max(1, node.length))
        points = (1 + text.count(",") + min(len(text) / 100, 10)) * (1 - density)
        above, share = node if node.tag in ("div", "section", "article", "main", "body", "td", "html") else node.parent, 1.0
        while above is not None and share > 0.1:
            above.score += points * share
            above, share = above.parent, share / 2
    totals = _totals(nodes)

    def plain(node: _Node) -> float:
        length, linked = totals[id(node)]
        return 1 - min(1.0, linked / max(1, length))

    best = max(nodes, key=lambda n: n.score * plain(n))
    if best.score <= 0:
        return ""
    whole = best
    while whole is not None and whole.tag != "article":
        whole = whole.parent
    best = whole or best
    chosen, around = {id(best)}, None
    if best.parent is not None and whole is None:
        around = best.parent if best.parent.linked * 2 < best.parent.length else None
        chosen |= {id(n) for n in nodes if n.parent is best.parent and plain(n) > 0.5}
    kept = []
    for node, text in blocks:
        above = node
        while above is not None and id(above) not in chosen:
            above = above.parent
        if above is not None or node is around:
            kept.append(text)
    return " ".join(kept)


def extract_articles(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of ``html``, to each page; an existing ``text`` is replaced.

    The whole page is read, whatever its length. Menus, headers, footers, sidebars, notices, adverts,
    forms, scripts, styles and reader comments are left out. Null or empty pages give an empty text.
    """
    return add_columns(pages, "text string", lambda: lambda batch: [pa.array([main_text(x) for x in batch["html"].to_pylist()], pa.string())])


def run_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all pages and its length in characters."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_articles(pages).selectExpr("page_id", "url", "text", "cast(char_length(text) AS long) AS n_chars")
