"""Main text of web pages by minimum cut.

A page is split into text blocks. What a block is like (the elements around it,
their class names, its length, its links) gives the cost of calling it content
or boilerplate; these costs are its capacities to the two terminals of a flow
network. Blocks that are neighbours or lie close in the document tree are joined
by edges that it costs to separate. The minimum cut is the cheapest labelling.
A class name like ``sidebar`` may stand on the sidebar or on a wrapper of the
whole page, so it counts the less, the less other text the page has.

Defined results: NULL or empty HTML has the text ''; repeated rows each get the
same text; an empty table gives an empty table; other columns pass through.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Elements whose content is never text of the page.
HIDDEN = "script|style|template|noscript|textarea|select|svg|iframe|object|title|button|option"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^'">]++|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>""", re.DOTALL | re.IGNORECASE)
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = frozenset("nav footer aside menu dialog".split())
CONTENT_TAGS = frozenset("article main".split())
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
BOILERPLATE_NAMES = frozenset(
    "ad ads adv advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply search share sharing sidebar social sponsor sponsored subscribe tags toolbar widget".split())
CONTENT_NAMES = frozenset("article content entry main post story text".split())


#: Open elements that end where one of these begins.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"},
            "tbody": {"td", "th", "tr", "thead", "tbody"}, "tfoot": {"td", "th", "tr", "thead", "tbody"}}


@dataclass
class Block:
    text: str
    element: int  # id of the element around it
    region: int  # -1 in boilerplate, 1 in an article, 0 unknown
    mark: int  # id of the nearest form or element named like boilerplate around it, or 0
    heading: bool
    linked: float  # share of characters in links


@dataclass
class Page:
    """Text blocks in order, and for each element and each mark the one around it. Outer ones have smaller ids."""

    blocks: list[Block]
    parents: list[int]
    marks: dict[int, int]


def read_page(page: str) -> Page:
    """Split a page into text blocks. Open paragraphs, list items and cells end where HTML says so."""
    blocks: list[Block] = []
    parents, marks = [0], {}
    stack: list[tuple[str, int, int, int]] = [("", 0, 0, 0)]  # name, id, region, mark
    open_names: Counter[str] = Counter()
    parts: list[str] = []
    linked, links, at = 0, 0, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            size = sum(map(len, parts))
            blocks.append(Block(text, *stack[-1][1:], any(n in HEADINGS for n, *_ in stack[-2:]), linked / size))
        parts.clear()
        linked = 0

    for token in TOKEN.finditer(page):
        if token.start() > at:
            parts.append(page[at : token.start()])
            linked += (token.start() - at) * bool(links)
        at = token.end()
        if not token[3]:
            continue
        name, closing = token[3].lower(), bool(token[2])
        if name in INLINE:
            if name == "a":
                links = max(0, links + (-1 if closing else 1))
            elif name == "br":
                parts.append(" ")
            continue
        end_block()
        links = 0
        if closing:
            ended = ""
            while open_names[name] and ended != name:
                ended = stack.pop()[0]
                open_names[ended] -= 1
        elif name not in VOID:
            while stack[-1][0] == "p" or stack[-1][0] in ENDED_BY.get(name, ()):
                open_names[stack.pop()[0]] -= 1
            element, (_, parent, region, mark) = len(parents), stack[-1]
            parents.append(parent)
            region, marked = place_of(name, token[4], region)
            if marked:
                marks[element] = mark
                mark = element
            elif marked is None:
                mark = 0
            stack.append((name, element, region, mark))
            open_names[name] += 1
    if at < len(page):
        parts.append(page[at:])
    end_block()
    return Page(blocks, parents, marks)


def place_of(name: str, attributes: str, region: int) -> tuple[int, bool | None]:
    """The region inside an element, from the one around it, and whether the element is a mark; None clears the marks around it.

    An article or main element starts afresh, unless it is named like
    boilerplate itself, as comments often are, or is an article in an aside.
    """
    if name in ("html", "body"):
        return region, False
    words = {w for value in NAMES.findall(attributes) for w in re.split(r"[^a-z]+", value.lower())} if attributes else set()
    good = bool(words & CONTENT_NAMES)
    bad = not good and bool(words & BOILERPLATE_NAMES)
    if name in CONTENT_TAGS and not bad and (region >= 0 or name == "main"):
        return 1, None
    if region < 0 or name in BOILERPLATE_TAGS or name == "header" and region == 0 and not good:
        return -1, False
    return 1 if good or name in CONTENT_TAGS else region, bad or name == "form"


def mark_weights(page: Page) -> dict[int, float]:
    """How far a block in each mark, and in those around it, is to be taken for boilerplate.

    A mark is fully believed beside an article or much other text, not at all
    around the whole page.
    """
    inside, held = dict.fromkeys(page.marks, 0.0), [0] * len(page.parents)
    total, articles = 0.0, 0
    for block in page.blocks:
        if block.region >= 0:
            prose = len(block.text) * (1 - block.linked)
            total += prose
            if block.mark:
                inside[block.mark] += prose
            elif block.region > 0:
                articles += 1
                held[block.element] += 1
    for element in range(len(held) - 1, 0, -1):
        held[page.parents[element]] += held[element]
    for mark in sorted(page.marks, reverse=True):
        if page.marks[mark]:
            inside[page.marks[mark]] += inside[mark]
    weights = {0: 0.0}
    for mark in sorted(page.marks):
        own = 1.0 if held[mark] < articles else min(1.0, 4 * (total - inside[mark]) / max(inside[mark], 1.0))
        weights[mark] = max(own, weights[page.marks[mark]])
    return weights


def preferences(page: Page) -> list[float]:
    """For each block, the cost of calling it boilerplate less that of calling it content."""
    weights = mark_weights(page)

    def preference(block: Block) -> float:
        n_words = len(block.text.split())
        own = min(n_words, 40) / 20 - 0.4 - 3 * block.linked + 0.3 * block.text.endswith((".", "!", "?", "。"))
        marked = weights[block.mark] if block.region >= 0 else 0.0
        place = -6.0 if block.region < 0 else 4.0 * block.region * (1 - marked) - 3.5 * marked
        return (0.0 if block.heading else own) + place

    return [preference(block) for block in page.blocks]


def neighbours(page: Page) -> list[dict[int, float]]:
    """Edges between blocks next to each other, stronger the closer they are in the tree."""
    edges: list[dict[int, float]] = [{} for _ in page.blocks]

    def join(i: int, j: int, weight: float) -> None:
        edges[i][j] = edges[i].get(j, 0.0) + weight
        edges[j][i] = edges[j].get(i, 0.0) + weight

    last_child: dict[int, int] = {}
    for i, block in enumerate(page.blocks):
        if i:
            a, b, steps = page.blocks[i - 1].element, block.element, 0
            while a != b:
                a, b, steps = min(a, b), page.parents[max(a, b)], steps + 1
            join(i - 1, i, 1.0 / (1 + steps))
        parent = page.parents[block.element]
        if last_child.get(parent, i - 1) != i - 1:
            join(last_child[parent], i, 0.3)
        last_child[parent] = i
    return edges


def minimum_cut(prefer: list[float], edges: list[dict[int, float]]) -> list[bool]:
    """Which nodes lie on the source side of a minimum cut.

    ``prefer`` is a node's capacity from the source, or to the sink if negative.
    A node whose terminal outweighs all its edges is settled first; its edges
    then count as terminal capacity of its neighbours. Flow is only sent through
    what is left.
    """
    prefer, label = list(prefer), [None] * len(prefer)
    waiting = deque(range(len(prefer)))
    while waiting:
        i = waiting.popleft()
        if label[i] is None and abs(prefer[i]) >= sum(w for j, w in edges[i].items() if label[j] is None):
            label[i] = prefer[i] > 0
            for j, w in edges[i].items():
                if label[j] is None:
                    prefer[j] += w if label[i] else -w
                    waiting.append(j)
    rest = [i for i, known in enumerate(label) if known is None]
    if not rest:
        return label
    spare = {i: {j: w for j, w in edges[i].items() if label[j] is None} for i in rest}
    while True:
        came: dict[int, int | None] = {i: None for i in rest if prefer[i] > 1e-9}
        queue, end = deque(came), None
        while queue and end is None:
            i = queue.popleft()
            for j, w in spare[i].items():
                if w > 1e-9 and j not in came:
                    came[j] = i
                    if prefer[j] < -1e-9:
                        end = j
                        break
                    queue.append(j)
        if end is None:
            break
        path = [end]
        while came[path[-1]] is not None:
            path.append(came[path[-1]])
        steps = list(zip(path[1:], path))
        flow = min(prefer[path[-1]], -prefer[end], *(spare[a][b] for a, b in steps))
        prefer[path[-1]] -= flow
        prefer[end] += flow
        for a, b in steps:
            spare[a][b] -= flow
            spare[b][a] += flow
    for i in rest:
        label[i] = i in came
    return label


def main_text(page: str) -> str:
    """The content blocks of a page, one a line."""
    parsed = read_page(page)
    kept = minimum_cut(preferences(parsed), neighbours(parsed))
    return "\n".join(b.text for b, keep in zip(parsed.blocks, kept) if keep)


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each in ``text_col``."""
    @F.pandas_udf(StringType())
    def extract(documents: pd.Series) -> pd.Series:
        return documents.map(lambda page: main_text(page or ""))

    return pages.withColumn(text_col, extract(F.col(html_col)))
