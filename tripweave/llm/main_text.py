"""Main text of web pages by inference on the page's own tree.

Every block element is a node in one of three states: content, boilerplate, or mixed (it holds
both).  A node's own marks (tag, class and id words, links, text length) speak for a state, and a
table of parent-child potentials says which states go together.  Sum-product messages, up from the
leaves and back down from the root, give each node's marginal; texts of blocks that are likely
content form the main text.

A block is content only if all text below it is, and likewise for boilerplate, so these states pass
to all children.  The children of a mixed block may be either, and the potentials take no side there:
a block with a thousand paragraphs is judged like one with five.  Potentials are counts from labelled
pages.  Marks whose meaning is common knowledge start with a verdict, so a menu or a cookie notice is
known even if no labelled page has one; labelled pages can overrule it, but no amount of text can.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from math import exp, log, log1p

import pandas as pd
from pyspark.sql import DataFrame, functions as F

CONTENT, BOILERPLATE, MIXED = range(3)

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr br".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NOT_SHOWN = frozenset("head title script style noscript template svg math iframe object select textarea button".split())
HEAD_ONLY = frozenset("base link meta".split())
#: A start tag of the key ends an open element of the values, up to the nearest other block.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
        "th": ("td", "th"), "option": ("option",)}

BOILERPLATE_MARKS = ("nav footer aside form header dialog menu ad ads advert advertisement banner sponsor sponsored promo "
                     "cookie consent notice popup modal sidebar widget comment comments reply replies respond disqus "
                     "related share social breadcrumb breadcrumbs pagination pager newsletter subscribe copyright "
                     "toolbar login search navbar navigation masthead").split()
CONTENT_MARKS = ("article", "main", "post", "entry", "story", "content", "h1", "h2", "h3", "blockquote", "pre",
                 "p plain", "li plain", "td plain", "dd plain")
#: Elements that hold whole pages or articles; their class names describe what is in them.
HOLDERS = frozenset(("html", "body", "main", "article"))
PRIOR_COUNT = 20.0
#: How far, in log-odds, one mark can speak for or against a state; the verdict of common knowledge.
MOST_SAY, VERDICT = 3.0, 1e9

_WORDS = re.compile(r"[a-z]+")
_SPACES = re.compile(r"\s+")


@dataclass
class Node:
    """A block element: its marks, its place in the tree, and its stretches of own text."""

    tag: str
    parent: int
    marks: tuple[str, ...]
    texts: list[int] = field(default_factory=list)
    chars: int = 0
    linked: int = 0


class _TreeBuilder(HTMLParser):
    """Nodes in page order (parents first) and the texts between block boundaries."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("#root", -1, ())]
        self.texts: list[str] = []
        self._open = [("#root", 0)]
        self._opened: Counter[str] = Counter()  # how many open elements have a tag
        self._hidden: list[str] = []
        self._begun: Counter[str] = Counter()  # elements begun inside the hidden one
        self._links = 0
        self._parts: list[str] = []

    def _end_text(self) -> None:
        text = _SPACES.sub(" ", "".join(self._parts)).strip()
        self._parts.clear()
        if text:
            node = self.nodes[self._open[-1][1]]
            node.texts.append(len(self.texts))
            node.chars += len(text)
            self.texts.append(text)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self._hidden == ["head"] and tag not in NOT_SHOWN | HEAD_ONLY:
            self._hidden.clear()  # a head ends before the first tag that cannot stand in it
        if self._hidden and tag != self._hidden[-1] and self._hidden != ["head"]:
            self._begun[tag] += tag not in EMPTY
        elif tag in NOT_SHOWN:
            self._hidden.append(tag)
        elif tag in INLINE:
            if tag == "br":
                self._parts.append(" ")
            self._links += tag == "a"
        elif not self._hidden:
            self._end_text()
            self._links = 0
            if self._open[-1][0] == "p" or self._open[-1][0] in ENDS.get(tag, ()):
                self._opened[self._open.pop()[0]] -= 1
            if tag in EMPTY:
                return
            named = " ".join(value or "" for key, value in attrs if key in ("class", "id", "role")).lower()
            marks = () if tag in HOLDERS else tuple(_WORDS.findall(named))
            inside = tag == "header" and self._opened["article"]
            self.nodes.append(Node("article header" if inside else tag, self._open[-1][1], marks))
            self._open.append((tag, len(self.nodes) - 1))
            self._opened[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._hidden:
            if tag == self._hidden[-1]:
                self._hidden.pop()
            elif self._begun[tag]:
                self._begun[tag] -= 1
            elif self._opened[tag]:
                self._hidden.clear()  # a hidden element ends with the block around it
            if not self._hidden:
                self._begun.clear()
            if self._hidden or not self._opened[tag]:
                return
        if tag in INLINE:
            self._links = max(0, self._links - (tag == "a"))
            return
        if self._opened[tag]:
            self._end_text()
            ended = None
            while ended != tag:
                ended, _ = self._open.pop()
                self._opened[ended] -= 1

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._parts.append(data)
            if self._links:
                self.nodes[self._open[-1][1]].linked += len(data.strip())


def page_tree(html: str | None) -> tuple[list[Node], list[str]]:
    """Block nodes of a page, parents before children, and its shown texts in page order."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    builder._end_text()
    return builder.nodes, builder.texts


def _marks(node: Node) -> list[str]:
    if not node.chars:
        return [node.tag, *dict.fromkeys(node.marks)]
    size = "short" if node.chars < 40 else "long" if node.chars < 200 else "very long"
    kind = "linked" if node.linked * 2 > node.chars else "plain"
    return [*dict.fromkeys((node.tag, *node.marks)), f"{node.tag} {kind}", f"{size} {kind}"]


def _either(x: float, y: float) -> float:
    """Logarithm of the sum of two weights given by their logarithms."""
    return max(x, y) + log1p(exp(-abs(x - y)))


@dataclass(frozen=True)
class PageModel:
    """Log-potentials: per mark and state, and of a mixed block inside a mixed block."""

    marks: dict[str, tuple[float, float, float]]
    mixed_in_mixed: float

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Per node, the probability of being content."""
        belief = [[sum(self.marks[m][s] for m in _marks(node) if m in self.marks) for s in range(3)] for node in nodes]
        up = [(0.0, 0.0, 0.0)] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):  # children first
            content, boilerplate, mixed = belief[i]
            either = _either(_either(content, boilerplate), mixed + self.mixed_in_mixed)
            up[i] = (content - either, boilerplate - either, 0.0)
            parent = belief[nodes[i].parent]
            for state in range(3):
                parent[state] += up[i][state]
        # the root's belief is complete; each child's follows from its parent's
        for i in range(1, len(nodes)):
            content, boilerplate, mixed = (b - u for b, u in zip(belief[nodes[i].parent], up[i]))
            down = _either(content, mixed), _either(boilerplate, mixed), mixed + self.mixed_in_mixed
            total = [b + d for b, d in zip(belief[i], down)]
            belief[i] = [t - max(total) for t in total]
        return [exp(b[CONTENT] - _either(b[CONTENT], _either(b[BOILERPLATE], b[MIXED]))) for b in belief]

    def extract(self, html: str | None) -> str:
        """Main text of a page: its content blocks joined by an empty line; empty if there is none."""
        nodes, texts = page_tree(html)
        if not texts:
            return ""
        likely = self.marginals(nodes)
        shown = sorted(t for node, p in zip(nodes, likely) if p >= 0.5 for t in node.texts)
        return "\n\n".join(texts[t] for t in shown)


def _states(nodes: list[Node], content: list[bool]) -> list[int]:
    """State of every node from the truth about its texts: a node takes after all texts below it."""
    good, bad = [0] * len(nodes), [0] * len(nodes)
    for i in range(len(nodes) - 1, -1, -1):
        for t in nodes[i].texts:
            good[i] += content[t]
            bad[i] += not content[t]
        if i:
            good[nodes[i].parent] += good[i]
            bad[nodes[i].parent] += bad[i]
    return [MIXED if g and b else CONTENT if g else BOILERPLATE for g, b in zip(good, bad)]


def fit_page_model(pages: list[tuple[str | None, str | None]]) -> PageModel:
    """Count potentials on (html, main text) pairs; a block is content if the main text holds it."""
    seen: dict[str, list[float]] = defaultdict(lambda: [0.0, 0.0, 0.0])
    in_mixed = [PRIOR_COUNT, PRIOR_COUNT, PRIOR_COUNT / 2]
    totals = [PRIOR_COUNT] * 3
    for html, main in pages:
        nodes, texts = page_tree(html)
        lines = {_SPACES.sub(" ", line).strip() for line in (main or "").split("\n")}
        words = _SPACES.sub(" ", main or "")
        states = _states(nodes, [t in lines or (len(t) >= 30 and t in words) for t in texts])
        for node, state in zip(nodes, states):
            totals[state] += 1
            for mark in _marks(node):
                seen[mark][state] += 1
            if node.parent >= 0 and states[node.parent] == MIXED:
                in_mixed[state] += 1
    weights = {}
    for mark in {*seen, *BOILERPLATE_MARKS, *CONTENT_MARKS}:
        found = seen[mark]
        if mark in BOILERPLATE_MARKS and sum(found) - found[BOILERPLATE] <= 0.05 * sum(found):
            weights[mark] = (-VERDICT, 0.0, -VERDICT)
            continue
        start = (PRIOR_COUNT, 0.0, PRIOR_COUNT / 4) if mark in CONTENT_MARKS else (0.0, 0.0, 0.0)
        logs = [log((found[s] + start[s] + 1) / totals[s]) for s in range(3)]
        weights[mark] = tuple(max(x - max(logs), -MOST_SAY) for x in logs)
    return PageModel(weights, log(in_mixed[MIXED] / max(in_mixed)))


def learn_page_model(labelled: DataFrame, html_col: str = "html", text_col: str = "text",
                     sample_pages: int = 1_000) -> PageModel:
    """Fit on a bounded sample of labelled pages: the first ``sample_pages`` in hash order."""
    order = F.xxhash64(html_col, text_col)
    rows = labelled.select(html_col, text_col).orderBy(order).limit(sample_pages).collect()
    return fit_page_model([(r[0], r[1]) for r in rows])


def main_text(html: F.Column, model: PageModel) -> F.Column:
    """String column with the main text of whole pages; empty for null and for pages without text."""

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pd.Series([model.extract(p) for p in pages], dtype="object")

    return extracted(html)
