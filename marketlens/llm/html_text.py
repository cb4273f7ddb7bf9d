"""Main text of web pages: flat text blocks, classified by a decision tree."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements without readable text whose content is no markup; without an end tag they run to the end of the page.
RAW = "script|style|iframe|textarea|title"
#: Other elements without readable text, and those of them that cannot stand in one of their kind.
SKIPPED = frozenset("template noscript svg math object canvas select button".split())
UNNESTED = frozenset(("noscript", "select", "button"))
#: Elements that end a block of text where they open or close.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements that hold other blocks and can say what kind of text those are.
CONTAINERS = BLOCKS - frozenset("p hr li dd dt h1 h2 h3 h4 h5 h6 tr td th tbody thead tfoot caption html body".split())
ASIDE_ELEMENTS = frozenset(("nav", "footer", "aside", "form", "dialog", "menu", "header"))
#: Words that name text around an article, and an article, in a class, id or role.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert alertdialog banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog disqus disclaimer footer gdpr header login masthead menu modal nav navbar navigation "
    "newsletter notice notification pager pagination popup promo promotion recommended related respond search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split())
MAIN_WORDS = frozenset("article body content entry main post story text".split())
#: Words that may stand beside those without changing what they name.
PLAIN_WORDS = frozenset(
    "area bar block bottom box buttons col column container form group inner item left links list module outer page panel primary right "
    "secondary section site slot top unit wrap wrapper".split())
#: Text of these is never the article, however much of the page it is.
NEVER_MAIN = frozenset("nav footer comment comments disqus".split())
#: A container with more of the page's words than this is no aside, whatever its name says.
MOST = 2 / 3

_ATTRIBUTES = r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*+"
_TOKENS = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*(?<![\s\"']/)(?<!<title/)(?<!<style/)(?<!<script/)>.*?(?:</\1\s*>|\Z)"
    r"|<noscript\b[^>]*>[^<]*+(?:<(?!/?noscript\b)[^<]*+)*+</noscript\s*>"
    rf"|<(/?)([a-z][a-z0-9]*)({_ATTRIBUTES})>|<[/!?a-z][^>]*>|([^<]+|<)", re.S | re.I)
_ATTRIBUTE = re.compile(r"([^\s\"'=/>]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
_PARTS = re.compile(r"[a-z]+")

#: Labelled blocks: words and share of words in links, the same of the block before and of the one after, what
#: the containers' names hint at (-1 text around an article, 0 nothing, 1 an article), and whether it is main text.
EXAMPLES = (
    # menus, link lists and share bars, wherever they stand
    (1, 1.0, 0, 0.0, 1, 1.0, -1, 0), (2, 1.0, 1, 1.0, 2, 1.0, -1, 0), (1, 1.0, 0, 0.0, 1, 1.0, 0, 0), (3, 1.0, 2, 1.0, 4, 1.0, 0, 0),
    (14, 0.9, 12, 1.0, 13, 0.8, 0, 0), (30, 0.9, 5, 1.0, 4, 1.0, 0, 0), (1, 1.0, 1, 1.0, 40, 0.0, 0, 0), (3, 1.0, 2, 1.0, 90, 0.0, 0, 0),
    (2, 1.0, 60, 0.0, 25, 0.0, 0, 0), (4, 0.8, 3, 1.0, 60, 0.0, 0, 0), (1, 1.0, 80, 0.0, 0, 0.0, 0, 0), (6, 0.7, 5, 0.8, 3, 1.0, 0, 0),
    (2, 1.0, 3, 1.0, 2, 1.0, 1, 0), (3, 1.0, 2, 1.0, 2, 1.0, 1, 0), (1, 1.0, 1, 1.0, 1, 1.0, 1, 0), (5, 1.0, 6, 1.0, 4, 1.0, 1, 0),
    (8, 1.0, 7, 1.0, 9, 1.0, 1, 0), (2, 1.0, 1, 1.0, 7, 0.0, 1, 0), (2, 1.0, 1, 1.0, 8, 0.0, 0, 0), (9, 0.9, 60, 0.0, 8, 1.0, 0, 0),
    (4, 1.0, 4, 1.0, 5, 1.0, 0, 0), (6, 1.0, 0, 0.0, 7, 1.0, 0, 0), (1, 1.0, 2, 1.0, 0, 0.0, 0, 0), (3, 0.9, 9, 0.0, 3, 1.0, 0, 0),
    (2, 1.0, 2, 1.0, 30, 0.0, 1, 0), (9, 1.0, 8, 1.0, 45, 0.0, 1, 0), (12, 1.0, 11, 1.0, 10, 1.0, 0, 0), (2, 1.0, 2, 1.0, 12, 0.0, 0, 0),
    # labels, adverts and footers without links
    (2, 0.0, 1, 1.0, 2, 1.0, 0, 0), (9, 0.0, 1, 1.0, 8, 0.0, 0, 0), (5, 0.0, 3, 0.0, 4, 0.0, 0, 0), (7, 0.1, 6, 0.0, 0, 0.0, 0, 0),
    (8, 0.0, 70, 0.0, 0, 0.0, 0, 0), (12, 0.0, 30, 0.0, 0, 0.0, 0, 0), (12, 0.0, 2, 1.0, 9, 0.0, -1, 0), (9, 0.2, 55, 0.0, 0, 0.0, -1, 0),
    (7, 0.0, 50, 0.0, 40, 0.0, -1, 0), (15, 0.0, 0, 0.0, 110, 0.0, -1, 0), (5, 0.0, 90, 0.0, 20, 0.5, -1, 0),
    # notices, comments and other prose around an article
    (40, 0.0, 60, 0.0, 35, 0.0, -1, 0), (80, 0.0, 12, 0.0, 70, 0.0, -1, 0), (150, 0.0, 80, 0.0, 0, 0.0, -1, 0), (60, 0.0, 200, 0.0, 0, 0.0, -1, 0),
    (45, 0.0, 7, 0.0, 6, 0.0, -1, 0), (30, 0.0, 0, 0.0, 25, 0.0, -1, 0),
    # paragraphs and headings that nothing but their place and length tells
    (22, 0.0, 40, 0.0, 35, 0.0, 0, 1), (60, 0.0, 7, 0.0, 50, 0.0, 0, 1), (45, 0.1, 30, 0.0, 5, 0.8, 0, 1), (90, 0.0, 0, 0.0, 0, 0.0, 0, 1),
    (24, 0.0, 26, 0.0, 1, 1.0, 0, 1), (20, 0.0, 60, 0.0, 2, 1.0, 0, 1), (19, 0.1, 35, 0.0, 0, 0.0, 0, 1), (33, 0.0, 2, 1.0, 3, 1.0, 0, 1),
    (18, 0.0, 3, 1.0, 60, 0.0, 0, 1), (7, 0.0, 3, 1.0, 40, 0.0, 0, 1), (6, 0.0, 50, 0.0, 48, 0.0, 0, 1), (25, 0.2, 20, 0.1, 22, 0.0, 0, 1),
    (9, 0.0, 8, 0.0, 60, 0.0, 0, 1), (3, 0.0, 60, 0.0, 25, 0.0, 0, 1), (2, 0.0, 40, 0.0, 70, 0.0, 0, 1), (8, 0.0, 45, 0.0, 12, 0.0, 0, 1),
    # the same in an article, where short ones count too
    (8, 0.0, 6, 0.0, 45, 0.0, 1, 1), (1, 0.0, 8, 0.0, 1, 0.0, 1, 1), (1, 0.0, 1, 0.0, 0, 0.0, 1, 1), (60, 0.0, 8, 0.0, 70, 0.0, 1, 1),
    (35, 0.3, 60, 0.0, 40, 0.1, 1, 1), (3, 0.0, 60, 0.0, 6, 0.0, 1, 1), (7, 1.0, 3, 0.0, 50, 0.0, 1, 1), (4, 1.0, 45, 0.0, 20, 0.0, 1, 1), (3, 1.0, 20, 0.0, 25, 0.0, 1, 1),
    (120, 0.0, 0, 0.0, 0, 0.0, 1, 1), (2, 0.0, 1, 1.0, 4, 0.2, 1, 1), (250, 0.1, 90, 0.0, 6, 0.0, 1, 1), (10, 0.6, 70, 0.0, 30, 0.0, 1, 1),
)


@dataclass
class Leaf:
    """A node of the tree: a label, or a feature and bound with the nodes on both sides."""

    label: int
    feature: int = -1
    bound: float = 0.0
    low: Leaf | None = None
    high: Leaf | None = None


def grow(rows: np.ndarray, labels: np.ndarray) -> Leaf:
    """Split by the bound that leaves the least Gini impurity, until every leaf is pure."""
    leaf = Leaf(int(2 * labels.sum() >= len(labels)))
    if labels.min() == labels.max():
        return leaf
    best = (np.inf, 0, 0.0)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for bound in (values[1:] + values[:-1]) / 2:
            low = labels[rows[:, feature] < bound]
            high = labels[rows[:, feature] >= bound]
            impurity = sum(len(side) * side.mean() * (1 - side.mean()) for side in (low, high))
            best = min(best, (impurity, feature, bound))
    impurity, feature, bound = best
    if impurity == np.inf:
        return leaf
    below = rows[:, feature] < bound
    return Leaf(leaf.label, feature, bound, grow(rows[below], labels[below]), grow(rows[~below], labels[~below]))


def _is_main(node: Leaf, features: tuple[float, ...]) -> bool:
    while node.low is not None:
        node = node.low if features[node.feature] < node.bound else node.high
    return bool(node.label)


def _named(value: str) -> set[str]:
    """Words for an article or an aside in a class, id or role; a name with any other word in it says neither."""
    found: set[str] = set()
    for name in value.lower().split():
        parts = set(_PARTS.findall(name))
        for words in (ASIDE_WORDS, MAIN_WORDS):
            if parts <= words | PLAIN_WORDS:
                found |= parts & words
    return found


@dataclass
class Container:
    """An element that holds blocks; ``hint`` is -1 for text around an article, 1 for an article."""

    name: str
    outer: Container | None = None
    hint: int = 0
    firm: bool = False
    never: bool = False
    words: int = 0
    article_words: int = 0
    zone: int = 0
    closed: bool = False


def _container(name: str, attributes: str, outer: Container) -> Container:
    """What an element's own name and attributes hint at; ``firm`` hints also hold for articles inside."""
    if name in ("article", "main"):
        found = Container(name, outer, 1)
    else:
        found = Container(name, outer, -1 if name in ASIDE_ELEMENTS else 0, name in ASIDE_ELEMENTS, name in NEVER_MAIN)
    words: set[str] = set()
    for match in _ATTRIBUTE.finditer(attributes):
        key, value = match[1].lower(), (match[2] or "").strip("\"'")
        if key == "hidden" or (key == "style" and _NOT_SHOWN.search(value)):
            found.hint, found.firm = -1, True
        elif key in ("class", "id", "role"):
            words |= _named(value)
    if not found.hint:
        aside = words & ASIDE_WORDS
        found.never = bool(aside & NEVER_MAIN)
        found.hint = -1 if found.never or (aside and not words & MAIN_WORDS) else int(bool(words & MAIN_WORDS and not aside))
    return found


def _settle(containers: list[Container]) -> None:
    """Give every container its zone: the hint of the innermost one that has a say.

    A hint at an aside does not count for a container with most of the page's
    words in it and no article outside: a form or a panel around the whole page.
    """
    page = containers[0]
    for c in reversed(containers[1:]):  # inner ones come after outer ones
        if c.hint == 1:
            c.article_words = c.words
        c.outer.words += c.words
        c.outer.article_words += c.article_words
    for c in containers[1:]:
        whole = c.words > MOST * page.words and page.article_words == c.article_words
        aside = c.hint == -1 and (c.never or not whole)
        if c.outer.closed:
            c.zone, c.closed = c.outer.zone, True
        elif aside and not (c.name == "header" and c.outer.zone == 1):
            c.zone, c.closed = -1, c.firm
        else:
            c.zone = 1 if c.hint == 1 and (c.outer.zone == 0 or c.name in ("article", "main")) else c.outer.zone


def _skipped_spans(tokens: list[re.Match]) -> dict[int, int]:
    """First and last token of each element in ``SKIPPED`` that has its own end tag.

    One that its surrounding element or the next of its kind ends is not listed.
    """
    spans: dict[int, int] = {}
    stack: list[tuple[str, int]] = []
    opened: Counter = Counter()

    def close(name: str) -> int:
        while True:
            top, start = stack.pop()
            opened[top] -= 1
            if top == name:
                return start

    for i, token in enumerate(tokens):
        name = (token[3] or "").lower()
        if name not in SKIPPED and name not in CONTAINERS:
            continue
        if token[2]:
            if opened[name]:
                start = close(name)
                if name in SKIPPED:
                    spans[start] = i
        elif name in ("svg", "math") and token[4].endswith("/"):
            spans[i] = i
        else:
            if name in UNNESTED and opened[name]:
                close(name)
            stack.append((name, i))
            opened[name] += 1
    return spans


def blocks_of(page: str) -> list[tuple[str, float, int]]:
    """Text blocks in page order: text, share of its words in links, hint of its containers."""
    found: list[tuple[str, float, Container]] = []
    parts: list[str] = []
    linked: list[str] = []
    stack = [Container("")]
    containers = stack[:]
    in_link = unclosed = False

    def end() -> None:
        if parts:
            words = html.unescape("".join(parts)).split()
            if words:
                links = min(len(words), len(html.unescape(" ".join(linked)).split())) if linked else 0
                found.append((" ".join(words), links / len(words), stack[-1]))
                stack[-1].words += len(words) - links
            parts.clear()
            linked.clear()

    tokens = list(_TOKENS.finditer(page))
    spans, last = _skipped_spans(tokens), -1
    for i, token in enumerate(tokens):
        last = max(last, spans.get(i, -1))
        if i <= last:
            continue
        _, closing, name, attributes, text = token.groups()
        if text is not None:
            if unclosed:
                continue
            parts.append(text)
            if in_link:
                linked.append(text)
        elif name is not None:
            name = name.lower()
            if name == "a":
                in_link = not closing
            elif name == "br":
                parts.append(" ")
            elif name in SKIPPED:
                unclosed = not closing  # its text ends with the block at the latest
            elif name in BLOCKS:
                end()
                unclosed = False
                in_link = in_link and not closing
                if name in CONTAINERS:
                    if not closing:
                        stack.append(_container(name, attributes, stack[-1]))
                        containers.append(stack[-1])
                    elif any(entry.name == name for entry in stack):
                        while stack.pop().name != name:
                            pass
    end()
    _settle(containers)
    return [(text, links, container.zone) for text, links, container in found]


class MainText:
    """Extracts the main text with a tree grown from the labelled examples."""

    def __init__(self, examples: tuple[tuple[float, ...], ...] = EXAMPLES):
        table = np.array(examples, float)
        self.tree = grow(table[:, :-1], table[:, -1])

    def __call__(self, page: str | None) -> str:
        blocks = blocks_of(page or "")
        sizes = [(0, 0.0), *((text.count(" ") + 1, links) for text, links, _ in blocks), (0, 0.0)]
        return "\n\n".join(
            text for i, (text, _, hint) in enumerate(blocks) if _is_main(self.tree, (*sizes[i + 1], *sizes[i], *sizes[i + 2], hint)))


def main_text(page: Column) -> Column:
    """Text of a page's article without what surrounds it; blocks are joined by an empty line.

    A null or empty page, and one without an article, gives an empty text.
    """
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        text_of = MainText()
        return pa.array([text_of(p.as_py()) for p in pages], pa.string())

    return extract(page)
