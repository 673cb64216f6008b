"""Main text of web pages by a tree-structured graphical model.

The block elements of a page form a tree.  Each has a hidden label: it frames the
article, is the article, is a part of it, or is something else, such as a menu, an
advert or a reader's comment.  A potential between parent and child says how labels go
together, and another how well an element's tag, names and text fit each label.
Sum-product message passing, from the leaves up and from the root down, gives the
exact probability of each label for every element.  Both potentials are estimated
from labelled pages.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from dataclasses import dataclass, field
from operator import mul

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tessera.llm.columns import with_computed
from tessera.llm.labelled_pages import labelled_pages

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|iframe|object|title|select)\b[^>]*+(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[/!?a-z][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(class|id|role|keep)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
# Elements within a line of text; all others start a block.
_INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# The open elements that a new one of the given kind ends; any block ends a paragraph.
_ENDS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "tr": ("p", "tr", "td", "th"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
}
_SCOPE = ("ul", "ol", "dl", "table")
# What an element's class, id or role says it is, by the start of one of its words.
_KINDS = {
    "advert": "ad ads adv advert sponsor promo banner dfp",
    "comment": "comment disqus reply replies discussion respond guestbook",
    "form": "form newsletter signup subscribe login search input contact",
    "notice": "cookie consent notice alert gdpr modal popup dialog overlay",
    "menu": "nav menu breadcrumb pager pagination toc tabs share social toolbar",
    "side": "sidebar aside related widget recommended trending more teaser author bio",
    "edge": "header footer masthead copyright legal topbar colophon",
    "text": "article content post story entry body text main prose",
}
_SHORT = {"ad", "ads", "adv", "toc", "bio", "nav", "more"}


@dataclass
class Block:
    """A block element: its parent's place in the page, what describes it, the size of its own
    text and, with all below it, of its ``inner`` text, and how much of that is links."""

    parent: int
    tag: str
    names: list[str] = field(default_factory=list)
    keep: str = ""
    chars: int = 0
    inner: int = 0
    inner_linked: int = 0


def read_blocks(page: str) -> tuple[list[Block], list[tuple[int, str]]]:
    """The block elements of a page, parents first, and its texts in order, each with its block."""
    blocks = [Block(0, "html")]
    texts: list[tuple[int, str]] = []
    stack: list[tuple[str, int]] = [("html", 0)]  # open elements and the block they belong to
    places: dict[str, list[int]] = {}  # where in the stack each tag is open
    line: list[str] = []
    links = at = 0

    def say(raw: str) -> None:
        if raw:
            line.append(raw)
            block = blocks[stack[-1][1]]
            size = len(raw.strip())
            block.chars += size
            block.inner_linked += size * (links > 0)

    def end_line() -> None:
        if line and (text := " ".join(html.unescape("".join(line)).split())):
            texts.append((stack[-1][1], text))
        line.clear()

    def close(depth: int) -> None:
        nonlocal links
        for tag, _ in stack[depth:]:
            links -= tag == "a"
            places[tag].pop()
        if any(tag not in _INLINE for tag, _ in stack[depth:]):
            end_line()
        del stack[depth:]

    def last(*tags: str) -> int:
        return max((places[t][-1] for t in tags if places.get(t)), default=0)

    def start(tag: str, block: int) -> None:
        places.setdefault(tag, []).append(len(stack))
        stack.append((tag, block))

    for m in _TOKEN.finditer(page):
        say(page[at : m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if m[2]:
            if depth := last(tag):
                close(depth)
        elif tag == "br":
            line.append(" ")
        elif tag in _INLINE:
            if tag not in _VOID:
                start(tag, stack[-1][1])
                links += tag == "a"
        else:
            ends = _ENDS.get(tag, ("p",))
            while (depth := last(*ends)) > last(*_SCOPE):
                close(depth)
            end_line()
            if tag not in _VOID:
                block = Block(stack[-1][1], tag)
                for name in _NAMES.finditer(m[4]):
                    value = name[2] or name[3] or name[4] or ""
                    if name[1].lower() == "keep":
                        block.keep = value
                    else:
                        block.names += re.findall(r"[a-z]+", value.lower())
                blocks.append(block)
                start(tag, len(blocks) - 1)
    say(page[at:])
    end_line()
    for b in reversed(blocks[1:]):
        b.inner += b.chars
        above = blocks[b.parent]
        above.inner, above.inner_linked = above.inner + b.inner, above.inner_linked + b.inner_linked
    return blocks, texts


def kinds(names: list[str]) -> set[str]:
    """What the names of an element say it is; names of three letters or less must match in full."""
    found = set()
    for kind, starts in _KINDS.items():
        for start in starts.split():
            if any(n == start or (start not in _SHORT and n.startswith(start)) for n in names):
                found.add(kind)
    return found


def describe(block: Block) -> list[str]:
    """What the model sees of an element."""
    # Tag, size and links go together: short items are usual in an article's lists, short links are not.
    size = min(7, max(2, block.chars.bit_length() // 2 * 2)) if block.chars else 0
    linked = 2 * block.inner_linked // block.inner if block.inner else 0
    found = [f"<{block.tag}> chars{size} links{linked}"]
    if block.names:
        found += [f"kind {k}" for k in sorted(kinds(block.names))] or ["kind unknown"]
    return found


FRAME, ARTICLE, PART, OTHER = LABELS = range(4)
MAIN = {ARTICLE, PART}


@dataclass
class MainTextModel:
    """``follow[parent][child]`` and, per description, its log-likelihood under each label."""

    follow: list[list[float]]
    fit: dict[str, tuple[float, ...]]

    def marginals(self, blocks: list[Block]) -> list[float]:
        """The probability of main text for every block."""
        n, follow = len(blocks), self.follow
        none = (0.0,) * len(LABELS)
        gathered = []
        for b in blocks:
            own = [sum(x) for x in zip(none, *(self.fit.get(d, none) for d in describe(b)), strict=True)]
            top = max(own)
            gathered.append([math.exp(x - top) for x in own])
        gathered[0] = [float(x == FRAME) for x in LABELS]  # the page itself is a frame
        up = [[1.0] * len(LABELS)] * n
        for i in range(n - 1, 0, -1):  # children come after their parents
            own = gathered[i]
            up[i] = _scaled([sum(map(mul, row, own)) for row in follow])
            parent = gathered[blocks[i].parent]
            parent[:] = _scaled(list(map(mul, parent, up[i])))
        belief = [_scaled(gathered[0])] * n
        back = list(zip(*follow, strict=True))
        for i in range(1, n):
            above = [p / max(u, 1e-300) for p, u in zip(belief[blocks[i].parent], up[i], strict=True)]
            down = [sum(map(mul, column, above)) for column in back]
            belief[i] = _scaled(list(map(mul, gathered[i], down)))
        return [b[ARTICLE] + b[PART] for b in belief]

    def extract(self, page: str | None) -> str:
        """The page's main text; empty for a null or empty page."""
        if not page:
            return ""
        blocks, texts = read_blocks(page)
        main = self.marginals(blocks)
        return " ".join(text for block, text in texts if main[block] > 0.5)


def _scaled(weights: list[float]) -> list[float]:
    total = sum(weights) or 1.0
    return [w / total for w in weights]


def block_labels(blocks: list[Block]) -> list[int]:
    """The labels of a labelled page: what is not marked is a part of what is around it,
    and what holds an article frames it."""
    labels = [OTHER] * len(blocks)
    for i, b in enumerate(blocks[1:], 1):
        inherited = PART if labels[b.parent] in MAIN else OTHER
        labels[i] = inherited if not b.keep else ARTICLE if b.keep == "1" else OTHER
    for i in range(len(blocks) - 1, 0, -1):
        if labels[i] != OTHER and labels[blocks[i].parent] == OTHER:
            labels[blocks[i].parent] = FRAME
    return labels


def train(pages: list[str], smoothing: float = 1.0) -> MainTextModel:
    """Estimate both potentials from pages labelled as in ``labelled_pages``."""
    follow = [[smoothing] * len(LABELS) for _ in LABELS]
    seen = [Counter() for _ in LABELS]
    sizes = [0] * len(LABELS)
    for page in pages:
        blocks, _ = read_blocks(page)
        labels = block_labels(blocks)
        for b, label in zip(blocks[1:], labels[1:], strict=True):
            follow[labels[b.parent]][label] += 1
            sizes[label] += 1
            seen[label].update(describe(b))
    rate = lambda d, label: math.log((seen[label][d] + smoothing) / (sizes[label] + 2 * smoothing))
    return MainTextModel([_scaled(row) for row in follow], {d: tuple(rate(d, x) for x in LABELS) for d in set().union(*seen)})


def extract_main_text(pages: DataFrame, html_column: str, name: str, labelled: list[str] | None = None) -> DataFrame:
    """``pages`` with the main text of column ``html_column`` as the string column ``name``.

    A null or empty page has an empty text, and an existing column ``name`` is
    replaced.  An empty table gives an empty result.
    """
    model = train(labelled or labelled_pages())
    extract = lambda pages: [pa.array((model.extract(p.as_py()) for p in pages[0]), pa.string())]
    return with_computed(pages, [html_column], {name: T.StringType()}, lambda: extract)
