"""Labelled pages that the main-text model learns from, made up for training.

Each page puts an article among menus, adverts, forms, notices, sidebars and
comments, some of them inside the article, in one of many layouts.  An element
with ``keep="1"`` and all below it is main text, up to an element with
``keep="0"``; everything else is not.
"""

from __future__ import annotations

from random import Random

# The last four say nothing of what they hold.
_ARTICLE = [
    "article", "main", 'div class="article-body"', 'div id="content"', 'div class="post"', 'div class="story text"',
    'section class="entry-content"', "div", 'div class="c12"', 'section class="x-col"', 'div itemprop="articleBody"',
]
_ASIDES = [
    "aside", 'div class="sidebar"', 'aside class="related"', 'div id="widget-2"', 'section class="recommended"', 'div class="author bio"',
    'div class="infobox side"', "aside",
]
_ADVERTS = ['div class="ad"', 'div class="advert"', 'div id="ads-top"', 'aside class="promo"', 'div class="sponsored"', 'section class="banner"', "ins"]
_NOTICES = ['div class="cookie notice"', 'div role="dialog"', 'div class="alert"', 'section id="consent"', 'div class="popup"']
_FORMS = ["form", 'form class="newsletter"', 'div class="signup"', 'form id="search"', 'form class="contact"']
_COMMENTS = ['section class="comments"', 'div id="comments"', 'div class="disqus"', 'section class="discussion"', 'ol class="comment-list"']
_TOPS = ["header", 'div id="header"', 'div class="masthead"', 'header class="topbar"']
_BOTTOMS = ["footer", 'div id="footer"', 'div class="copyright"', 'footer class="legal"']
_MENUS = ["nav", 'div class="menu"', 'ul class="breadcrumb"', 'div class="share social"', "nav"]


def labelled_pages(count: int = 600, seed: int = 1) -> list[str]:
    """``count`` pages; the same ones for the same ``seed``."""
    return [_page(Random(f"{seed}-{i}")) for i in range(count)]


def _words(draw: Random, least: int, most: int) -> str:
    # Sizes are drawn evenly on a logarithmic scale, since texts differ by orders of magnitude.
    count = int(least * (most / least) ** draw.random())
    return "prose " * count if count > 1 else "x" * draw.randint(1, 12)


def _in(element: str, inner: str, keep: str = "") -> str:
    return f"<{element}{keep}>{inner}</{element.split()[0]}>"


def _paragraphs(draw: Random, most: int, longest: int = 120) -> str:
    return "".join(_in(draw.choice(["p", "p", "p", "div"]), _words(draw, 1, longest)) for _ in range(draw.randint(1, most)))


def _links(draw: Random) -> str:
    items = "".join(f'<li><a href="/x">{_words(draw, 1, 9)}</a></li>' for _ in range(draw.randint(2, 7)))
    return draw.choice(["", f"<h3>{_words(draw, 1, 4)}</h3>"]) + f"<ul>{items}</ul>"


def _other(draw: Random, kind: list[str], keep: str = "") -> str:
    """An element of ``kind`` with what is usual in it."""
    element = draw.choice(kind)
    if kind is _COMMENTS:
        item = "li" if element.startswith("ol") else 'div class="comment"'
        inner = f"<h3>{_words(draw, 1, 3)}</h3>" + "".join(_in(item, _paragraphs(draw, 3)) for _ in range(draw.randint(1, 4)))
    elif kind is _FORMS:
        inner = f"<p>{_words(draw, 2, 40)}</p><label>{_words(draw, 1, 4)}</label><input><button>{_words(draw, 1, 3)}</button>"
        inner = draw.choice([inner, _paragraphs(draw, 2, 40), _words(draw, 1, 12)])
    elif kind is _MENUS:
        inner = _links(draw)
    elif kind is _ASIDES:
        inner = draw.choice([_links, lambda d: _paragraphs(d, 4), lambda d: _in("div", _paragraphs(d, 3)), lambda d: _words(d, 3, 60)])(draw)
    else:
        inner = draw.choice([_words(draw, 1, 40), _paragraphs(draw, 2, 60), f'<a href="/y">{_words(draw, 2, 20)}</a>'])
    return _in(element, inner, keep)


def _article(draw: Random) -> str:
    parts = [_in("h1", _words(draw, 1, 12))] if draw.random() < 0.8 else []
    extra = [
        lambda: _in("h2", _words(draw, 1, 8)),
        lambda: _in("ul", "".join(_in("li", _words(draw, 1, 20)) for _ in range(draw.randint(1, 7)))),
        lambda: _in("blockquote", _paragraphs(draw, 2)),
        lambda: f"<table><tr><th>{_words(draw, 1, 3)}</th><td>{_words(draw, 1, 5)}</td></tr></table>",
        lambda: _in("figure", _in("figcaption", _words(draw, 2, 15))),
        lambda: _in("section", _in("h2", _words(draw, 1, 6)) + _paragraphs(draw, 3)),
        lambda: _in("pre", _words(draw, 3, 50)),
    ]
    for _ in range(draw.randint(1, 5)):
        parts.append(_paragraphs(draw, 3))
        if draw.random() < 0.4:
            parts.append(draw.choice(extra)())
        if draw.random() < 0.3:
            parts.append(_other(draw, draw.choice([_ADVERTS, _FORMS, _ASIDES, _MENUS, _NOTICES]), ' keep="0"'))
    if draw.random() < 0.25:
        parts.append(_other(draw, _COMMENTS, ' keep="0"'))
    return _in(draw.choice(_ARTICLE), "".join(parts), ' keep="1"')


def _page(draw: Random) -> str:
    before = [_other(draw, k) for k in (_NOTICES, _TOPS, _MENUS, _ADVERTS, _ASIDES, _FORMS) if draw.random() < 0.45]
    after = [_other(draw, k) for k in (_ASIDES, _ADVERTS, _COMMENTS, _FORMS, _MENUS, _BOTTOMS) if draw.random() < 0.45]
    body = "".join([*before, _article(draw), *after])
    for _ in range(draw.randint(0, 2)):
        body = _in(draw.choice(["div", 'div class="page"', 'div class="wrapper"', "main", 'div id="container"']), body)
    return f"<body>{body}</body>"
