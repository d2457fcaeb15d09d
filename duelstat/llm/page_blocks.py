"""Split html into its text blocks, and invent labelled pages to learn from.

A block is the text between two block-level tags, with the path of open tags above it. Scripts,
styles, comments and the page's title hold no blocks.
"""

from __future__ import annotations

import re
from html import unescape
from random import Random
from typing import NamedTuple

#: Elements that may stand inside a line of text; all others end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt "
                   "ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements whose content is never text of the page.
HIDDEN = frozenset("script style noscript template title iframe object svg math canvas textarea select".split())
#: Hidden elements whose content is no markup: only their own end tag ends them.
UNPARSED = frozenset("script style noscript title iframe textarea".split())
#: Elements that, like those inside them, are empty when their tag ends in a slash.
FOREIGN = frozenset({"svg", "math"})
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Open elements of the first kind end when one of the second kind begins.
ENDS_BEFORE = {"p": frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header "
                              "hr main nav ol p pre section table ul".split()),
               "li": frozenset({"li"}), "dt": frozenset({"dt", "dd"}), "dd": frozenset({"dt", "dd"}),
               "tr": frozenset({"tr"}), "td": frozenset({"td", "th", "tr"}), "th": frozenset({"td", "th", "tr"}),
               "option": frozenset({"option"})}

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*)>?", re.S)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


UNPARSED_END = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?", re.I) for name in UNPARSED}
BODY = re.compile(r"<body(?=[\s/>])", re.I)


class Block(NamedTuple):
    path: tuple[str, ...]  # open tags, outermost first, each with its class, id and role words
    text: str
    linked: bool  # all of the text lies in links


def after_unparsed(html: str, name: str, at: int) -> int:
    """Where markup goes on after an element whose content starts at ``at``.

    One without an end tag ends where the body begins, or else with the page.
    """
    end = UNPARSED_END[name].search(html, at)
    if end:
        return end.end()
    body = BODY.search(html, at)
    return body.start() if body else len(html)


def blocks_of(html: str) -> list[Block]:
    """Text blocks in page order, entities decoded and white space folded; markup may be broken."""
    found: list[Block] = []
    path: list[tuple[str, str]] = []
    parts: list[str] = []
    plain = links = 0
    at, hidden = 0, None

    def close_block() -> None:
        nonlocal plain
        text = " ".join(unescape("".join(parts)).split())
        if text:
            found.append(Block(tuple(f"{name} {names}".strip() for name, names in path), text, plain == 0))
        parts.clear()
        plain = 0

    def add(piece: str) -> None:
        nonlocal plain
        parts.append(piece)
        if not links and not piece.isspace():
            plain += len(piece)

    while mark := MARKUP.search(html, at):
        if hidden is None and mark.start() > at:
            add(html[at:mark.start()])
        at = mark.end()
        name = (mark[2] or "").lower()
        if not name or name == "head":  # all that may stand in a head is hidden or void, so its end can be left out
            continue
        empty = mark[3].endswith("/") and (name in FOREIGN or hidden in FOREIGN)
        if name in UNPARSED and not mark[1] and not empty:
            at = after_unparsed(html, name, at)
            continue
        if hidden is not None:
            hidden = None if mark[1] and name == hidden else hidden
            continue
        if name in HIDDEN and not mark[1]:
            hidden = None if empty else name
            continue
        if name in INLINE:
            links = max(0, links + (-1 if mark[1] else 1)) if name == "a" else links
            parts.append(" " if name == "br" else "")
            continue
        close_block()
        links = 0
        if mark[1]:
            if any(name == open_ for open_, _ in path):
                while path.pop()[0] != name:
                    pass
        elif name not in VOID:
            while path and name in ENDS_BEFORE.get(path[-1][0], ()):
                path.pop()
            path.append((name, " ".join("".join(names) for names in NAMES.findall(mark[3])).lower()))
    if hidden is None:
        add(html[at:])
    close_block()
    return found


#: Made-up page parts for learning: the tags and names that surround text which is not the article's.
AROUND = {
    "menu": ("nav", "div menu", "ul nav-links", "div navbar", "ul breadcrumbs", "div topmenu"),
    "header": ("header", "div header", "div masthead", "div site-title banner"),
    "footer": ("footer", "div footer", "div copyright", "section site-footer contentinfo"),
    "sidebar": ("aside", "div sidebar", "div related", "section recommended", "div widget", "div popular"),
    "notice": ("div cookie-notice", "div consent", "section newsletter", "div alert notice", "div subscribe popup"),
    "advert": ("div ad", "div ads", "div advert", "section sponsored", "div promo banner", "aside ad-slot"),
    "form": ("form", "form search", "div login", "fieldset", "div contact-form"),
    "comments": ("div comments", "section comment-list", "ol comments", "div reader-comments", "div disqus", "div replies"),
}
ARTICLES = ("article", "main", "main article", "div content", "div article-body", "section post", "div entry", "div story main")
ITEMS = {"menu": ("li", "a", "li"), "comments": ("p", "div comment", "li"), "sidebar": ("p", "li", "h3"), "footer": ("", "p", "li")}
SIGN_WORDS = {
    "menu": "home about contact news login archive sitemap", "header": "welcome site daily journal magazine",
    "footer": "© copyright rights reserved privacy terms imprint", "sidebar": "related popular latest read more tags",
    "notice": "cookies accept we use privacy settings subscribe newsletter", "advert": "buy now sale offer advertisement free click",
    "form": "name email password search submit send", "comments": "reply posted by comment says agree thanks ago"}


def invented_page(draw: Random) -> tuple[list[Block], list[int]]:
    """Blocks of a made-up page and, for each, 1 if it belongs to the article."""
    def words(low: int, high: int, signs: str = "") -> str:
        known = signs.split()
        return " ".join(draw.choice(known) if known and draw.random() < 0.5 else
                        "".join(draw.choice("aeioubcdfglmnprst") for _ in range(draw.randrange(2, 9)))
                        for _ in range(draw.randrange(low, high)))

    blocks: list[Block] = []
    labels: list[int] = []

    def around(kind: str, above: tuple[str, ...]) -> None:
        outer = (*above, draw.choice(AROUND[kind]))
        for _ in range(draw.randrange(1, 8 if kind in ("menu", "comments", "sidebar") else 3)):
            inner = draw.choice(ITEMS.get(kind, ("", "p", "div")))
            long = kind == "comments" or draw.random() < 0.3
            signs = SIGN_WORDS[kind] if draw.random() < 0.6 else ""
            blocks.append(Block((*outer, *([inner] if inner else [])), words(1, 30 if long else 8, signs), kind == "menu"))
            labels.append(0)

    page = ("html", "body", *(["div page"] if draw.random() < 0.4 else []))
    crowded = draw.choice((0.0, 0.3, 0.6))
    before = [kind for kind in ("header", "menu", "notice", "advert", "form") if draw.random() < 0.5]
    after = [kind for kind in ("comments", "sidebar", "form", "advert", "footer") if draw.random() < crowded]
    draw.shuffle(before)
    for kind in before:
        around(kind, page)
    article = (*page, draw.choice(ARTICLES))
    for i in range(draw.choice((1, 3, 8, 12, 20, 40)) + draw.randrange(3)):
        tag = "h1" if i == 0 and draw.random() < 0.8 else draw.choice(("p", "p", "p", "p", "h2", "li", "blockquote", "pre", "td", "div"))
        blocks.append(Block((*article, tag), words(1, 12 if tag[0] == "h" or draw.random() < 0.3 else 60), draw.random() < 0.02))
        labels.append(1)
        if draw.random() < 0.05:
            around(draw.choice(("advert", "sidebar", "notice")), article)
    for kind in after:
        around(kind, page if draw.random() < 0.8 else article)
    return blocks, labels
