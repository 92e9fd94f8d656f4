"""Leaf blocks of web pages, and labelled example pages to learn from."""

from __future__ import annotations

import functools
import html
import random
import re
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<(script|style|title|textarea|template|noscript|iframe|svg|select|button)\b.*?(?:</\1[^>]*>|\Z)"""
    r"""|<(/?)([a-z][a-z0-9-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)"""
    r"""|</?[a-z!?][^>]*(?:>|\Z)""", re.IGNORECASE | re.DOTALL)
_BLANKS = re.compile("[ \t\n\x0b\f\r]+")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_LETTERS = re.compile("[a-z]+")
_CAPITALS = re.compile("(?<=[a-z])(?=[A-Z])")

# Elements that start a new block of text; all others stand inside a line.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search "
    "section summary table tbody td tfoot th thead tr ul".split())
# An open element of the first kind ends where one of the second kind starts.
_ENDED_BY = {"p": BLOCK_TAGS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "tr": {"tr"}}


class Block(NamedTuple):
    """Text between two block borders, with the names of the elements around it."""

    around: frozenset[str]
    text: str
    linked: int


@functools.lru_cache(maxsize=1 << 14)
def _inside(around: frozenset[str], tag: str, attributes: str) -> frozenset[str]:
    """Names around a block in this element: tags, and the words of classes, ids and roles."""
    words = (_CAPITALS.sub(" ", value).lower() for value in _NAMES.findall(attributes))
    own = {f"in {word}" for value in words for word in _LETTERS.findall(value)}
    return frozenset({name for name in around if not name.startswith("at ")} | own | {f"<{tag}>", f"at <{tag}>"})


def leaf_blocks(page: str | None) -> list[Block]:
    """All blocks of a page that hold text, in page order.

    Character references are decoded, and runs of white space become one space. Comments, scripts, styles
    and form fields hold no text. Unclosed elements end with the element around them.
    """
    page = page or ""
    blocks, pieces, stack, linked, in_link, place = [], [], [], 0, False, 0
    around = frozenset()

    def finish():
        text = _BLANKS.sub(" ", html.unescape("".join(pieces))).strip(" ")
        if text:
            blocks.append(Block(around, text, linked))
        pieces.clear()

    for found in _MARKUP.finditer(page):
        if found.start() > place:
            pieces.append(page[place:found.start()])
            linked += in_link * (found.start() - place)
        place = found.end()
        _, closing, tag, attributes = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not closing
        elif tag == "br":
            pieces.append(" ")
        if tag not in BLOCK_TAGS:
            continue
        finish()
        linked = 0
        if closing:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), len(stack))
            del stack[depth:]
        else:
            while stack and tag in _ENDED_BY.get(stack[-1][0], ()):
                stack.pop()
            if tag != "hr":
                stack.append((tag, _inside(stack[-1][1] if stack else frozenset(), tag, attributes)))
        around = stack[-1][1] if stack else frozenset()
    pieces.append(page[place:])
    finish()
    return blocks


# Usual tags and names of the parts of a page, for the example pages.
TEXT_PARTS = ("article main div section", "article content post entry story body text main")
OTHER_PARTS = {
    "menu": ("nav ul div", "nav menu navbar navigation breadcrumb breadcrumbs links toc tabs"),
    "header": ("header div", "header masthead top branding logo site"),
    "footer": ("footer div", "footer bottom copyright legal colophon"),
    "sidebar": ("aside div section", "sidebar aside widget rail related popular trending recommended"),
    "notice": ("div section dialog", "notice cookie cookies consent alert gdpr popup modal paywall"),
    "advert": ("div aside section", "ad ads advert advertisement sponsor sponsored promo banner"),
    "form": ("form div", "form newsletter subscribe signup search login contact"),
    "comments": ("section div ol", "comments comment replies reply discussion responses respond"),
    "sharing": ("div ul", "share social sharing follow tags meta byline"),
}


def _phrase(rng: random.Random, words: int, end: str) -> str:
    made = ["".join(rng.choices("aeioubdklmnprst", k=rng.randint(1, 9))) for _ in range(words)]
    return " ".join(w + ("," if rng.random() < 0.08 else "") for w in made).capitalize().rstrip(",") + end


def example_page(rng: random.Random) -> tuple[list[Block], list[bool]]:
    """(blocks, which of them are main text) of a page made up from the usual parts."""
    own = set()

    def element(parts: tuple[str, str], content: str, named: float) -> str:
        tags, names = (x.split() for x in parts)
        tag = rng.choice(tags)
        if rng.random() < named or tag in ("div", "section", "ul", "ol"):
            return f'<{tag} class="{"-".join(rng.sample(names, rng.randint(1, 2)))}">{content}</{tag}>'
        return f"<{tag}>{content}</{tag}>"

    def prose() -> str:
        text = _phrase(rng, rng.choice([1, 3, 12, 30, 80]), rng.choice(["."] * 6 + ["?", "", " |"]))
        own.add(text)
        tag = rng.choice(["p"] * 8 + ["li", "blockquote", "h2", "h3", "pre", "td", "div"])
        return f"<{tag}>{text}</{tag}>"

    def other(kind: str) -> str:
        def line() -> str:
            text = _phrase(rng, rng.choice([3, 12, 30] if kind == "comments" else [1, 2, 4, 12]), rng.choice(["", "."]))
            linked = rng.random() < (0.8 if kind in ("menu", "sidebar", "sharing") else 0.15)
            text = f'<a href="#">{text}</a>' if linked else text
            tag = rng.choice(["p", "li", "div", "span", "h2", "h3", "td"])
            return f'<{tag} class="{kind}-{rng.choice(["text", "body", "content", "item"])}">{text}</{tag}>' \
                if rng.random() < 0.3 else f"<{tag}>{text}</{tag}>"
        return element(OTHER_PARTS[kind], "".join(line() for _ in range(rng.randint(1, 5))), 0.6)

    kinds = list(OTHER_PARTS)
    title = _phrase(rng, rng.randint(2, 9), "")
    own.add(title)
    text = [f"<h1>{title}</h1>"] + [prose() for _ in range(rng.randint(1, 14))]
    for kind in rng.sample(["sidebar", "advert", "form", "comments", "sharing", "notice"], rng.choice([0, 0, 1, 2])):
        text.insert(rng.randint(1, len(text)), other(kind))
    text = element(TEXT_PARTS, "".join(text), 0.5)
    before, after = (rng.sample(kinds, rng.randint(0, 4)) for _ in range(2))
    page = "".join([*map(other, before), text, *map(other, after)])
    if rng.random() < 0.5:
        page = f'<div class="{rng.choice(["page", "wrapper", "container", "row", "site"])}">{page}</div>'
    blocks = leaf_blocks(f"<html><body>{page}</body></html>")
    return blocks, [block.text in own for block in blocks]


def labelled_by_markup(page: str) -> tuple[list[Block], list[bool]] | None:
    """(blocks, which of them are main text) of a page that names its one article itself, else None."""
    if len(re.findall("<article[ >]", page, re.IGNORECASE)) != 1:
        return None
    blocks = leaf_blocks(page)
    aside = {"<nav>", "<aside>", "<footer>", "<form>", *(f"in {name}" for kind in ("advert", "comments")
                                                         for name in OTHER_PARTS[kind][1].split())}
    return blocks, ["<article>" in block.around and not aside & block.around for block in blocks]
