"""Web pages as blocks of text, each with where in the page's structure it stands."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

#: Elements whose content is no markup, or never shown as text.
_RAW = "script|style|textarea|title|noscript|template|iframe|svg|select|object"
_REST = r"""(?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+"""  # of a tag; > may stand in quotes
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{_RAW})\b{_REST}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_REST})>?|<[!?][^>]*>?", re.S | re.I)
_ATTRIBUTE = re.compile(r"""(class|id|role|hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?(?=[\s/]|\Z)""", re.I)
_NAME = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")

#: Elements that start a new block of text.
BLOCKS = frozenset((
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre search section summary table "
    "tbody tfoot thead tr ul").split())
#: Elements inside a line that stand for white space.
_GAPS = frozenset("br td th img".split())
#: Blocks that hold no other blocks, and those that end where the next one begins.
_LINES = frozenset("p hr h1 h2 h3 h4 h5 h6 caption legend summary".split())
_ITEMS = frozenset("li dd dt tr option".split())
#: Elements that are never part of the article.
_APART = frozenset("head nav footer aside form menu dialog search".split())
#: Names in class, id and role that mark readers' comments and teasers, also around an article of their own.
_REPLIES = frozenset("comment comments reply replies respond disqus related recommended teaser teasers".split())
#: Names in class, id and role that mark what is no article, unless an article stands inside.
_NOTICES = frozenset((
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies copyright "
    "footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notification pager pagination popup promo "
    "promotion search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget").split())

ARTICLE, OPEN, APART = "article", "open", "apart"


class Block(NamedTuple):
    region: str  # ARTICLE, APART, or OPEN where the markup doesn't say
    kind: str  # the element and its names
    text: str


def _region(tag: str, attributes: str, outer: str, replies: bool) -> tuple[str, bool, str]:
    """(region inside the element, whether it holds replies, its names)."""
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)} if attributes else {}
    listed = " ".join(found.get(name, "") for name in ("class", "id", "role")).lower()
    names = set(_NAME.findall(listed)) if tag not in ("html", "body") else set()
    replies = replies or tag in _APART or bool(names & _REPLIES)
    if replies or "hidden" in found:
        return APART, replies, listed
    if tag in ("article", "main") or "main" == found.get("role"):
        return ARTICLE, False, listed
    if names & _NOTICES or (tag == "header" and outer != ARTICLE):
        return APART, False, listed
    return outer, False, listed


def page_blocks(html: str) -> list[Block]:
    """The blocks of a page in order, white space as one space, character references decoded.

    Unclosed elements end with the one around them, as browsers have it; an unclosed comment or
    script runs to the end of the page. Blocks without text are left out.
    """
    blocks: list[Block] = []
    stack = [("", OPEN, False, "")]  # open elements: name, region, whether they hold replies, kind
    opened: Counter[str] = Counter()
    line: tuple[str, str] | None = None  # region and kind of an open paragraph or heading
    pieces: list[str] = []

    def close_block() -> None:
        text = _SPACE.sub(" ", unescape("".join(pieces))).strip()
        if text:
            blocks.append(Block(*(line or stack[-1][1::2]), text))
        pieces.clear()

    def close_element() -> str:
        tag = stack.pop()[0]
        opened[tag] -= 1
        return tag

    at = 0
    for token in _TOKEN.finditer(html):
        pieces.append(html[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag in _GAPS:
            pieces.append(" ")
        if tag not in BLOCKS:
            continue
        close_block()
        line = None
        if token["end"]:
            while opened[tag] and close_element() != tag:
                pass
            continue
        if tag in _ITEMS and stack[-1][0] in _ITEMS:
            close_element()
        region, replies, names = _region(tag, token["attributes"], stack[-1][1], stack[-1][2])
        kind = f"{tag} {names}".strip()
        if tag in _LINES:
            line = region, kind
        else:
            stack.append((tag, region, replies, kind))
            opened[tag] += 1
    pieces.append(html[at:])
    close_block()
    return blocks
