"""Split web pages into leaf blocks: runs of text between block-level tags.

Each block has the words of its tag path: the names, classes, ids and roles of
all elements that hold it. Comments, scripts, styles, drawings and the page's title
are no text. Inline tags leave a block whole, and a line break is white space.

The tags of a page's head and body may be missing. All that a head may hold is no
text anyway, so the head needs no end: what else follows it belongs to the body.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

#: Attributes of a tag, up to its end. A tag that another one follows before its end is text.
INSIDE = r"(?:[^<>\"']++|\"[^\"]*\"|'[^']*')*+"
#: Elements that a path names; what is nested deeper counts as part of the last one.
DEPTH = 100
#: What follows the name in a tag that closes itself; a slash that ends an unquoted value belongs to the value.
CLOSED = rf"(?:/>|\b{INSIDE}>(?<=[\s\"']/>))"
#: Tags that can't stand in a drawing, so they end one whose end tag is missing.
LEAVING = (r"</?(?:b|big|blockquote|body|br|center|code|dd|div|dl|dt|em|embed|h[1-6]|head|hr|i|img|li|listing|menu|meta|nobr|ol|p|pre|ruby|s|small|span"
           r"|strike|strong|sub|sup|table|tt|u|ul|var)\b")
DRAWING = rf"(?:[^<]+|<!--.*?(?:-->|\Z)|<foreignObject(?:{CLOSED}|\b.*?(?:</foreignObject\s*>|\Z))|(?!</svg\b|{LEAVING})<)*+(?:</svg\s*>)?"
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?:{CLOSED}|\b[^>]*>{DRAWING})"
    rf"|<(script|style|template|noscript|title|iframe|object|select|textarea)(?:{CLOSED}|\b[^>]*>.*?(?:</\1\s*>|\Z))"
    rf"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)({INSIDE})>|<[!?][^>]*>", re.S | re.I)
NAMED = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s",
          "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: An element that ends when the next of its kind begins.
SELF_ENDING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    #: Whether links hold half of the text or more.
    linked: bool = False


def blocks(page: str | None) -> list[Block]:
    """The blocks of a page in order, without empty ones; character references decoded, white space made single spaces."""
    page = page or ""
    found: list[Block] = []
    parts: list[str] = []
    in_link, linked = False, 0
    is_open: Counter[str] = Counter()
    open_tags: list[tuple[str, tuple[str, ...]]] = []

    def close_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                found.append(Block(tuple(word for _, own in open_tags[:DEPTH] for word in own), text, 2 * linked >= len(text)))
            parts.clear()
        linked = 0

    at = 0
    for mark in MARKUP.finditer(page):
        if mark.start() > at:
            parts.append(page[at : mark.start()])
            linked += in_link * (mark.start() - at)
        at = mark.end()
        if not mark[3]:
            continue
        tag = mark[3].lower()
        if tag == "a":
            in_link = not mark[2]
        if tag == "br":
            parts.append(" ")
        if tag in INLINE or tag == "br":
            continue
        close_block()
        if tag == "head":
            continue
        if mark[2]:
            while is_open[tag]:
                last = open_tags.pop()[0]
                is_open[last] -= 1
                if last == tag:
                    break
        elif tag not in VOID:
            if tag in SELF_ENDING and open_tags and open_tags[-1][0] == tag:
                is_open[open_tags.pop()[0]] -= 1
            named = re.findall(r"[a-z0-9]+", " ".join(NAMED.findall(mark[4])).lower()) if mark[4] else ()
            open_tags.append((tag, (f"<{tag}>", *named)))
            is_open[tag] += 1
    parts.append(page[at:])
    close_block()
    return found
