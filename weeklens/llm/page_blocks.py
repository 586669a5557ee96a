"""HTML split into its text blocks, each with the words of its tag path."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

#: The rest of a tag that closes itself; a slash that ends an unquoted value does not count.
_SELF_CLOSED = r"""(?:[^>"'=/]++|/(?!>)|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>]++)?+|"[^"]*+"|'[^']*+')*+/>"""
_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|template|noscript|iframe|svg|select|textarea)\b(?!{_SELF_CLOSED})[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<title\b(?!{_SELF_CLOSED})[^>]*>.*?(?:</title\s*>|(?=</head\b|<body\b)|\Z)
    |<[!?][^>]*>
    |<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    |</?[a-z][^>]*>""", re.S | re.I | re.X)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME = re.compile(r"[a-z]+")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")

#: Elements that stand within a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr br img".split())
#: Elements that hold nothing here. The head is one: its end tag may be left out, and what it may hold shows no text.
_VOID = frozenset("area base col embed head hr input link meta param source track".split())
#: Elements whose end tag may be left out, with the elements that they end when they begin.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
         "option": {"option"}}


class Block(NamedTuple):
    """path: tag names and words of class, id and role, outermost first. linked: characters in links."""
    path: tuple[str, ...]
    text: str
    linked: int


def text_blocks(html: str | None) -> list[Block]:
    """The blocks of a page in order: runs of text that no block element divides.

    Character references are decoded and white space becomes one blank. Comments,
    titles, scripts, styles and other elements without visible text are left out; end tags
    may be missing or stray."""
    html = html or ""
    out: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    run: list[str] = []
    linked = at = 0
    in_link = False

    def close() -> None:
        nonlocal linked
        if run and (text := " ".join("".join(run).split())):
            out.append(Block(tuple(w for _, words in stack for w in words), text, min(linked, len(text))))
        run.clear()
        linked = 0

    for m in _TOKEN.finditer(html):
        if m.start() > at:
            piece = unescape(html[at:m.start()])
            run.append(piece)
            linked += len(piece) if in_link else 0
        at = m.end()
        if not (tag := m["tag"]):
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                in_link = not m["end"]
            elif tag == "br":
                run.append(" ")
            continue
        close()
        if m["end"]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
        elif tag not in _VOID and not m["rest"].endswith("/"):
            if stack and stack[-1][0] == "p":
                stack.pop()
            while stack and stack[-1][0] in _ENDS.get(tag, ()):
                stack.pop()
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(m["rest"])) if m["rest"] else ""
            stack.append((tag, (tag, *_NAME.findall(_CAMEL.sub(" ", names).lower()))))
    run.append(unescape(html[at:]))
    close()
    return out
