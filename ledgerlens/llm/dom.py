"""A small HTML reader: blocks of text, and what surrounds them."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Their content is never text for readers. A head isn't among them: what belongs in
#: one is hidden by itself, and other content shows, as the body of an unclosed head does.
HIDDEN = frozenset("iframe noscript object script style svg template textarea title".split())
_RAW = frozenset("script style textarea title".split())
#: An opening tag ends an open element of these before it, within the same container.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_CONTAINERS = frozenset("article aside body div dl footer form header html main nav ol section table td th ul".split())

#: As in browsers, elements nested deeper than this are taken as part of the last one that isn't.
_DEEPEST = 512

#: A comment, a declaration, or the beginning of a tag. What never ends goes on to the end of the page.
_MARK = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)", re.S)
_ATTRIBUTES = re.compile(r"""((?:[^>"']|"[^"]*"|'[^']*')*+)>""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_TOKEN = re.compile(r"[a-z]+")


@dataclass
class Node:
    """An element that lays out a block. ``texts`` are the blocks right inside it, by place in the page."""

    tag: str
    parent: int
    depth: int
    names: tuple[str, ...] = ()
    texts: list[tuple[int, str]] = field(default_factory=list)
    inner_tags: int = 0
    link_chars: int = 0


def read_page(page: str) -> list[Node]:
    """The block elements of a page, parents first.

    Missing end tags are supplied as browsers do for paragraphs, list items and
    table cells; stray end tags are ignored. In a block, character references
    are decoded and white space is made one space. A tag that has no end takes
    the rest of the page. From the first tag with an unclosed quote on, a tag
    ends at the next bracket, quoted or not. The page is read once, forward.
    """
    nodes = [Node("html", -1, 0)]
    open_tags: list[tuple[str, int]] = [("html", 0)]  # inline ones too, with their block
    n_open: Counter[str] = Counter()
    text: list[str] = []
    place = links = hidden = position = 0
    quotes_close = True

    def end_block() -> None:
        nonlocal place
        if text:
            block = " ".join(html.unescape("".join(text)).split())
            text.clear()
            if block:
                nodes[open_tags[-1][1]].texts.append((place, block))
                place += 1

    def close(index: int) -> None:
        nonlocal links, hidden
        if any(tag in BLOCKS for tag, _ in open_tags[index:]):
            end_block()
        links -= sum(tag == "a" for tag, _ in open_tags[index:])
        hidden -= sum(tag in HIDDEN for tag, _ in open_tags[index:])
        n_open.subtract(tag for tag, _ in open_tags[index:])
        del open_tags[index:]

    while position < len(page):
        found = _MARK.search(page, position)
        upto = found.start() if found else len(page)
        if upto > position and not hidden:
            part = page[position:upto]
            text.append(part)
            if links:
                nodes[open_tags[-1][1]].link_chars += len(part)
        if not found:
            break
        position = found.end()
        end, tag, attributes = found[1], (found[2] or "").lower(), ""
        if tag:
            inside = _ATTRIBUTES.match(page, position) if quotes_close else None
            quotes_close = inside is not None
            finish = inside.end() if inside else page.find(">", position) + 1
            if not finish:
                break
            attributes, position = page[position : finish - 1], finish
        if not tag or tag == "html":
            continue
        if end:
            if n_open[tag]:
                close(next(i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == tag))
            continue
        closes = _CLOSES.get(tag, {"p"} if tag in BLOCKS else ())
        for i in range(len(open_tags) - 1 if closes else 0, 0, -1):
            if open_tags[i][0] in closes:
                close(i)
                break
            if open_tags[i][0] in _CONTAINERS:
                break
        block = open_tags[-1][1]
        nodes[block].inner_tags += 1
        if tag in BLOCKS:
            end_block()
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)) if attributes else ""
            nodes.append(Node(tag, block, nodes[block].depth + 1, tuple(_TOKEN.findall(names.lower()))))
            block = len(nodes) - 1
        elif tag == "br":
            text.append(" ")
        if tag in VOID or attributes.endswith("/") and tag not in BLOCKS and tag not in HIDDEN:
            continue
        if tag in _RAW:
            finish = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(page, position)
            position = finish.end() if finish else len(page)
            continue
        if len(open_tags) > _DEEPEST:
            continue
        links += tag == "a"
        hidden += tag in HIDDEN
        n_open[tag] += 1
        open_tags.append((tag, block))
    end_block()
    return nodes
