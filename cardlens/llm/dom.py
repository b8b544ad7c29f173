"""A small tolerant HTML tree: block elements with the text blocks they hold.

Inline elements, comments and markup declarations leave no node.  Text is
collected into blocks, cut wherever a block element starts or ends, with
character references decoded and white space turned into single spaces.
"""

from __future__ import annotations

import html
import re

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?][^>]*>""", re.DOTALL
)
CUT_OFF = re.compile(r"<[a-zA-Z/!?]")
#: Elements whose content is text up to their own end tag.
RAW = {"script", "style", "title", "textarea", "xmp", "noembed", "noframes"}
VOID = {"area", "base", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = set(
    "address article aside blockquote body button center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form frameset h1 h2 h3 h4 h5 h6 head header hgroup html iframe legend li main menu nav noscript object ol "
    "optgroup option p pre search section select summary svg table tbody td template tfoot th thead tr ul".split()
)
#: Start tags that end an open element, and the elements that keep it open.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, set()),
}
IN_P = {"option", "td", "th", "button", "object"}


class Node:
    """A block element: tag, raw attributes, children, and (order, text) blocks of its own."""

    __slots__ = ("tag", "attributes", "kids", "texts", "shape", "size")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.attributes = tag, attributes
        self.kids: list[Node] = []
        self.texts: list[tuple[int, str]] = []
        self.shape, self.size = "", 0


def parse(page: str) -> Node:
    """The tree of `page`, however broken its markup; an empty page gives a lone root."""
    root = Node("#root")
    path, pending, order = [root], [], 0

    def flush() -> None:
        nonlocal order
        if pending:
            text = " ".join(html.unescape("".join(pending)).split())
            pending.clear()
            if text:
                path[-1].texts.append((order, text))
                order += 1

    def close(tags: set[str], limits: set[str]) -> None:
        for i in range(len(path) - 1, 0, -1):
            if path[i].tag in tags:
                flush()
                del path[i:]
                return
            if path[i].tag in limits:
                return

    at = 0
    while token := TOKEN.search(page, at):
        if token.start() > at:
            pending.append(page[at : token.start()])
        at = token.end()
        ending, tag, attributes = token.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if ending:
            if tag in BLOCKS:
                close({tag}, set())
            continue
        if tag == "br":
            pending.append(" ")
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}[\s/>]", re.IGNORECASE).search(page, at)
            at = end.start() if end else len(page)
        elif tag == "hr":
            flush()
        elif tag in BLOCKS:
            flush()
            if tag not in IN_P:
                close({"p"}, IN_P)
            if tag in ENDS:
                close(*ENDS[tag])
            if len(path) < 200:  # deeper elements fold into their ancestor
                node = Node(tag, attributes)
                path[-1].kids.append(node)
                if not attributes.endswith("/") or tag != "svg":
                    path.append(node)
    rest = page[at:]
    if cut := CUT_OFF.search(rest):  # the page ends inside a tag
        rest = rest[: cut.start()]
    pending.append(rest)
    flush()
    _measure(root)
    return root


def _measure(node: Node) -> None:
    for kid in node.kids:
        _measure(kid)
    node.size = 1 + sum(k.size for k in node.kids)
    node.shape = f"{node.tag}({''.join(k.shape for k in node.kids)})"


def from_shape(shape: str) -> Node:
    """The tree, without texts, that has this shape."""
    top = Node("")
    path = [top]
    for tag, ending in re.findall(r"([^()]+)\(|(\))", shape):
        if ending:
            path.pop()
        else:
            path[-1].kids.append(node := Node(tag))
            path.append(node)
    _measure(top.kids[0])
    return top.kids[0]
