"""A small forgiving HTML reader: tags to a tree, and a tree to blocks of text."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html import unescape

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|noscript|iframe|textarea|select|svg|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>[^>"']*+(?:(?:"[^"]*+"|'[^']*+')[^>"']*+)*+)>"""
    r"|</?[a-z!?][^>]*>",
    re.I | re.S,
)
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: What an opening tag ends if it is still open, up to the enclosing element in the second set.
_ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "body": ({"head"}, set()),
}


@dataclass(eq=False)
class Node:
    tag: str
    names: str = ""
    children: list[Node | str] = field(default_factory=list)

    @property
    def key(self) -> str:
        return f"{self.tag} {self.names}"

    def nodes(self) -> list[Node]:
        return [c for c in self.children if isinstance(c, Node)]


def parse(html: str) -> Node:
    """The page as a tree.  Scripts, styles and comments are left out; unclosed and stray tags are tolerated."""
    root = Node("html")
    stack, at = [root], 0

    def end(tags: set[str], within: set[str]) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in tags:
                del stack[i:]
                return
            if stack[i].tag in within:
                return

    for found in _TAG.finditer(html):
        if found.start() > at:
            stack[-1].children.append(html[at : found.start()])
        at = found.end()
        tag = (found["name"] or "").lower()
        if not tag or tag == "html":
            continue
        if found["close"]:
            end({tag}, {"article", "body"} - {tag} if tag in ("p", "b", "i", "span", "a") else set())
            continue
        if tag in BLOCKS:
            end({"p"}, {"table", "article", "section", "div", "aside", "nav", "li", "td", "blockquote"})
        if tag in _ENDS:
            end(*_ENDS[tag])
        names = " ".join(m[2] or m[3] or m[4] or "" for m in _NAMED.finditer(found["rest"])) if "=" in found["rest"] else ""
        node = Node(tag, names.lower())
        stack[-1].children.append(node)
        if tag not in VOID and not found["rest"].endswith("/"):
            stack.append(node)
    stack[-1].children.append(html[at:])
    return root


def text_blocks(node: Node, skip: Callable[[Node], bool]) -> Iterator[str]:
    """The text of each block in page order, character references decoded and white space reduced to single spaces."""
    line: list[str] = []

    def flush() -> Iterator[str]:
        text = " ".join(unescape("".join(line)).split())
        line.clear()
        if text:
            yield text

    def walk(node: Node) -> Iterator[str]:
        stack: list[tuple[Node, Iterator]] = [(node, iter(node.children))]
        while stack:
            node, rest = stack[-1]
            child = next(rest, None)
            if child is None:
                stack.pop()
                if node.tag in BLOCKS:
                    yield from flush()
            elif isinstance(child, str):
                line.append(child)
            elif not skip(child):
                if child.tag in BLOCKS:
                    yield from flush()
                elif child.tag == "br":
                    line.append(" ")
                stack.append((child, iter(child.children)))

    yield from walk(node)
    yield from flush()
