"""The main text of web pages, by wrapper induction.

Pages of one host are made from a few templates.  One page of each layout serves as
its pattern; every other page is aligned with it by simple tree matching, which finds
the largest set of nodes that match in order and in nesting.  A node whose text is
the same on most pages belongs to the template; what varies is content.  Pages that
show the same article count as one, so that copies can't make it a template, and a
node is only left out where its own text is the template's.  Parts that vary but
are not the article, such as menus and adverts, are known by their elements and
names.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.llm.host_reputation import url_parts
from stowage.llm.html_tree import Node, parse, text_blocks
from stowage.operators.materialize import materialize

#: A layout needs this many different pages before anything counts as its template, and a part this share of them.
LEAST_PAGES = 10
TEMPLATE_SHARE = 0.8
#: Elements nested deeper than this are compared with all they hold as one part.
DEEPEST = 60
#: Lists of siblings with more pairs than this are compared a row of pairs at a time, with the same result.
MOST_CELLS = 40_000

_OTHER = frozenset("aside button dialog footer form head label menu nav".split())
#: Elements that hold the page or its article, whatever their names say about the layout.
_WHOLE = frozenset("html body main article".split())
#: Whole names only: "sidebar" is a part of the page, "no-sidebar" and "has-comments" describe what is around it.
_ROLES = re.compile(
    r"(?<!\S)(?:ads?|advert\w*|alert|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|dialog|disqus|footer|"
    r"masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|recommend\w*|related|replies|search|"
    r"share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget|"
    r"(?:site|page|main|global|top|primary|secondary)-(?:footer|masthead|menu|nav|navbar|navigation)|(?:ad|ads|advert)-(?:banner|block|box|container|slot|unit)|"
    r"cookie-(?:banner|bar|consent|notice)|comments?-(?:area|form|list|section)|(?:share|social)-(?:bar|buttons|icons|links)|"
    r"(?:latest|more|other|popular|recommended|related)-(?:articles|links|posts|stories)|teasers?|(?:newsletter|search)-(?:box|form|signup)|nav-(?:bar|links|menu)|widget-area|disqus_thread)(?!\S)"
)


def _is_other(node: Node, in_article: bool) -> bool:
    """Whether an element is not article text by its kind or name."""
    if node.tag in _WHOLE:
        return False
    return node.tag in _OTHER or (node.tag == "header" and not in_article) or bool(node.names and _ROLES.search(node.names))


_DIGITS = re.compile(r"\d+")


class Shape:
    """A page's structure, where each element knows a hash of all it holds, and whether that is any text."""

    __slots__ = ("key", "parts", "place", "content", "has_text", "node")

    def __init__(self, key: str, content: int, has_text: bool, parts: list[Shape], node: Node | None = None):
        self.key, self.content, self.has_text, self.parts, self.node, self.place = key, content, has_text, parts, node, -1

    @classmethod
    def of(cls, node: Node, depth: int = 0) -> Shape:
        # Numbers in names tell pages apart, such as "post-17", not parts of a layout.
        key = _DIGITS.sub("", node.key) if node.names else node.key
        if depth == DEEPEST:
            text = "\n".join(text_blocks(node, lambda _: False))
            return cls(key, _hash(f"{key}\n{text}"), bool(text), [], node)
        parts, held = [], [key]
        for child in node.children:
            if isinstance(child, str):
                held.append(" ".join(unescape(child).split()))
            else:
                parts.append(cls.of(child, depth + 1))
                held.append(str(parts[-1].content))
        has_text = any(p.has_text for p in parts) or any(isinstance(c, str) and c.strip() for c in node.children)
        return cls(key, _hash("\n".join(held)), has_text, parts, node)

    def dump(self) -> list:
        return [self.key, self.content, self.has_text, [p.dump() for p in self.parts]]

    @classmethod
    def load(cls, data: list) -> Shape:
        return cls(*data[:3], [cls.load(p) for p in data[3]])

    def walk(self) -> Iterator[Shape]:
        yield self
        for part in self.parts:
            yield from part.walk()


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


#: A match's worth: first its number of elements, then how many of them are equal in all they hold.
_ELEMENT = 1 << 32


def match(a: Shape, b: Shape) -> tuple[int, list[tuple[Shape, Shape]]]:
    """Simple tree matching: the worth of the best match of two trees and its pairs.

    Of the largest matches, one with the most equal elements is taken, so that a
    notice after three paragraphs meets the same notice after five.
    """
    if a.key != b.key:
        return 0, []
    if a.content == b.content:
        pairs = list(zip(a.walk(), b.walk(), strict=True))
        return len(pairs) * (_ELEMENT + 1), pairs
    worth, pairs = _match_parts(a.parts, b.parts)
    return worth + _ELEMENT, [(a, b), *pairs]


def _match_parts(xs: list[Shape], ys: list[Shape]) -> tuple[int, list[tuple[Shape, Shape]]]:
    """The best match of two lists of siblings, in order.

    Equal siblings at both ends belong to a best match and are taken first.  All
    others are compared each with each.
    """
    start, end = 0, 0
    shorter = min(len(xs), len(ys))
    while start < shorter and xs[start].content == ys[start].content:
        start += 1
    while end < shorter - start and xs[-1 - end].content == ys[-1 - end].content:
        end += 1
    ends = [*zip(xs[:start], ys[:start], strict=True), *zip(xs[len(xs) - end :], ys[len(ys) - end :], strict=True)]
    xs, ys = xs[start : len(xs) - end], ys[start : len(ys) - end]
    if len(xs) * len(ys) > MOST_CELLS:
        worth, pairs = _sum(match(x, y) for x, y in ends)
        more, found = _match_rows(xs, ys)
        return worth + more, pairs + found

    # The worth of each best match so far, and its last pair of siblings with the chain of those before.
    row: list[int] = [0] * (len(ys) + 1)
    chains: list[tuple | None] = [None] * (len(ys) + 1)
    for x in xs:
        above, above_chains, row, chains = row, chains, [0], [None]
        best, chain = 0, None
        for j, y in enumerate(ys):
            if above[j + 1] > best:
                best, chain = above[j + 1], above_chains[j + 1]
            if x.key == y.key:
                if x.parts and y.parts:
                    worth, pairs = match(x, y)
                else:
                    worth, pairs = _ELEMENT + (x.content == y.content), None
                if above[j] + worth > best:
                    best, chain = above[j] + worth, (above_chains[j], pairs or [(x, y)])
            row.append(best)
            chains.append(chain)
    worth, pairs = _sum(match(x, y) for x, y in ends)
    best, chain = row[-1], chains[-1]
    while chain:
        chain, more = chain
        pairs += more
    return worth + best, pairs


def _match_rows(xs: list[Shape], ys: list[Shape]) -> tuple[int, list[tuple[Shape, Shape]]]:
    """The best match of two long lists of siblings, holding two bits for each pair of them."""
    kinds: dict[str, int] = {}
    kind = np.array([kinds.setdefault(y.key, len(kinds)) for y in ys])
    content = np.array([y.content for y in ys], np.int64)
    nested = np.array([bool(y.parts) for y in ys])
    row = np.zeros(len(ys) + 1, np.int64)
    steps: list[tuple[np.ndarray, np.ndarray]] = []
    for x in xs:
        same = kind == kinds.get(x.key, -1)
        worth = np.where(same, _ELEMENT + (content == x.content), 0)
        if x.parts:
            for j in np.flatnonzero(same & nested):
                worth[j] = match(x, ys[j])[0]
        above, row = row, np.zeros_like(row)
        np.maximum.accumulate(np.maximum(above[1:], above[:-1] + worth), out=row[1:])
        steps.append((np.packbits(row[1:] == row[:-1]), np.packbits(row[1:] == above[1:])))

    pairs: list[tuple[Shape, Shape]] = []
    i, j = len(xs) - 1, len(ys) - 1
    while i >= 0 and j >= 0:
        without_y, without_x = (bits[j >> 3] >> (7 - (j & 7)) & 1 for bits in steps[i])
        if without_y:
            j -= 1
        elif without_x:
            i -= 1
        else:
            x, y = xs[i], ys[j]
            pairs += match(x, y)[1] if x.parts and y.parts else [(x, y)]
            i, j = i - 1, j - 1
    return int(row[-1]), pairs


def _sum(matches: Iterable[tuple[int, list[tuple[Shape, Shape]]]]) -> tuple[int, list[tuple[Shape, Shape]]]:
    worth, pairs = 0, []
    for more, found in matches:
        worth += more
        pairs += found
    return worth, pairs


@lru_cache(maxsize=256)
def _pattern(text: str) -> Shape:
    shape = Shape.load(json.loads(text))
    for place, part in enumerate(shape.walk()):
        part.place = place
    return shape


def _shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shapes = [json.dumps(Shape.of(parse(html or "")).dump()) for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("host"), batch.column("layout"), pa.array(shapes, pa.string())], names=["host", "layout", "pattern"])


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The elements of their pattern that pages have with the same text, by the hash of a page's main text; -1 stands for the page."""
    for batch in batches:
        same: set[tuple[str, int, int, int]] = set()
        for host, layout, pattern, html in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            page = parse(html or "")
            content = _hash(_main_text(page, set()))
            same.add((host, layout, content, -1))
            pairs = match(Shape.of(page), _pattern(pattern))[1]
            same.update((host, layout, content, known.place) for mine, known in pairs if mine.has_text and mine.content == known.content)
        columns = zip(*same, strict=True) if same else ((), (), (), ())
        types = (pa.string(), pa.int64(), pa.int64(), pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["host", "layout", "content", "place"])


def article_text(html: str, pattern: str | None = None, template: list[int] | None = None) -> str:
    """A page's main text: its main article if it has any, else its body, without other parts and the template."""
    page = parse(html)
    constant: set[int] = set()
    if pattern and template:
        known = set(template)
        pairs = match(Shape.of(page), _pattern(pattern))[1]
        constant = {id(mine.node) for mine, part in pairs if part.place in known and mine.content == part.content}
    return _main_text(page, constant)


def _main_text(page: Node, constant: set[int]) -> str:
    """The text of the main article, of the ``main`` element around it, or of the page without either.

    Of several articles, the main one is the longest whose names don't make it a
    comment or a teaser; the first of equals.  Articles within an article are
    comments on it or belong to other stories.
    """
    mains: list[Node] = []
    articles: list[tuple[Node, Node | None]] = []
    open_nodes: list[tuple[Node, Node | None]] = [(page, None)]
    while open_nodes:
        node, main = open_nodes.pop()
        if node.tag == "article":
            articles.append((node, main))
            continue
        if node.tag == "main" and not main:
            main = node
            mains.append(node)
        open_nodes += [(n, main) for n in reversed(node.nodes()) if not _is_other(n, bool(main))]
    if mains:
        articles = [a for a in articles if a[1]]

    def text(part: Node, chosen: Node | None) -> str:
        inside = part.tag in ("article", "main")
        return "\n\n".join(text_blocks(part, lambda n: id(n) in constant or _is_other(n, inside) or (n.tag == "article" and n is not chosen)))

    if not articles:
        return "\n\n".join(filter(None, (text(part, None) for part in mains or [page])))
    chosen, main = articles[0]
    if len(articles) > 1:
        chosen, main = max(articles, key=lambda a: (not _ROLES.search(a[0].names), len(text(a[0], a[0]))))
    return text(main or chosen, chosen)


def _text_hash(text: str) -> int:
    """A signed 64-bit hash of a text without its white space."""
    return _hash("".join(text.split()))


def _untitled_text(html: str) -> str:
    """A page's main text without its title."""
    page = parse(html)
    titles, open_nodes = set(), [page]
    while open_nodes:
        node = open_nodes.pop()
        open_nodes += node.nodes()
        if node.tag == "h1":
            titles.add(id(node))
    return _main_text(page, titles)


def _hashed(rows: DataFrame, key: str, content: str, read: Callable[[str], str]) -> DataFrame:
    """``(key, text_hash)`` of every row with some text."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [read(x or "") for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([_text_hash(t) if t.strip() else None for t in texts], pa.int64())], names=[key, "text_hash"])

    return rows.select(key, content).mapInArrow(hashes, f"{key} {rows.schema[key].dataType.simpleString()}, text_hash long").where("text_hash is not null")


def page_outcomes(pages: DataFrame, docs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``(page_id, bad)`` of the pages whose article is a labelled document's text, from ``(doc_id, bad)``.

    White space and the page's title don't count.  If several labelled documents
    have the text, the page is bad if at least half of them are.
    """
    known = _hashed(docs, "doc_id", "text", str).join(outcomes, "doc_id").groupBy("text_hash").agg((F.avg(F.col("bad").cast("int")) >= 0.5).alias("bad"))
    return _hashed(pages, "page_id", "html", _untitled_text).join(materialize(known, "labels"), "text_hash").select("page_id", "bad")


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        html, pattern, template = (c.to_pylist() for c in batch.columns[-3:])
        texts = [article_text(h or "", p, t) for h, p, t in zip(html, pattern, template, strict=True)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-3], pa.array(texts, pa.string())], names=[*batch.schema.names[:-3], "text"])


def _layout(html: Column) -> Column:
    """A hash of the kinds of container on a page, by element and class without digits."""
    tags = F.regexp_extract_all(html, F.lit(r"(?i)<(?:body|main|article|section|table|div|header|footer|nav|aside)\b[^>]*>"), F.lit(0))
    kinds = F.transform(tags, lambda t: F.concat(F.regexp_extract(t, r"^<\w+", 0), F.regexp_replace(F.regexp_extract(t, r"""(?i)\sclass\s*=\s*("[^"]*|'[^']*|[^\s>]+)""", 1), r"\d+", "")))
    return F.xxhash64(F.array_sort(F.array_distinct(kinds)))


def extract_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every page.

    Blocks of text are joined by an empty line.  A null page counts as empty and a
    page without article text gives an empty string; an empty table gives an empty
    one, and a repeated row is returned as often as it occurs.  Each layout of a host
    has a pattern of its own.  Pages whose URL has no host count as one host's; where
    a layout has under ten different pages, there is no template, and the text rests
    on elements and names alone.
    """
    host, _ = url_parts(F.coalesce(F.col(url), F.lit("")))
    own = _layout(F.coalesce(F.col(html), F.lit("")))
    rows = pages.select(F.col(page_id).alias("id"), F.col(url).alias("url"), host.alias("host"), own.alias("own"), F.col(html).alias("html"))

    # A pattern is the page with the smallest hash of id and content; equal pages are equally good.
    order = F.xxhash64("id", "html")
    found = materialize(rows.groupBy("host", "own").agg(F.count("*").alias("pages"), F.min(order).alias("first")), "layouts")
    hosts = found.groupBy("host").agg(F.sum("pages").alias("all"), F.max(F.struct("pages", "own")).alias("most")).where(F.col("all") >= LEAST_PAGES)
    # Rare layouts are compared with the most common one of their host.
    layout = F.when(F.col("pages") >= LEAST_PAGES, F.col("own")).otherwise(F.col("most.own"))
    # Stored, so that Spark knows its size and need not shuffle whole pages to find theirs.
    layouts = materialize(found.join(hosts, "host").select("host", "own", layout.alias("layout"), "first"), "hosts")
    picked = rows.withColumn("first", order).join(layouts.where("own = layout"), ["host", "own", "first"]).dropDuplicates(["host", "layout"])
    patterns = materialize(picked.select("host", "layout", "html").mapInArrow(_shapes, "host string, layout long, pattern string"), "patterns")

    placed = rows.join(layouts.select("host", "own", "layout"), ["host", "own"], "left")
    votes = placed.join(patterns, ["host", "layout"]).select("host", "layout", "pattern", "html").mapInArrow(_votes, "host string, layout long, content long, place int")
    same = materialize(votes.distinct().groupBy("host", "layout", "place").agg(F.count("*").alias("same")), "votes")
    different = same.where("place = -1").select("host", "layout", F.col("same").alias("pages")).where(F.col("pages") >= LEAST_PAGES)
    constant = same.where("place >= 0").join(different, ["host", "layout"]).where(F.col("same") >= TEMPLATE_SHARE * F.col("pages"))
    templates = constant.groupBy("host", "layout").agg(F.collect_list("place").alias("template"))
    wrappers = materialize(patterns.join(templates, ["host", "layout"]), "wrappers")

    texts = placed.join(wrappers, ["host", "layout"], "left").select("id", "url", "html", "pattern", "template")
    id_type = pages.schema[page_id].dataType.simpleString()
    found = texts.mapInArrow(_texts, f"id {id_type}, url string, text string")
    return found.select(F.col("id").alias(page_id), "url", "text", F.char_length("text").cast("long").alias("n_chars"))
