"""The highest-scoring documents for each query, by best-first search over document intervals.

The index holds one row per run of documents: their lengths and the postings of every
term.  A task joins the runs of its partition and lays a range-maximum table over the
posting lists, which gives the largest impact of a term between any two documents.  Summed over the
terms of a query, these maxima bound every score in an interval.  The search takes the
intervals with the highest bounds, scores the document with the largest single impact in
each, and splits them there.  It ends when no bound reaches the last of the best scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stowage.llm.arrow_text import TextRun, in_rows, map_text, text_runs
from stowage.operators.materialize import materialize

# Letters and digits, and every byte of a character beyond ASCII.
_TERM = np.zeros(256, bool)
_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

# Weight of a document's length against its terms, in percent.
LENGTH_SHARE = 90
_MOST_POSTINGS = 400_000
_WIDTH = 4_000


def _terms(run: TextRun) -> tuple[np.ndarray, np.ndarray]:
    """Row and 64-bit hash of each term, A-Z in lower case."""
    starts, ends, bounds = run.pieces(_TERM[run.data])
    return in_rows(bounds), run.lowered().hashes(starts, ends)


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The stored index: per run of documents their ``ids`` and ``lengths``, and ``terms``, ``places`` and ``counts`` of all postings.

    A null text has no terms.  Rows without an id are left out.
    """

    def postings(run: TextRun, kept: list[pa.Array]) -> tuple[np.ndarray, list]:
        rows, terms = _terms(run)
        order = np.lexsort((rows, terms))
        rows, terms = rows[order], terms[order]
        new = np.ones(len(rows) + 1, bool)
        new[1:-1] = (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1])
        at = np.flatnonzero(new)
        lengths = np.bincount(rows, minlength=len(run))
        packed = [kept[0].to_numpy(), lengths.astype(np.int32), terms[at[:-1]], rows[at[:-1]].astype(np.int32), np.diff(at).astype(np.int32)]
        return np.zeros(1, np.int64), [np.array([np.count_nonzero(lengths)]), np.array([lengths.sum()]), *(pa.array([x.tobytes()], pa.binary()) for x in packed)]

    columns = "n_docs long, n_terms long, ids binary, lengths binary, terms binary, places binary, counts binary"
    known = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    return materialize(map_text(known, "text", ["id"], columns, postings).drop("id"), "postings")


@dataclass
class Queries:
    """A bounded set of queries: the distinct terms of each as places in ``terms``, which is sorted; -1 fills up."""

    ids: np.ndarray
    terms: np.ndarray
    wanted: np.ndarray

    @classmethod
    def read(cls, items: pa.Table) -> Queries:
        rows, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for run in text_runs(items["text"].combine_chunks()):
            row, found = _terms(run)
            rows.append(row + run.first)
            hashes.append(found)
        terms, number = np.unique(np.concatenate(hashes), return_inverse=True)
        row, term = np.divmod(np.unique(np.concatenate(rows) * len(terms) + number), max(1, len(terms)))
        counts = np.bincount(row, minlength=len(items))
        wanted = np.full((len(items), max(1, counts.max(initial=0))), -1)
        wanted[row, np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)] = term
        return cls(items["id"].to_numpy(), terms, wanted)


@dataclass
class Block:
    """The postings of some documents for the terms of a set of queries, sorted by term and document."""

    ids: np.ndarray
    bounds: np.ndarray
    place: np.ndarray
    impact: np.ndarray
    table: np.ndarray

    @classmethod
    def build(cls, parts: list[tuple[np.ndarray, ...]], weights: np.ndarray, mean: tuple[int, int]) -> Block:
        before = np.cumsum([0, *(len(p[0]) for p in parts)])
        ids, lengths, term = (np.concatenate([p[i] for p in parts]) for i in range(3))
        place = np.concatenate([p[3] + n for p, n in zip(parts, before, strict=False)])
        count = np.concatenate([p[4] for p in parts]).astype(np.int64)
        # Equal scores go by smaller id, so documents are numbered in that order.
        order = np.argsort(ids, kind="stable")
        number = np.empty(len(ids), np.int64)
        number[order] = np.arange(len(ids))
        docs, words = mean
        size = 100 - LENGTH_SHARE + (LENGTH_SHARE * lengths.astype(np.int64) * docs) // max(1, words)
        impact = weights[term] * ((1_000_000_000 * count) // (1000 * count + 8 * size[place]))
        place = number[place]
        sort = np.lexsort((place, term))
        term, place, impact = term[sort], place[sort], impact[sort]
        bounds = np.searchsorted(term, np.arange(len(weights) + 1)).astype(np.int32)
        # Row k: where the largest of the 2**k impacts from each posting on lies, the leftmost if equal.
        levels = int(np.diff(bounds).max(initial=1)).bit_length()
        table = np.zeros((levels, len(impact)), np.int32)
        table[0] = np.arange(len(impact))
        for k in range(1, levels):
            left, right = table[k - 1, : -(1 << k - 1)], table[k - 1, 1 << k - 1 :]
            table[k, : len(left)] = np.where(impact[left] >= impact[right], left, right)
        return cls(ids[order], bounds, place.astype(np.int32), impact, table)

    def largest(self, first: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The largest impact in each range of postings and its document; 0 for empty ranges."""
        size, end = stop - first, len(self.impact) - 1
        level = np.frexp(np.maximum(size, 1))[1] - 1
        left = self.table[level, np.minimum(first, end)]
        right = self.table[level, np.clip(stop - (1 << level), 0, end)]
        best = np.where(self.impact[left] >= self.impact[right], left, right)
        return np.where(size > 0, self.impact[best], 0), self.place[best]

    def find(self, first: np.ndarray, stop: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """The first posting of each range that belongs to the document or a later one."""
        low, high = first.copy(), stop.copy()
        while (open_ := low < high).any():
            middle = (low + high) // 2
            below = open_ & (self.place[np.minimum(middle, len(self.place) - 1)] < doc)
            low, high = np.where(below, middle + 1, low), np.where(open_ & ~below, middle, high)
        return low

    def search(self, wanted: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, score and document of the best documents of each query."""
        none = len(self.bounds) - 1
        terms = np.where(wanted < 0, none, wanted)
        first, stop = self.bounds[terms], np.append(self.bounds[1:], self.bounds[-1])[terms]
        query, start = np.arange(len(wanted)), np.zeros(len(wanted), np.int64)
        impact, doc = self.largest(first, stop)
        open_ = (query, start, first, stop, impact, doc)
        best = np.zeros((len(wanted), size), np.int64)
        where = np.full((len(wanted), size), len(self.ids))
        while True:
            query, start, first, stop, impact, doc = open_
            bound = impact.sum(1)
            last, its = best[query, -1], where[query, -1]
            # At the last best score itself only a smaller id would still count.
            alive = (bound > 0) & ((bound > last) | ((bound == last) & (start < its)))
            order = np.flatnonzero(alive)
            if not len(order):
                break
            order = order[np.lexsort((-bound[order], query[order]))]
            query, start, first, stop, impact, doc = (x[order] for x in (query, start, first, stop, impact, doc))
            turn = np.arange(len(query)) - np.searchsorted(query, query)
            now = turn < size
            q, s, a, b, top = (x[now] for x in (query, start, first, stop, impact))
            split = doc[now][np.arange(len(q)), top.argmax(1)]
            at = self.find(a, b, split[:, None])
            holds = (at < b) & (self.place[np.minimum(at, len(self.place) - 1)] == split[:, None])
            score = np.where(holds, self.impact[np.minimum(at, len(self.place) - 1)], 0).sum(1)

            scores, docs = np.concatenate([best.ravel(), score]), np.concatenate([where.ravel(), split])
            owner = np.concatenate([np.repeat(np.arange(len(wanted)), size), q])
            ranked = np.lexsort((docs, -scores, owner))
            ranked = ranked[np.arange(len(ranked)) - np.searchsorted(owner[ranked], owner[ranked]) < size]
            best, where = scores[ranked].reshape(-1, size), docs[ranked].reshape(-1, size)

            # The left part ends before the split document, the right part starts behind it.
            q, s = np.concatenate([q, q]), np.concatenate([s, split + 1])
            a, b = np.concatenate([a, at + holds]), np.concatenate([at, b])
            found = self.largest(a, b)
            rest = ~now
            open_ = tuple(np.concatenate([x[rest], y]) for x, y in zip((query, start, first, stop, impact, doc), (q, s, a, b, *found), strict=True))
        query, rank = np.nonzero(best > 0)
        return query, best[query, rank], self.ids[where[query, rank]]


def _unpacked(index_rows: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Ids and lengths of each run of documents, and the postings of the given terms: term, place, count."""
    for batch in index_rows:
        for i in range(len(batch)):
            # Views of the batch: a copy of all its postings would take as much memory again.
            ids, lengths, found, places, counts = (
                np.frombuffer(batch[c][i].as_buffer(), t)
                for c, t in (("ids", np.int64), ("lengths", np.int32), ("terms", np.uint64), ("places", np.int32), ("counts", np.int32))
            )
            first, stop = np.searchsorted(found, terms, "left"), np.searchsorted(found, terms, "right")
            sizes = stop - first
            at = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            yield ids, lengths, np.repeat(np.arange(len(terms)), sizes), places[at], counts[at]


def _search_block(index: DataFrame, queries: Queries, size: int) -> DataFrame:
    """``(query, score, doc_id)``: the best documents of each part of the index."""
    terms = queries.terms

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(terms), np.int64)
        for part in _unpacked(batches, terms):
            totals += np.bincount(part[2], minlength=len(terms))
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[held])], names=["term", "docs"])

    total = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    docs, words = int(total[0] or 0), int(total[1] or 0)
    weights = np.zeros(len(terms), np.int64)
    for term, n in index.mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs")).collect():
        weights[term] = floor(1000 * log((2 * docs + 2) / (2 * n + 1)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def best() -> Iterator[pa.RecordBatch]:
            if held and sum(len(p[2]) for p in held):
                block = Block.build(held, weights, (docs, words))
                step = max(1, _WIDTH // queries.wanted.shape[1])
                for first in range(0, len(queries.ids), step):
                    query, score, ids = block.search(queries.wanted[first : first + step], size)
                    yield pa.RecordBatch.from_arrays([pa.array(query + first), pa.array(score), pa.array(ids)], names=["query", "score", "doc_id"])
            held.clear()

        for part in _unpacked(batches, terms):
            held.append(part)
            if sum(len(p[2]) for p in held) >= _MOST_POSTINGS:
                yield from best()
        yield from best()

    return index.mapInArrow(search, "query long, score long, doc_id long")


def rank_documents(
    index: DataFrame, queries: DataFrame, item_id: str = "item_id", text: str = "text", size: int = 10, block_items: int = 4096
) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``size`` best documents of each query, fewer if fewer share a term with it.

    Terms are runs of ASCII letters and digits and of characters beyond ASCII, A-Z in
    lower case.  A document scores for each distinct term of the query by how rare the
    term is, how often it occurs and how long the document is, all in whole numbers.
    Equal scores go by smaller id.

    Queries without terms, and null ones, find nothing, and neither does any query in an
    empty index.  Rows with equal ids stay separate, documents and queries alike.  Queries
    are broadcast in blocks of about ``block_items``, with two passes over the index each.
    """
    items = queries.select(F.col(item_id).alias("item_id"), F.col(text).alias("text")).where("text is not null")
    # Numbered by a sort of the bounded block on the driver; the id comes back by that number.
    blocks = -(-items.count() // block_items) or 1
    results = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        found = _search_block(index, Queries.read(part.append_column("id", pa.array(np.arange(len(part))))), size)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
        names = index.sparkSession.createDataFrame(part.select(["item_id"]).append_column("query", pa.array(np.arange(len(part)))))
        results.append(materialize(ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"), "ranked"))
    return reduce(DataFrame.union, results)
