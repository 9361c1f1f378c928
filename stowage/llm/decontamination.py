"""Benchmark passages inside documents, allowing a few edits.

By the q-gram lemma, a copy of an item of ``m`` bytes with at most ``k`` edits
still shares ``m - q + 1 - k * q`` of its q-grams, all within ``k`` diagonals of
each other.  Each document is scanned once for the q-grams of all items.  Shared
q-grams are counted per item in diagonal bands that overlap, so that every group
of neighbouring diagonals lies wholly in one band.  Only bands that reach the
bound are aligned.  Short items and large budgets need shorter q-grams, so q is chosen
for each item.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.llm.arrow_text import LOWER, SPACE, TextRun, map_text
from stowage.operators.materialize import materialize

# Items below this size are looked up exactly, as whole words.
SHORT = 16
_SLOT_BITS = 22
_PLAIN = np.where(SPACE, np.uint8(32), LOWER)


def gram_size(size: int, budget: int) -> int:
    """The largest q for which a copy with that many edits still shares a q-gram for certain."""
    return next(q for q in (16, 8, 4, 2, 1) if size - q + 1 - budget * q >= 1 or q == 1)


def _grams(data: np.ndarray, q: int) -> np.ndarray:
    """A code for the q bytes from each position on."""
    data = np.ascontiguousarray(data)
    if q == 16:
        eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        return (eight[:-8] * np.uint64(0x9E3779B97F4A7C15)) ^ (eight[8:] * np.uint64(0xC2B2AE3D27D4EB4F))
    return np.ndarray(len(data) - q + 1, f"<u{q}", data, strides=(1,)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Index:
    """The q-grams of a bounded set of benchmark items that share a q, sorted by code."""

    q: int
    items: np.ndarray
    texts: list[np.ndarray]
    budgets: np.ndarray
    codes: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    slots: np.ndarray

    @classmethod
    def build(cls, texts: list[tuple[int, np.ndarray]], q: int, percent: int) -> Index:
        grams = [_grams(t, q) for _, t in texts]
        codes = np.concatenate(grams)
        order = np.argsort(codes, kind="stable")
        slots = np.zeros(1 << _SLOT_BITS, bool)
        slots[_slot(codes)] = True
        sizes = [len(g) for g in grams]
        return cls(
            q,
            np.array([i for i, _ in texts]),
            [t for _, t in texts],
            np.array([len(t) * percent // 100 for _, t in texts], np.int64),
            codes[order],
            np.repeat(np.arange(len(texts)), sizes)[order],
            np.concatenate([np.arange(n) for n in sizes])[order],
            slots,
        )


def _indexes(texts: list[str], percent: int) -> tuple[list[Index], dict[bytes, list[int]]]:
    """One index for each q that the items need, and the short items by their text."""
    by_size: dict[int, list[tuple[int, np.ndarray]]] = {}
    short: dict[bytes, list[int]] = {}
    for i, text in enumerate(texts):
        plain = _PLAIN[np.frombuffer(text.strip().encode(), np.uint8)].astype(np.uint8)
        if len(plain) >= SHORT:
            by_size.setdefault(gram_size(len(plain), len(plain) * percent // 100), []).append((i, plain))
        elif len(plain):
            short.setdefault(plain.tobytes(), []).append(i)
    return [Index.build(items, q, percent) for q, items in by_size.items()], short


def _slot(codes: np.ndarray) -> np.ndarray:
    return (codes * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - _SLOT_BITS)


def _shared(index: Index, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each q-gram that the text shares with an item: position in the text, item and position in the item."""
    codes = _grams(data, index.q)
    at = np.flatnonzero(index.slots[_slot(codes)])
    low = np.searchsorted(index.codes, codes[at], "left")
    counts = np.searchsorted(index.codes, codes[at], "right") - low
    hits = np.repeat(low, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(at, counts), index.owner[hits], index.place[hits]


def align(item: np.ndarray, region: np.ndarray, budget: int) -> tuple[int, int, int] | None:
    """The place in ``region`` with the fewest edits to the whole item, as (edits, start, stop), within the budget.

    The copy has to start in the first ``4 * budget + 2`` bytes of the region, so
    only a band of that many diagonals, and ``budget`` more on either side for the
    edits, is computed.
    """
    width = 6 * budget + 3
    region = np.concatenate([np.full(budget, -1, np.int16), region])
    far = len(item) + len(region) + 1
    shift = np.arange(width)
    cost, start = np.where(shift <= len(region), 0, far), shift.copy()
    for i, byte in enumerate(item):
        column = i + shift
        inside = column < len(region)
        differs = np.where(inside, region[np.minimum(column, len(region) - 1)] != byte, True)
        step, origin = np.where(inside, cost + differs, far), start
        # Leave out a byte of the item: the same column, one diagonal further in the row above.
        skip = np.append(cost[1:] + 1, far)
        origin = np.where(skip < step, np.append(start[1:], 0), origin)
        step = np.minimum(step, skip)
        # Take in extra bytes of the region: a running minimum along the row.
        reach = np.minimum.accumulate((step - shift) * width + shift)
        source = reach % width
        cost, start = reach // width + shift, origin[source]
        cost = np.where(i + 1 + shift <= len(region), cost, far)
    best = int(cost.argmin())
    if cost[best] > budget:
        return None
    return int(cost[best]), max(0, int(start[best]) - budget), len(item) + best - budget


def _matches(index: Index, text: np.ndarray) -> list[tuple[int, int, int, int]]:
    """(item, start, stop, edits) of each passage of one text; overlapping finds of an item count once, the best."""
    at, owner, place = _shared(index, text)
    if not len(at):
        return []
    budget = index.budgets[owner]
    diagonal = at - place + len(text) + 1
    width = 2 * budget + 2
    found = []
    for half in (0, 1):
        band = (diagonal + half * (budget + 1)) // width
        pairs = np.stack([owner, band, place])
        distinct = np.unique(pairs, axis=1)
        keys, counts = np.unique(distinct[:2], axis=1, return_counts=True)
        for item, b, count in zip(*keys, counts, strict=True):
            size, k = len(index.texts[item]), int(index.budgets[item])
            if count < max(1, size - index.q + 1 - k * index.q):
                continue
            low = int(b * (2 * k + 2) - half * (k + 1)) - len(text) - 1
            # Widened on both sides, as the copy's first diagonal may lie anywhere in the band.
            first = max(0, low - k)
            hit = _best_place(index.texts[item], text[first : low + size + 3 * k + 3], k)
            if hit:
                found.append((int(index.items[item]), first + hit[1], first + hit[2], hit[0]))
    kept: list[tuple[int, int, int, int]] = []
    for match in sorted(set(found), key=lambda m: (m[0], m[3], m[1])):
        if not any(m[0] == match[0] and m[1] < match[2] and match[1] < m[2] for m in kept):
            kept.append(match)
    return kept


def _best_place(item: np.ndarray, region: np.ndarray, budget: int) -> tuple[int, int, int] | None:
    exact = region.tobytes().find(item.tobytes())
    if exact >= 0:
        return 0, exact, exact + len(item)
    return align(item, region, budget) if budget and len(region) else None


def _finder(indexes: list[Index], short: dict[bytes, list[int]]):
    # A whole word has neither a letter, a digit nor part of one on either side.  Longer items are tried first.
    names = b"|".join(re.escape(t) for t in sorted(short, key=len, reverse=True))
    word = re.compile(rb"(?<![0-9a-z\x80-\xff])(?=(" + names + rb")(?![0-9a-z\x80-\xff]))") if short else None

    def find(run: TextRun, _kept: list) -> tuple[np.ndarray, list]:
        found = []
        data = _PLAIN[run.data].astype(np.uint8)
        for index in indexes:
            if len(data) < index.q:
                continue
            # One look at the whole run tells which rows share anything.
            likely = np.flatnonzero(index.slots[_slot(_grams(data, index.q))])
            row = np.searchsorted(run.bounds, likely, "right") - 1
            rows, shared = np.unique(row, return_counts=True)
            least = min(len(t) - index.q + 1 - k * index.q for t, k in zip(index.texts, index.budgets, strict=True))
            for r in rows[shared >= least]:
                text = data[run.bounds[r] : run.bounds[r + 1]]
                if len(text) >= index.q:
                    found += [(int(r), *m) for m in _matches(index, text)]
        if word:
            for r in range(len(run)):
                text = data[run.bounds[r] : run.bounds[r + 1]].tobytes()
                found += [(r, i, m.start(), m.end(1), 0) for m in word.finditer(text) for i in short[m[1]]]
        rows, item, start, stop, edits = (np.array(x, np.int64) for x in (zip(*found, strict=True) if found else [()] * 5))
        return rows, [item, start, stop, edits]

    return find


def leaked_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    keep: list,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    percent: int = 5,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """The kept columns of each document that holds a benchmark item, with ``item_id``, ``start_byte``, ``end_byte`` and ``edits``.

    An item counts if the document holds all of it with at most ``percent`` percent
    of its bytes edited; A-Z and a-z are alike, and so are all kinds of ASCII white
    space.  Items under 16 bytes and null texts match nothing.  Repeated items are
    reported each under its own id.  The benchmark is broadcast in blocks of about
    ``block_bytes``, with one pass over the documents for each.
    """
    items = benchmark.select(F.col(item_id).alias("i"), F.col(item_text).alias("t")).where("t is not null")
    total = items.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    id_type = benchmark.schema[item_id].dataType.simpleString()
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("i", "t"), F.lit(blocks)) == block)
        rows = part.collect()
        search = _finder(*_indexes([r["t"] for r in rows], percent))
        hits = map_text(docs, text, keep, "item long, start_byte long, end_byte long, edits long", search)
        names = F.array(*[F.lit(r["i"]).cast(id_type) for r in rows]) if rows else F.array(F.lit(None).cast(id_type))
        named = hits.select(*hits.columns[: len(keep)], names[F.col("item").cast("int")].alias("item_id"), "start_byte", "end_byte", "edits")
        found.append(named if blocks == 1 else materialize(named, "leaks"))
    return reduce(DataFrame.union, found)


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", percent: int = 5) -> DataFrame:
    """The documents that hold no benchmark item, with all columns."""
    coded = docs.select(F.struct("*").alias("row"), F.col(text).alias("text")).withColumn("key", F.xxhash64("row"))
    leaks = leaked_passages(coded, benchmark, ["key"], percent=percent).select("key").distinct()
    return coded.join(leaks, "key", "left_anti").select("row.*")
