"""Byte passages that occur more than once in a corpus.

A byte goes if a string of 200 bytes covers it that also starts anywhere else, in
any document or further on in the same one.  Sorted suffixes bring such strings
next to each other, but sorting every suffix of the corpus moves many times its
size.  So the corpus is first cut into groups that can be sorted apart: in each
window of 200 bytes the 50-byte string with the smallest hash is its anchor.  Equal
windows have equal anchors, wherever they are.

Windows with the same anchor in a row form a zone.  Zones are named by their
content, and names are compared first:

* an anchor that occurs once has no repeated window around it;
* a zone whose name occurs twice is repeated as a whole;
* zones that share an anchor but differ, at the edges of repeated passages, go to
  one task, which sorts all their suffixes with a difference cover and compares
  the first 200 bytes of neighbours.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.llm.arrow_text import TextRun, in_rows, map_text, mix, powers, text_runs
from stowage.llm.suffix_order import suffix_order
from stowage.operators.materialize import materialize

WINDOW = 200
ANCHOR = 50
BLOCK_BYTES = 1 << 20

_ZONES = "start int, windows int, anchor long, content long"
_SPANS = "array<struct<start:int,stop:int>>"
_HIGH = np.uint64(0xFFFFFFFF00000000)


def _zones(run: TextRun, _kept: list) -> tuple[np.ndarray, list]:
    """The zones of all rows: start in the row, number of windows, hash of the anchor and of the whole content."""
    size = len(run.data)
    if size < WINDOW:
        return np.zeros(0, np.int64), [np.zeros(0, np.int64)] * 4
    _, back = powers(size)
    sums = run.sums
    grams = (sums[ANCHOR:] - sums[:-ANCHOR]) * back[: size - ANCHOR + 1]
    grams *= np.uint64(0xD6E8FEB86659FD93)
    # The smallest hash in each window, the leftmost if equal: hash above, position below.
    least = (grams & _HIGH) | np.arange(len(grams), dtype=np.uint64)
    span, step = WINDOW - ANCHOR + 1, 1
    while 2 * step <= span:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if span > step:
        least = np.minimum(least[: step - span], least[span - step :])
    anchors = (least & ~_HIGH).astype(np.int64)
    rows = in_rows(run.bounds)[: len(anchors)]
    whole = np.arange(WINDOW, WINDOW + len(anchors)) <= run.bounds[1:][rows]
    turn = np.ones(len(anchors) + 1, bool)
    turn[1:-1] = (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1]) | (whole[1:] != whole[:-1])
    turns = np.flatnonzero(turn)
    starts, stops = turns[:-1], turns[1:]
    starts, stops = starts[whole[starts]], stops[whole[starts]]
    row = rows[starts]
    names = mix(grams[anchors[starts]]).view(np.int64)
    return row, [starts - run.bounds[row], stops - starts, names, run.hashes(starts, stops - 1 + WINDOW).view(np.int64)]


def _cut_out(run: TextRun, kept: list[pa.Array]) -> tuple[np.ndarray, list]:
    """The bytes of each listed zone."""
    lists = kept[-1]
    zones = lists.flatten()
    counts = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.repeat(np.arange(len(run)), counts)
    start, windows, anchor, copies = (zones.field(i).to_numpy(zero_copy_only=False) for i in range(4))
    first = run.bounds[rows] + start
    data = run.data.tobytes()
    pieces = [data[a:b] for a, b in zip(first, first + windows - 1 + WINDOW, strict=True)]
    return rows, [anchor, start, copies, pa.array(pieces, pa.binary())]


def _window_hashes(run: TextRun) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, offset and hash of each window of each row."""
    counts = np.diff(run.bounds) - WINDOW + 1
    rows = np.repeat(np.arange(len(run)), counts)
    offsets = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    first = run.bounds[rows] + offsets
    return rows, offsets, run.hashes(first, first + WINDOW)


def _runs_of(marked: np.ndarray, rows: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Marked windows that follow each other, as (row, first offset, last offset)."""
    rows, offsets = rows[marked], offsets[marked]
    new = np.ones(len(rows) + 1, bool)
    new[1:-1] = (rows[1:] != rows[:-1]) | (offsets[1:] != offsets[:-1] + 1)
    cuts = np.flatnonzero(new)
    return rows[cuts[:-1]], offsets[cuts[:-1]], offsets[cuts[1:] - 1]


def _whole_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows in blocks of about ``BLOCK_BYTES`` that never part the zones of an anchor.  Rows come sorted by anchor."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = (pa.concat_tables([held, rows]) if held else rows).combine_chunks()
        anchors = held["anchor"].to_numpy()
        # An anchor may go on in the next batch, so the last one waits.
        ends = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        size = np.cumsum(pc.binary_length(held["piece"]).to_numpy())
        first = 0
        for end in ends:
            if size[end - 1] - (size[first - 1] if first else 0) >= BLOCK_BYTES:
                yield held[first:end].combine_chunks()
                first = end
        held = held[first:]
    if held:
        yield held.combine_chunks()


def _repeated_windows(run: TextRun) -> np.ndarray:
    """Marks the bytes at which a window starts that the rows hold twice: suffixes are sorted and neighbours compared."""
    # Each row ends in a symbol of its own, so that no suffix runs on into the next row.
    ends = run.bounds[1:]
    order = suffix_order(np.insert(run.data.astype(np.int32), ends, 256 + np.arange(len(run))))
    at = np.insert(np.arange(len(run.data)), ends, -1)[order]
    at = at[at >= 0]
    at = at[at + WINDOW <= ends[in_rows(run.bounds)[at]]]
    eight = np.ndarray(max(0, len(run.data) - 7), "<u8", np.ascontiguousarray(run.data), strides=(1,))
    same = np.arange(1, len(at))
    for k in range(0, WINDOW, 8):
        same = same[eight[at[same] + k] == eight[at[same - 1] + k]]
    marked = np.zeros(len(run.data), bool)
    marked[at[same]] = marked[at[same - 1]] = True
    return marked


def _shared_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repeated windows of one partition, which holds every zone of its anchors."""
    for block in _whole_anchors(batches):
        run = next(text_runs(block["piece"].chunk(0), block.nbytes))
        rows = in_rows(run.bounds)
        row, first, last = _runs_of(_repeated_windows(run), rows, np.arange(len(rows)) - run.bounds[rows])
        code, start = block["code"].to_numpy()[row], block["start"].to_numpy()[row]
        yield pa.RecordBatch.from_arrays(
            [pa.array(code), pa.array((start + first).astype(np.int32)), pa.array((start + last + WINDOW).astype(np.int32))],
            names=["code", "start", "stop"],
        )


def _spread_windows(pieces: DataFrame) -> DataFrame:
    """The same comparison with one row per window, for anchors with more zones than a task should hold."""

    def hashes(run: TextRun, _kept: list) -> tuple[np.ndarray, list]:
        rows, offsets, value = _window_hashes(run)
        return rows, [offsets, value.view(np.int64)]

    windows = map_text(pieces, "piece", ["code", "start"], "shift int, value long", hashes)
    repeated = windows.groupBy("value").agg(F.count("*").alias("n")).where("n > 1").select("value")
    first = F.col("start") + F.col("shift")
    return windows.join(repeated, "value", "left_semi").select("code", first.alias("start"), (first + WINDOW).alias("stop"))


def _removed(run: TextRun, kept: list[pa.Array]) -> tuple[list[np.ndarray], list[tuple[np.ndarray, np.ndarray]]]:
    """For each row its removed runs, overlapping and touching spans merged."""
    lists = kept[-1]
    spans = lists.flatten()
    starts, stops = (spans.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(2))
    counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    texts, runs = [], []
    for i in range(len(run)):
        text = run.data[run.bounds[i] : run.bounds[i + 1]]
        a, b = starts[bounds[i] : bounds[i + 1]], stops[bounds[i] : bounds[i + 1]]
        if len(a):
            order = np.argsort(a, kind="stable")
            a, b = a[order], np.maximum.accumulate(b[order])
            new = np.flatnonzero(np.append(True, a[1:] > b[:-1]))
            a, b = a[new], b[np.append(new[1:], len(b)) - 1]
            gone = np.zeros(len(text) + 1, np.int8)
            gone[a] += 1
            gone[b] -= 1
            text = text[np.cumsum(gone[:-1]) == 0]
        texts.append(text)
        runs.append((a, b))
    return texts, runs


def _digest(run: TextRun, kept: list[pa.Array]) -> tuple[None, list]:
    texts, runs = _removed(run, kept)
    size = np.diff(run.bounds)
    return None, [
        size,
        size - np.array([len(t) for t in texts]),
        np.array([len(a) for a, _ in runs]),
        pa.array([hashlib.sha256(t.tobytes()).hexdigest() for t in texts]),
    ]


def _remaining(run: TextRun, kept: list[pa.Array]) -> tuple[None, list]:
    return None, [pa.array([t.tobytes().decode("utf-8", "ignore") for t in _removed(run, kept)[0]], pa.string())]


def _with_spans(docs: DataFrame, text: str, crowd: int) -> DataFrame:
    """Each row as ``row`` and ``text`` with the ``spans`` of its repeated windows (null: none)."""
    # Equal rows share a code, and with it their spans.
    coded = docs.select(F.xxhash64(F.struct("*")).alias("code"), F.struct("*").alias("row"), F.col(text).alias("text"))
    zones = map_text(coded, "text", ["code"], _ZONES, _zones, BLOCK_BYTES)
    anchors = (
        zones.groupBy("anchor")
        .agg(F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high"))
        .where("n > 1")
        .select("anchor", (F.col("low") != F.col("high")).alias("mixed"))
    )
    hits = materialize(zones.join(anchors, "anchor"), "zones")

    # One zone of each content stands for its copies.
    named = hits.where("mixed").groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(F.struct("code", "start", "windows")).alias("z"))
    named = materialize(named.select("anchor", "content", "copies", "z.*"), "names")
    listed = named.groupBy("code").agg(F.collect_list(F.struct("start", "windows", "anchor", "copies")).alias("zones"))
    texts = coded.select("code", "text").join(listed, "code").dropDuplicates(["code"])
    pieces = materialize(map_text(texts, "text", ["code", "zones"], "anchor long, start int, copies long, piece binary", _cut_out).drop("zones"), "pieces")
    large = pieces.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > crowd).select("anchor")
    columns = ["code", "start", "piece"]
    few = pieces.join(large, "anchor", "left_anti").select("anchor", *columns).repartition("anchor").sortWithinPartitions("anchor")
    edges = few.mapInArrow(_shared_windows, "code long, start int, stop int").union(
        _spread_windows(pieces.join(large, "anchor", "left_semi").select(*columns))
    )

    repeated = named.where("copies > 1").select("anchor", "content")
    whole = hits.where("not mixed").select("code", "start", "windows").union(
        hits.where("mixed").join(repeated, ["anchor", "content"], "left_semi").select("code", "start", "windows")
    )
    spans = whole.select("code", "start", (F.col("start") + F.col("windows") - 1 + WINDOW).alias("stop")).union(edges)
    lists = spans.groupBy("code").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return coded.join(lists, "code", "left")


def repeated_bytes(docs: DataFrame, keep: list[str], text: str = "text", crowd: int = 5_000) -> DataFrame:
    """The kept columns of each row with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``.

    Texts are judged as UTF-8 bytes and on the input, so that every copy of a
    repeated passage goes, the first included.  Matches never cross documents.
    ``n_spans`` counts the removed runs; ``kept_sha256`` is the hash of what is
    left.  A null text counts as empty; texts under 200 bytes lose nothing.  An
    anchor with more than ``crowd`` different zones is compared by rows spread over
    the cluster, with the same result.
    """
    rows = _with_spans(docs, text, crowd)
    added = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    kept = [F.col("row")[c].alias(c) for c in keep]
    return map_text(rows, "text", [*kept, "spans"], added, _digest).drop("spans")


def without_repeats(docs: DataFrame, text: str = "text", crowd: int = 5_000) -> DataFrame:
    """All rows and columns, with repeated passages cut from the text.

    A character of which a part was cut goes whole.  A text that was null is empty.
    """
    rows = map_text(_with_spans(docs, text, crowd), "text", ["row", "spans"], "remaining string", _remaining)
    return rows.select(*[F.col("remaining").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])
