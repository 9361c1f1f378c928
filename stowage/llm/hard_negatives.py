"""Hard negatives: rows of another label that score nearly as high with an anchor as its positives do.

Anchors are taken in blocks of bounded size.  Each block is set against all rows twice,
tile by tile with exact integer products: first for the best rows of the anchor's own
label, then for the best rows of other labels in the window under each of these.  A task
keeps only the best few of each list, and lists from all tasks are merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowage.llm.strassen import multiply
from stowage.operators.materialize import materialize

BLOCK_ANCHORS = 8192
TILE_ROWS = 1024
_NONE = np.iinfo(np.int64).min


@dataclass
class Rows:
    """Ids, labels and whole-number vectors, ids ascending and each once."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def part(self, first: int, size: int) -> Rows:
        return Rows(*(x[first : first + size] for x in (self.ids, self.labels, self.vectors)))


def _rows(batch: pa.RecordBatch, scale: int) -> Rows:
    ids, order = np.unique(batch.column(0).to_numpy(), return_index=True)
    lists = batch.column(2)
    sizes = lists.value_lengths().to_numpy()
    # Shorter vectors are padded with zeros, which add nothing to a product.
    vectors = np.zeros((len(lists), max(1, int(sizes.max(initial=0)))), np.int64)
    vectors[np.arange(vectors.shape[1]) < sizes[:, None]] = np.floor(lists.flatten().to_numpy().astype(np.float64) * scale).astype(np.int64)
    return Rows(ids, batch.column(1).to_numpy()[order], vectors[order])


def _scores(anchors: Rows, tile: Rows) -> np.ndarray:
    size = min(anchors.vectors.shape[1], tile.vectors.shape[1])
    return multiply(anchors.vectors[:, :size], np.ascontiguousarray(tile.vectors[:, :size].T))


class Heaps:
    """The best few (score, id) of many lists, highest score first and smaller ids first among equals."""

    def __init__(self, shape: tuple[int, ...], size: int):
        self.scores = np.full((*shape, size), _NONE)
        self.ids = np.zeros((*shape, size), np.int64)

    def merge(self, at: slice, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in more entries of the lists ``at``; an entry that is there already counts once."""
        size = self.scores.shape[-1]
        scores, ids = np.concatenate([self.scores[at], scores], -1), np.concatenate([self.ids[at], ids], -1)
        for _ in range(2):
            order = np.lexsort((ids, ~scores), -1)
            scores, ids = np.take_along_axis(scores, order, -1), np.take_along_axis(ids, order, -1)
            again = (scores[..., 1:] == scores[..., :-1]) & (ids[..., 1:] == ids[..., :-1]) & (scores[..., 1:] != _NONE)
            if not again.any():
                break
            scores[..., 1:][again] = _NONE
        self.scores[at], self.ids[at] = scores[..., :size], ids[..., :size]


def _sorted(scores: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The wanted scores of each anchor in falling order, all others behind them, and the columns they come from."""
    scores = np.where(wanted, scores, _NONE)
    order = np.argsort(~scores, axis=1, kind="stable")
    return np.take_along_axis(scores, order, 1), order


def _positives(anchors: Rows, size: int) -> tuple[Heaps, Callable[[slice, Rows, np.ndarray], None]]:
    best = Heaps((len(anchors.ids),), size)

    def take(at: slice, tile: Rows, scores: np.ndarray) -> None:
        same = (anchors.labels[at, None] == tile.labels) & (anchors.ids[at, None] != tile.ids)
        scores, order = _sorted(scores, same)
        best.merge(at, scores[:, :size], tile.ids[order[:, :size]])

    return best, take


def _negatives(anchors: Rows, targets: np.ndarray, size: int, window: tuple[int, int]) -> tuple[Heaps, Callable[[slice, Rows, np.ndarray], None]]:
    best = Heaps(targets.shape, size)
    known = targets != _NONE
    low = np.where(known, -(-window[0] * np.where(known, targets, 0) // 100), 1)
    high = np.where(known, window[1] * np.where(known, targets, 0) // 100, 0)

    def take(at: slice, tile: Rows, scores: np.ndarray) -> None:
        scores, order = _sorted(scores, anchors.labels[at, None] != tile.labels)
        # Sorted once, each window is a run of columns.
        first = np.stack([(scores > high[at, i, None]).sum(1) for i in range(targets.shape[1])], 1)
        columns = first[:, :, None] + np.arange(size)
        inside = columns < scores.shape[1]
        columns = np.minimum(columns, scores.shape[1] - 1).reshape(len(scores), -1)
        found = np.take_along_axis(scores, columns, 1).reshape(inside.shape)
        ids = tile.ids[np.take_along_axis(order, columns, 1)].reshape(inside.shape)
        inside &= (found != _NONE) & (found >= low[at, :, None])
        best.merge(at, np.where(inside, found, _NONE), ids)

    return best, take


def _set_against(rows: DataFrame, anchors: Rows, scale: int, make: Callable[[], tuple[Heaps, Callable]], schema: str) -> DataFrame:
    """Multiply the anchors with every row and return the lists that each task has kept."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, take = make()
        for batch in batches:
            if not batch.num_rows:
                continue
            found = _rows(batch, scale)
            for first in range(0, len(found.ids), TILE_ROWS):
                tile = found.part(first, TILE_ROWS)
                for start in range(0, len(anchors.ids), TILE_ROWS):
                    at = slice(start, start + TILE_ROWS)
                    take(at, tile, _scores(anchors.part(start, TILE_ROWS), tile))
        places = np.nonzero(best.scores != _NONE)
        columns = [anchors.ids[places[0]], *(p for p in places[1:-1]), best.ids[places], best.scores[places]]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=[c.split(" ")[0] for c in schema.split(", ")])

    return rows.mapInArrow(search, schema)


def _first(found: DataFrame, lists: list[str], score: str, other: str, size: int) -> DataFrame:
    """The best entries of each list, numbered from 1 as ``rank``; an entry that several tasks report counts once."""
    order = Window.partitionBy(*lists).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= size).dropDuplicates([*lists, "rank"])


def mine(
    rows: DataFrame,
    is_anchor: Column,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the rows that ``is_anchor`` marks.

    Vectors are multiplied by ``scale`` and rounded down, and a score is their inner
    product.  An anchor's positives are the highest scores among the other rows of its
    label; the negatives of each are the highest scores among rows of other labels that
    lie within ``window`` percent of the positive's score.  Equal scores go by smaller id.

    Rows take part only if id, label and all components are there and finite.  Ids and
    labels are whole numbers; equal rows count once.  Shorter vectors are padded with
    zeros.  Without anchors or rows the result is empty.  The driver holds one block of
    8,192 anchors at a time.
    """
    number = F.col(vector).cast("array<double>")
    finite = F.forall(number, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    known = rows.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & finite)
    shape = [F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector")]
    anchors, known = known.where(is_anchor).select(*shape), known.select(*shape)
    blocks = -(-anchors.count() // BLOCK_ANCHORS) or 1
    results = []
    for block in range(blocks):
        taken = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        if not len(taken):
            continue
        part = _rows(taken.combine_chunks().to_batches()[0], scale)
        schema = "anchor_id long, positive_id long, positive_score long"
        near = _set_against(known, part, scale, lambda part=part: _positives(part, positives), schema)
        near = materialize(_first(near, ["anchor_id"], "positive_score", "positive_id", positives), "positives")
        found = near.toArrow()
        targets = np.full((len(part.ids), positives), _NONE)
        targets[np.searchsorted(part.ids, found["anchor_id"].to_numpy()), found["rank"].to_numpy() - 1] = found["positive_score"].to_numpy()
        schema = "anchor_id long, place long, negative_id long, negative_score long"
        hard = _set_against(known, part, scale, lambda part=part, targets=targets: _negatives(part, targets, negatives, window), schema)
        hard = _first(hard, ["anchor_id", "place"], "negative_score", "negative_id", negatives)
        named = near.select("anchor_id", (F.col("rank") - 1).alias("place"), "positive_id", "positive_score")
        result = hard.join(named, ["anchor_id", "place"])
        results.append(materialize(result.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"), "negatives"))
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return reduce(DataFrame.union, results, rows.sparkSession.createDataFrame([], columns))
