"""Text columns of Arrow batches as flat NumPy arrays.

``mapInArrow`` hands a task whole columns.  The helpers here read a text column
without making Python strings: they find words and hash words, lines or byte
ranges for a run of rows at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RUN_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the hash base modulo 2**64, and of its inverse."""
    if len(_powers[0]) <= n:
        size = max(n + 1, RUN_BYTES + 1)
        for i, factor in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, factor & _MASK, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


@dataclass
class TextRun:
    """Consecutive rows of a text column: their UTF-8 bytes and each row's bounds."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lowered(self) -> TextRun:
        """The same rows with A-Z in lower case."""
        return TextRun(self.first, LOWER[self.data], self.bounds)

    @cached_property
    def sums(self) -> np.ndarray:
        forward, _ = powers(len(self.data))
        # Worked out in place: each byte takes eight here, so every copy would weigh on a worker's memory.
        sums = np.zeros(len(self.data) + 1, np.uint64)
        values = sums[1:]
        np.take(_CODES, self.data, out=values, mode="clip")
        values *= forward[: len(self.data)]
        np.cumsum(values, out=values)
        return sums

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes in each range; equal bytes hash alike anywhere."""
        _, back = powers(len(self.data))
        return mix((self.sums[ends] - self.sums[starts]) * back[starts])

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words (runs without ASCII white space), and each row's bounds among them."""
        return self.pieces(~SPACE[self.data])

    def pieces(self, solid: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the longest runs of marked bytes that lie in one row, and each row's bounds among them."""
        first, last = solid.copy(), solid.copy()
        first[1:] &= ~solid[:-1]
        last[:-1] &= ~solid[1:]
        inner = self.bounds[(self.bounds > 0) & (self.bounds < len(self.data))]
        first[inner] = solid[inner]
        last[inner - 1] = solid[inner - 1]
        starts = np.flatnonzero(first)
        return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, self.bounds)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """How many bytes of each row the mask marks."""
        return totals(mask, self.bounds)


def totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between each two neighbouring bounds."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return np.diff(sums[bounds])


def text_runs(column: pa.Array, limit: int = RUN_BYTES) -> Iterator[TextRun]:
    """Cut a text column into runs of about ``limit`` bytes; a longer row is a run of its own.  Null counts as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield TextRun(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def in_rows(bounds: np.ndarray) -> np.ndarray:
    """The row that each item belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def map_text(
    df: DataFrame,
    text: str,
    keep: list[str | Column],
    added: str,
    measure: Callable[[TextRun, list[pa.Array]], tuple[np.ndarray | None, list]],
    run_bytes: int = RUN_BYTES,
) -> DataFrame:
    """Rows with the kept columns and the ``added`` ones, which ``measure`` takes from the text.

    ``measure`` gets a run of rows and their kept columns.  It returns the row of
    each result (None: one result per row, in order) and one array per added column.
    Functions that need much memory for each byte can ask for shorter runs.
    """
    source = df.select(*keep, F.col(text).alias("text"))
    kept = StructType(source.schema.fields[:-1])
    schema = StructType([*kept.fields, *StructType.fromDDL(added).fields])

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        types = arrow.types[len(kept) :]
        for batch in batches:
            for run in text_runs(batch.column(batch.num_columns - 1), run_bytes):
                part = [c.slice(run.first, len(run)) for c in batch.columns[:-1]]
                rows, columns = measure(run, part)
                if rows is not None:
                    part = [c.take(pa.array(rows)) for c in part]
                extra = [c.cast(t) if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*part, *extra], names=arrow.names)

    return source.mapInArrow(measured, schema)
