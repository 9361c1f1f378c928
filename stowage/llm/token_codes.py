"""Token ids in directly addressable codes.

An id is split into bytes, lowest first.  Level k holds the k-th byte of every id
that has one, and a bit per entry says whether the id goes on in the next level.
The number of set bits before each block of 512 is kept as well, so the place of
an id in every level follows from a count of at most 512 bits: any token can be
read without decoding those before it.

A segment holds the ids of consecutive documents as one binary value::

    "DAC1" | ids (u64) | levels (u8) | per level: entries (u64), bytes, bits, block counts (u64 each)

Segments are stored as rows of a Parquet table in ascending document order, which
lets Spark write them atomically and read them from any storage.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from stowage.llm.arrow_text import RUN_BYTES, text_runs
from stowage.llm.token_ids import encoder, read_tokenizer
from stowage.operators.keys import assign_dense_key
from stowage.operators.materialize import new_scratch_path

_MAGIC = b"DAC1"
_BLOCK = 512


def pack(ids: np.ndarray) -> bytes:
    """Encode unsigned 32-bit ids as a segment."""
    rest, levels = ids.astype(np.uint32), []
    while not levels or len(rest):
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        counts = np.add.reduceat(more, np.arange(0, len(more), _BLOCK), dtype=np.uint64) if len(more) else np.zeros(0, np.uint64)
        before = np.cumsum(counts, dtype=np.uint64) - counts
        levels.append(struct.pack("<Q", len(rest)) + rest.astype(np.uint8).tobytes() + bits.tobytes() + before.tobytes())
        rest = rest[more] >> np.uint32(8)
    return _MAGIC + struct.pack("<QB", len(ids), len(levels)) + b"".join(levels)


class Segment:
    """Reads a packed segment without copying it."""

    def __init__(self, data: bytes):
        if data[:4] != _MAGIC:
            raise ValueError("not a token segment")
        self.size, levels = struct.unpack_from("<QB", data, 4)
        self._levels, at = [], 13
        for _ in range(levels):
            (n,) = struct.unpack_from("<Q", data, at)
            codes = np.frombuffer(data, np.uint8, n, at + 8)
            bits = np.frombuffer(data, np.uint8, -(-n // 8), at + 8 + n)
            at += 8 + n + len(bits)
            before = np.frombuffer(data, "<u8", -(-n // _BLOCK), at)
            at += 8 * len(before)
            self._levels.append((codes, bits, before))

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, at: int) -> int:
        """The id at a position, found by one count of bits per level."""
        if not 0 <= at < self.size:
            raise IndexError(at)
        value = 0
        for k, (codes, bits, before) in enumerate(self._levels):
            value |= int(codes[at]) << (8 * k)
            if not bits[at >> 3] >> (at & 7) & 1:
                break
            block = at // _BLOCK
            inside = np.unpackbits(bits[block * _BLOCK // 8 : (at >> 3) + 1], bitorder="little")
            at = int(before[block]) + int(inside[: at - block * _BLOCK].sum())
        return value

    def ids(self) -> np.ndarray:
        """All ids in order."""
        values = np.zeros(0, np.uint32)
        for codes, bits, _ in reversed(self._levels):
            more = np.unpackbits(bits, count=len(codes), bitorder="little").view(bool)
            level = codes.astype(np.uint32)
            level[more] |= values << np.uint32(8)
            values = level
        return values


def write_segments(docs: DataFrame, path: str, end: int, doc_id: str = "doc_id", text: str = "text", tokenizer: str | None = None) -> None:
    """Encode every text, add the ``end`` id to each, and store all ids in ascending ``doc_id`` order.

    A null text counts as empty and gives the end id alone; null ids come first and
    rows that share an id stay separate documents.  An empty table gives a table
    without segments.
    """
    content = read_tokenizer(tokenizer)
    id_type = docs.schema[doc_id].dataType.simpleString()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in text_runs(batch.column(1), RUN_BYTES):
                part = slice(run.first, run.first + len(run))
                texts = [t or "" for t in batch.column(1)[part].to_pylist()]
                ids, sizes = encoder(content).ids(texts, end)
                names, counts = (pa.ListArray.from_arrays([0, len(run)], x) for x in (batch.column(0)[part], pa.array(sizes)))
                yield pa.RecordBatch.from_arrays([names, counts, pa.array([len(ids)]), pa.array([pack(ids)])], names=["docs", "sizes", "n_ids", "segment"])

    ordered = docs.select(F.col(doc_id), F.col(text)).repartitionByRange(doc_id).sortWithinPartitions(doc_id)
    segments = ordered.mapInArrow(packed, f"docs array<{id_type}>, sizes array<long>, n_ids long, segment binary")
    segments.withColumn("number", F.monotonically_increasing_id()).write.parquet(path)


def read_documents(spark: SparkSession, path: str, doc_id: str = "doc_id") -> DataFrame:
    """Each stored document's place among all ids, its number of ids and their CRC-32, read from the segments."""
    segments = spark.read.parquet(path)
    starts = assign_dense_key(segments.select("number", "n_ids"), ["number"], "first", start=-1, weight="n_ids", label="segments").df
    id_type = segments.schema["docs"].dataType.elementType.simpleString()
    schema = f"number long, {doc_id} {id_type}, shift long, n_tokens long, ids_crc32 long"
    arrow = to_arrow_schema(spark.createDataFrame([], schema).schema)

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                number, docs, sizes, data = (batch.column(k)[i] for k in range(4))
                ids = Segment(data.as_buffer().to_pybytes()).ids().astype("<u4")
                counts = sizes.values.to_numpy()
                stops = np.cumsum(counts)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(stops - counts, stops, strict=True)]
                columns = [np.full(len(counts), number.as_py()), docs.values, stops - counts, counts, sums]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) if not isinstance(c, pa.Array) else c for c, t in zip(columns, arrow.types, strict=True)], names=arrow.names)

    found = segments.select("number", "docs", "sizes", "segment").mapInArrow(unpacked, schema)
    return found.join(starts.select("number", "first"), "number").select(doc_id, (F.col("first") + F.col("shift")).alias("start"), "n_tokens", "ids_crc32")


def stored_documents(docs: DataFrame, end: int, doc_id: str = "doc_id", text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Write the documents' token ids to a new folder of the shared scratch area and describe what reading them gives."""
    path = new_scratch_path(docs.sparkSession, "tokens")
    write_segments(docs, path, end, doc_id, text, tokenizer)
    return read_documents(docs.sparkSession, path, doc_id)
