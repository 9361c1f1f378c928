"""A two-word language model in Elias-Fano levels.

The model is a trie.  Its first level holds every word of the training texts by
hash, with its exact count and the weight it leaves to single words.  A pointer
from each word leads to its successors in the second level, which holds every pair
with its probability in 256 steps.

Both levels are sorted numbers in Elias-Fano form: the low 32 bits stand in an
array, the high part only as a count per bucket, in unary.  The buckets of the
second level lie within a word's own range of successors and get narrower as that
grows, so a successor is found by looking at one or two entries whatever its
context.  The trie is cut into parts by the hash of the first word; each part is a
file in the shared scratch area that workers map into memory.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stowage.llm.arrow_text import TextRun, map_text, mix
from stowage.operators.materialize import materialize, new_scratch_path

#: Stands for the end of a text, and for what comes before its first word.
END = np.uint64(0x5851F42D4C957F2D)
PART_ROWS = 1_000_000

_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)
_STEPS = 32


def _tokens(run: TextRun) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's words, A-Z in lower case, and its end; with the bounds of the rows."""
    run = run.lowered()
    starts, ends, rows = run.words
    return np.insert(run.hashes(starts, ends), rows[1:], END), rows + np.arange(len(rows))


def _contexts(tokens: np.ndarray, rows: np.ndarray) -> np.ndarray:
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[rows[:-1]] = END
    return before


def _successor(tokens: np.ndarray) -> np.ndarray:
    """32 bits that name a word among the successors of another."""
    return mix(tokens) >> _HALF


def _counted(values: np.ndarray) -> tuple[np.ndarray, list]:
    values, counts = np.unique(values, return_counts=True)
    return np.zeros(len(values), np.int64), [values.view(np.int64), counts]


def _words(run: TextRun, _kept: list) -> tuple[np.ndarray, list]:
    # A worker may still hold the model it scored with last.
    _parts.cache_clear()
    return _counted(_tokens(run)[0])


def _pairs(run: TextRun, _kept: list) -> tuple[np.ndarray, list]:
    tokens, rows = _tokens(run)
    return _counted((_contexts(tokens, rows) & ~_LOW) | _successor(tokens))


def _unary(counts: np.ndarray) -> np.ndarray:
    """Counts as set bits, each followed by a clear one."""
    bits = np.ones(int(counts.sum()) + len(counts), bool)
    bits[np.cumsum(counts + 1) - 1] = False
    return np.packbits(bits)


class _Sums:
    """The running sums of counts in unary, from 0 on: one in 16 whole, the others as what they add to it."""

    def __init__(self, bits: np.ndarray, counts: int, total: int):
        clear = np.flatnonzero(np.unpackbits(bits, count=counts + total) == 0)
        sums = np.concatenate([[0], clear - np.arange(counts)])
        self._whole = sums[::16].astype(np.int64)
        added = sums - np.repeat(self._whole, 16)[: len(sums)]
        # Mostly one byte each, as a bucket holds about one entry.
        self._added = added.astype(np.min_scalar_type(int(added.max())))

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return self._whole[at >> 4] + self._added[at]


def _quantised(share: np.ndarray) -> np.ndarray:
    """A share in steps of 1/32 of a power of ten."""
    return np.clip(np.rint(-np.log10(np.maximum(share, 1e-9)) * _STEPS), 0, 255).astype(np.uint8)


_SHARES = 10.0 ** (-np.arange(256) / _STEPS)


def _pack_part(words: np.ndarray, counts: np.ndarray, pairs: np.ndarray, pair_counts: np.ndarray, part_bits: int, discount: float) -> bytes:
    """One part of the trie from its words and its pairs."""
    order = np.argsort(words)
    words, counts = words[order], counts[order]
    order = np.argsort(pairs)
    pairs, pair_counts = pairs[order], pair_counts[order]

    # Words: the bits after the part's own choose one of about as many buckets as there are words.
    bucket_bits = max(1, int(len(words)).bit_length())
    rest = words << np.uint64(part_bits)
    buckets = (rest >> np.uint64(64 - bucket_bits)).astype(np.int64)
    low = ((rest << np.uint64(bucket_bits)) >> _HALF).astype(np.uint32)
    order = np.lexsort((low, buckets))
    words, counts, buckets, low = words[order], counts[order], buckets[order], low[order]

    # Successors go to the first word with their context's 32 bits.
    heads = words >> _HALF
    owner = np.searchsorted(heads, pairs >> _HALF)
    known = owner < len(words)
    known[known] = heads[owner[known]] == pairs[known] >> _HALF
    owner, name, share = owner[known], (pairs[known] & _LOW), pair_counts[known]
    fanout = np.bincount(owner, minlength=len(words))
    share = np.maximum(share - discount, 0) / np.maximum(counts[owner], share)
    left = np.clip(1 - np.bincount(owner, share, minlength=len(words)), 1e-4, 1)
    pointer = np.cumsum(fanout) - fanout
    place = pointer[owner] + ((name * fanout[owner].astype(np.uint64)) >> _HALF).astype(np.int64)

    arrays = {
        "word_buckets": _unary(np.bincount(buckets, minlength=1 << bucket_bits)),
        "word_low": low,
        "count": counts.astype(np.uint64),
        "left": _quantised(left),
        "pointers": _unary(fanout),
        "pair_buckets": _unary(np.bincount(place, minlength=len(name))),
        "pair_low": name.astype(np.uint32),
        "share": _quantised(share),
    }
    head = {"bucket_bits": bucket_bits, "words": len(words), "pairs": len(name), "arrays": []}
    at, body = 0, []
    for key, array in arrays.items():
        data = array.tobytes() + bytes(-array.nbytes % 8)
        head["arrays"].append([key, array.dtype.str, len(array), at])
        body.append(data)
        at += len(data)
    text = json.dumps(head).encode()
    text += b" " * (-len(text) % 8)
    return len(text).to_bytes(8, "little") + text + b"".join(body)


def _open(path: str) -> pa.Buffer:
    """A file's content, mapped into memory where the storage is mounted."""
    store, place = fs.FileSystem.from_uri(path)
    if isinstance(store, fs.LocalFileSystem):
        return pa.memory_map(place).read_buffer()
    with store.open_input_file(place) as file:
        return file.read_buffer()


class Part:
    """Looks up words and their successors in one part of the trie."""

    def __init__(self, data: pa.Buffer):
        size = int.from_bytes(data[:8].to_pybytes(), "little")
        head = json.loads(data[8 : 8 + size].to_pybytes())
        arrays = {k: np.frombuffer(data, dtype, n, 8 + size + at) for k, dtype, n, at in head["arrays"]}
        self.bucket_bits = head["bucket_bits"]
        self.count, self.left, self.share = arrays["count"], arrays["left"], arrays["share"]
        self._word_low, self._pair_low = arrays["word_low"], arrays["pair_low"]
        self._words = _Sums(arrays["word_buckets"], 1 << self.bucket_bits, head["words"])
        self._pointers = _Sums(arrays["pointers"], head["words"], head["pairs"])
        self._pairs = _Sums(arrays["pair_buckets"], head["pairs"], head["pairs"])

    @staticmethod
    def _search(low: np.ndarray, starts: _Sums, buckets: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Where each wanted low part stands in its bucket; -1 if nowhere."""
        found = np.full(len(wanted), -1, np.int64)
        at, stop = starts[buckets], starts[buckets + 1]
        left = np.flatnonzero(at < stop)
        while len(left):
            hit = low[at[left]] == wanted[left]
            found[left[hit]] = at[left[hit]]
            left = left[~hit]
            at[left] += 1
            left = left[at[left] < stop[left]]
        return found

    def words(self, words: np.ndarray, part_bits: int) -> np.ndarray:
        rest = words << np.uint64(part_bits)
        low = ((rest << np.uint64(self.bucket_bits)) >> _HALF).astype(np.uint32)
        return self._search(self._word_low, self._words, (rest >> np.uint64(64 - self.bucket_bits)).astype(np.int64), low)

    def successors(self, contexts: np.ndarray, names: np.ndarray) -> np.ndarray:
        """The second-level entry of each (context entry, successor name); -1 if there is none."""
        first = self._pointers[contexts]
        fanout = self._pointers[contexts + 1] - first
        place = first + ((names * fanout.astype(np.uint64)) >> _HALF).astype(np.int64)
        found = np.full(len(contexts), -1, np.int64)
        some = fanout > 0
        found[some] = self._search(self._pair_low, self._pairs, place[some], names[some].astype(np.uint32))
        return found


@lru_cache(maxsize=1)
def _parts(paths: tuple[str | None, ...]) -> list[Part | None]:
    return [Part(_open(p)) if p else None for p in paths]


def train(docs: DataFrame, text: str = "text") -> tuple[tuple[str | None, ...], int, int]:
    """Build the trie over all given texts; returns its files, the number of tokens and of different ones."""
    spark = docs.sparkSession
    words = map_text(docs, text, [], "code long, n long", _words).groupBy("code").agg(F.sum("n").alias("n"))
    words = materialize(words, "words")
    size, total = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    seen = Observation()
    pairs = map_text(docs, text, [], "code long, n long", _pairs).groupBy("code").agg(F.sum("n").alias("n"))
    pairs = pairs.observe(seen, F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice"))
    pairs = materialize(pairs, "pairs")
    once, twice = seen.get["once"] or 0, seen.get["twice"] or 0
    # The usual estimate of what a count loses from one half of a corpus to the other.
    discount = once / (once + 2 * twice) if once else 0.5

    part_bits = max(1, ((size + pairs.count()) // PART_ROWS).bit_length())
    folder = new_scratch_path(spark, "language-model")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if len(b)]
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        part, is_pair, code, n = (c.to_numpy() for c in table.columns)
        store, place = fs.FileSystem.from_uri(folder)
        store.create_dir(place, recursive=True)
        for p in np.unique(part):
            own = part == p
            w, q = own & ~is_pair, own & is_pair
            data = _pack_part(code[w].view(np.uint64), n[w], code[q].view(np.uint64), n[q], part_bits, discount)
            # A task that runs twice writes two files, and only the finished one's name is returned.
            name = f"part-{p}-{uuid.uuid4().hex}"
            with store.open_output_stream(f"{place}/{name}") as file:
                file.write(data)
            yield pa.RecordBatch.from_arrays([pa.array([int(p)]), pa.array([name])], names=["part", "name"])

    rows = words.select(F.lit(False).alias("is_pair"), "code", "n").union(pairs.select(F.lit(True), "code", "n"))
    rows = rows.select(F.shiftrightunsigned("code", 64 - part_bits).alias("part"), "is_pair", "code", "n")
    files = {r["part"]: f"{folder}/{r['name']}" for r in rows.repartition(1 << part_bits, "part").mapInArrow(build, "part long, name string").collect()}
    return tuple(files.get(p) for p in range(1 << part_bits)), total, size


def score(docs: DataFrame, keep: list, model: tuple[tuple[str | None, ...], int, int], text: str = "text") -> DataFrame:
    """The kept columns with ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of each text."""
    paths, total, size = model
    part_bits = len(paths).bit_length() - 1

    def scored(run: TextRun, _kept: list) -> tuple[None, list]:
        parts = _parts(paths)
        tokens, rows = _tokens(run)
        entry, count, left = np.full(len(tokens), -1, np.int64), np.zeros(len(tokens)), np.ones(len(tokens))
        part_of = (tokens >> np.uint64(64 - part_bits)).astype(np.uint8 if part_bits <= 8 else np.uint32)
        order = np.argsort(part_of, kind="stable")
        groups = np.split(order, np.searchsorted(part_of[order], np.arange(1, len(parts))))
        for part, own in zip(parts, groups, strict=True):
            if part and len(own):
                found = part.words(tokens[own], part_bits)
                own, found = own[found >= 0], found[found >= 0]
                entry[own], count[own], left[own] = found, part.count[found], _SHARES[part.left[found]]

        # Each token follows the one before it, or the end of a text.
        pair, weight = np.zeros(len(tokens)), np.ones(len(tokens))
        names = _successor(tokens)
        heads = rows[:-1]
        last = rows[1:] - 1
        for part, own in zip(parts, groups, strict=True):
            own = own[entry[own] >= 0]
            if part and len(own):
                # An end is the context of its own text's first token.
                after = own + 1
                ends = np.searchsorted(last, own)
                is_end = last[np.minimum(ends, len(last) - 1)] == own
                after[is_end] = heads[ends[is_end]]
                weight[after] = left[own]
                found = part.successors(entry[own], names[after])
                pair[after[found >= 0]] = _SHARES[part.share[found[found >= 0]]]

        single = (count + 1) / (total + size + 1)
        sums = [np.add.reduceat(x, heads) for x in (np.log10(single), np.log10(weight * single + pair))]
        return None, [np.diff(rows), np.add.reduceat((count > 0).astype(np.int64), heads), *sums]

    return map_text(docs, text, keep, "n_tokens long, n_known long, base_score double, score double", scored)


def held_out_scores(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", folds: int = 7, held: int = 2) -> DataFrame:
    """Every document scored by a model that never saw one fold of them.

    A document is ``held_out`` if the CRC-32 of its id's text, modulo ``folds``, is
    ``held``.  Tokens are the words, A-Z in lower case, and one end per text.
    ``base_score`` adds up the log10 probability of single tokens with one added to
    each count; ``score`` is that of the model.  A null text counts as empty and is
    its end alone; a null id is never held out.
    """
    fold = F.crc32(F.encode(F.col(doc_id).cast("string"), "UTF-8")) % folds
    rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(fold == held, F.lit(False)).alias("held_out"), F.col(text).alias("text"))
    model = train(rows.where("not held_out"))
    scores = score(rows, ["id", "held_out"], model)
    return scores.select(F.col("id").alias(doc_id), "held_out", "n_tokens", "n_known", F.lit(model[1]).cast("long").alias("train_tokens"), "base_score", "score")
