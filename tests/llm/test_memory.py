"""What the text operators hold in a worker's memory."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from stowage.llm import arrow_text, language_model, ranked_search


def peak(work) -> int:
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_hash_sums_are_not_copied():
    data = np.full(200_000, 97, np.uint8)
    arrow_text.powers(len(data))
    run = arrow_text.TextRun(0, data, np.array([0, len(data)]))
    assert peak(lambda: run.sums) < 20 * len(data)


def test_postings_are_read_without_copies():
    n = 100_000
    types = {"ids": np.int64, "lengths": np.int32, "terms": np.uint64, "places": np.int32, "counts": np.int32}
    batch = pa.RecordBatch.from_pydict({c: pa.array([np.arange(n, dtype=t).tobytes()], pa.binary()) for c, t in types.items()})
    found = []
    assert peak(lambda: found.extend(ranked_search._unpacked(iter([batch]), np.array([5, 7], np.uint64)))) < 100_000
    assert found[0][3].tolist() == [5, 7] and found[0][4].tolist() == [5, 7]


def test_running_sums_take_about_a_byte_each():
    counts = np.random.default_rng(3).poisson(1, 50_000)
    counts[[0, 17, 49_999]] = [0, 200, 3]
    sums = language_model._Sums(language_model._unary(counts), len(counts), int(counts.sum()))
    assert (sums[np.arange(len(counts) + 1)] == np.concatenate([[0], np.cumsum(counts)])).all()
    assert sums._whole.nbytes + sums._added.nbytes < 2 * len(counts)
