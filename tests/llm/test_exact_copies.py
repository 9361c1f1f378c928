"""Exact copies against plain grouping, over several batches of one index."""

from __future__ import annotations

import hashlib
import string
import tempfile

import pytest

from stowage.llm import exact_copies
from stowage.llm.exact_copies import DigestIndex, mark_copies

PLAIN = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "doc_id long, text string, digest string, row int, copies int"


def _digest(text: str | None) -> str:
    return hashlib.sha256((text or "").translate(PLAIN).encode()).hexdigest()


@pytest.fixture
def index(spark):
    return DigestIndex(spark, tempfile.mkdtemp(prefix="stowage-test-index-") + "/it's", buckets=4)


@pytest.mark.parametrize("share", [1000, 3])
def test_matches_plain_grouping(spark, index, monkeypatch, share):
    monkeypatch.setattr(exact_copies, "HOT_SHARE", share)
    texts = ["A b", "a B", "É", "é", None, "", " ", "a b", *["Hot É"] * 9, "x" * 50_000, "X" * 50_000, "last"]
    rows = mark_copies(spark.createDataFrame([(i, t, "x", 1, 1) for i, t in enumerate(texts)], SCHEMA), index, "one").collect()
    groups: dict[str, list[int]] = {}
    for i, text in enumerate(texts):
        groups.setdefault(_digest(text), []).append(i)
    expected = {i: (max(g), len(g), i == max(g), d) for d, g in groups.items() for i in g}
    assert len(rows) == len(texts) and {r["doc_id"]: tuple(r)[1:] for r in rows} == expected


def test_later_batches_are_set_against_earlier_ones(spark, index):
    first = spark.createDataFrame([(5, "a"), (7, "b"), (7, "b"), (None, "c")], "doc_id long, text string")
    second = spark.createDataFrame([(1, "A"), (2, "d"), (3, "d")], "doc_id long, text string")
    one = sorted((r["doc_id"] or 0, r["keep_id"], r["kept"]) for r in mark_copies(first, index, "one").collect())
    assert one == [(0, None, True), (5, 5, True), (7, 7, False), (7, 7, True)]
    expected = [(1, 5, 1, False), (2, 3, 2, False), (3, 3, 2, True)]
    # The same batch again, as after a failure, changes nothing.
    for _ in range(2):
        assert sorted(tuple(r)[:4] for r in mark_copies(second, index, "two").collect()) == expected
    assert index.table().count() == 4
    assert mark_copies(second.limit(0), index, "three").count() == 0


def test_the_index_is_bucketed_and_sorted(spark, index):
    assert index.table().count() == 0
    described = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED {index.name}").collect()}
    assert described["Num Buckets"] == "4" and "digest" in described["Sort Columns"]
