"""Best-first search against scoring every document."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

import pytest

from stowage.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def score_all(docs: list[tuple[int, str | None]], queries: list[tuple[int, str | None]], size: int = 10) -> set[tuple]:
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    found = set()
    for item, text in queries:
        scored = []
        for i, c in counts:
            m = 10 + 90 * c.total() * n_docs // max(1, n_terms)
            shared = [t for t in set(terms(text)) if c[t]]
            score = sum(floor(1000 * log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in shared)
            scored.append((-score, i))
        found |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:size], 1) if s}
    return found


@pytest.fixture(scope="module")
def corpus():
    """Random texts with few different words, so that many scores are equal, and groups of copies."""
    rng = random.Random(11)
    words = [f"w{i}" for i in range(60)] + ["É", "straße", "中文", "x_y", "don't"]
    docs = [(i * 7 % 1000, " ".join(rng.choices(words, [1 / (k + 1) for k in range(len(words))], k=rng.randint(0, 40)))) for i in range(400)]
    docs += [(2000 + i, "W1 w2, W3; w40") for i in range(30)] + [(3000, None), (3001, ""), (3002, " .,- ")]
    queries = [(i, " ".join(rng.choices(words, k=rng.randint(1, 25)))) for i in range(40)] + [(90, "w1 w2 w3 w40"), (91, "unseen"), (92, None), (93, "..")]
    return docs, queries


@pytest.mark.parametrize("postings", [400_000, 50])
def test_matches_scoring_every_document(spark, corpus, monkeypatch, postings):
    docs, queries = corpus
    monkeypatch.setattr(ranked_search, "_MOST_POSTINGS", postings)
    monkeypatch.setattr(ranked_search, "_WIDTH", 200)
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(5)
    found = ranked_search.rank_documents(ranked_search.build_index(table), spark.createDataFrame(queries, "item_id long, text string"), block_items=30)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == score_all(docs, queries)


def test_nothing_to_find(spark):
    schema = "doc_id long, text string"
    docs, none = spark.createDataFrame([(1, "a b"), (None, "a")], schema), spark.createDataFrame([], schema)
    index = ranked_search.build_index(docs)
    assert ranked_search.rank_documents(index, none, item_id="doc_id").count() == 0
    assert ranked_search.rank_documents(ranked_search.build_index(none), docs, item_id="doc_id").count() == 0
    # Equal queries are answered each; the document without an id is never returned.
    again = docs.where("doc_id = 1").union(docs.where("doc_id = 1"))
    assert [r["doc_id"] for r in ranked_search.rank_documents(index, again, item_id="doc_id").collect()] == [1, 1]
