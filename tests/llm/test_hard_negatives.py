"""Hard negatives against plain Python sorting, and Strassen products against ordinary ones."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stowage.llm import hard_negatives
from stowage.llm.strassen import multiply

SCHEMA = "vec_id long, embedding array<float>, label int, rank int"


@pytest.mark.parametrize("shape", [(70, 64, 131), (33, 97, 65), (1, 5, 9), (40, 0, 40), (0, 3, 2)])
@pytest.mark.parametrize("top", [100, 1 << 28])
def test_products_are_exact(shape, top):
    rng = np.random.default_rng(1)
    a, b = rng.integers(-top, top, shape[:2]), rng.integers(-top, top, shape[1:])
    assert (multiply(a, b) == a @ b).all()


def mine_plainly(rows, anchors):
    known = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label, _ in rows if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for a in anchors & set(known):
        scores = {i: sum(x * y for x, y in zip(v, known[a][1])) for i, (_, v) in known.items() if i != a}
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in ranked if known[i][0] == known[a][0]][:5]:
            near = [i for i in ranked if known[i][0] != known[a][0] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            found |= {(a, p, r, i, scores[p], scores[i]) for r, i in enumerate(near[:10], 1)}
    return found


@pytest.mark.parametrize("tile", [1024, 40])
def test_matches_plain_mining(spark, monkeypatch, tile):
    """Coarse vectors make many equal scores; some rows are odd or there twice."""
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", tile)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 9)
    rng = random.Random(2)
    rows = [(i, [rng.randint(-2, 4) / 4 for _ in range(6)], rng.randint(0, 2), 0) for i in range(300)]
    rows += [(300, None, 1, 0), (301, [0.5] * 6, None, 0), (302, [0.5, None] * 3, 1, 0), (303, [float("nan")] * 6, 1, 0), (310, [float("inf")] * 6, 1, 0), (320, [0.5, 0.25], 1, 0), (330, [], 2, 0)]
    table = spark.createDataFrame(rows + rows[:60], SCHEMA).repartition(4)
    got = [tuple(r) for r in hard_negatives.mine(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == mine_plainly(rows, set(range(0, 400, 10)))


def test_no_anchors(spark):
    table = spark.createDataFrame([(1, [1.0], 1, 0)], SCHEMA)
    assert hard_negatives.mine(table, F.col("vec_id") == 5).count() == 0
    assert hard_negatives.mine(table.limit(0), F.col("vec_id") == 1).count() == 0
    assert hard_negatives.mine(table, F.col("vec_id") == 1).count() == 0
