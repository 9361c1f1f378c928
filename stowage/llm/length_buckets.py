"""Training batches with little padding.

A batch is as wide as its longest sequence.  Sequences are therefore sorted into
length buckets whose bounds waste the fewest tokens over the whole corpus: the
lengths are counted, and dynamic programming over that histogram finds the best
bounds.  Batches are then formed inside each bucket up to a budget of tokens,
padding included.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.llm.arrow_text import TextRun, map_text
from stowage.llm.token_ids import encoder, read_tokenizer
from stowage.operators.keys import assign_dense_key
from stowage.operators.materialize import materialize


def best_bounds(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """The upper bounds of at most ``buckets`` buckets that pad the given lengths least, in ascending order.

    ``lengths`` are distinct and ascending.  With ``n`` of them this takes
    ``buckets`` times ``n`` vector steps.
    """
    if not lengths:
        return []
    size = np.array(lengths, np.float64)
    before = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    # cost[j]: tokens with padding of the j shortest lengths; cut[b][j]: where the last of b buckets starts.
    cost = np.concatenate([[0], size * before[1:]])
    cuts = [np.zeros(len(size) + 1, int)]
    for _ in range(min(buckets, len(size)) - 1):
        longer, cut = cost.copy(), np.zeros(len(size) + 1, int)
        for j in range(1, len(size) + 1):
            options = cost[:j] + size[j - 1] * (before[j] - before[:j])
            cut[j] = options.argmin()
            longer[j] = options[cut[j]]
        cost = longer
        cuts.append(cut)
    bounds, j = [], len(size)
    for cut in reversed(cuts):
        if j:
            bounds.append(lengths[j - 1])
            j = cut[j]
    return bounds[::-1]


def packed_batches(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    *,
    longest: int = 4096,
    buckets: int = 16,
    budget: int = 65_536,
    tokenizer: str | None = None,
    end: int = 2,
    with_ids: bool = True,
) -> DataFrame:
    """``(doc_id, piece, first_token, n_tokens, width, batch, place, ids)``: every document's tokens dealt into batches.

    ``ids`` are the piece's token ids, without padding; the column is left out, and
    tokens are only counted, unless ``with_ids`` is set.  A text's tokens and one
    ``end`` token are a sequence; longer ones than ``longest``
    are cut into pieces of that length.  ``width`` is the bucket's bound, to which
    the piece is padded.  Batches are numbered over all buckets and hold at most
    ``budget`` tokens, padding included.  A null text counts as empty and gives the
    end token alone; an empty table gives no rows; repeated rows are dealt like
    any others.
    """
    if budget < longest:
        raise ValueError("a batch must have room for the longest sequence")
    content = read_tokenizer(tokenizer)

    def cut(run: TextRun, _kept: list) -> tuple[np.ndarray, list]:
        data = run.data.tobytes()
        texts = [data[a:b].decode() for a, b in zip(run.bounds[:-1], run.bounds[1:], strict=True)]
        ids, totals = encoder(content).ids(texts, end) if with_ids else (None, encoder(content).lengths(texts) + 1)
        counts = -(-totals // longest)
        rows = np.repeat(np.arange(len(texts)), counts)
        piece = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
        size = np.minimum(totals[rows] - piece * longest, longest)
        found = [piece, piece * longest, size]
        if with_ids:
            found.append(pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(size)]).astype(np.int32), pa.array(ids)))
        return rows, found

    added = "piece int, first_token long, size long" + (", ids array<int>" if with_ids else "")
    stored = map_text(docs, text, [F.col(doc_id).alias("id")], added, cut)
    stored = materialize(stored.withColumn("row", F.monotonically_increasing_id()) if with_ids else stored, "pieces")
    pieces = stored.drop("ids")

    # At most ``longest`` rows: one per length.
    histogram = pieces.groupBy("size").agg(F.count("*").alias("n")).orderBy("size").collect()
    bounds = best_bounds([r["size"] for r in histogram], [r["n"] for r in histogram], buckets)
    if not bounds:
        bounds = [longest]
    filled, counts = 0, dict.fromkeys(bounds, 0)
    for r in histogram:
        counts[next(b for b in bounds if b >= r["size"])] += r["n"]
    table = []
    batches = 0
    for bound in bounds:
        table.append((bound, filled, batches, budget // bound))
        filled += counts[bound]
        batches += -(-counts[bound] // (budget // bound))
    spark = docs.sparkSession
    known = F.broadcast(spark.createDataFrame(table, "width long, filled long, batches long, room long"))

    width = F.element_at(F.filter(F.array(*[F.lit(b).cast("long") for b in bounds]), lambda b: b >= F.col("size")), 1)
    # A random order inside a bucket keeps neighbours of the corpus out of the same batch.
    mixed = pieces.withColumn("width", width).withColumn("mixed", F.xxhash64("id", "piece"))
    dealt = assign_dense_key(mixed, ["width", "mixed", "id", "piece"], "rank", start=-1, label="packed").df
    place = F.col("rank") - F.col("filled")
    placed = dealt.join(known, "width")
    if with_ids:
        # The ids are moved once, to their places, and not along with every step before.
        placed = stored.select("row", "ids").join(placed.hint("shuffle_hash"), "row")
    return placed.select(
        F.col("id").alias(doc_id),
        "piece",
        "first_token",
        F.col("size").alias("n_tokens"),
        "width",
        (F.col("batches") + F.floor(place / F.col("room"))).alias("batch"),
        (place % F.col("room")).cast("int").alias("place"),
        *(["ids"] if with_ids else []),
    )
