"""Near-duplicate documents by one-permutation MinHash.

A document is the set of its five-word shingles.  One pass over the set fills a
signature of 256 bins: each bin keeps its smallest hash, and an empty bin borrows
from the filled bin that comes first in an order of its own (optimal
densification), so that short texts are compared as reliably as long ones.  The
signature is cut into bands; documents that agree on a whole band share a bucket.
Bands are as wide as the wanted similarity allows: two documents that just reach it
miss all buckets with a probability below 0.0001.  That takes 32 bands of 8 bins at
0.85 and 42 bands of 6 at 0.80.

Equal sets are joined first and only one document of each goes on.  In a bucket,
all members are compared with one centre: the member that meets most others over
all buckets.  That bounds the pairs by the number of documents.  Pairs are
confirmed on the full sets.  Buckets whose members are then still apart are
compared in blocks, so that no link depends on the choice of the centre.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.llm.arrow_text import TextRun, map_text, mix
from stowage.llm.components import connected_components
from stowage.operators.materialize import materialize

SHINGLE_WORDS = 5
BINS = 256
MISSED = 0.0001
BROADCAST_IDS = 1_000_000

_rng = np.random.default_rng(11)
_ODD = _rng.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_BAND_ODD = _rng.integers(1, 1 << 63, BINS, dtype=np.uint64) | np.uint64(1)
_BORROW = np.stack([_rng.permutation(BINS) for _ in range(BINS)]).astype(np.uint8)


def _shingles(run: TextRun) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each row.  Fewer than five words make one shingle, no word makes none."""
    run = run.lowered()
    starts, ends, rows = run.words
    word = run.hashes(starts, ends)
    full = np.zeros(0, np.uint64)
    if len(word) >= SHINGLE_WORDS:
        last = len(word) - SHINGLE_WORDS + 1
        full = mix(sum(word[k : last + k] * _ODD[k] for k in range(SHINGLE_WORDS)))
    sets = []
    for a, b in zip(rows[:-1], rows[1:], strict=True):
        if b - a >= SHINGLE_WORDS:
            sets.append(np.unique(full[a : b - SHINGLE_WORDS + 1]))
        else:
            few = (word[a:b] * _ODD[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            sets.append(mix(np.array([few])) if b > a else full[:0])
    return sets


def _signature(values: np.ndarray) -> np.ndarray:
    bins = (values >> np.uint64(56)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    filled = bins[first]
    signature = np.zeros(BINS, np.uint64)
    signature[filled] = values[first]
    if len(filled) < BINS:
        empty = np.ones(BINS, bool)
        empty[filled] = False
        empty = np.flatnonzero(empty)
        signature[empty] = values[first][_BORROW[np.ix_(empty, filled)].argmin(1)]
    return signature


def _as_lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(rows) + 1, np.int32)
    np.cumsum([len(r) for r in rows], out=offsets[1:])
    values = np.concatenate([*rows, np.zeros(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def band_width(percent: int) -> int:
    """The most bins a band may have so that pairs at the given similarity hardly ever miss all buckets."""
    return max((w for w in range(1, BINS + 1) if (1 - (percent / 100) ** w) ** (BINS // w) < MISSED), default=1)


def _fingerprints(percent: int):
    width = band_width(percent)
    count = BINS // width

    def fingerprint(run: TextRun, _kept: list) -> tuple[None, list]:
        sets = _shingles(run)
        signatures = np.stack([_signature(s) if len(s) else np.zeros(BINS, np.uint64) for s in sets])
        cut = signatures[:, : count * width].reshape(len(sets), count, width) * _BAND_ODD[:width]
        bands = mix(cut.sum(2, dtype=np.uint64) + np.arange(count, dtype=np.uint64))
        sums = np.array([[s.sum(dtype=np.uint64), mix(s + np.uint64(1)).sum(dtype=np.uint64)] for s in sets], np.uint64).view(np.int64)
        return None, [np.array([len(s) for s in sets]), sums[:, 0], sums[:, 1], _as_lists(list(bands)), pa.array([s.tobytes() for s in signatures.astype(np.uint8)])]

    return fingerprint


def _similar(size_a, size_b, shared, percent: int):
    """Whether 100 times the intersection reaches the given percent of the union."""
    return 100 * shared >= percent * (size_a + size_b - shared)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``(a, b)`` pairs whose full shingle sets are similar."""
    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"))
    two = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(one, "a").join(two, "b").where(_similar(F.size("set_a"), F.size("set_b"), shared, percent)).select("a", "b")


def _comparable(percent: int):
    """Sets of too different sizes can't reach the similarity."""
    return 100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")


def _centre_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Each bucket member paired with the bucket's centre, the member that shares buckets with most others."""
    central = members.groupBy("id").agg(F.sum("crowd").alias("met"))
    ranked = members.join(central, "id")
    centres = ranked.groupBy("bucket").agg(F.max(F.struct("met", F.col("id").alias("b"), F.col("size").alias("size_b"))).alias("c"))
    pairs = members.select("bucket", F.col("id").alias("a"), F.col("size").alias("size_a")).join(centres.select("bucket", "c.b", "c.size_b"), "bucket")
    return pairs.where((F.col("a") != F.col("b")) & _comparable(percent)).select("a", "b").distinct()


def _linked_blocks(percent: int):
    """Finds links between different components in two blocks of a bucket, on the full shingle sets."""
    # Signatures rule out most pairs: six standard deviations below the agreement expected at the similarity itself.
    p = percent / 100
    least = BINS * p - 6 * (BINS * p * (1 - p)) ** 0.5

    def compare(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        side, ids, groups, sizes = (block[c].to_numpy() for c in ("side", "id", "component", "size"))
        band = block["band"][0].as_py()
        signatures = np.stack([np.frombuffer(x, np.uint8) for x in block["signature"].to_pylist()])
        buckets = np.stack([x.values.to_numpy() for x in block["bands"]])
        sets = [x.values.to_numpy() for x in block["shingles"]]
        groups = groups.copy()
        right = np.flatnonzero(side != 0)
        links = []
        for i in np.flatnonzero(side != 1):
            near = right[(groups[right] != groups[i]) & (100 * np.minimum(sizes[right], sizes[i]) >= percent * np.maximum(sizes[right], sizes[i]))]
            same = signatures[near] == signatures[i]
            # A pair that shares several buckets is compared in the first only.
            first = (buckets[near] == buckets[i]).argmax(1) == band
            agreed = same.sum(1)
            likely = np.flatnonzero(first & (agreed >= least))
            for j in near[likely[np.argsort(-agreed[likely])]]:
                if groups[j] != groups[i]:
                    shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if _similar(sizes[i], sizes[j], shared, percent):
                        links.append((ids[i], ids[j]))
                        groups[groups == groups[j]] = groups[i]
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return compare


def _block_links(members: DataFrame, percent: int, block: int) -> DataFrame:
    """Links between different components of one bucket, compared block by block.

    A bucket of n members is dealt into n / ``block`` blocks and each two blocks
    meet in a task of their own, so that no task holds a whole large bucket.
    """
    blocks = F.ceil(F.col("crowd") / block).cast("int")
    dealt = (
        members.withColumn("own", F.pmod(F.xxhash64("id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("side", F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1))
        .select("bucket", "band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "side", "id", "component", "size", "signature", "bands", "shingles")
    )
    return dealt.groupBy("bucket", "i", "j").applyInArrow(_linked_blocks(percent), "a long, b long")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 85, block: int = 1000) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every document.

    Two documents are linked if the intersection of their sets of five-word
    shingles is at least ``percent`` percent of the union.  Words are runs without
    ASCII white space, A-Z in lower case; a text of one to four words is a single
    shingle.  ``component_id`` is the smallest id that links lead to, and only that
    document is kept.  A null, empty or blank text has no shingles and is linked
    with nothing.  Rows that repeat an id count as one document each, in one
    component; a row with a null id is a component of its own (null) and is kept.
    """
    prints = materialize(
        map_text(docs, text, [F.col(doc_id).alias("id")], "size long, h1 long, h2 long, bands array<long>, signature binary", _fingerprints(percent)),
        "fingerprints",
    )
    known = prints.where("size > 0 and id is not null")
    same = ["size", "h1", "h2"]
    classes = materialize(known.groupBy(*same).agg(F.min("id").alias("first")), "classes")

    # Buckets of the first document of each class; those with one member are dropped early.
    firsts = known.select("id", "size", "bands").join(classes.select(F.col("first").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    spread = firsts.select("id", "size", F.posexplode("bands").alias("band", "bucket"))
    crowds = spread.groupBy("bucket").agg(F.count("*").alias("crowd")).where("crowd > 1")
    members = materialize(spread.join(crowds, "bucket"), "buckets")

    pairs = materialize(_centre_pairs(members, percent), "pairs")
    in_buckets = materialize(members.select("id").distinct(), "candidates")
    if in_buckets.count() <= BROADCAST_IDS:
        in_buckets = F.broadcast(in_buckets)
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(in_buckets, "id", "left_semi").dropDuplicates(["id"])
    sets = materialize(map_text(texts, "text", ["id"], "shingles array<long>", lambda run, _: (None, [_as_lists(_shingles(run))])), "sets")
    links = materialize(_confirmed(pairs, sets, percent), "links")
    groups = connected_components(links)

    # Buckets that still hold several components may hide links that no centre has shown.
    placed = members.join(groups, F.col("id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "id")).drop("node")
    apart = placed.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("bucket")
    rest = placed.where("crowd > 2").join(apart, "bucket")
    rest = rest.join(prints.select("id", "signature", "bands").join(sets, "id").dropDuplicates(["id"]), "id")
    more = materialize(_block_links(rest, percent, block), "links")
    groups = connected_components(links.union(more))

    rooted = classes.join(groups, F.col("first") == F.col("node"), "left").select(*same, F.coalesce("component", "first").alias("component_id"))
    return prints.join(rooted, same, "left").select(
        F.col("id").alias(doc_id),
        F.col("size").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"),
    )


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 85) -> DataFrame:
    """The documents without their near copies, with all columns: the smallest id of each component stays.

    Rows with equal id and text are copies as well, and one of them stays.
    """
    dropped = near_duplicate_groups(docs, doc_id, text, percent).where("not kept").select(F.col(doc_id).alias("dropped_id")).distinct()
    kept = docs.join(dropped, docs[doc_id] == dropped["dropped_id"], "left_anti")
    again = docs.groupBy(doc_id).agg(F.count("*").alias("n")).where("n > 1").select(F.col(doc_id).alias("dropped_id"))
    if again.isEmpty():
        return kept
    # Only rows that share an id are compared by text.
    same = kept[doc_id].eqNullSafe(again["dropped_id"])
    return kept.join(again, same, "left_anti").union(kept.join(again, same, "left_semi").dropDuplicates([doc_id, text]))
