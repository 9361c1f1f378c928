"""Shards of equal row counts that keep linked documents, those with equal texts, together.

Every document starts in the shard of its id's hash.  Then labels spread in rounds: the
documents of a text count where their neighbours are, and those elsewhere move to the
shard with most of them, as far as that shard has room.  Documents of one text that
started in one shard move as one, so a round joins at most one row per text and shard,
however many copies there are.

What the rounds can't settle is planned at the end: texts with more copies than a shard
holds, for which whole shards are kept free, and those that found no room.  Documents
without copies fill the shards up to exactly equal counts.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.operators.keys import assign_dense_key
from stowage.operators.materialize import materialize


def _by_shard(values: list[int]) -> Column:
    """The value of the row's shard, from a list with one entry per shard."""
    return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), F.col("shard") + 1)


def _loads(rows: DataFrame, shards: int) -> list[int]:
    found = {r["shard"]: r["count"] for r in rows.groupBy("shard").count().collect()}
    return [found.get(s, 0) for s in range(shards)]


def plan_groups(sizes: dict[int, int], quotas: list[int]) -> tuple[list[tuple[int, int, int, int]], list[tuple[int, int, list[int]]]]:
    """Where groups of equal texts go, from the number of groups of each size.

    The largest come first, and those of one size are spread evenly over the shards
    with room for them.  The first list has ``(size, first, stop, shard)`` for whole
    groups, numbered from 0 within their size.  The second has ``(size, number,
    copies in each shard)`` for groups larger than any shard's free room; these fill
    the emptiest shards, so that they lie in as few as possible.
    """
    room, whole, split = list(quotas), [], []
    for size in sorted(sizes, reverse=True):
        at, stop = 0, sizes[size]
        while at < stop:
            fitting = sorted((s for s in range(len(room)) if room[s] >= size), key=lambda s: -room[s])
            if not fitting:
                parts, left = [0] * len(room), size
                for s in sorted(range(len(room)), key=lambda s: -room[s]):
                    parts[s] = min(room[s], left)
                    left -= parts[s]
                    room[s] -= parts[s]
                split.append((size, at, parts))
                at += 1
            for i, s in enumerate(fitting):
                n = min(room[s] // size, -(-(stop - at) // (len(fitting) - i)))
                if n:
                    whole.append((size, at, at + n, s))
                    room[s] -= n * size
                    at += n
    return whole, split


def admitted_shares(flows: dict[tuple[int, int], int], quotas: list[int]) -> list[int]:
    """How many in a thousand of those who want to come each shard takes, from the documents wanting to go from one shard to another.

    Those who leave make room, but only as far as their own goals take them, so the
    shares start at all and shrink until every quota holds.
    """
    shares = [1000] * len(quotas)
    while True:
        room = list(quotas)
        wanted = [0] * len(quotas)
        for (shard, goal), n in flows.items():
            if shard == goal:
                room[shard] -= n
            else:
                room[shard] -= n * (1000 - shares[goal]) // 1000
                wanted[goal] += n
        held = [min(old, max(0, 1000 * r // w)) if w else old for old, r, w in zip(shares, room, wanted, strict=True)]
        if held == shares:
            return shares
        shares = held


def spread_labels(rows: DataFrame, same: list[str], quotas: list[int], rounds: int = 8) -> DataFrame:
    """Where the documents of each repeated text go: ``start`` and ``shard`` for its ``n`` documents that started together.

    ``quotas`` is how many such documents each shard takes.  Each round lowers the
    number of links between shards; the rounds end when nothing wants to move or can.
    """
    parts = rows.groupBy(*same, "shard").agg(F.count("*").alias("n"))
    copies = parts.groupBy(*same).agg(F.sum("n").alias("copies")).where("copies > 1")
    parts = materialize(parts.join(copies, same).withColumn("start", F.col("shard")), "parts")
    for turn in range(rounds):
        open_ = _by_shard(quotas) > 0
        neighbours = parts.groupBy(*same, "shard").agg(F.sum("n").alias("near")).where(open_)
        best = neighbours.groupBy(*same).agg(F.max(F.struct("near", (-F.col("shard")).alias("s"))).alias("best"))
        moves = parts.join(best.select(*same, (-F.col("best.s")).alias("goal")), same, "left")
        moves = materialize(moves.withColumn("goal", F.coalesce("goal", "shard")), "moves")
        flows = {(r["shard"], r["goal"]): r["n"] for r in moves.groupBy("shard", "goal").agg(F.sum("n").alias("n")).collect()}
        shares = admitted_shares(flows, quotas)
        if not any(shares[goal] for shard, goal in flows if shard != goal):
            break
        share = F.element_at(F.array(*[F.lit(v) for v in shares]), F.col("goal") + 1)
        admitted = F.pmod(F.xxhash64(*same, F.lit(turn)), F.lit(1000)) < share
        parts = materialize(moves.withColumn("shard", F.when(admitted, F.col("goal")).otherwise(F.col("shard"))).drop("goal"), "parts")
    return parts


def _place_copies(rows: DataFrame, same: list[str], quotas: list[int]) -> DataFrame:
    """The rows with ``linked``, whether their text has copies, and the shard of those that have."""
    sizes = rows.groupBy(*same).agg(F.count("*").alias("copies"))
    # Texts that no shard can hold get the last shards to themselves.
    large = sizes.where(F.col("copies") > quotas[0]).agg(F.sum("copies")).first()[0] or 0
    free = min(len(quotas), -(-large // max(1, quotas[0])))
    parts = spread_labels(rows, same, [*quotas[: len(quotas) - free], *[0] * free])
    found = parts.groupBy(*same).agg(F.first("copies").alias("copies"), F.min("shard").alias("shard"), F.max("shard").alias("last"))
    found = materialize(found.withColumn("settled", (F.col("shard") == F.col("last")) & (F.col("shard") < len(quotas) - free)), "texts")
    settled = found.where("settled")
    taken = {r["shard"]: r["n"] for r in settled.groupBy("shard").agg(F.sum("copies").alias("n")).collect()}
    copies = found.where("not settled").select(*same, "copies")
    quotas = [max(0, q - taken.get(s, 0)) for s, q in enumerate(quotas)]
    groups = assign_dense_key(copies, ["copies", *same], "number", start=-1, label="groups").df
    # One row per different number of copies: these are few, as they add up to the number of rows at most.
    sizes = {r["copies"]: r["count"] for r in groups.groupBy("copies").count().orderBy("copies").collect()}
    first = dict(zip(sizes, accumulate(sizes.values(), initial=0)))
    whole, split = plan_groups(sizes, quotas)
    plan = [(n, first[n] + a, first[n] + b, s, None) for n, a, b, s in whole]
    plan += [(n, first[n] + a, first[n] + a + 1, None, list(accumulate(parts))) for n, a, parts in split]
    plan = rows.sparkSession.createDataFrame(plan, "copies long, first long, stop long, goal int, filled array<long>")
    placed = groups.join(plan, "copies").where("number >= first and number < stop").select(*same, "number", "goal", "filled")
    kept = settled.select(*same, F.lit(-1).cast("long").alias("number"), F.col("shard").alias("goal"), F.lit(None).cast("array<long>").alias("filled"))
    placed = placed.union(kept)
    known = materialize(rows.join(materialize(placed, "plan"), same, "left"), "copies")
    known = known.withColumn("linked", F.col("number").isNotNull()).withColumn("shard", F.coalesce("goal", "shard"))
    if split:
        # At most one group per shard is split: each fills a shard.  Its copies are numbered to be dealt out.
        parted = assign_dense_key(known.where("filled is not null"), ["number", "id"], "turn", start=-1, label="parted").df
        starts, before = [], 0
        for n, at in sorted((n, first[n] + at) for n, at, _ in split):
            starts.append((at, before))
            before += n
        start = F.element_at(F.create_map(*[F.lit(x).cast("long") for pair in starts for x in pair]), F.col("number"))
        turn = F.col("turn") - start
        parted = parted.withColumn("shard", F.size(F.filter("filled", lambda end: end <= turn))).drop("turn")
        known = known.where("filled is null").unionByName(parted)
    return known.drop("number", "goal", "filled")


def assign_shards(docs: DataFrame, shards: int = 40, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every document.

    Row counts of the shards differ by one at most; ``slot`` numbers the rows of a
    shard from 0 without gaps.  ``size`` is the text's UTF-8 bytes plus 16.  The
    copies of a text share a shard; if there are more than any shard has room for,
    they share as few as possible.  A null text counts as empty; rows with equal or null
    ids stay separate rows.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(doc_id).alias("id"),
        (F.octet_length(content) + 16).cast("long").alias("size"),
        F.crc32(F.encode(content, "UTF-8")).alias("text_crc32"),
        F.xxhash64(content).alias("copy_of"),
    )
    rows = materialize(rows.withColumn("shard", F.pmod(F.xxhash64("id", "copy_of"), F.lit(shards)).cast("int")), "documents")
    total = rows.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    placed = _place_copies(rows, ["copy_of", "size"], quotas)

    # Copies come first in a shard, so that what is over its quota are single documents.
    ranked = assign_dense_key(placed.withColumn("single", ~F.col("linked")), ["shard", "single", "copy_of", "id", "text_crc32"], "rank", start=-1, label="ranked").df
    loads = _loads(ranked, shards)
    starts = [0, *accumulate(loads)][:-1]
    over = [max(0, n - q) for n, q in zip(loads, quotas, strict=True)]
    free = [max(0, q - n) for n, q in zip(loads, quotas, strict=True)]
    over_before, free_before = [0, *accumulate(over)][:-1], [0, *accumulate(free)]

    slot = F.col("rank") - _by_shard(starts)
    number = slot - _by_shard(quotas) + _by_shard(over_before)
    moved = ranked.withColumn("slot", slot).withColumn("number", F.when(slot >= _by_shard(quotas), number))
    opened = F.array(*[F.lit(v).cast("long") for v in free_before[1:]])
    goal = F.size(F.filter(opened, lambda filled: filled <= F.col("number")))
    moved = moved.withColumn("shard", F.when(F.col("number").isNotNull(), goal).otherwise(F.col("shard")))
    slot = F.when(F.col("number").isNotNull(), F.col("number") - _by_shard(free_before[:-1]) + _by_shard(loads)).otherwise(F.col("slot"))
    return moved.select(F.col("id").alias(doc_id), "size", "text_crc32", F.col("shard").cast("int").alias("shard"), slot.alias("slot"))
