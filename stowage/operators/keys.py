"""Dense surrogate keys 1..N in a total order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the order, sorted within each
partition and tagged with ``monotonically_increasing_id`` (partition index in
the high bits, position in the low 33 bits).  The tagged rows are written once
(see ``materialize``), the per-partition counts are aggregated into offsets
(one number per partition, carried in the key expression itself, so no join
is needed and the stored table keeps its file statistics), and the key is
``offset + position + 1``.  The result does not depend on how the input was
split, because the order is total.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowage.operators.lookup import null_safe_join
from stowage.operators.materialize import materialize

_POS = "__stowage_pos"
_COPY = "__stowage_copy"
_LOW_BITS = (1 << 33) - 1
_ISSUED = "__stowage_issued"
_BLOCK_ROWS = 1 << 12
_MOST_BLOCKS = 10_000


@dataclass(frozen=True)
class Keyed:
    """A DataFrame with a dense key column and its exact row count.

    Where rows took their keys from blocks, ``blocks`` holds these as ``start`` and ``stop``.
    """

    df: DataFrame
    rows: int
    blocks: DataFrame | None = None


def _order_cols(order_by) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def assign_dense_key(
    df: DataFrame,
    order_by: list[str | Column],
    key: str,
    *,
    start: int = 0,
    dedup_on: list[str] | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    weight: str | None = None,
    label: str = "keyed",
) -> Keyed:
    """Add ``key`` = start + rank of each row in ``order_by`` (1-based, no gaps).

    ``order_by`` must be a total order (unique per row), ascending with NULLs
    first, as Spark sorts.  With ``dedup_on`` the rows are first reduced to one per
    value of those columns; the order must start with them so that the
    deduplication reuses the range partitioning instead of shuffling again.
    ``prepare`` is a row-wise, order-keeping projection applied after the
    shuffle, so per-row work runs spread over the range partitions and is
    stored once with the keyed rows.

    With ``weight`` (a non-negative integer column) each row owns a block of
    that many consecutive keys and ``key`` is the first key of its block;
    ``rows`` is then the total weight.  The within-partition running total is a
    window over one range partition at a time, never over the whole table.
    """
    order = _order_cols(order_by)
    ranged = df.repartitionByRange(*order)
    if dedup_on:
        # Copies lie together once sorted; counting them is faster than grouping all columns by the key.
        copies = Window.partitionBy(*dedup_on).orderBy(*dedup_on)
        ranged = ranged.withColumn(_COPY, F.row_number().over(copies)).where(F.col(_COPY) == 1).drop(_COPY)
    ranged = ranged.sortWithinPartitions(*order)
    if prepare is not None:
        ranged = prepare(ranged)
    tagged = ranged.withColumn(_POS, F.monotonically_increasing_id())
    stored = materialize(tagged, label)

    size = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    counts = stored.groupBy(F.shiftright(F.col(_POS), 33).alias("part")).agg(F.sum(size).alias("n")).collect()
    sizes = {int(r["part"]): int(r["n"] or 0) for r in counts}
    # Offset of each partition = rows (or weight) of all partitions before it; one entry per partition.
    bases, running = [], 0
    for part in range(max(sizes, default=-1) + 1):
        bases.append(running)
        running += sizes.get(part, 0)

    part = F.shiftright(F.col(_POS), 33)
    base = F.element_at(F.lit(bases).cast("array<bigint>"), (part + 1).cast("int")) if bases else F.lit(0).cast("bigint")
    if weight:
        before = Window.partitionBy(part).orderBy(_POS).rowsBetween(Window.unboundedPreceding, -1)
        local = F.coalesce(F.sum(size).over(before), F.lit(0))
    else:
        local = F.col(_POS).bitwiseAND(F.lit(_LOW_BITS))
    keyed = stored.withColumn(key, base + local + F.lit(start + 1)).drop(_POS)
    return Keyed(keyed, running)


def number_where(df: DataFrame, position: str, keys: dict[str, Column], counted: DataFrame | None = None) -> DataFrame:
    """Add one key per condition: 1..N over the rows where it holds, in ``position`` order, NULL elsewhere.

    ``position`` is a dense key the rows already have; rows may be missing from
    it.  It cuts them into blocks of even size, so all keys come from one
    shuffle by block: each is its block's offset plus a running count inside the
    block.  At most 10,000 blocks of offsets reach the driver.

    The rows are counted before they are numbered.  Where ``df`` takes long to compute,
    ``counted`` may hold the same rows as they were before, with the columns of the conditions.
    """
    counted = df if counted is None else counted
    last = counted.agg(F.max(position)).first()[0] or 0
    size = max(_BLOCK_ROWS, -(-last // _MOST_BLOCKS))
    block = F.floor(F.col(position) / size).cast("int")
    found = counted.groupBy(block.alias("block")).agg(*[F.count_if(held).alias(key) for key, held in keys.items()]).collect()
    totals = {r["block"]: r for r in found}
    running = Window.partitionBy(block).orderBy(position).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = {}
    for key, held in keys.items():
        bases = [0]
        for b in range(last // size):
            bases.append(bases[-1] + (totals[b][key] if b in totals else 0))
        base = F.element_at(F.lit(bases).cast("array<bigint>"), block + 1)
        numbered[key] = F.when(held, base + F.count_if(held).over(running))
    return df.withColumns(numbered)


def extend_key(df: DataFrame, natural: list[str], order_by: list[str | Column], key: str, issued: DataFrame, **options) -> Keyed:
    """Keep the keys issued before; number all other rows on from the highest, in ``order_by`` order.

    ``issued`` holds one row per natural key (NULL equal to NULL) with its ``key``.
    The ``options`` are those of ``assign_dense_key``; ``prepare`` has to keep columns it doesn't know.
    """
    last = issued.agg(F.max(key)).first()[0] or 0
    rows = null_safe_join(df, issued.select(*natural, F.col(key).alias(_ISSUED)), natural)
    # New rows sort first, so that their ranks start at 1.
    ranked = assign_dense_key(rows, [F.col(_ISSUED).isNotNull(), *_order_cols(order_by)], key, start=last, **options)
    return Keyed(ranked.df.withColumn(key, F.coalesce(_ISSUED, key)).drop(_ISSUED), ranked.rows)


def extend_where(df: DataFrame, natural: str, position: str, keys: dict[str, Column], issued: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """``number_where``, but rows whose ``natural`` key is in ``issued`` keep its keys and the rest are numbered on."""
    last = issued.agg(*[F.max(key).alias(key) for key in keys]).first()
    old = {key: f"{_ISSUED}_{key}" for key in keys}
    before = issued.select(natural, *[F.col(key).alias(name) for key, name in old.items()])
    rows, counted = (x if x is None else x.join(before, natural, "left") for x in (df, counted))
    numbered = number_where(rows, position, {key: held & F.col(old[key]).isNull() for key, held in keys.items()}, counted)
    return numbered.withColumns({key: F.coalesce(old[key], F.col(key) + (last[key] or 0)) for key in keys}).drop(*old.values())
