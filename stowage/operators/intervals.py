"""Date ranges per key: overlaps, merged ranges and running counts, by sweeps instead of pairings.

A range holds its start and everything up to, not including, its end; a NULL end
means that it goes on.  Each function sorts the ranges of a key once and never
joins them with each other, so a key with many ranges costs no more than its sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def runs(start: str, end: str) -> Column:
    """True when the range holds any instant."""
    return F.col(start).isNotNull() & (F.col(end).isNull() | (F.col(end) > F.col(start)))


def _before(key: list[str], start: str, end: str) -> tuple[Column, Column]:
    """The latest end of the key's ranges that sort before a row, and whether one of them has no end."""
    earlier = Window.partitionBy(*key).orderBy(start, end).rowsBetween(Window.unboundedPreceding, -1)
    return F.max(end).over(earlier), F.coalesce(F.bool_or(F.col(end).isNull()).over(earlier), F.lit(False))


def overlapping(df: DataFrame, key: list[str], start: str, end: str) -> DataFrame:
    """Per key with overlapping ranges: ``overlapping``, how many ranges overlap another, and ``first_overlap``.

    ``first_overlap`` is the earliest instant that two ranges hold.  Ranges that only
    touch don't overlap, and empty ranges overlap nothing.
    """
    latest, endless = _before(key, start, end)
    upcoming = F.lead(start).over(Window.partitionBy(*key).orderBy(start, end))
    swept = df.where(runs(start, end)).select(*key, start, end, latest.alias("latest"), endless.alias("endless"), upcoming.alias("upcoming"))
    earlier = F.coalesce(F.col("endless") | (F.col("latest") > F.col(start)), F.lit(False))
    later = F.coalesce(F.col("upcoming") < F.col(end), F.col("upcoming").isNotNull())
    found = swept.groupBy(*key).agg(
        F.count_if(earlier | later).alias("overlapping"), F.min(F.when(earlier, F.col(start))).alias("first_overlap")
    )
    return found.where(F.col("overlapping") > 0)


def merged(df: DataFrame, key: list[str], start: str, end: str) -> DataFrame:
    """The fewest ranges per key that hold the same instants: overlapping and touching ones become one."""
    latest, endless = _before(key, start, end)
    swept = df.where(runs(start, end)).select(*key, start, end, latest.alias("latest"), endless.alias("endless"))
    opens = ~F.col("endless") & (F.col("latest").isNull() | (F.col("latest") < F.col(start)))
    order = Window.partitionBy(*key).orderBy(start, end).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        swept.withColumn("island", F.count_if(opens).over(order))
        .groupBy(*key, "island")
        .agg(F.min(start).alias(start), F.when(~F.bool_or(F.col(end).isNull()), F.max(end)).alias(end))
        .drop("island")
    )


def count_per_step(df: DataFrame, group: list[str], start: str, end: str, step: str, count: str) -> DataFrame:
    """How many ranges of each group hold each whole number ``step``; steps that none holds are left out.

    ``start`` and ``end`` are whole numbers and ``end`` is never NULL.  Only the
    changes at starts and ends are sorted, however long the ranges are.
    """
    ends = F.explode(F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("change")), F.struct(F.col(end).alias("at"), F.lit(-1).alias("change"))))
    changes = df.where(runs(start, end)).select(*group, ends.alias("e")).groupBy(*group, "e.at").agg(F.sum("e.change").alias("change"))
    order = Window.partitionBy(*group).orderBy("at")
    level = F.sum("change").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    levels = changes.select(*group, "at", level.alias(count), F.lead("at").over(order).alias("until"))
    return levels.where(F.col(count) > 0).select(*group, F.explode(F.sequence("at", F.col("until") - 1)).alias(step), count)
