"""Comparing two versions of a table: equal rows, and what a later version added, changed and removed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when two tables hold exactly the same multiset of rows.

    Both are counted against each other in one grouping, so each is read and shuffled once.
    """
    both = a.withColumn("__more", F.lit(1)).unionAll(b.withColumn("__more", F.lit(-1)))
    return both.groupBy(*a.columns).agg(F.sum("__more").alias("__more")).where(F.col("__more") != 0).isEmpty()


def fingerprint(df: DataFrame) -> tuple:
    """Row count and two sums of row hashes: equal for equal multisets of rows, in whatever order and files."""
    # Hashes skip NULLs, so each column's NULL flag is hashed beside it.
    values = [x for c in df.columns for x in (F.col(c).isNull(), F.col(c))]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)")) for seed in (1, 2)]
    return tuple(df.agg(F.count(F.lit(1)), *sums).first())


def version_changes(old: DataFrame, new: DataFrame, keys: list[str], compared: list[str] | None = None) -> DataFrame:
    """One row: ``rows_first``, ``added``, ``changed``, ``removed`` and ``rows``, matching rows by ``keys``.

    The keys are unique and never NULL.  A row counts as changed when any of the
    ``compared`` columns differs (by default all others); NULL equals NULL.
    """
    compared = compared or [c for c in new.columns if c not in keys]
    was = old.select(*keys, F.struct(*compared).alias("was"))
    now = new.select(*keys, F.struct(*compared).alias("now"))
    before, after = F.col("was").isNotNull(), F.col("now").isNotNull()
    return was.join(now, keys, "full").agg(
        F.count_if(before).alias("rows_first"),
        F.count_if(after & ~before).alias("added"),
        F.count_if(before & after & ~F.col("was").eqNullSafe(F.col("now"))).alias("changed"),
        F.count_if(before & ~after).alias("removed"),
        F.count_if(after).alias("rows"),
    )
