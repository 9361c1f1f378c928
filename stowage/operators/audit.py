"""Constraint audits that return offending rows or counts, one shape per rule.

Parquet tables enforce none of NOT NULL, primary keys, unique columns, foreign
keys, text widths or decimal ranges, so each rule is a Spark job over the
built table: one aggregate per table for NULLs and widths, a grouped count
per key, and a left-anti join per foreign key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.functions.casts import double_text, money_out_of_range
from stowage.functions.text import width
from stowage.operators import intervals

DECIMAL_RULE = "decimal(10,2)"


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """(table_name, column_name, nulls) for each column, zero counts included; NaN counts as NULL."""
    aggs = []
    for c in columns:
        isnull = F.col(c).isNull()
        if dict(df.dtypes)[c] in ("double", "float"):
            isnull = isnull | F.isnan(c)
        aggs.append(F.count_if(isnull).alias(c))
    wide = df.agg(*aggs)
    stacked = F.stack(F.lit(len(columns)), *[x for c in columns for x in (F.lit(c), F.col(c))])
    return wide.select(F.lit(table).alias("table_name"), stacked.alias("column_name", "nulls"))


def duplicate_values(df: DataFrame, table: str, rule: str, columns: list[str]) -> DataFrame:
    """One row per non-NULL key value occurring more than once (pairs joined by ',')."""
    keyed = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns]))
    value = F.concat_ws(",", *[F.col(c).cast("string") for c in columns])
    return (
        keyed.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(rule).alias("rule"),
            F.lit(",".join(columns)).alias("column_name"),
            value.alias("value"),
            "occurrences",
        )
    )


def suspect_keys(df: DataFrame, key: str, blocks: DataFrame, span: int = 1 << 20) -> DataFrame:
    """The rows whose key may occur twice, given that each row took its key from a block of its own.

    Keys inside a block differ, so only blocks that overlap can repeat one.  Blocks are
    compared within spans of keys; where none overlaps, the table itself isn't read.
    """
    first, last = F.floor(F.col("start") / span), F.floor((F.col("stop") - 1) / span)
    cut = blocks.withColumn("span", F.explode(F.sequence(first, last))).select(
        "span", F.greatest("start", F.col("span") * span).alias("start"), F.least("stop", (F.col("span") + 1) * span).alias("stop")
    )
    shared = intervals.overlapping(cut, ["span"], "start", "stop").select("span")
    if shared.isEmpty():
        return df.where(F.lit(False))
    return df.join(shared, F.floor(F.col(key) / span) == F.col("span"), "left_semi")


def orphans(child: DataFrame, table: str, column: str, child_key: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL foreign key matches no parent key."""
    parents = parent.select(F.col(parent_column).alias(column))
    return (
        child.where(F.col(column).isNotNull())
        .select(child_key, column)
        .join(parents, column, "left_anti")
        .select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(child_key).cast("bigint").alias("child_key"),
            F.col(column).cast("bigint").alias("value"),
        )
    )


def width_violations(df: DataFrame, table: str, column: str, key: str, max_length: int) -> DataFrame:
    """Text values longer than ``max_length`` characters once trailing spaces are dropped."""
    return df.where(width(column) > max_length).select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col(key).cast("bigint").alias("row_key"),
        F.col(column).cast("string").alias("value"),
        F.lit(str(max_length)).alias("max_allowed"),
    )


def decimal_violations(df: DataFrame, table: str, column: str, key: str, source: str) -> DataFrame:
    """Rows whose source double does not fit DECIMAL(10,2) after rounding half away from zero."""
    return df.where(money_out_of_range(source)).select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col(key).cast("bigint").alias("row_key"),
        double_text(source).alias("value"),
        F.lit(DECIMAL_RULE).alias("max_allowed"),
    )


def count_rows(df: DataFrame, table: str, rule: str, column: str) -> DataFrame:
    """A one-row (table_name, rule, column_name, violations) count of ``df``; zero when empty."""
    return df.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"), "violations"
    )
