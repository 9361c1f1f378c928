"""Column profiles: NULLs, distinct values, text lengths, inferred types.

Exact distinct counts unpivot the table to (column, value) and aggregate
twice, so each repeated value is combined map-side before any shuffle; no
per-column DISTINCT expansion of the whole row is needed.  Approximate
counts use HyperLogLog++ in a single aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.functions.casts import PLAIN_DECIMAL, PLAIN_INTEGER, strict_bigint, strict_double


def _stack(columns: list[tuple[str, Column]], names: tuple[str, ...]) -> Column:
    flat = []
    for name, value in columns:
        flat.extend([F.lit(name), value])
    return F.stack(F.lit(len(columns)), *flat).alias(*names)


def _every_column(profile: DataFrame, columns: list[str]) -> DataFrame:
    """The profile with a row for each column, also if the table is empty."""
    names = profile.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(profile, "column_name", "left")


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """Per column: rows, nulls, exact distinct non-NULL values, min and max text length (strings only)."""
    types = dict(df.dtypes)
    cells = df.select(
        _stack([(c, F.col(c).cast("string")) for c in df.columns], ("column_name", "value"))
    )
    per_value = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    prof = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.min(F.length("value")).alias("min_length"),
        F.max(F.length("value")).alias("max_length"),
    )
    is_text = F.col("column_name").isin([c for c in df.columns if types[c] == "string"])
    return _every_column(prof, df.columns).select(
        F.lit(table).alias("table_name"),
        "column_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows", "nulls", "distinct_values")],
        F.when(is_text, F.col("min_length")).cast("int").alias("min_length"),
        F.when(is_text, F.col("max_length")).cast("int").alias("max_length"),
    )


def approx_column_profile(df: DataFrame, table: str, rsd: float = 0.01) -> DataFrame:
    """Per column: exact rows and nulls, approximate distinct non-NULL values (HyperLogLog++).

    The table is unpivoted to (column, value) so each column's group carries a
    single sketch; with 1% relative standard error the estimate stays well
    inside 5% of the exact count.
    """
    cells = df.select(_stack([(c, F.col(c).cast("string")) for c in df.columns], ("column_name", "value")))
    prof = cells.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.approx_count_distinct("value", rsd).alias("approx_distinct"),
    )
    return _every_column(prof, df.columns).select(
        F.lit(table).alias("table_name"),
        "column_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows", "nulls")],
        F.coalesce("approx_distinct", F.lit(0)).cast("double").alias("approx_distinct"),
    )


def width_profile(df: DataFrame, table: str) -> DataFrame:
    """Per STRING column: longest value in characters and non-NULL count."""
    text = [c for c, t in df.dtypes if t == "string"]
    aggs = []
    for i, c in enumerate(text):
        aggs += [F.max(F.length(c)).alias(f"m{i}"), F.count(c).alias(f"c{i}")]
    wide = df.agg(*aggs)
    stacked = F.stack(
        F.lit(len(text)), *[x for i, c in enumerate(text) for x in (F.lit(c), F.col(f"m{i}"), F.col(f"c{i}"))]
    ).alias("column_name", "max_length", "non_null")
    return wide.select(F.lit(table).alias("table_name"), stacked).select(
        "table_name", "column_name", F.col("max_length").cast("int"), F.col("non_null").cast("bigint")
    )


def inferred_types(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per text column: 'INT' if every value is a 32-bit integer, else 'DOUBLE' if all are plain decimals, else 'STRING'."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c)
        is_int = v.rlike(PLAIN_INTEGER) & v.try_cast("int").isNotNull()
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.count_if(v.isNotNull() & ~is_int).alias(f"i{i}"),
            F.count_if(v.isNotNull() & ~v.rlike(PLAIN_DECIMAL)).alias(f"d{i}"),
        ]
    wide = df.agg(*aggs)
    stacked = F.stack(
        F.lit(len(columns)),
        *[x for i, c in enumerate(columns) for x in (F.lit(c), F.col(f"n{i}"), F.col(f"i{i}"), F.col(f"d{i}"))],
    ).alias("column_name", "non_null", "not_int", "not_double")
    kind = (
        F.when(F.col("non_null") == 0, F.lit("STRING"))
        .when(F.col("not_int") == 0, F.lit("INT"))
        .when(F.col("not_double") == 0, F.lit("DOUBLE"))
        .otherwise(F.lit("STRING"))
    )
    return wide.select(stacked).select("column_name", kind.alias("inferred_type"), F.col("non_null").cast("bigint"))


# type name -> strict converter of text to that type
_LENIENT_TARGETS = {"BIGINT": strict_bigint, "FLOAT": lambda c: strict_double(c).cast("float")}


def lenient_cast_report(df: DataFrame, type_map: dict[str, str]) -> DataFrame:
    """Per mapped column: failed values and whether the whole column converts."""
    aggs = []
    for i, (c, t) in enumerate(type_map.items()):
        aggs.append(F.count_if(F.col(c).isNotNull() & _LENIENT_TARGETS[t](F.col(c)).isNull()).alias(f"f{i}"))
    wide = df.agg(*aggs)
    stacked = F.stack(
        F.lit(len(type_map)), *[x for i, (c, t) in enumerate(type_map.items()) for x in (F.lit(c), F.lit(t), F.col(f"f{i}"))]
    ).alias("column_name", "target_type", "failures")
    return wide.select(stacked).select(
        "column_name", "target_type", F.col("failures").cast("bigint"), (F.col("failures") == 0).alias("applied")
    )


def lenient_cast(df: DataFrame, type_map: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Convert each mapped column only if all its values convert; otherwise leave it wholly as text.

    Returns the converted frame and the per-column report.  One aggregate
    decides every column, so the data is scanned once for the decision.
    """
    report = lenient_cast_report(df, type_map)
    applied = {r["column_name"] for r in report.where("applied").collect()}
    out = df.select(
        *[
            (_LENIENT_TARGETS[type_map[c]](F.col(c)).alias(c) if c in applied else F.col(c))
            for c in df.columns
        ]
    )
    return out, report
