"""Delivery checks: manifest against landed files, arrival lag, and late lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


def hours_between(start, end):
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(HOUR_MICROS)


def landed_csv_lines(export_lines: DataFrame) -> DataFrame:
    """Per raw CSV file: data lines after the header that are not empty once a trailing CR is dropped."""
    lines = export_lines.dropDuplicates(["file_name", "line_no"])
    text = F.regexp_replace("line", "\r$", "")
    # Counted over all lines of a file, so a file holding only its header lands with 0 rows.
    return lines.groupBy("file_name").agg(F.count_if((F.col("line_no") > 1) & (text != "")).alias("landed_rows"))


def landed_export_lines(export: DataFrame) -> DataFrame:
    """Per export file: distinct landing ids."""
    return export.groupBy("file_name").agg(F.count_distinct("line_id").alias("landed_rows"))


def file_count_reconciliation(
    export_files: DataFrame, unit_export: DataFrame, rent_roll_export: DataFrame, export_lines: DataFrame
) -> DataFrame:
    """Manifest rows against landed files: match, mismatch, undeclared, missing or unlisted."""
    landed = (
        landed_export_lines(unit_export)
        .unionByName(landed_export_lines(rent_roll_export))
        .unionByName(landed_csv_lines(export_lines))
        .groupBy("file_name")
        .agg(F.sum("landed_rows").cast("bigint").alias("landed_rows"))
        .withColumn("__landed", F.lit(True))
    )
    manifest = export_files.select("file_name", "declared_rows", F.lit(True).alias("__listed"))
    joined = manifest.join(landed, "file_name", "full_outer")
    status = (
        F.when(F.col("__landed").isNull(), F.lit("missing"))
        .when(F.col("__listed").isNull(), F.lit("unlisted"))
        .when(F.col("declared_rows").isNull(), F.lit("undeclared"))
        .when(F.col("declared_rows") != F.col("landed_rows"), F.lit("mismatch"))
        .otherwise(F.lit("match"))
    )
    return joined.select("file_name", F.col("declared_rows").cast("bigint"), "landed_rows", status.alias("status"))


def delivery_lag(export_files: DataFrame) -> DataFrame:
    """Hours from extraction to delivery per delivered file, and whether a later-extracted file beat it.

    The manifest holds one row per file; the window runs over distinct
    extraction times of each (source system, kind), sorted and spillable.
    """
    delivered = export_files.where(F.col("delivered_at").isNotNull())
    group = ["source_system", "kind"]
    per_time = delivered.groupBy(*group, "extracted_at").agg(F.min("delivered_at").alias("first_delivery"))
    later = Window.partitionBy(*group).orderBy(F.col("extracted_at").desc()).rowsBetween(Window.unboundedPreceding, -1)
    per_time = per_time.withColumn("later_first_delivery", F.min("first_delivery").over(later))
    joined = delivered.join(per_time.select(*group, "extracted_at", "later_first_delivery"), [*group, "extracted_at"])
    return joined.select(
        "file_name",
        hours_between(F.col("extracted_at"), F.col("delivered_at")).alias("lag_hours"),
        F.coalesce(F.col("later_first_delivery") < F.col("delivered_at"), F.lit(False)).alias("out_of_order"),
    )


def late_lines(rent_roll_export: DataFrame, threshold_hours: int = 24) -> DataFrame:
    """Lines written more than ``threshold_hours`` before the latest line of their file."""
    lines = rent_roll_export.dropDuplicates(["line_id"]).select("line_id", "file_name", "extracted_at")
    latest = lines.groupBy("file_name").agg(F.max("extracted_at").alias("file_latest"))
    joined = lines.join(latest, "file_name")
    lag = hours_between(F.col("extracted_at"), F.col("file_latest"))
    return joined.where(F.col("extracted_at") < F.col("file_latest") - F.make_dt_interval(F.lit(0), F.lit(threshold_hours))).select(
        "line_id", "file_name", "extracted_at", "file_latest", lag.alias("lag_hours")
    )
