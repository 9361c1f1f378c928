"""CSV files on storage read into records, binding columns by each file's own header.

Spark's CSV reader binds columns by position, so files that reorder, add or
lack columns cannot share one read.  Instead the files are read as text
lines; each line's number inside its file comes from the order of
(file, split start, position in split), ranked with the dense-key operator,
so files split across many tasks keep their line order.  The lines then go
through the same header-binding parser as landed raw lines.

A line break inside quotes belongs to its field, so files that may hold one
can't be split at line breaks.  ``read_csv_records`` reads those, one task per
file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.operators.keys import Keyed, assign_dense_key
from stowage.sources.csv_lines import CSV_OPTIONS, bind_by_header, read_csv_lines


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines of every file under ``path``: file_name, line_no (1-based in its file), line."""
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value").alias("line"),
    )
    keyed = assign_dense_key(raw, ["file_path", "block", "pos"], "seq", label="csv-file-lines").df
    first = keyed.groupBy("file_path").agg(F.min("seq").alias("first_seq"))
    return keyed.join(first, "file_path").select(
        "file_name", (F.col("seq") - F.col("first_seq") + 1).cast("int").alias("line_no"), "line"
    )


def read_csv_files(spark: SparkSession, path: str, columns: tuple[str, ...], file_prefix: str = "") -> Keyed:
    """Records of the CSV files under ``path`` (names starting with ``file_prefix``), keyed by file and line."""
    return read_csv_lines(read_lines(spark, path), file_prefix, columns)


def read_csv_records(spark: SparkSession, path: str, columns: tuple[str, ...], **options: str) -> Keyed:
    """Records of the CSV files that ``path`` (a folder or pattern) names, line breaks inside quotes included.

    ``options`` go to Spark's CSV reader, such as ``sep``, ``quote`` or ``encoding``.
    A quote inside a quoted field is doubled unless ``escape`` says otherwise.  ``line_no`` counts the records of a file, its header being 1.  File names must
    differ.  Empty lines are skipped.
    """
    options = {**CSV_OPTIONS, "escape": options.get("quote", CSV_OPTIONS["escape"]), **options, "multiLine": "true", "header": "false"}
    # Whole lines in the files' own encoding: neither separator nor quote occurs in text.
    lines = spark.read.schema("line STRING").options(**{**options, "sep": "\x01", "quote": "\x02", "escape": "\x02"}).csv(path)
    separator = F.concat(F.lit("\\Q"), F.lit(options.get("sep", ",")), F.lit("\\E"))
    # No header is wider than the line with most separators.
    width = int(lines.agg(F.max(F.size(F.split("line", separator, -1)))).first()[0] or 1)
    schema = ", ".join(f"c{i} STRING" for i in range(width))
    reader = spark.read.schema(schema).options(**options)
    raw = reader.csv(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.monotonically_increasing_id().alias("pos"),
        F.array(*[F.col(f"c{i}") for i in range(width)]).alias("fields"),
    )
    keyed = assign_dense_key(raw, ["file_name", "pos"], "seq", label="csv-file-records")
    first = keyed.df.groupBy("file_name").agg(F.min("seq").alias("seq"))
    header = F.transform("fields", lambda h: F.regexp_replace(h, "^\ufeff", "")).alias("header")
    named = keyed.df.join(first, ["file_name", "seq"]).select("file_name", F.col("seq").alias("first_seq"), header)
    files = assign_dense_key(named, ["file_name"], "file_no", label="csv-headers")
    # Each file up to a record's own has one header before it, so the records are numbered already.
    numbered = (
        keyed.df.join(files.df.select("file_name", "first_seq", "file_no"), "file_name")
        .where(F.col("seq") > F.col("first_seq"))
        .select((F.col("seq") - F.col("file_no")).alias("id"), "file_name", (F.col("seq") - F.col("first_seq") + 1).cast("int").alias("line_no"), "fields")
    )
    return Keyed(bind_by_header(numbered, files.df, columns), keyed.rows - files.rows)
