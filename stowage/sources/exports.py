"""Landed export tables: one Parquet table per name inside a source folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

UNIT_EXPORT = "unit_export"
RENT_ROLL_EXPORT = "rent_roll_export"
EXPORT_LINES = "export_lines"
EXPORT_FILES = "export_files"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Exports:
    """The unit-list and rent-roll exports that feed a migration."""

    unit_export: DataFrame
    rent_roll_export: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> "Exports":
        return cls(read_table(spark, source_dir, UNIT_EXPORT), read_table(spark, source_dir, RENT_ROLL_EXPORT))


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on its file system (HDFS, object store or local)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hpath).isDirectory())


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Folder to stream from and an optional file-name filter.

    A file stream watches a folder.  A table stored as a folder of parts is
    streamed as is; a table stored as one file streams its parent folder,
    filtered to that file name.
    """
    if is_directory(spark, path):
        return path, None
    parent, _, name = path.rstrip("/").rpartition("/")
    return parent or "/", name
