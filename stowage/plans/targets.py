"""Where jobs store their tables.

An explicit ``target_dir`` wins.  Otherwise the session setting
``stowage.target.dir`` names a root folder, and failing that the session's
warehouse folder (``spark.sql.warehouse.dir``) is used, with ``/stowage``
appended.  Each job keeps its runs in its own sub-folder of the root.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

TARGET_SETTING = "stowage.target.dir"


def target_root(spark: SparkSession, job: str, target_dir: str | None = None) -> str:
    if target_dir:
        return target_dir.rstrip("/")
    root = spark.conf.get(TARGET_SETTING, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/stowage"
    return f"{root.rstrip('/')}/{job}"
