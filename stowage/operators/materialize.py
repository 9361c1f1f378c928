"""Reliable materialisation of intermediate results.

Intermediate tables are written as Parquet under the folder the cluster names
in ``spark.checkpoint.dir`` (shared storage on a cluster), then read back.  That
cuts lineage like ``DataFrame.checkpoint`` but keeps columnar pruning and file
statistics, and it survives the loss of any executor.

``owned_scratch`` removes the tables made inside it once they have served their
purpose, so that repeated jobs don't fill the checkpoint folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_owned: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar("owned_scratch", default=None)


def scratch_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    It is taken from the running context or from ``spark.checkpoint.dir``.  Only
    a local-mode session without either uses a folder of its warehouse.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stowage jobs on a cluster")
    sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/stowage-scratch")
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    return f"{scratch_root(spark).rstrip('/')}/stowage/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str = "table") -> DataFrame:
    """Write ``df`` to a fresh Parquet folder in the checkpoint area and read it back."""
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    made = _owned.get()
    if made is not None:
        made.append((spark, path))
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def owned_scratch() -> Iterator[None]:
    """Remove every table that ``materialize`` makes inside the block when it ends, also after a failure.

    It wraps a block or decorates a function.  Nothing that outlives the block may
    still read such a table, so it suits jobs whose result comes from published tables.
    """
    made: list[tuple[SparkSession, str]] = []
    token = _owned.set(made)
    try:
        yield
    finally:
        _owned.reset(token)
        for spark, path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
