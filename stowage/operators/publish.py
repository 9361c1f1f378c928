"""Publishing sets of tables together, verified, without ever exposing a partial set.

Parquet has no multi-table transaction, so a publish writes every table of a
run into a new folder ``<root>/runs/<run_id>/<table>``, parents first, counting
the rows as they are written.  Each table is read back and its stored count
must equal the rows written.  Only then is one row per table appended to the
run log ``<root>/_runs``: that append is the completion mark.  Readers take the
run that was completed last, so a failed or interrupted publish leaves the previous
tables visible, and a reader never sees a mix of two runs.  Earlier runs stay
stored: ``rollback`` appends an earlier run's mark again, which brings all its
tables back for readers at once.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

RUN_LOG_SCHEMA = "run_id string, published_at timestamp_ntz, position int, table_name string, rows bigint"


class PublishError(RuntimeError):
    """A publish step failed; the run was not marked complete."""


@dataclass(frozen=True)
class PublishedRun:
    run_id: str
    rows: dict[str, int]


def new_run_id() -> str:
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:12]}"


class RunStore:
    """Versioned sets of tables under one root folder (shared storage on a cluster)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.root}/_runs"

    def table_path(self, run_id: str, table: str) -> str:
        return f"{self.root}/runs/{run_id}/{table}"

    def write_table(self, run_id: str, table: str, df: DataFrame) -> int:
        """Write one table of a run and return the rows written, counted during the write."""
        obs = Observation(f"rows_{table}_{uuid.uuid4().hex[:8]}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(
            self.table_path(run_id, table)
        )
        return int(obs.get["rows"])

    def publish(self, tables: dict[str, DataFrame]) -> PublishedRun:
        """Write all tables (in the given order), verify each by read-back, then mark the run complete."""
        run_id = new_run_id()
        written: dict[str, int] = {}
        for table, df in tables.items():
            written[table] = self.write_table(run_id, table, df)
        for table, rows in written.items():
            stored = self.spark.read.parquet(self.table_path(run_id, table)).count()
            if stored != rows:
                raise PublishError(f"{table}: {rows} rows written but {stored} stored; run {run_id} not published")
        self._mark_complete(run_id, written)
        return PublishedRun(run_id, written)

    def _mark_complete(self, run_id: str, written: dict[str, int]) -> None:
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        rows = [(run_id, now, i, t, n) for i, (t, n) in enumerate(written.items())]
        self.spark.createDataFrame(rows, RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)

    def runs(self) -> DataFrame:
        """The run log: one row per table of each complete run."""
        try:
            return self.spark.read.schema(RUN_LOG_SCHEMA).parquet(self.log_path)
        except Exception as exc:  # no run published yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], RUN_LOG_SCHEMA)
            raise

    def latest_run_id(self) -> str | None:
        last = self.runs().agg(F.max(F.struct("published_at", "run_id")).alias("last")).first()["last"]
        return last["run_id"] if last else None

    def read(self, table: str, run_id: str | None = None) -> DataFrame:
        """A table of the given run, by default of the newest complete run."""
        run_id = run_id or self.latest_run_id()
        if run_id is None:
            raise PublishError(f"no complete run under {self.root}")
        return self.spark.read.parquet(self.table_path(run_id, table))

    def tables(self, run_id: str | None = None) -> dict[str, DataFrame]:
        """All tables of one run, so that a publish in between can't mix two runs."""
        run_id = run_id or self.latest_run_id()
        if run_id is None:
            raise PublishError(f"no complete run under {self.root}")
        return {table: self.read(table, run_id) for table in self.run_rows(run_id)}

    def run_rows(self, run_id: str) -> dict[str, int]:
        """Rows stored per table of a run."""
        rows = self.runs().where(F.col("run_id") == run_id).orderBy("position").collect()
        return {r["table_name"]: int(r["rows"]) for r in rows}

    def rollback(self) -> PublishedRun:
        """Undo the run readers see: bring back the one they saw before it was published.

        Nothing is rebuilt.  The earlier run's tables are counted first, and must
        still hold the rows its log names.  Raises when there is no earlier run.
        """
        runs, current = self.runs(), self.latest_run_id()
        published = runs.where(F.col("run_id") == current).agg(F.min("published_at")).first()[0]
        before = runs.where(F.col("published_at") < F.lit(published).cast("timestamp_ntz")) if current else runs
        last = before.agg(F.max(F.struct("published_at", "run_id")).alias("last")).first()["last"]
        if last is None:
            raise PublishError(f"no earlier run under {self.root}")
        rows = self.run_rows(last["run_id"])
        for table, count in rows.items():
            stored = self.read(table, last["run_id"]).count()
            if stored != count:
                raise PublishError(f"{table}: run {last['run_id']} had {count} rows but {stored} are stored; not rolled back")
        self._mark_complete(last["run_id"], rows)
        return PublishedRun(last["run_id"], rows)
