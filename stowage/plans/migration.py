"""The migration itself: stage, quarantine, build, audit, publish, verify.

``full_migration`` keeps flagged rows out of the target and stores them in a
quarantine table; ``strict_migration`` publishes only when nothing is flagged
and no constraint is violated.  Both publish through a :class:`RunStore`, so a
failed run never replaces the tables readers see.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.operators.compare import fingerprint, same_rows
from stowage.operators.materialize import materialize
from stowage.operators.publish import PublishedRun, PublishError, RunStore
from stowage.plans import quality, staging
from stowage.plans.build import IssuedKeys, RentalBuild
from stowage.plans.schema import TARGET_BY_NAME
from stowage.plans.tables import RENTAL_SOURCES, UNIT_SOURCES
from stowage.sources.exports import Exports

TARGET_TABLES = ("facility", "unit", "tenant", "rentalContract", "rentalInvoice")
STORED_TABLES = (*TARGET_TABLES, "quarantine")


class EmptyStagingError(PublishError):
    """A staged export holds no rows; the migration stops before writing."""


@dataclass(frozen=True)
class Flagged:
    """Staged rows with their quarantine reasons, and the kept rows built into tables."""

    units: DataFrame
    rent_rows: DataFrame

    @property
    def quarantine(self) -> DataFrame:
        return quality.quarantine(self.units, self.rent_rows)

    def kept(self, issued: IssuedKeys | None = None) -> RentalBuild:
        units = self.units.where(F.size("reasons") == 0).drop("reasons")
        rents = self.rent_rows.where(F.size("reasons") == 0).drop("reasons")
        return RentalBuild(units, rents, keyed=True, issued=issued)


def flag_rows(build: RentalBuild, also: tuple[str, ...] | None = ()) -> Flagged:
    """Attach quarantine reasons to every staged line, materialised once for all consumers.

    Of the staged columns, those that the tables are built from are stored, and the
    ones named in ``also`` where a staged table has them; with None, all columns.
    """

    def stored(rows: DataFrame, columns: tuple[str, ...], label: str) -> DataFrame:
        names = [c for c in rows.columns if also is None or c in (*columns, *also, "reasons")]
        return materialize(rows.select(*names), label)

    units = stored(quality.unit_line_reasons(build.units), UNIT_SOURCES, "flagged-units")
    clean = units.where(F.size("reasons") == 0)
    return Flagged(units, stored(quality.rent_row_reasons(build.rent_rows, clean), RENTAL_SOURCES, "flagged-rent-roll"))


def conformed_targets(build: RentalBuild) -> dict[str, DataFrame]:
    """The five tables cast to their target types, in publishing order."""
    return {name: TARGET_BY_NAME[name].conform(df) for name, df in build.targets().items()}


def check_not_empty(build: RentalBuild) -> DataFrame:
    """One row per staging table with its row count; raises when either is empty."""
    report = staging_sizes(build)
    empty = [r["table_name"] for r in report.collect() if r["empty"]]
    if empty:
        raise EmptyStagingError(f"staging tables without rows: {', '.join(empty)}")
    return report


def staging_sizes(build: RentalBuild) -> DataFrame:
    counts = [
        build.units.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("unit").alias("table_name"), "rows"),
        build.rent_rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("rentRoll").alias("table_name"), "rows"),
    ]
    return counts[0].unionByName(counts[1]).withColumn("empty", F.col("rows") == 0)


def violations_of(report: DataFrame) -> list[tuple[str, str, str, int]]:
    rows = report.where(F.col("violations") > 0).collect()
    return [(r["table_name"], r["rule"], r["column_name"], int(r["violations"])) for r in rows]


def publish_kept(build: RentalBuild, store: RunStore) -> PublishedRun:
    """Quarantine flagged rows, build the five tables from the rest, audit, then publish all six."""
    check_not_empty(build)
    return publish_flagged(flag_rows(build), store)


def publish_flagged(flagged: Flagged, store: RunStore, issued: IssuedKeys | None = None, *, with_lines: bool = False) -> PublishedRun:
    """Build the five tables from the rows without a reason, audit, then publish them with the quarantine.

    ``with_lines`` also stores ``contractLine``, the landed line of each contract and
    invoice, which a later run needs to keep the keys ``issued`` by this one.
    """
    return publish_build(flagged.kept(issued), flagged.quarantine, store, with_lines=with_lines)


def publish_build(kept: RentalBuild, quarantine: DataFrame, store: RunStore, *, with_lines: bool = False) -> PublishedRun:
    """Audit the five built tables, then publish them with the quarantine."""
    bad = violations_of(quality.constraint_report(quality.audit_frames(kept)))
    if bad:
        raise PublishError(f"built tables violate constraints: {bad}")
    tables = conformed_targets(kept)
    tables["quarantine"] = quarantine
    if with_lines:
        tables["contractLine"] = kept.contract.select("line_id", "rentalcontractid", "invoiceid")
    return store.publish(tables)


def run_report(store: RunStore, run: PublishedRun) -> DataFrame:
    """Rows stored per table of a run, read from the run log."""
    return store.runs().where(F.col("run_id") == run.run_id).select("table_name", "rows").distinct()


def strict_violations(build: RentalBuild) -> DataFrame:
    """Every quarantine reason and every violated constraint of the tables built from all rows."""
    flagged = flag_rows(build)
    rows = flagged.quarantine.select("source", "line_id", F.explode("reasons").alias("reason"))
    report = quality.constraint_report(quality.audit_frames(build)).where(F.col("violations") > 0)
    rules = report.select(
        F.col("table_name").alias("source"),
        F.lit(None).cast("bigint").alias("line_id"),
        F.concat_ws(":", "rule", "column_name").alias("reason"),
    )
    return rows.unionByName(rules)


def publish_strict(build: RentalBuild, store: RunStore) -> tuple[DataFrame, PublishedRun | None]:
    """Audit first; publish exactly as the full migration would only when nothing is wrong."""
    check_not_empty(build)
    found = materialize(strict_violations(build), "strict-violations")
    if not found.isEmpty():
        return found, None
    return found, publish_kept(build, store)


def stage_to_store(build: RentalBuild, store: RunStore) -> PublishedRun:
    """Replace the two staging tables (as a new complete staging run) after checking both have rows."""
    check_not_empty(build)
    return store.publish(
        {"unit": staging.stored_units(build.units), "rentRoll": staging.stored_rent_roll(build.rent_rows)}
    )


def build_from_staging(store: RunStore, run_id: str | None = None) -> RentalBuild:
    """A build over staging tables already stored, newest complete staging run by default."""
    units = store.read("unit", run_id)
    rents = staging.with_tenant_cleaning(store.read("rentRoll", run_id))
    return RentalBuild(units, rents, keyed=True)


def rerun_comparison(spark: SparkSession, exports: Exports, store: RunStore) -> DataFrame:
    """Migrate twice from the same input and compare what each run stored."""
    first = publish_kept(RentalBuild.to_publish(exports), store)
    second = publish_kept(RentalBuild.to_publish(exports), store)
    rows = []
    for t in STORED_TABLES:
        same = same_rows(store.read(t, first.run_id), store.read(t, second.run_id))
        rows.append((t, first.rows[t], second.rows[t], same))
    return spark.createDataFrame(rows, "table_name string, rows_first bigint, rows_second bigint, same boolean")


def failed_publish_comparison(spark: SparkSession, exports: Exports, failing: Exports, store: RunStore) -> DataFrame:
    """Publish from ``exports``, then run strictly on ``failing``; show the first tables are still what readers see."""
    first = publish_kept(RentalBuild.to_publish(exports), store)
    violations, run = publish_strict(RentalBuild.to_publish(failing), store)
    if run is not None:
        raise PublishError("the strict run was expected to fail its audit but published")
    rows = []
    latest = store.latest_run_id()
    for t in TARGET_TABLES:
        before = store.read(t, first.run_id)
        after = store.read(t, latest)
        rows.append((t, first.rows[t], after.count(), latest == first.run_id and same_rows(before, after)))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint, unchanged boolean")


def rollback_comparison(spark: SparkSession, first: Exports, second: Exports, store: RunStore) -> DataFrame:
    """Migrate twice, undo the second run, and compare what readers see with what they saw after the first."""
    one = publish_kept(RentalBuild.to_publish(first), store)
    seen = {t: fingerprint(df) for t, df in store.tables().items()}
    two = publish_kept(RentalBuild.to_publish(second), store)
    store.rollback()
    rows = []
    for t, df in store.tables().items():
        now = fingerprint(df)
        rows.append((t, one.rows[t], two.rows[t], now[0], now == seen[t]))
    return spark.createDataFrame(
        rows, "table_name string, rows_first bigint, rows_second bigint, rows_restored bigint, restored boolean"
    )


def nan_check(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: (table_name, nan_free); raises when a double or decimal holds NaN."""
    parts = []
    for name, df in tables.items():
        floats = [f.name for f in df.schema.fields if f.dataType.simpleString() in ("double", "float")]
        nan = F.lit(0)
        for c in floats:
            nan = nan + F.count_if(F.isnan(c))
        parts.append(df.agg(nan.alias("nans")).select(F.lit(name).alias("table_name"), (F.col("nans") == 0).alias("nan_free")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = materialize(out, "nan-check")
    bad = [r["table_name"] for r in out.where(~F.col("nan_free")).collect()]
    if bad:
        raise PublishError(f"NaN in published doubles of {bad}")
    return out
