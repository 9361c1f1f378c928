"""Migrating the exports of two legacy systems together.

Both systems spell facility names in their own ways.  Spellings that differ only in
case or surrounding white space name one facility, and the commonest of them
replaces the others before anything is built, so that rentals find their units.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stowage.functions.text import strip_space
from stowage.operators.keys import Keyed
from stowage.operators.publish import PublishedRun, RunStore
from stowage.plans import migration, staging
from stowage.plans.build import RentalBuild
from stowage.plans.tables import TENANT_KEY, UNIT_KEY, unit_lines

SYSTEM = "source_system"


@dataclass(frozen=True)
class System:
    """The typed staging rows of one legacy system, each table with ids 1..N."""

    name: str
    units: Keyed
    rent_rows: Keyed


def unified_names(unit_names: DataFrame, rent_names: DataFrame) -> DataFrame:
    """Each distinct spelling of ``facilityName`` with the one that stands for all of its facility.

    The spelling with most unit lines wins, then the one with most rent-roll rows,
    then the lowest in binary order.  Rows are counted per spelling before spellings
    are compared, so the comparison sees one row per spelling only.
    """
    seen = unit_names.select("facilityName", F.lit(1).alias("unit")).unionAll(rent_names.select("facilityName", F.lit(0).alias("unit")))
    spellings = (
        seen.where(F.col("facilityName").isNotNull())
        .groupBy("facilityName")
        .agg(F.sum("unit").alias("unit_lines"), F.sum(1 - F.col("unit")).alias("rent_rows"))
    )
    best = F.min(F.struct((-F.col("unit_lines")).alias("u"), (-F.col("rent_rows")).alias("r"), F.col("facilityName").alias("name")))
    facility = Window.partitionBy(F.lower(strip_space("facilityName")))
    return spellings.select("facilityName", best.over(facility)["name"].alias("unified_name"), "unit_lines", "rent_rows")


def _append(tables: list[tuple[str, Keyed]]) -> DataFrame:
    """The rows of all systems under each other, with ids running on; the id also stands for the landed line."""
    parts, before = [], 0
    for name, table in tables:
        number = F.col("id") + before
        parts.append(table.df.withColumns({"id": number, "line_id": number, SYSTEM: F.lit(name)}))
        before += table.rows
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def _renamed(rows: DataFrame, names: DataFrame) -> DataFrame:
    lookup = names.select("facilityName", "unified_name")
    return rows.join(lookup, "facilityName", "left").withColumn("facilityName", F.col("unified_name")).drop("unified_name")


def stage_together(systems: list[System], store: RunStore) -> RentalBuild:
    """Append the systems' rows, unify their facility names and store both staging tables."""
    units = _append([(s.name, s.units) for s in systems])
    rents = _append([(s.name, s.rent_rows) for s in systems])
    names = unified_names(units, rents)
    run = store.publish(
        {
            "facilityName": names,
            "unit": staging.stored_units(_renamed(units, names), SYSTEM),
            "rentRoll": staging.stored_rent_roll(_renamed(rents, names), SYSTEM),
        }
    )
    return migration.build_from_staging(store, run.run_id)


def _shared(rows: DataFrame, natural: list[str], table: str) -> DataFrame:
    """How many natural keys have rows of more than one system."""
    found = rows.groupBy(*natural).agg((F.min(SYSTEM) != F.max(SYSTEM)).alias("shared"))
    return found.agg(F.count_if("shared").alias("shared")).select(F.lit(table).alias("table_name"), "shared")


def publish_together(build: RentalBuild, store: RunStore) -> tuple[PublishedRun, DataFrame]:
    """Publish the five tables and the quarantine; report the rows stored and those that several systems give."""
    migration.check_not_empty(build)
    flagged = migration.flag_rows(build, (SYSTEM,))
    run = migration.publish_flagged(flagged, store)
    kept = flagged.kept()
    shared = (
        _shared(kept.units.where(F.col("facilityName").isNotNull()), ["facilityName"], "facility")
        .unionByName(_shared(unit_lines(kept.units), UNIT_KEY, "unit"))
        .unionByName(_shared(kept.rent_rows, TENANT_KEY, "tenant"))
    )
    found = {r["table_name"]: r["shared"] for r in shared.collect()}
    rows = [(table, n, found.get(table, 0)) for table, n in run.rows.items()]
    return run, store.spark.createDataFrame(rows, "table_name string, rows bigint, shared bigint")
