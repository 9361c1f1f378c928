"""Rentals that several deliveries list, published once each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.operators.materialize import materialize
from stowage.operators.publish import RunStore
from stowage.plans import migration
from stowage.plans.build import RentalBuild

RENTAL = ["unitid", "tenantid", "startdate"]


def last_exports(kept: RentalBuild) -> DataFrame:
    """One row per rental, with the line, end date and amount owed of its last export and the number of exports.

    Exports of one rental have the same unit, tenant and start date.  The last one has
    the latest extraction time, on a tie the highest line.
    """
    when = kept.rent_rows.select("line_id", "extracted_at")
    last = F.max(F.struct("extracted_at", "line_id", "enddate", "currentamountowed")).alias("last")
    found = kept.contract.join(when, "line_id").groupBy(*RENTAL).agg(last, F.count(F.lit(1)).alias("exports"))
    return found.select(*RENTAL, "last.line_id", "last.enddate", "last.currentamountowed", "exports")


def publish_current(build: RentalBuild, store: RunStore) -> DataFrame:
    """Publish the five tables with one contract and invoice per rental; returns the rentals, stored as ``rental``."""
    migration.check_not_empty(build)
    flagged = migration.flag_rows(build, ("extracted_at",))
    kept = flagged.kept()
    rentals = materialize(last_exports(kept), "rentals")
    current = kept.with_rentals(kept.rent_rows.join(rentals.select("line_id"), "line_id", "left_semi"))
    migration.publish_build(current, flagged.quarantine, store)
    return rentals
