"""Runnable jobs of the self-storage migration, each a function of (spark, source_dir).

``source_dir`` is the folder holding the landed export tables
(``unit_export``, ``rent_roll_export``, ``export_lines``, ``export_files``, one
Parquet table each).  Jobs that store tables take an optional ``target_dir``;
without one they use ``<warehouse>/stowage/<job name>`` (see ``stowage.plans.targets``).
Every job returns a DataFrame; jobs that write have already written when they return.
"""

from __future__ import annotations

import secrets
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.functions.dates import next_month_start
from stowage.functions.dimensions import dimensions_resolved, unit_dimensions
from stowage.operators import profile
from stowage.operators.keys import Keyed
from stowage.operators.materialize import owned_scratch
from stowage.operators.publish import PublishedRun, RunStore, new_run_id
from stowage.plans import compat, deliveries, diagnostics, incremental, migration, occupancy, people, published, quality, rentals, repair, staging, tables, unified
from stowage.plans.build import RentalBuild
from stowage.plans.schema import TARGETS
from stowage.plans.targets import target_root
from stowage.sources import csv_files, csv_lines
from stowage.sources.exports import EXPORT_FILES, EXPORT_LINES, RENT_ROLL_EXPORT, UNIT_EXPORT, Exports, read_table
from stowage.streaming import migration as migration_stream
from stowage.streaming import rent_roll as rent_stream


def _build(spark: SparkSession, source_dir: str) -> RentalBuild:
    return RentalBuild.from_exports(Exports.read(spark, source_dir))


def _migration(spark: SparkSession, source_dir: str, *also: str) -> RentalBuild:
    return RentalBuild.to_publish(Exports.read(spark, source_dir), *also)


# staging -----------------------------------------------------------------


@owned_scratch()
def stage_units(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Typed unit lines, one per line_id, dense ids in file order, strict integer unit numbers; stored as ``unit``."""
    return _stored(spark, "stage_units", target_dir, "unit", staging.stage_units_output(_build(spark, source_dir).units))


@owned_scratch()
def stage_rent_roll(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Typed rent-roll rows, one per line_id, dense ids in file order, strict numbers, dates as text; stored as ``rentRoll``."""
    rows = staging.stage_rent_roll_output(_build(spark, source_dir).rent_rows)
    return _stored(spark, "stage_rent_roll", target_dir, "rentRoll", rows)


def _unit_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed unit lines, one per line_id, without ids; typing runs after the deduplicating shuffle."""
    return staging.type_unit_lines(staging.distinct_lines(Exports.read(spark, source_dir).unit_export))


def _rent_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed rent-roll rows, one per line_id, without ids; typing runs after the deduplicating shuffle."""
    return staging.type_rent_roll(staging.distinct_lines(Exports.read(spark, source_dir).rent_roll_export))


# column cleaning -----------------------------------------------------------


def unit_dimensions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Width, length and height of every unit line, read by its axis legend."""
    lines = _unit_lines(spark, source_dir)
    dims = unit_dimensions("unitSize")
    return lines.select("line_id", "unitSize", dims.alias("d")).select(
        "line_id", "unitSize", "d.unitwidth", "d.unitlength", "d.unitheight",
        dimensions_resolved("unitSize", "d").alias("resolved"),
    )


def clean_phones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Phone text without punctuation and spaces, for every rent-roll row."""
    rows = staging.with_tenant_cleaning(_rent_lines(spark, source_dir))
    return rows.select("line_id", "phone", "phone_clean")


def clean_tenant_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last names without surrounding white space, for every rent-roll row."""
    rows = staging.with_tenant_cleaning(_rent_lines(spark, source_dir))
    return rows.select("line_id", F.col("first_clean").alias("firstname"), F.col("last_clean").alias("lastname"))


def parse_rent_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Start and end date text read as timestamps by the first matching layout."""
    rows = staging.with_tenant_cleaning(_rent_lines(spark, source_dir))
    return rows.select(
        "line_id", "rentStartDate", "rentEndDate", "startdate", "enddate",
        (F.col("rentStartDate").isNotNull() & F.col("startdate").isNull()).alias("start_unreadable"),
    )


def invoice_due_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """First invoice due date of every rental: the 1st of the month after its start."""
    rows = staging.with_tenant_cleaning(_rent_lines(spark, source_dir))
    return rows.select("line_id", "startdate", next_month_start("startdate").alias("invoiceduedate"))


# target tables -------------------------------------------------------------


def facility_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facilities of the unit list, keyed in binary name order."""
    return tables.facility_output(_build(spark, source_dir).facility.df)


def unit_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per unit with facility key, dimensions, type and latest rent."""
    return tables.unit_output(_build(spark, source_dir).unit.df)


def tenant_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct cleaned tenants keyed in first-seen order."""
    return tables.tenant_output(_build(spark, source_dir).tenant.df)


def rental_contract_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """One contract per dated rent-roll row, with unit and tenant keys."""
    return tables.contract_output(_build(spark, source_dir).contract)


def rental_invoice_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """One invoice per contract with a readable start date."""
    return tables.invoice_output(_build(spark, source_dir).invoice)


def unit_table_compat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unit rows as the legacy migration makes them: one per line and distinct rent."""
    return tables.unit_output(_build(spark, source_dir).unit_compat.df)


def rental_contract_table_compat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contract rows as the legacy migration makes them, with its tenant and unit fan-outs."""
    return tables.contract_output(_build(spark, source_dir).contract_compat.df)


def rental_invoice_table_compat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice rows as the legacy migration makes them, linked by unit number alone."""
    return tables.invoice_output(_build(spark, source_dir).invoice_compat.df)


def keyed_rent_roll(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staged rent-roll row with its facility, unit and tenant keys and start date."""
    b = _build(spark, source_dir)
    rows = b.rent_rows.join(tables.facility_lookup(b.facility.df), "facilityName", "left")
    rows = tables.with_unit_id(tables.with_tenant_id(rows, b.tenant.df), b.unit.df)
    return rows.select("id", "line_id", "facilityid", "unitid", "tenantid", "startdate")


# audits ----------------------------------------------------------------------



def staging_not_empty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each staging table and whether it is empty (an empty one stops the migration)."""
    return migration.staging_sizes(_build(spark, source_dir))


def audit_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL count of every NOT NULL column of the five tables built from all staged rows."""
    return quality.not_null_report(quality.audit_frames(_build(spark, source_dir)))


def audit_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated key values in the tables as the legacy migration builds them."""
    b = RentalBuild.to_build(Exports.read(spark, source_dir))
    return quality.unique_report(quality.compat_frames(b), {"rentalInvoice": b.invoice_compat.blocks})


def audit_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child rows whose foreign key names no parent, over the five built tables."""
    return quality.orphan_report(quality.audit_frames(_build(spark, source_dir)))


def audit_limits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text wider than its target column and amounts that do not fit DECIMAL(10,2)."""
    return quality.limits_report(quality.audit_frames(_build(spark, source_dir)))


def constraint_audit_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """One violation count per table, rule and column of the five built tables."""
    return quality.constraint_report(quality.audit_frames(_build(spark, source_dir)))


def long_facility_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facilities whose name is longer than 100 characters, trailing spaces counted."""
    f = _build(spark, source_dir).facility.df
    return f.where(F.length("name") > 100).select("facilityid", "name", F.length("name").alias("name_length"))


@owned_scratch()
def quarantine_bad_rows(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Every staged unit line and rent-roll row that cannot be published, with all its reasons; stored as ``quarantine``."""
    rows = migration.flag_rows(_migration(spark, source_dir)).quarantine
    return _stored(spark, "quarantine_bad_rows", target_dir, "quarantine", rows)


# migrations ------------------------------------------------------------------


def _store(spark: SparkSession, job: str, target_dir: str | None, part: str = "target") -> RunStore:
    return RunStore(spark, f"{target_root(spark, job, target_dir)}/{part}")


def _stored(spark: SparkSession, job: str, target_dir: str | None, table: str, rows: DataFrame) -> DataFrame:
    """Publish one table as a set of its own and read it back."""
    store = _store(spark, job, target_dir, f"{table}-table")
    return store.read(table, store.publish({table: rows}).run_id)


def _staging_store(spark: SparkSession, source_dir: str, target_dir: str | None) -> RunStore:
    """The staging tables of a target folder, or, where none is given, of the exports they were loaded from."""
    part = "staging" if target_dir else f"{zlib.crc32(source_dir.encode()):08x}"
    return _store(spark, "staging", target_dir, part)


@owned_scratch()
def full_migration(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Stage, quarantine, build, audit and publish the five tables; rows stored per table."""
    store = _store(spark, "full_migration", target_dir)
    run = migration.publish_kept(_migration(spark, source_dir), store)
    return migration.run_report(store, run)


@owned_scratch()
def repaired_migration(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Correct unusually written values, then migrate; every row faulted at first with the reasons that remain."""
    found = repair.publish_repaired(_migration(spark, source_dir), _store(spark, "repaired_migration", target_dir))
    return _stored(spark, "repaired_migration", target_dir, "repair", found)


def strict_migration(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Every violation of a fail-on-error run; the five tables are published only when there is none."""
    store = _store(spark, "strict_migration", target_dir)
    found, _ = migration.publish_strict(_migration(spark, source_dir), store)
    return found


@owned_scratch()
def raw_staging_load(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Replace both staging tables with the current exports and verify the stored counts."""
    store = _staging_store(spark, source_dir, target_dir)
    run = migration.stage_to_store(_build(spark, source_dir), store)
    return _staging_report(store, run)


def _staging_report(store: RunStore, run) -> DataFrame:
    parts = []
    for table in ("unit", "rentRoll"):
        stored = store.read(table, run.run_id)
        parts.append(
            stored.agg(
                F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("valid")).alias("invalid")
            ).select(
                F.lit(table).alias("table_name"),
                "rows",
                "invalid",
                (F.col("rows") == F.lit(run.rows[table])).alias("verified"),
            )
        )
    return parts[0].unionByName(parts[1])


@owned_scratch()
def target_refresh(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Rebuild and republish all five tables from the stored staging tables, loading those first if there are none."""
    staging_store = _staging_store(spark, source_dir, target_dir)
    run_id = staging_store.latest_run_id() or migration.stage_to_store(_build(spark, source_dir), staging_store).run_id
    store = _store(spark, "target_refresh", target_dir)
    published = migration.publish_kept(migration.build_from_staging(staging_store, run_id), store)
    return migration.run_report(store, published)


@owned_scratch()
def rerun_idempotence(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Run the whole migration twice on one input and compare the stored tables."""
    store = _store(spark, "rerun_idempotence", target_dir)
    return migration.rerun_comparison(spark, Exports.read(spark, source_dir), store)


@owned_scratch()
def failed_publish_keeps_previous(
    spark: SparkSession, exports: Exports, failing: Exports, target_dir: str | None = None
) -> DataFrame:
    """Publish ``exports``, fail a strict run on ``failing``, and show readers still see the first run."""
    store = _store(spark, "failed_publish_keeps_previous", target_dir)
    return migration.failed_publish_comparison(spark, exports, failing, store)


@owned_scratch()
def rollback_publish(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Migrate the older lines, then all of them, undo the second run and show that readers see the first again."""
    exports = Exports.read(spark, source_dir)
    store = _store(spark, "rollback_publish", target_dir)
    return migration.rollback_comparison(spark, incremental.exports_before(exports), exports, store)


@owned_scratch()
def dense_key_check(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Publish a full migration, then check each stored key runs exactly 1..N."""
    store = _store(spark, "dense_key_check", target_dir)
    run = migration.publish_kept(_migration(spark, source_dir), store)
    keys = {"facility": "facilityid", "unit": "unitid", "tenant": "tenantid",
            "rentalContract": "rentalcontractid", "rentalInvoice": "invoiceid"}
    parts = [
        store.read(t, run.run_id).agg(
            F.count(F.lit(1)).alias("rows"), F.min(k).alias("min_key"), F.max(k).alias("max_key"),
            F.count_distinct(k).alias("distinct_keys"),
        ).select(F.lit(t).alias("table_name"), F.lit(k).alias("key_column"), "rows", "min_key", "max_key", "distinct_keys")
        for t, k in keys.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@owned_scratch()
def _published(spark: SparkSession, source_dir: str, store: RunStore) -> PublishedRun:
    return migration.publish_kept(_migration(spark, source_dir), store)


def published_rent_roll(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Every published rental with its facility, unit, tenant and invoice, read from the five tables of one run."""
    store = _store(spark, "published_rent_roll", target_dir)
    return published.rent_roll(store.tables(_published(spark, source_dir, store).run_id))


def monthly_invoices(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Publish a full migration, then bill every contract for each month it runs, with what is unpaid."""
    store = _store(spark, "monthly_invoices", target_dir)
    run = _published(spark, source_dir, store)
    last = read_table(spark, source_dir, RENT_ROLL_EXPORT).agg(F.max("extracted_at")).first()[0]
    return published.monthly_invoices(store.tables(run.run_id), last)


def current_rentals(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Publish every rental once, as last exported; one row per rental with its number of exports."""
    return rentals.publish_current(_migration(spark, source_dir, "extracted_at"), _store(spark, "current_rentals", target_dir))


@owned_scratch()
def masked_publish(spark: SparkSession, source_dir: str, target_dir: str | None = None, secret: str | None = None) -> DataFrame:
    """Publish a full migration and, in a store of its own, a copy with masked personal data; one row per masked tenant.

    Without a ``secret``, each run draws a new one, and its masks can't be compared with another run's.
    """
    store = _store(spark, "masked_publish", target_dir)
    run = migration.publish_kept(_migration(spark, source_dir), store)
    copy = _store(spark, "masked_publish", f"{target_dir.rstrip('/')}/masked" if target_dir else None, "masked")
    masked = people.publish_masked(store.tables(run.run_id), copy, secret or secrets.token_hex())
    return people.masked_tenants(copy.tables(masked.run_id))


# diagnostics -------------------------------------------------------------------



def incomplete_unit_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unit lines that make no unit, with the reason."""
    return diagnostics.incomplete_unit_lines(_build(spark, source_dir).units)


def undated_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rent-roll rows without a start date: tenants but no contract or invoice."""
    return diagnostics.undated_rentals(_build(spark, source_dir))


def unit_rent_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct rent seen per unit, how often, and its first and last staging ids."""
    return diagnostics.unit_rent_history(_build(spark, source_dir).rent_rows)


def multi_rent_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units charged more than one rent in the rent roll."""
    return diagnostics.multi_rent_units(_build(spark, source_dir))


def repeated_unit_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units listed on more than one line, and whether the lines agree."""
    return diagnostics.repeated_unit_lines(_build(spark, source_dir).units)


def tenants_with_two_phones(spark: SparkSession, source_dir: str) -> DataFrame:
    """People who appear as several tenants because of different phones."""
    return diagnostics.tenants_with_two_phones(_build(spark, source_dir).tenant.df)


def shared_unit_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unit numbers held by several facilities and the invoice fan-out they cause by number-only links."""
    return diagnostics.shared_unit_numbers(_build(spark, source_dir))


def unknown_unit_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rent-roll rows that name no known unit, with the reason."""
    return diagnostics.unknown_unit_rentals(_build(spark, source_dir))


def date_format_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per date layout of the start and end date text."""
    return diagnostics.date_format_profile(_rent_lines(spark, source_dir))


def phone_length_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tenants whose cleaned phone is not a plausible 9- or 10-digit number."""
    return diagnostics.phone_length_flags(_build(spark, source_dir).tenant.df)


def redelivered_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals exported more than once under different landing ids."""
    return diagnostics.redelivered_rentals(read_table(spark, source_dir, RENT_ROLL_EXPORT))


def amount_owed_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each contract's amount owed against the sum of its invoice balances."""
    return diagnostics.amount_owed_reconciliation(_build(spark, source_dir))


def facility_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, rented units, open contracts and listed rent per facility."""
    return diagnostics.facility_occupancy(_build(spark, source_dir))


def contract_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units let twice at the same time."""
    return occupancy.contract_overlaps(_build(spark, source_dir).contract)


def monthly_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rented units and occupancy per facility and month, up to the latest extraction."""
    b = _build(spark, source_dir)
    last = read_table(spark, source_dir, RENT_ROLL_EXPORT).agg(F.max("extracted_at")).first()[0]
    return occupancy.monthly_occupancy(b.unit.df, b.contract, last)


def tenant_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contracts, open contracts and total amount owed per tenant."""
    return diagnostics.tenant_balances(_build(spark, source_dir))


# profiles ----------------------------------------------------------------------


def column_width_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Longest value of each text column of both staging tables."""
    b = _build(spark, source_dir)
    return profile.width_profile(staging.stage_units_output(b.units), "stage_units").unionByName(
        profile.width_profile(staging.stage_rent_roll_output(b.rent_rows), "stage_rent_roll")
    )


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs, exact distinct values and text lengths of every column of both landed exports."""
    return profile.column_profile(read_table(spark, source_dir, UNIT_EXPORT), UNIT_EXPORT).unionByName(
        profile.column_profile(read_table(spark, source_dir, RENT_ROLL_EXPORT), RENT_ROLL_EXPORT)
    )


def approx_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs and approximate distinct values of every column of both landed exports."""
    return profile.approx_column_profile(read_table(spark, source_dir, UNIT_EXPORT), UNIT_EXPORT).unionByName(
        profile.approx_column_profile(read_table(spark, source_dir, RENT_ROLL_EXPORT), RENT_ROLL_EXPORT)
    )


# Type map applied to the landed rent roll by ``lenient_column_cast``.
RENT_ROLL_TYPE_MAP = {"unit_number": "BIGINT", "monthly_rent": "FLOAT", "current_rent_owed": "FLOAT"}


def lenient_column_cast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert mapped rent-roll columns only where every value converts; report per column."""
    lines = read_table(spark, source_dir, RENT_ROLL_EXPORT).dropDuplicates(["line_id"])
    return profile.lenient_cast_report(lines, RENT_ROLL_TYPE_MAP)


# deliveries --------------------------------------------------------------------


def file_count_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manifest against landed files and lines: match, mismatch, undeclared, missing, unlisted."""
    return deliveries.file_count_reconciliation(
        read_table(spark, source_dir, EXPORT_FILES),
        read_table(spark, source_dir, UNIT_EXPORT),
        read_table(spark, source_dir, RENT_ROLL_EXPORT),
        read_table(spark, source_dir, EXPORT_LINES),
    )


def delivery_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours each delivered file took to arrive, and whether it arrived out of extraction order."""
    return deliveries.delivery_lag(read_table(spark, source_dir, EXPORT_FILES))


def late_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rent-roll lines written more than a day before the rest of their file."""
    return deliveries.late_lines(read_table(spark, source_dir, RENT_ROLL_EXPORT))


# raw CSV files -----------------------------------------------------------------

UNIT_FILE_PREFIX = "legacy_unit_"
RENT_ROLL_FILE_PREFIX = "legacy_rent_roll_"


def ingest_unit_csv_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw unit-list CSV file read into one text table, columns bound by header name."""
    lines = read_table(spark, source_dir, EXPORT_LINES)
    return csv_lines.read_csv_lines(lines, UNIT_FILE_PREFIX, csv_lines.UNIT_COLUMNS).df


def ingest_rent_roll_csv_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw rent-roll CSV file read into one text table, columns bound by header name."""
    lines = read_table(spark, source_dir, EXPORT_LINES)
    return csv_lines.read_csv_lines(lines, RENT_ROLL_FILE_PREFIX, csv_lines.RENT_ROLL_COLUMNS).df


def inferred_csv_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column types an exploratory read would infer for each raw CSV kind."""
    lines = read_table(spark, source_dir, EXPORT_LINES)
    units = csv_lines.read_csv_lines(lines, UNIT_FILE_PREFIX, csv_lines.UNIT_COLUMNS).df
    rents = csv_lines.read_csv_lines(lines, RENT_ROLL_FILE_PREFIX, csv_lines.RENT_ROLL_COLUMNS).df
    return (
        profile.inferred_types(units, list(csv_lines.UNIT_COLUMNS))
        .select(F.lit("unit").alias("kind"), "*")
        .unionByName(
            profile.inferred_types(rents, list(csv_lines.RENT_ROLL_COLUMNS)).select(F.lit("rent_roll").alias("kind"), "*")
        )
    )


def _csv_build(units: DataFrame, rents: DataFrame) -> RentalBuild:
    """A build over CSV records, their id standing in for line_id."""
    typed_units = staging.type_unit_lines(csv_lines.as_export_rows(units, csv_lines.UNIT_COLUMNS))
    typed_rents = staging.type_rent_roll(csv_lines.as_export_rows(rents, csv_lines.RENT_ROLL_COLUMNS))
    return RentalBuild(
        typed_units.withColumn("id", F.col("line_id")),
        staging.with_tenant_cleaning(typed_rents.withColumn("id", F.col("line_id"))),
        keyed=True,
    )


def _migrate_csv(spark: SparkSession, job: str, target_dir: str | None, units: DataFrame, rents: DataFrame) -> DataFrame:
    staging_store = _store(spark, job, target_dir, "csv-staging")
    run = migration.stage_to_store(_csv_build(units, rents), staging_store)
    store = _store(spark, job, target_dir)
    published = migration.publish_kept(migration.build_from_staging(staging_store, run.run_id), store)
    return migration.run_report(store, published)


@owned_scratch()
def csv_migration(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Migrate the landed raw CSV lines: typed staging, quarantine, five tables, publish and read-back."""
    return _migrate_csv(
        spark, "csv_migration", target_dir, ingest_unit_csv_files(spark, source_dir), ingest_rent_roll_csv_files(spark, source_dir)
    )


@owned_scratch()
def migrate_csv_folders(
    spark: SparkSession,
    unit_files: str,
    rent_roll_files: str,
    target_dir: str | None = None,
    unit_options: dict[str, str] | None = None,
    rent_roll_options: dict[str, str] | None = None,
) -> DataFrame:
    """Migrate a folder (or pattern) of unit lists and one of rent rolls, each read with its own CSV options."""
    units = csv_files.read_csv_records(spark, unit_files, csv_lines.UNIT_COLUMNS, **(unit_options or {})).df
    rents = csv_files.read_csv_records(spark, rent_roll_files, csv_lines.RENT_ROLL_COLUMNS, **(rent_roll_options or {})).df
    return _migrate_csv(spark, "csv_folder_migration", target_dir, units, rents)


def csv_folder_migration(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Migrate a folder of CSV files: unit lists named ``unit*.csv`` and rent rolls named ``rentRoll*.csv``."""
    folder = source_dir.rstrip("/")
    return migrate_csv_folders(spark, f"{folder}/unit*.csv", f"{folder}/rentRoll*.csv", target_dir)


# both legacy systems -------------------------------------------------------------


def unified_facility_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every spelling of a facility name in both legacy systems with the one that stands for it."""
    units = _unit_lines(spark, source_dir).select("facilityName").unionAll(ingest_unit_csv_files(spark, source_dir).select("facilityName"))
    rents = _rent_lines(spark, source_dir).select("facilityName").unionAll(ingest_rent_roll_csv_files(spark, source_dir).select("facilityName"))
    return unified.unified_names(units, rents)


@owned_scratch()
def unified_migration(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Migrate the exports of both legacy systems into one set of tables, with unified facility names."""
    exports = _build(spark, source_dir)
    lines = read_table(spark, source_dir, EXPORT_LINES)
    units = csv_lines.read_csv_lines(lines, UNIT_FILE_PREFIX, csv_lines.UNIT_COLUMNS)
    rents = csv_lines.read_csv_lines(lines, RENT_ROLL_FILE_PREFIX, csv_lines.RENT_ROLL_COLUMNS)
    files = _csv_build(units.df, rents.df)
    systems = [
        unified.System("legacy_a", exports.staged_units, exports.staged_rent_roll),
        unified.System("legacy_b", Keyed(files.units, units.rows), Keyed(files.rent_rows, rents.rows)),
    ]
    build = unified.stage_together(systems, _store(spark, "unified_migration", target_dir, "unified-staging"))
    return unified.publish_together(build, _store(spark, "unified_migration", target_dir))[1]


@owned_scratch()
def unified_tenants(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Every tenant of both legacy systems with the person behind it; stored as ``person``."""
    found = people.known_people([_rent_lines(spark, source_dir), ingest_rent_roll_csv_files(spark, source_dir)])
    return _stored(spark, "unified_tenants", target_dir, "person", found)


# incremental loads -------------------------------------------------------------


@owned_scratch()
def incremental_tenant_load(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Tenants loaded in two batches by extraction time, load-1 keys kept."""
    store = _store(spark, "incremental_tenant_load", target_dir, "incremental-tenants")
    return incremental.incremental_tenants(_build(spark, source_dir).rent_rows, store)


@owned_scratch()
def incremental_unit_load(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Units loaded in two batches by extraction time, load-1 facility and unit keys kept."""
    store = _store(spark, "incremental_unit_load", target_dir, "incremental-units")
    b = _build(spark, source_dir)
    return incremental.incremental_units(b.units, b.rent_rows, store)


@owned_scratch()
def incremental_migration(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Publish the older lines, then all of them with every issued key kept; rows added, changed and removed per table."""
    exports = Exports.read(spark, source_dir)
    store = _store(spark, "incremental_migration", target_dir, "incremental")
    first = incremental.merge_delivery(RentalBuild.to_publish(incremental.exports_before(exports)), store, first=True)
    second = incremental.merge_delivery(RentalBuild.to_publish(exports), store)
    return incremental.run_changes(store, first, second)


# streaming ---------------------------------------------------------------------



def _fresh(spark: SparkSession, job: str, target_dir: str | None) -> str:
    return f"{target_root(spark, job, target_dir)}/{new_run_id()}"


def streaming_rent_roll_ingest(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Stream the rent roll into typed staging, one row per line_id, resumable from its checkpoint."""
    path = f"{source_dir.rstrip('/')}/{RENT_ROLL_EXPORT}.parquet"
    # The same place on every call, so that a stopped ingest goes on where it was.
    base = f"{target_root(spark, 'streaming_rent_roll_ingest', target_dir)}/rent-roll-{zlib.crc32(path.encode()):08x}"
    schema = spark.read.parquet(path).schema
    rent_stream.ingest_rent_roll(spark, path, f"{base}/staging", f"{base}/checkpoint", schema)
    return spark.read.parquet(f"{base}/staging")


def streaming_late_lines(
    spark: SparkSession, source_dir: str, target_dir: str | None = None, *, by_delivery: bool = False
) -> DataFrame:
    """Rent-roll lines per extraction hour as a stream, lines behind the watermark dropped.

    Each file counts as one delivery.  With ``by_delivery`` all files that arrived since
    the last call do, in as many parts as they like, and the count goes on where it was.
    """
    path = f"{source_dir.rstrip('/')}/{RENT_ROLL_EXPORT}.parquet"
    if by_delivery:
        part = f"rent-roll-{zlib.crc32(path.encode()):08x}"
        base = f"{target_root(spark, 'streaming_late_lines', target_dir)}/{part}"
    else:
        base = _fresh(spark, "streaming_late_lines", target_dir)
    schema = spark.read.parquet(path).schema
    files = None if by_delivery else 1
    rent_stream.count_lines_per_hour(spark, path, f"{base}/hours", f"{base}/checkpoint", schema, max_files_per_trigger=files)
    return rent_stream.latest_hour_counts(spark, f"{base}/hours")


def streaming_migration(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Stream both exports into the five published tables, resumable; every published rental by its landed line."""
    # The same place on every call, so that a stopped migration goes on where it was.
    part = f"streamed-{zlib.crc32(source_dir.rstrip('/').encode()):08x}"
    store = _store(spark, "streaming_migration", target_dir, part)
    schemas = {name: read_table(spark, source_dir, name).schema for name in migration_stream.EXPORTS}
    migration_stream.migrate_streams(
        spark, source_dir, f"{store.root}/arrived", f"{store.root}/checkpoint", schemas, store
    )
    if store.latest_run_id() is None:
        return spark.createDataFrame([], published.RENTAL_LINES)
    return published.rent_roll_lines(store.tables())


# schema and counts ---------------------------------------------------------------


def target_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column types, nullability and widths the five tables are conformed to, checked on the built data."""
    b = _build(spark, source_dir)
    conformed = migration.conformed_targets(b)
    rows = []
    for spec in TARGETS:
        df = conformed[spec.name]
        types = dict((f.name, f.dataType.simpleString().upper()) for f in df.schema.fields)
        for pos, c in enumerate(spec.columns, start=1):
            rows.append((spec.name, pos, c.name, types[c.name], c.nullable, c.max_length))
    layout = spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, nullable boolean, max_length int"
    )
    nan_free = migration.nan_check(conformed)
    return layout.join(F.broadcast(nan_free), "table_name").drop("nan_free")


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the landed, staged and built tables, corrected and legacy-compatible."""
    b = RentalBuild.to_build(Exports.read(spark, source_dir))
    counts: list[tuple[str, DataFrame]] = [
        (t, read_table(spark, source_dir, t)) for t in (UNIT_EXPORT, RENT_ROLL_EXPORT, EXPORT_LINES, EXPORT_FILES)
    ]
    counts += [("stage_units", b.units), ("stage_rent_roll", b.rent_rows)]
    counts += [
        ("facility", b.facility.df), ("unit", b.unit.df), ("tenant", b.tenant.df),
        ("rentalContract", b.contract), ("rentalInvoice", b.invoice),
        ("unit_compat", b.unit_compat.df), ("rentalContract_compat", b.contract_compat.df),
    ]
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in counts]
    pairings = compat.compat_invoice_counts(b.rent_rows, b.contract_compat.df, b.unit_compat.df)
    parts.append(
        pairings.agg(F.coalesce(F.sum("invoices"), F.lit(0)).cast("bigint").alias("rows")).select(
            F.lit("rentalInvoice_compat").alias("table_name"), "rows"
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
