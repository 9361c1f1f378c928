"""Publishing: quarantine, audits before writes, read-back, reruns and failed runs."""

from __future__ import annotations

import tempfile

import pytest

from stowage.operators.publish import RunStore
from stowage.plans import jobs, migration, quality
from stowage.plans.build import RentalBuild
from tests.rental_rows import GOLDEN_RENTS, GOLDEN_UNITS, exports

# Made-up dirty rows: a unit line without a number, one with an unreadable size,
# a rental of an unknown unit and one with a money value that is not a number.
DIRTY_UNITS = GOLDEN_UNITS + [("Cedar Yard", None, "5x5x8 (WxLxH)", "Self-Storage"), ("Mill Lane", "12", "big", "Self-Storage")]
DIRTY_RENTS = GOLDEN_RENTS + [
    ("Cedar Yard", "977", "Sky", "Reed", "202-555-0199", "sky@example.com", "2025-05-01", None, "80", "0"),
    ("Mill Lane", "58", "Lee", "Park", "202-555-0155", "lee@example.com", "2025-05-01", None, "$80", "0"),
]


def store(spark):
    return RunStore(spark, tempfile.mkdtemp(prefix="stowage-test-store-"))


def test_full_migration_quarantines_and_publishes(spark):
    s = store(spark)
    run = migration.publish_kept(RentalBuild.from_exports(exports(spark, DIRTY_UNITS, DIRTY_RENTS)), s)
    assert run.rows == {"facility": 3, "unit": 6, "tenant": 2, "rentalContract": 3, "rentalInvoice": 3, "quarantine": 4}
    q = {(r["source"], tuple(r["reasons"])) for r in s.read("quarantine").collect()}
    assert q == {
        ("unit", ("number_missing",)),
        ("unit", ("size_unresolved",)),
        ("rent_roll", ("unknown_unit",)),
        ("rent_roll", ("money_not_number",)),
    }
    published = {t: s.read(t) for t in migration.TARGET_TABLES}
    frames = {
        "facility": published["facility"],
        "unit": published["unit"].withColumn("latest_rent", published["unit"]["monthlyrent"].cast("double")),
        "tenant": published["tenant"],
        "rentalContract": published["rentalContract"].withColumn("currentRentOwed", published["rentalContract"]["currentamountowed"].cast("double")),
        "rentalInvoice": published["rentalInvoice"]
        .withColumn("monthlyRent", published["rentalInvoice"]["invoiceamount"].cast("double"))
        .withColumn("currentRentOwed", published["rentalInvoice"]["invoicebalance"].cast("double")),
    }
    assert quality.constraint_report(frames).where("violations > 0").count() == 0


def test_rerun_is_identical(spark):
    s = store(spark)
    ex = exports(spark, DIRTY_UNITS, DIRTY_RENTS)
    out = {r["table_name"]: r for r in migration.rerun_comparison(spark, ex, s).collect()}
    assert set(out) == set(migration.STORED_TABLES)
    assert all(r["same"] and r["rows_first"] == r["rows_second"] for r in out.values())


def test_strict_run_fails_and_keeps_previous(spark):
    s = store(spark)
    good = exports(spark, GOLDEN_UNITS, GOLDEN_RENTS)
    bad = exports(spark, GOLDEN_UNITS, DIRTY_RENTS)
    out = {r["table_name"]: r for r in migration.failed_publish_comparison(spark, good, bad, s).collect()}
    assert all(r["unchanged"] for r in out.values())
    assert out["rentalContract"]["rows_after"] == 3


def test_strict_run_lists_every_violation(spark):
    found, run = migration.publish_strict(RentalBuild.from_exports(exports(spark, DIRTY_UNITS, DIRTY_RENTS)), store(spark))
    assert run is None
    reasons = sorted((r["source"], r["reason"]) for r in found.collect())
    assert ("rentalContract", "not_null:unitid") in reasons
    assert ("rent_roll", "unknown_unit") in reasons and ("unit", "number_missing") in reasons


def test_strict_run_publishes_clean_input(spark):
    s = store(spark)
    found, run = migration.publish_strict(RentalBuild.from_exports(exports(spark, GOLDEN_UNITS, GOLDEN_RENTS)), s)
    assert found.count() == 0 and run is not None
    assert s.read("rentalInvoice").count() == 3 and s.read("quarantine").count() == 0


def test_empty_staging_stops_before_writing(spark):
    s = store(spark)
    with pytest.raises(migration.EmptyStagingError):
        migration.publish_kept(RentalBuild.from_exports(exports(spark, GOLDEN_UNITS, [])), s)
    assert s.latest_run_id() is None


def test_refresh_from_staging_equals_full_migration(spark):
    ex = exports(spark, DIRTY_UNITS, DIRTY_RENTS)
    stage_store, target = store(spark), store(spark)
    staged = migration.stage_to_store(RentalBuild.from_exports(ex), stage_store)
    assert staged.rows == {"unit": 8, "rentRoll": 5}
    refreshed = migration.publish_kept(migration.build_from_staging(stage_store, staged.run_id), target)
    direct_store = store(spark)
    direct = migration.publish_kept(RentalBuild.from_exports(ex), direct_store)
    assert refreshed.rows == direct.rows
    for t in migration.STORED_TABLES:
        assert migration.same_rows(target.read(t), direct_store.read(t))


def test_jobs_share_a_target_folder(spark, sf0001):
    """Each set of tables has its own run log, so no job hides the tables of another."""
    folder = tempfile.mkdtemp(prefix="stowage-test-shared-")
    jobs.raw_staging_load(spark, sf0001, folder)
    jobs.full_migration(spark, sf0001, folder)
    jobs.incremental_tenant_load(spark, sf0001, folder)
    jobs.stage_units(spark, sf0001, folder)
    for table in migration.STORED_TABLES:
        assert RunStore(spark, f"{folder}/target").read(table).columns
    jobs.target_refresh(spark, sf0001, folder)
    assert RunStore(spark, f"{folder}/staging").runs().select("run_id").distinct().count() == 1


def test_the_run_completed_last_is_read(spark):
    s = store(spark)
    s._mark_complete("started-second", {"unit": 1})
    s._mark_complete("started-first", {"unit": 1})
    assert s.latest_run_id() == "started-first"
