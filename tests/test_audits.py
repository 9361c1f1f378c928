"""Each planted violation is found by its audit, and no other."""

from __future__ import annotations

from stowage.operators import audit
from stowage.plans import quality
from stowage.plans.build import RentalBuild
from tests.rental_rows import GOLDEN_RENTS, GOLDEN_UNITS, exports

LONG_NAME = "F" * 101  # made-up facility name one character over the limit
EXACT_NAME = "G" * 100


def test_limits_found(spark):
    units = GOLDEN_UNITS + [(LONG_NAME, "1", "5x5x8 (WxLxH)", "Boat/RV Parking (Covered)"), (EXACT_NAME, "1", "5x5x8 (WxLxH)", "Self-Storage ")]
    rents = GOLDEN_RENTS + [("Mill Lane", "58", "Kim", "Lo", "555", "k@example.com", "2025-01-01", None, "100000000", "-1")]
    b = RentalBuild.from_exports(exports(spark, units, rents))
    found = sorted((r["table_name"], r["column_name"], r["value"], r["max_allowed"]) for r in quality.limits_report(quality.audit_frames(b)).collect())
    assert found == [
        ("facility", "name", LONG_NAME, "100"),
        ("rentalInvoice", "invoiceamount", "100000000.0", "decimal(10,2)"),
        ("unit", "monthlyrent", "100000000.0", "decimal(10,2)"),
        ("unit", "unittype", "Boat/RV Parking (Covered)", "20"),
    ]
    report = {(r["table_name"], r["rule"], r["column_name"]): r["violations"] for r in quality.constraint_report(quality.audit_frames(b)).collect()}
    assert sum(report.values()) == 4


def test_duplicates_and_orphans(spark):
    child = spark.createDataFrame([(1, 10), (2, 11), (3, None), (4, 10)], "id bigint, parent bigint")
    parent = spark.createDataFrame([(10,), (12,)], "pid bigint")
    orphans = [tuple(r) for r in audit.orphans(child, "c", "parent", "id", parent, "pid").collect()]
    assert orphans == [("c", "parent", 2, 11)]
    dups = [tuple(r) for r in audit.duplicate_values(child, "c", "natural_key", ["parent"]).collect()]
    assert dups == [("c", "natural_key", "parent", "10", 2)]


def test_compat_tables_repeat_the_unit_natural_key(spark):
    units = GOLDEN_UNITS + [GOLDEN_UNITS[4]]
    b = RentalBuild.from_exports(exports(spark, units, GOLDEN_RENTS))
    found = [tuple(r) for r in quality.unique_report(quality.compat_frames(b)).collect()]
    assert found == [("unit", "natural_key", "facilityid,number", "1,112", 2)]
