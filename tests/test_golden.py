"""The end-to-end golden case and one case per quirk, in corrected and compatible modes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from stowage.plans import quality, tables
from stowage.plans.build import RentalBuild
from tests.rental_rows import GOLDEN_RENTS, GOLDEN_UNITS, exports

D = dt.datetime


def rows(df, order):
    return [tuple(r) for r in df.orderBy(order).collect()]


@pytest.fixture(scope="module")
def golden(spark):
    return RentalBuild.from_exports(exports(spark, GOLDEN_UNITS, GOLDEN_RENTS))


EXPECTED_UNITS = [
    (1, 1, "31", 4.0, 6.0, 8.0, "Locker", Decimal("40.00")),
    (2, 1, "58", 4.0, 5.0, 8.0, "Locker", None),
    (3, 1, "112", 9.0, 9.0, 9.0, "Self-Storage", None),
    (4, 2, "58", 6.0, 9.0, 8.0, "Self-Storage", None),
    (5, 2, "204", 12.0, 20.0, 10.0, "Vehicle", Decimal("310.00")),
    (6, 3, "7", 10.0, 15.0, 12.0, "Climate-Controlled", Decimal("95.75")),
]
EXPECTED_TENANTS = [
    (1, "Noor", "Ekström", "noor@example.org", "3035550144"),
    (2, "Jules", "O'Dell", "jules@example.org", "3035550178"),
]
EXPECTED_CONTRACTS = [
    (1, 6, 1, D(2025, 3, 9), None, Decimal("0.00")),
    (2, 1, 2, D(2024, 12, 30), D(2026, 1, 15), Decimal("-12.50")),
    (3, 5, 1, D(2025, 6, 1), None, Decimal("620.00")),
]
EXPECTED_INVOICES = [
    (1, 1, D(2025, 4, 1), Decimal("95.75"), Decimal("0.00")),
    (2, 2, D(2025, 1, 1), Decimal("40.00"), Decimal("-12.50")),
    (3, 3, D(2025, 7, 1), Decimal("310.00"), Decimal("620.00")),
]


def test_golden_corrected(golden):
    t = golden.targets()
    assert rows(t["facility"], "facilityid") == [(1, "Cedar Yard"), (2, "Mill Lane"), (3, "Old Brewery")]
    assert rows(t["unit"], "unitid") == EXPECTED_UNITS
    assert rows(t["tenant"], "tenantid") == EXPECTED_TENANTS
    assert rows(t["rentalContract"], "rentalcontractid") == EXPECTED_CONTRACTS
    assert rows(t["rentalInvoice"], "invoiceid") == EXPECTED_INVOICES


def test_golden_compatible(golden):
    f = quality.compat_frames(golden)
    assert rows(f["unit"], "unitid") == EXPECTED_UNITS
    assert rows(f["rentalContract"], "rentalcontractid") == EXPECTED_CONTRACTS
    assert rows(f["rentalInvoice"], "invoiceid") == EXPECTED_INVOICES


def test_golden_passes_every_audit(golden):
    report = quality.constraint_report(quality.audit_frames(golden))
    assert report.where("violations > 0").count() == 0
    assert report.count() == 34


def counts(b: RentalBuild, compat: bool):
    if compat:
        return (b.unit_compat.df.count(), b.tenant.df.count(), b.contract_compat.df.count(), b.invoice_compat.df.count())
    return (b.unit.df.count(), b.tenant.df.count(), b.contract.count(), b.invoice.count())


NEW_TENANT = ("Sky", "Reed", "202-555-0199", "sky@example.com", "2025-05-01", None)

CASES = {
    # A new tenant also rents Cedar Yard 31, at 55.
    "rent_change": (GOLDEN_UNITS, GOLDEN_RENTS + [("Cedar Yard", "31", *NEW_TENANT, "55", "0")], (7, 3, 6, 10), (6, 3, 4, 4)),
    # The unit line Cedar Yard 112 is listed twice.
    "repeated_line": (GOLDEN_UNITS + [GOLDEN_UNITS[4]], GOLDEN_RENTS, (7, 2, 3, 3), (6, 2, 3, 3)),
    # Jules also rents Cedar Yard 112 with another phone.
    "second_phone": (
        GOLDEN_UNITS,
        GOLDEN_RENTS + [("Cedar Yard", "112", "Jules", "O'Dell", "303-555-0102", "jules@example.org", "2025-01-01", None, "99", "0")],
        (6, 3, 6, 6),
        (6, 3, 4, 4),
    ),
    # A new tenant rents unit 58 in both facilities that have one.
    "shared_number": (
        GOLDEN_UNITS,
        GOLDEN_RENTS + [(name, "58", *NEW_TENANT, "120", "0") for name in ("Mill Lane", "Cedar Yard")],
        (6, 3, 5, 7),
        (6, 3, 5, 5),
    ),
    # Jules's email is blank: the tenant is still found by NULL-safe lookup.
    "null_email": (
        GOLDEN_UNITS,
        [row[:5] + (None,) + row[6:] if row[2] == "Jules" else row for row in GOLDEN_RENTS],
        (6, 2, 3, 3),
        (6, 2, 3, 3),
    ),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_quirk_counts(spark, case):
    units, rents, compat_counts, corrected_counts = CASES[case]
    b = RentalBuild.from_exports(exports(spark, units, rents))
    assert counts(b, True) == compat_counts
    assert counts(b, False) == corrected_counts


def test_undated_row_makes_tenant_but_no_contract(spark):
    rents = GOLDEN_RENTS + [("Cedar Yard", "112", "Sky", "Reed", "202-555-0199", "sky@example.com", None, None, "80", "0")]
    b = RentalBuild.from_exports(exports(spark, GOLDEN_UNITS, rents))
    assert counts(b, False) == (6, 3, 3, 3)
    # The compatible invoices keep the undated row, with no due date: a NOT NULL violation.
    nulls = quality.not_null_report(quality.compat_frames(b))
    assert nulls.where("table_name = 'rentalInvoice' and column_name = 'invoiceduedate'").first()["nulls"] == 1


def test_unknown_unit_is_a_not_null_violation(spark):
    rents = GOLDEN_RENTS + [("Cedar Yard", "977", *NEW_TENANT, "80", "0")]
    b = RentalBuild.from_exports(exports(spark, GOLDEN_UNITS, rents))
    nulls = {(r["table_name"], r["column_name"]): r["nulls"] for r in quality.not_null_report(quality.audit_frames(b)).collect()}
    assert nulls[("rentalContract", "unitid")] == 1
    assert sum(nulls.values()) == 1


def test_tenant_lookup_keeps_row_count_under_null_skew(spark):
    # Many rows share one tenant with NULL email; each row still gets exactly one tenant id.
    rents = [("Cedar Yard", "31", "Robin", "Vale", None, None, "2025-06-01", None, "150", "0")] * 40
    b = RentalBuild.from_exports(exports(spark, GOLDEN_UNITS, rents))
    keyed = tables.with_tenant_id(b.rent_rows, b.tenant.df)
    assert keyed.count() == 40
    assert keyed.select("tenantid").distinct().count() == 1
