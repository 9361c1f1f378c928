"""Reports over built tables, on a few rentals whose figures are worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from stowage.plans import diagnostics
from stowage.plans.build import RentalBuild
from tests.rental_rows import GOLDEN_RENTS, GOLDEN_UNITS, exports

# A made-up tenant rents unit 58 of two facilities; the second rental has no amount owed, a third no readable start:
# it makes a contract, but no invoice.
ADA = ("Ada", "Low", "303 555 0190", None)
MORE_RENTS = [
    ("Cedar Yard", "58", *ADA, "2025-01-02", None, "20", "10"),
    ("Mill Lane", "58", *ADA, "2025-01-03", "2025-02-01", "30", None),
    ("Old Brewery", "7", *ADA, "soon", None, "30", "99"),
]


@pytest.fixture(scope="module")
def build(spark):
    return RentalBuild.from_exports(exports(spark, GOLDEN_UNITS, [*GOLDEN_RENTS, *MORE_RENTS]))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_tenant_balances(build):
    assert _rows(diagnostics.tenant_balances(build)) == [
        (1, 2, 2, Decimal("620.00")),
        (2, 1, 0, Decimal("-12.50")),
        (3, 3, 2, Decimal("109.00")),
    ]


def test_amount_owed_against_invoice_balances(build):
    owed = [Decimal(x) if x else None for x in ("0.00", "-12.50", "620.00", "10.00", None)]
    expected = [(i, x, x, True) for i, x in enumerate(owed, 1)] + [(6, Decimal("99.00"), None, False)]
    assert _rows(diagnostics.amount_owed_reconciliation(build)) == expected


def test_shared_unit_numbers(build):
    # Linked by number alone, each of the two rentals of a unit 58 meets both contracts.
    assert _rows(diagnostics.shared_unit_numbers(build)) == [("58", 2, 2, 4)]


def test_date_format_profile(build):
    got = {(r["column_name"], r["pattern"]): r["rows"] for r in diagnostics.date_format_profile(build.rent_rows).collect()}
    assert got.pop(("rentStartDate", "unreadable")) == 1 and got.pop(("rentEndDate", "null")) == 4
    assert got == {
        ("rentStartDate", "MMM d, yyyy"): 1,
        ("rentStartDate", "M/d/yyyy"): 1,
        ("rentStartDate", "yyyyMMdd"): 1,
        ("rentStartDate", "yyyy-M-d"): 2,
        ("rentEndDate", "M/d/yyyy"): 1,
        ("rentEndDate", "yyyy-M-d"): 1,
    }
