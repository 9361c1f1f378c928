"""Monthly invoices and rentals listed by several deliveries, against plain loops; key blocks and crowded tenants."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from stowage.operators.audit import suspect_keys
from stowage.operators.publish import RunStore
from stowage.plans import compat, published, rentals
from stowage.plans.build import RentalBuild
from tests.rental_rows import RENT_SCHEMA, UNIT_SCHEMA

LAST = dt.datetime(2025, 6, 1, 9, 0)


def _next(due: dt.datetime) -> dt.datetime:
    return due.replace(year=due.year + due.month // 12, month=due.month % 12 + 1)


def test_monthly_invoices(spark):
    first = dt.datetime(2025, 2, 1)
    cases = [  # first due date, end, amount, owed
        (first, None, 100, 250), (first, None, 100, 990), (first, dt.datetime(2025, 4, 1), 100, 150), (first, dt.datetime(2025, 4, 1, 0, 0, 1), 100, 150),
        (first, dt.datetime(2024, 1, 1), 100, 30), (first.replace(hour=10), None, 80, 80), (dt.datetime(2026, 1, 1), None, 50, 0),
        (first, None, None, 70), (first, None, -5, 70), (first, None, 100, -20), (first, None, 100, None), (dt.datetime(2024, 11, 1), None, 10, 15),
    ]
    contracts = [(i + 1, end, None if owed is None else Decimal(owed)) for i, (_, end, _, owed) in enumerate(cases)]
    invoices = [(9, i + 1, due, None if amount is None else Decimal(amount)) for i, (due, _, amount, _) in enumerate(cases)]
    run = {
        "rentalContract": spark.createDataFrame(contracts, "rentalcontractid long, enddate timestamp_ntz, currentamountowed decimal(10,2)"),
        "rentalInvoice": spark.createDataFrame(invoices, "invoiceid long, rentalcontractid long, invoiceduedate timestamp_ntz, invoiceamount decimal(10,2)"),
    }
    expected = []
    for i, (due, end, amount, owed) in enumerate(cases, 1):
        dues = [due]
        while (due := _next(due)) <= LAST and (end is None or due < end):
            dues.append(due)
        balances, left = [], owed
        for k in reversed(range(len(dues))):
            share = left if k == 0 or owed is None else max(0, min(left, max(0, amount or 0)))
            balances.insert(0, share)
            left = None if owed is None else left - share
        expected += [(i, d, amount, b) for d, b in zip(dues, balances)]
    got = published.monthly_invoices(run, LAST).orderBy("invoiceid").collect()
    assert [tuple(r)[1:] for r in got] == expected
    assert [r["invoiceid"] for r in got] == list(range(1, len(expected) + 1))


def test_rentals_are_published_once(spark):
    """Made-up rows: one rental exported three times, its last export being neither the last line nor the first."""
    old, new = dt.datetime(2025, 6, 1), dt.datetime(2025, 7, 1)
    units = [(1, "u", 2, "Elm Court", "9", "5x5x8 (WxLxH)", "Locker", old)]

    def rent(line, start, end, owed, when, first="Ida"):
        return (line, "r", line, "Elm Court", "9", first, "Roth", "555", None, start, end, "10", owed, when)

    rows = [rent(10, "2025-01-05", "2025-03-01", "1", old), rent(11, "01/05/2025", None, "2", new), rent(12, "Jan 5, 2025", "2025-04-01", "3", old),
            rent(13, "2025-02-05", None, "4", old), rent(14, "2025-01-05", None, None, old, "Bo"), rent(15, "2025-01-05", None, "5", old, "Bo")]
    store = RunStore(spark, tempfile.mkdtemp(prefix="stowage-test-rentals-"))
    build = RentalBuild(spark.createDataFrame(units, UNIT_SCHEMA), spark.createDataFrame(rows, RENT_SCHEMA))
    found = {r["line_id"]: (r["tenantid"], r["enddate"], r["exports"]) for r in rentals.publish_current(build, store).collect()}
    assert found == {11: (1, None, 3), 13: (1, None, 1), 15: (2, None, 2)}
    run = store.tables()
    assert sorted(int(r["currentamountowed"]) for r in run["rentalContract"].collect()) == [2, 4, 5]
    assert {t: df.count() for t, df in run.items()} == {"facility": 1, "unit": 1, "tenant": 2, "rentalContract": 3, "rentalInvoice": 3, "quarantine": 0}


def test_only_overlapping_blocks_are_searched_for_repeated_keys(spark):
    ids = spark.range(1, 41).withColumnRenamed("id", "key")
    apart = spark.createDataFrame([(1, 8), (8, 30), (30, 41)], "start long, stop long")
    assert suspect_keys(ids, "key", apart, span=10).count() == 0
    overlap = spark.createDataFrame([(1, 8), (8, 32), (31, 41)], "start long, stop long")
    assert sorted(r["key"] for r in suspect_keys(ids, "key", overlap, span=10).collect()) == list(range(30, 40))


def test_crowded_tenants_meet_their_rows_in_parts(spark):
    schema = "first_clean string, last_clean string, email string"
    tenants = [(None, None, None, i) for i in range(25)] + [("a", "b", None, 30), ("a", "b", None, 31), ("c", "d", "e", 32)]
    rows = [(None, None, None, 1), (None, None, None, 2), ("a", "b", None, 3), ("c", "d", "e", 4)]
    tenant, dated = spark.createDataFrame(tenants, schema + ", tenantid long"), spark.createDataFrame(rows, schema + ", line_id long")
    plain = sorted((r[3], t[3]) for r in rows for t in tenants if r[:3] == t[:3])
    for block in (1000, 4):
        assert sorted((r["line_id"], r["tenantid"]) for r in compat.tenants_by_name_and_email(dated, tenant, block).collect()) == plain
