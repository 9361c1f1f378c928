"""People behind several tenants, and tenants whose personal data is masked.  All tenants are made up for the tests."""

from __future__ import annotations

import random
import tempfile
from pathlib import Path

import pytest

from stowage.operators.components import smallest_reachable
from stowage.operators.publish import RunStore
from stowage.plans import migration, people
from stowage.plans.build import RentalBuild
from tests.rental_rows import exports

FIELDS = "firstName string, lastName string, phone string, email string, rentStartDate string, rentEndDate string"


def _rent_rows(spark, tenants):
    return spark.createDataFrame([(*t, None, None) for t in tenants], FIELDS)


def test_tenants_of_one_person(spark):
    first = [
        ("Ana", "Diaz", "201-555-0001", "ana@example.com"),
        (" ana ", "DIAZ", "2015550002", "ANA@example.com "),
        ("Ana", "Diaz", "2015550002", None),
        ("Ana", "Díaz", "2015550002", None),
        ("Ana", "Diaz", None, None),
        (None, "Diaz", "2015550002", "ana@example.com"),
        ("", "", "2015550002", ""),
    ]
    second = [("Ana", "Diaz", "(201) 555 0001", "new@example.com"), ("Bo", "Lee", "", ""), ("Bo", "Lee", "", None), ("Ana", "Diaz", "2015550002", None)]
    found = people.known_people([_rent_rows(spark, first * 2), _rent_rows(spark, second)]).collect()
    assert len(found) == 10
    ana = [r for r in found if r["tenants"] > 1]
    assert {(r["phone"], r["email"]) for r in ana} == {
        ("2015550001", "ana@example.com"), ("2015550002", "ANA@example.com "), ("2015550002", None), ("2015550001", "new@example.com"),
    }
    assert {(r["tenants"], r["systems"]) for r in ana} == {(4, 2)}
    assert len({r["person"] for r in ana}) == 1
    assert len({r["person"] for r in found}) == 7
    assert {r["systems"] for r in found if r["tenants"] == 1} == {1}


@pytest.mark.parametrize("seed", [1, 2])
def test_smallest_reachable_row(spark, seed):
    """Compared with spreading labels row by row; the second half is one long chain."""
    rng = random.Random(seed)
    rows = [(rng.randrange(60), rng.randrange(50)) for _ in range(60)] + [(100 + (i * 37) % 41, 1000 + i + k) for i in range(40) for k in range(2)]
    want = {i: i for i, _ in rows}
    for _ in rows:
        for key in {k for _, k in rows}:
            members = [i for i, k in rows if k == key]
            want |= dict.fromkeys(members, min(want[i] for i in members))
    got = smallest_reachable(spark.createDataFrame(rows, "id long, key long"), "id", ["key"], "group").collect()
    assert {r["id"]: r["group"] for r in got} == want


def test_masked_copy_keeps_links_and_amounts(spark):
    units = [("Oak", "1", "5x5x8 (WxLxH)", "Locker")]
    rents = [
        ("Oak", "1", "Uma", "Uma", "555", None, "2025-01-01", None, "10", "4.50"),
        ("Oak", "1", "Uma", "Bell", "", "u@example.com", "2025-02-01", None, "10", "1"),
        ("Oak", "1", "Uma", "Bell", "", "u@example.com", "2025-03-01", None, "10", "2"),
        ("Oak", "1", None, "Solo", "555", None, "2025-04-01", None, "10", None),
    ]
    store = RunStore(spark, tempfile.mkdtemp(prefix="stowage-test-plain-"))
    migration.publish_kept(RentalBuild.from_exports(exports(spark, units, rents)), store)
    plain = store.tables()

    def masked(secret):
        copy = RunStore(spark, tempfile.mkdtemp(prefix="stowage-test-masked-"))
        people.publish_masked(plain, copy, secret)
        assert not any(secret.encode() in f.read_bytes() for f in Path(copy.root).rglob("*") if f.is_file())
        assert set(copy.tables()) == set(migration.TARGET_TABLES)
        assert copy.read("rentalInvoice").exceptAll(plain["rentalInvoice"]).isEmpty()
        return {r["tenantid"]: r for r in people.masked_tenants(copy.tables()).collect()}

    one, again, other = masked("first secret"), masked("first secret"), masked("second secret")
    names = {r["tenantid"]: r for r in plain["tenant"].collect()}
    assert one == again
    assert set(one) == set(names)
    for column, width in (("firstname", 50), ("lastname", 50), ("email", 100), ("phone", 20)):
        pairs = {(names[i][column], one[i][column]) for i in names}
        assert len({p[0] for p in pairs}) == len({p[1] for p in pairs}) == len(pairs)
        assert all((value is None) == (mask is None) for value, mask in pairs)
        assert all(len(mask) <= width and mask != value for value, mask in pairs if mask)
        assert all(one[i][column] != other[i][column] for i in names if names[i][column] is not None)
    uma = next(r for i, r in one.items() if names[i]["firstname"] == "Uma" and names[i]["lastname"] == "Uma")
    assert uma["firstname"] != uma["lastname"]
    assert sorted((r["contracts"], str(r["amount_owed"])) for r in one.values()) == [(1, "4.50"), (1, "None"), (2, "3.00")]
    assert {r["firstname"] for r in store.read("tenant").collect()} == {"Uma", None}
