"""Incremental loads keep issued keys and number only new natural keys."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from stowage.operators.publish import RunStore
from stowage.plans import incremental, tables
from stowage.plans.build import RentalBuild
from tests.rental_rows import RENT_SCHEMA, UNIT_SCHEMA

OLD, NEW = dt.datetime(2025, 6, 1), dt.datetime(2026, 3, 1)

# Made-up exports: some lines extracted before the cut-off, some after.
UNITS = [
    (1, "u", 2, "Harbor West", "5", "5x5x8 (WxLxH)", "Self-Storage", OLD),
    (2, "u", 3, "Harbor East", "9", "5x5x8 (WxLxH)", "Self-Storage", OLD),
    (3, "u", 4, "Alder Point", "1", "5x5x8 (WxLxH)", "Self-Storage", NEW),
    (4, "u", 5, "Harbor East", "2", "5x5x8 (WxLxH)", "Self-Storage", NEW),
]
RENTS = [
    (10, "r", 2, "Harbor East", "9", "Zed", "Ng", "555", None, "2025-01-01", None, "10", "0", OLD),
    (11, "r", 3, "Harbor East", "9", "Amy", "Ng", "555", "a@example.com", "2025-01-01", None, "12", "0", NEW),
    (12, "r", 4, "Harbor West", "5", "Zed", "Ng", "555", None, "2025-01-01", None, "30", "0", NEW),
    (13, "r", 5, "Harbor East", "2", "Bo", "Li", "556", None, "2025-01-01", None, "40", "0", OLD),
]


def _build(spark):
    return RentalBuild(spark.createDataFrame(UNITS, UNIT_SCHEMA), spark.createDataFrame(RENTS, RENT_SCHEMA))


def test_incremental_tenants(spark):
    b = _build(spark)
    store = RunStore(spark, tempfile.mkdtemp(prefix="stowage-test-inc-"))
    got = incremental.incremental_tenants(b.rent_rows, store)
    rows = sorted((r["tenantid"], r["firstname"], r["first_load"]) for r in got.collect())
    assert rows == [(1, "Zed", True), (2, "Bo", True), (3, "Amy", False)]
    full = tables.tenant_output(b.tenant.df).drop("tenantid")
    assert got.drop("tenantid", "first_load").exceptAll(full).isEmpty() and full.exceptAll(got.drop("tenantid", "first_load")).isEmpty()


def test_incremental_units(spark):
    b = _build(spark)
    store = RunStore(spark, tempfile.mkdtemp(prefix="stowage-test-inc-"))
    got = incremental.incremental_units(b.units, b.rent_rows, store)
    rows = sorted((r["unitid"], r["facilityid"], r["number"], str(r["monthlyrent"]), r["first_load"]) for r in got.collect())
    # Load 1 ranks Harbor East 9 before Harbor West 5; the new units follow in (facility, number) order.
    assert rows == [(1, 1, "9", "12.00", True), (2, 2, "5", "30.00", True), (3, 3, "1", "None", False), (4, 1, "2", "40.00", False)]
    facilities = {r["name"]: r["facilityid"] for r in store.read("facility").collect()}
    assert facilities == {"Harbor East": 1, "Harbor West": 2, "Alder Point": 3}
    assert got.agg(F.count_distinct("unitid")).first()[0] == 4
