"""Lookups leave names, phones and emails where they are, and still find exactly the right rows."""

from __future__ import annotations

import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stowage.operators import keys, lookup
from stowage.plans import compat, migration, published, quality, tables
from stowage.plans.build import RentalBuild
from tests.rental_rows import GOLDEN_RENTS, GOLDEN_UNITS, exports
from tests.test_plans import plan_text

PEOPLE = [("Ana", None, "5551"), (None, "Ana", "5551"), ("Ana", "Lind", None), ("Ana", "Lind", "5551"), (None, None, None)]


def moved(df, column: str) -> list[str]:
    """The shuffles and broadcasts of a plan that carry ``column``."""
    found = re.findall(r"\) (\w*Exchange)\nInput \[\d+\]: \[([^\n]*)\]", plan_text(df))
    return [kind for kind, columns in found if re.search(rf"\b{column}#", columns)]


@pytest.fixture()
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("equal_hashes", [False, True])
def test_text_keys_are_told_apart_with_nulls_and_equal_hashes(spark, monkeypatch, equal_hashes):
    if equal_hashes:
        monkeypatch.setattr(lookup, "key_hash", lambda names: F.lit(1).cast("bigint"))
    columns = ["first", "last", "phone"]
    people = spark.createDataFrame([(*p, i) for i, p in enumerate(PEOPLE)], "first string, last string, phone string, person int")
    rows = spark.createDataFrame([(*PEOPLE[i % 5], i) for i in range(20)], "first string, last string, phone string, n int")
    got = lookup.text_key_join(rows, people, columns)
    assert sorted(got.columns) == ["n", "person"]
    assert sorted((r["n"], r["person"]) for r in got.collect()) == [(i, i % 5) for i in range(20)]


def test_contracts_find_their_tenants_without_moving_emails(spark, monkeypatch, no_broadcast):
    b = RentalBuild.from_exports(exports(spark, GOLDEN_UNITS, GOLDEN_RENTS))
    rows, unit, tenant = b.rent_rows, b.unit.df, b.tenant.df
    monkeypatch.setattr(tables, "materialize", lambda df, label: df)
    assert not moved(tables.build_contract(rows, unit, tenant), "email")


def test_legacy_contracts_find_their_tenants_without_moving_emails(spark, no_broadcast):
    b = RentalBuild.from_exports(exports(spark, GOLDEN_UNITS, GOLDEN_RENTS))
    assert not moved(compat.tenants_by_name_and_email(b.rent_rows, b.tenant.df), "email")


def test_unlisted_units_are_found_without_shuffling_the_rows(spark, no_broadcast):
    b = RentalBuild.from_exports(exports(spark, GOLDEN_UNITS, GOLDEN_RENTS))
    many = spark.range(3000).select(F.lit("Made-up Hall").alias("facilityName"), F.col("id").cast("int").alias("unitNumber"))
    listed = b.units.select("facilityName", "unitNumber").unionByName(many)
    rows = b.rent_rows
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    found = quality.rent_row_reasons(rows, listed)
    assert not moved(found, "email")
    named = {(r["facilityName"], r["unitNumber"]) for r in listed.collect()}
    for r in found.collect():
        assert ("unknown_unit" in r["reasons"]) == ((r["facilityName"], r["unitNumber"]) not in named)


def test_published_rent_roll_shuffles_emails_once(spark, no_broadcast):
    b = RentalBuild.from_exports(exports(spark, GOLDEN_UNITS, GOLDEN_RENTS))
    rentals = published.rent_roll(migration.conformed_targets(b))
    assert len(moved(rentals.select("rentalcontractid", "email", "invoiceamount"), "email")) == 1
    assert sorted((r["email"], r["invoiceamount"]) for r in rentals.collect()) == [
        ("jules@example.org", 40), ("noor@example.org", Decimal("95.75")), ("noor@example.org", 310)
    ]


def test_copies_of_a_line_are_dropped_without_grouping_its_texts(spark, monkeypatch):
    seen = []
    write = keys.materialize
    monkeypatch.setattr(keys, "materialize", lambda df, label: seen.append(plan_text(df)) or write(df, label))
    df = spark.createDataFrame([(i // 3, f"r{i // 3}") for i in range(30)], "line_id bigint, t string")
    got = keys.assign_dense_key(df, ["line_id"], "id", dedup_on=["line_id"])
    assert sorted(tuple(r) for r in got.df.select("line_id", "t", "id").collect()) == [(i, f"r{i}", i + 1) for i in range(10)]
    assert "SortAggregate" not in seen[0]


def test_a_build_of_tables_alone_stages_no_landed_texts(spark):
    landed = exports(spark, GOLDEN_UNITS, GOLDEN_RENTS)
    lean, whole = RentalBuild.to_build(landed), RentalBuild.from_exports(landed)
    assert not {"monthly_rent", "phone", "file_name"} & set(lean.rent_rows.columns)
    assert sorted(lean.contract_compat.df.collect()) == sorted(whole.contract_compat.df.collect())
