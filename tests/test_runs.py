"""Runs that build on each other: deliveries merged with their keys kept, rollback, reports, scratch tables."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stowage.operators.compare import fingerprint, same_rows, version_changes
from stowage.operators.materialize import materialize, owned_scratch, scratch_root
from stowage.operators.publish import PublishError, RunStore
from stowage.plans import incremental, jobs, migration, published
from stowage.plans.build import RentalBuild
from stowage.sources.exports import Exports
from tests.rental_rows import RENT_SCHEMA, UNIT_SCHEMA

OLD, NEW = dt.datetime(2025, 6, 1), dt.datetime(2026, 3, 1)

# Made-up exports in two deliveries.  The unit of line 11 is listed only in the second one, which also
# raises the rent of Elm Court 9 and adds a facility that sorts before the others.
UNITS = [
    (1, "u", 2, "Elm Court", "9", "5x5x8 (WxLxH)", "Locker", OLD),
    (2, "u", 3, "Pier Six", "5", "5x5x8 (WxLxH)", "Locker", OLD),
    (3, "u", 4, "Abbey Row", "1", "5x5x8 (WxLxH)", "Locker", NEW),
    (4, "u", 5, "Elm Court", "2", "5x5x8 (WxLxH)", "Locker", NEW),
]
RENTS = [
    (10, "r", 2, "Elm Court", "9", "Ida", "Roth", "555", None, "2025-01-01", None, "10", "0", OLD),
    (11, "r", 3, "Elm Court", "2", "Ben", "Cho", "556", "b@example.com", "2025-01-05", None, "20", "0", OLD),
    (12, "r", 4, "Pier Six", "5", None, None, None, None, "2025-02-01", "2025-04-01", "30", "5", OLD),
    (13, "r", 5, "Elm Court", "9", "Ida", "Roth", "555", None, "2025-06-01", None, "15", "0", NEW),
    (9, "r", 1, "Abbey Row", "1", "Noa", "Lind", "557", None, "2025-03-01", None, "40", "x", NEW),
]


def _exports(spark) -> Exports:
    return Exports(spark.createDataFrame(UNITS, UNIT_SCHEMA), spark.createDataFrame(RENTS, RENT_SCHEMA))


def _store(spark) -> RunStore:
    return RunStore(spark, tempfile.mkdtemp(prefix="stowage-test-runs-"))


@pytest.fixture(scope="module")
def merged(spark):
    exports, store = _exports(spark), _store(spark)
    first = incremental.merge_delivery(RentalBuild.from_exports(incremental.exports_before(exports)), store)
    second = incremental.merge_delivery(RentalBuild.from_exports(exports), store)
    return store, first, second


def test_second_delivery_keeps_issued_keys(merged):
    store, first, second = merged
    names = {r["name"]: r["facilityid"] for r in store.read("facility").collect()}
    assert names == {"Elm Court": 1, "Pier Six": 2, "Abbey Row": 3}
    lines = {r["line_id"]: (r["rentalcontractid"], r["invoiceid"]) for r in store.read("contractLine").collect()}
    assert lines == {10: (1, 1), 12: (2, 2), 11: (3, 3), 13: (4, 4)}
    changes = {r["table_name"]: tuple(r)[1:] for r in incremental.run_changes(store, first, second).collect()}
    assert changes == {
        "facility": (2, 1, 0, 0, 3),
        "unit": (2, 2, 1, 0, 4),
        "tenant": (2, 1, 0, 0, 3),
        "rentalContract": (2, 2, 0, 0, 4),
        "rentalInvoice": (2, 2, 0, 0, 4),
        "quarantine": (1, 1, 0, 1, 1),
    }


def test_merged_tables_equal_a_full_migration_but_for_keys(spark, merged):
    store, _, _ = merged
    full = _store(spark)
    migration.publish_kept(RentalBuild.from_exports(_exports(spark)), full)
    a, b = (published.rent_roll(s.tables()).drop("rentalcontractid") for s in (store, full))
    assert same_rows(a, b) and a.count() == 4


def test_published_rent_roll(merged):
    rows = {r["rentalcontractid"]: r for r in published.rent_roll(merged[0].tables()).collect()}
    assert (rows[2]["facility_name"], rows[2]["number"], rows[2]["firstname"], str(rows[2]["invoicebalance"])) == ("Pier Six", "5", None, "5.00")
    assert rows[3]["email"] == "b@example.com" and rows[3]["invoiceduedate"] == dt.datetime(2025, 2, 1)


def test_rollback_steps_back_run_by_run(spark):
    store = _store(spark)
    with pytest.raises(PublishError):
        store.rollback()
    ids = [store.publish({"a": spark.range(n), "b": spark.range(n + 1)}).run_id for n in (3, 4)]
    assert store.rollback().run_id == ids[0] and store.tables()["a"].count() == 3
    ids.append(store.publish({"a": spark.range(9), "b": spark.range(9)}).run_id)
    # Readers saw the first run before the third, as the second had been undone.
    assert store.rollback().rows == {"a": 3, "b": 4} and store.latest_run_id() == ids[0]
    with pytest.raises(PublishError):
        store.rollback()


def test_rollback_restores_every_table(spark):
    exports = _exports(spark)
    rows = migration.rollback_comparison(spark, incremental.exports_before(exports), exports, _store(spark)).collect()
    assert {r["table_name"] for r in rows} == set(migration.STORED_TABLES)
    assert all(r["restored"] and r["rows_first"] == r["rows_restored"] for r in rows)
    assert any(r["rows_first"] != r["rows_second"] for r in rows)


def test_fingerprint_tells_tables_apart(spark):
    schema = "a string, b string"
    rows = [("x", None), ("y", "z"), ("y", "z")]
    base = fingerprint(spark.createDataFrame(rows, schema))
    assert base == fingerprint(spark.createDataFrame(rows[::-1], schema).repartition(3))
    for other in ([(None, "x"), *rows[1:]], rows[:2], [*rows[:2], rows[0]]):
        assert base != fingerprint(spark.createDataFrame(other, schema))


def test_version_changes_treat_null_as_equal(spark):
    schema = "k int, v string, w int"
    old = spark.createDataFrame([(1, None, 1), (2, "a", 1), (3, "b", 1)], schema)
    new = spark.createDataFrame([(1, None, 1), (2, None, 1), (4, "b", 1)], schema)
    assert tuple(version_changes(old, new, ["k"]).first()) == (3, 1, 1, 1, 3)
    assert tuple(version_changes(old, new, ["k"], ["w"]).first()) == (3, 1, 0, 1, 3)


def test_scratch_tables_are_removed(spark, sf0001):
    folder = Path(scratch_root(spark).removeprefix("file:")) / "stowage"
    kept = materialize(spark.range(5), "kept")
    before = set(folder.iterdir())
    assert jobs.full_migration(spark, sf0001, tempfile.mkdtemp(prefix="stowage-test-scratch-")).count() == 6
    with pytest.raises(ZeroDivisionError), owned_scratch():
        materialize(spark.range(5), "dropped")
        raise ZeroDivisionError
    assert set(folder.iterdir()) == before and kept.agg(F.sum("id")).first()[0] == 10


def test_comparing_tables_reads_each_once(spark):
    read = spark.sparkContext.accumulator(0)

    def table(values):
        def seen(value):
            read.add(1)
            return (value,)

        return spark.createDataFrame(spark.sparkContext.parallelize(values, 1).map(seen), "v int")

    assert same_rows(table([1, 1, None]), table([None, 1, 1]))
    assert read.value == 6
    assert not same_rows(table([1, 1, 2]), table([1, 2, 2]))
