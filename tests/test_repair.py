"""Unusually written values are corrected, all others left faulty, and released rows get published."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from stowage.functions.repairs import repaired_amount, repaired_number, repaired_size
from stowage.operators.publish import RunStore
from stowage.plans import migration, repair
from stowage.plans.build import RentalBuild
from tests.rental_rows import exports

NUMBERS = {"105.0": "105", " 7.00 ": " 7 ", "-3.0": "-3", "105.5": "105.5", "105.": "105.", "A105.0": "A105.0", "": "", None: None}
AMOUNTS = {
    "$1,200.00": "1200.00", "-$5": "-5", "1,234,567": "1234567", "150": "150", "$150": "150", " $9.5 ": " 9.5 ",
    "12,00": "12,00", "$-5": "$-5", "$ 5": "$ 5", "1,2000": "1,2000", "1200,000": "1200,000", "$$5": "$$5", "$": "$", "": "", None: None,
}
SIZES = {
    "10x12x8": "10X12X8 WXLXH",
    "10 x 12.5 x 8 ft": "10X12.5X8 WXLXH",
    "10x12x8ft (HxWxL)": "10X12X8 HXWXL",
    "(10x12x8)   (lxhxw)": "10X12X8 LXHXW",
    "10x12x8\t( W x L x H )": "10X12X8 WXLXH",
    # Readable already, so left alone.
    "10X12X8  (wxlxh)": "10X12X8  (wxlxh)",
    # No three numbers, a broken number, a legend that names an axis twice.
    "10x12": "10x12", "10x1 2x8": "10x1 2x8", "10x1(2x8": "10x1(2x8", "10x12x8 (WxWxH)": "10x12x8 (WxWxH)", "large": "large", "": "", None: None,
}


@pytest.mark.parametrize("repaired,cases", [(repaired_number, NUMBERS), (repaired_amount, AMOUNTS), (repaired_size, SIZES)])
def test_corrections(spark, repaired, cases):
    rows = spark.createDataFrame([(k,) for k in cases], "text string").select("text", repaired("text").alias("got"))
    assert {r["text"]: r["got"] for r in rows.collect()} == cases


def test_released_rows_are_published(spark, tmp_path):
    units = [
        ("Mill Lane", "204.0", "12x20x10 (WxLxH)", "Vehicle"),
        ("Mill Lane", "58", "6x9x8 ft", "Locker"),
        ("Mill Lane", "7", "big", "Locker"),
        ("Mill Lane", "9", "6x9x8 (WxLxH)", "Locker"),
    ]
    # Made-up tenants.
    person = ("Noor", "Ek", "555 0144", None, "2025-06-01", None)
    rents = [
        ("Mill Lane", "204", *person, "310", "0"),
        ("Mill Lane", "58.0", *person, "$1,310.50", "0"),
        ("Mill Lane", "7", *person, "12,00", "0"),
        ("Mill Lane", "9", *person, "$900,000,000", "0"),
        ("Mill Lane", "9", *person, "20", "5"),
    ]
    landed = exports(spark, units, rents)
    store = RunStore(spark, str(tmp_path))
    got = {r["line_id"]: (r["source"], r["reasons"], r["remaining"]) for r in repair.publish_repaired(RentalBuild.from_exports(landed), store).collect()}
    assert got == {
        1: ("unit", ["number_not_integer"], []),
        2: ("unit", ["size_unresolved"], []),
        3: ("unit", ["size_unresolved"], ["size_unresolved"]),
        1000: ("rent_roll", ["unknown_unit"], []),
        1001: ("rent_roll", ["money_not_number", "number_not_integer", "unknown_unit"], []),
        1002: ("rent_roll", ["money_not_number", "unknown_unit"], ["money_not_number", "unknown_unit"]),
        1003: ("rent_roll", ["money_not_number"], ["money_out_of_range"]),
    }
    assert store.read("rentalContract").count() == 3 and store.read("quarantine").count() == 3
    stored = {r["number"]: (r["unitwidth"], str(r["monthlyrent"])) for r in store.read("unit").collect()}
    assert stored == {"204": (12.0, "310.00"), "58": (6.0, "1310.50"), "9": (6.0, "20.00")}


def test_laws_on_exports(spark, odd_dir, tmp_path):
    from stowage.sources.exports import Exports

    landed = Exports.read(spark, odd_dir)
    store = RunStore(spark, str(tmp_path))
    plain = migration.publish_kept(RentalBuild.from_exports(landed), store)
    report = repair.publish_repaired(RentalBuild.from_exports(landed), store).cache()
    held = store.read("quarantine", plain.run_id).select("source", "line_id", "reasons")
    assert report.select("source", "line_id", "reasons").exceptAll(held).isEmpty() and report.count() == held.count()
    added = F.array_except("remaining", "reasons")
    assert report.where((F.size(added) > 0) & (added != F.array(F.lit("money_out_of_range")))).isEmpty()
    remaining = report.where(F.size("remaining") > 0).select("source", "line_id", F.col("remaining").alias("reasons"))
    now = store.read("quarantine").select("source", "line_id", "reasons")
    assert now.exceptAll(remaining).isEmpty() and now.count() == remaining.count()
