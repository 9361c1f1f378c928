"""Contract and invoice numbers, pairings of shared unit numbers, and the reports on unusual rentals."""

from __future__ import annotations

from pyspark.sql import functions as F

from stowage.operators.keys import number_where
from stowage.plans import compat, diagnostics
from stowage.plans.build import RentalBuild
from stowage.plans.migration import flag_rows
from tests.rental_rows import GOLDEN_RENTS, GOLDEN_UNITS, exports

# Made up for the tests: a rental without a start date, one with an unreadable date, one of an unlisted unit.
ODD_RENTS = [
    ("Cedar Yard", "112", "Sky", "Reed", "202-555-0199", "sky@example.com", None, None, "80", "1"),
    ("Cedar Yard", "58", "Sky", "Reed", "202-555-0199", "sky@example.com", "soon", None, "70", "2"),
    ("Mill Lane", "977", "Sky", "Reed", "202-555-0199", "sky@example.com", "2025-05-01", None, "60", "3"),
]


def test_numbers_run_on_over_blocks_and_gaps(spark):
    rows = spark.range(1, 100_001).where("id % 7 != 3").repartition(5)
    held = {"every": F.lit(True), "third": F.col("id") % 3 == 0}
    found = [tuple(r) for r in number_where(rows, "id", held).orderBy("id").collect()]
    every = third = 0
    for number, a, b in found:
        every += 1
        third += number % 3 == 0
        assert (a, b) == (every, None if number % 3 else third)


def test_numbers_of_an_empty_table(spark):
    assert number_where(spark.range(0), "id", {"n": F.lit(True)}).count() == 0


def test_unreadable_start_takes_a_contract_number_but_no_invoice_number(spark):
    b = RentalBuild.from_exports(exports(spark, GOLDEN_UNITS, ODD_RENTS + GOLDEN_RENTS))
    contracts = b.contract.orderBy("rentalcontractid").select("rentalcontractid", "line_id").collect()
    assert [tuple(r) for r in contracts] == [(1, 1001), (2, 1002), (3, 1003), (4, 1004), (5, 1005)]
    invoices = b.invoice.orderBy("invoiceid").select("invoiceid", "rentalcontractid").collect()
    assert [tuple(r) for r in invoices] == [(1, 2), (2, 3), (3, 4), (4, 5)]


def test_a_number_used_everywhere_gives_the_same_pairs_in_small_blocks(spark):
    person = ("Sky", "Reed", "202-555-0199", "sky@example.com", "2025-05-01", None, "50", "0")
    rents = [("Mill Lane" if i % 2 else "Cedar Yard", "58", *person) for i in range(9)] + GOLDEN_RENTS + ODD_RENTS
    b = RentalBuild.from_exports(exports(spark, GOLDEN_UNITS, rents))
    frames = b.rent_rows, b.contract_compat.df, b.unit_compat.df
    whole, cut = (compat.build_invoice_compat(*frames, block=n) for n in (1000, 2))
    found = sorted(map(str, cut.df.collect()))
    assert found == sorted(map(str, whole.df.collect()))
    assert cut.rows == len(found) == cut.df.select("invoiceid").distinct().count()
    # Cedar Yard 58 was let at two rents, so its 6 rentals make 12 contracts.  Mill Lane 58 has 4.  Each of the 10 rows meets all 16.
    assert whole.df.join(b.rent_rows.where("unitNumber = 58"), "line_id").count() == 160
    counted = compat.compat_invoice_counts(*frames).agg(F.sum("invoices")).first()[0]
    assert counted == len(found)


def test_a_build_for_publishing_stages_fewer_columns_and_gives_the_same_tables(spark):
    landed = exports(spark, GOLDEN_UNITS, ODD_RENTS + GOLDEN_RENTS)
    whole, lean = RentalBuild.from_exports(landed), RentalBuild.to_publish(landed)
    assert not {"file_name", "extracted_at", "firstName", "phone"} & set(lean.rent_rows.columns)
    assert "extracted_at" in RentalBuild.to_publish(landed, "extracted_at").rent_rows.columns
    flagged = [flag_rows(b).quarantine.select("source", "line_id", "id", "reasons") for b in (whole, lean)]
    assert sorted(map(str, flagged[0].collect())) == sorted(map(str, flagged[1].collect())) != []
    for table, rows in whole.targets().items():
        assert sorted(map(str, rows.collect())) == sorted(map(str, lean.targets()[table].collect()))


def test_rows_are_numbered_by_the_counts_of_an_earlier_frame(spark):
    rows = spark.range(1, 10_001).where("id % 5 != 2")
    later = rows.withColumn("seen", F.lit(1))
    held = {"even": F.col("id") % 2 == 0}
    found = number_where(later, "id", held, rows.withColumn("only_here", F.lit(0))).where("even is not null").orderBy("id").collect()
    assert [r["even"] for r in found] == list(range(1, len(found) + 1))


def test_reports_on_unusual_rentals(spark):
    b = RentalBuild.from_exports(exports(spark, GOLDEN_UNITS, GOLDEN_RENTS + ODD_RENTS))
    assert [r["line_id"] for r in diagnostics.undated_rentals(b).collect()] == [1003]
    assert [r["line_id"] for r in diagnostics.unknown_unit_rentals(b).collect()] == [1005]
