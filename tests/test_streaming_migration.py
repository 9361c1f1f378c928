"""Streamed exports end in the same published rentals, whatever the order, batches and restarts."""

from __future__ import annotations

from stowage.operators.compare import same_rows
from stowage.operators.publish import RunStore
from stowage.plans import incremental, published
from stowage.plans.build import RentalBuild
from stowage.sources.exports import RENT_ROLL_EXPORT, UNIT_EXPORT
from stowage.streaming.migration import EXPORTS, migrate_streams
from tests.rental_rows import GOLDEN_RENTS, GOLDEN_UNITS, exports


def test_any_order_and_restarts(spark, tmp_path):
    landed = exports(spark, GOLDEN_UNITS, [*GOLDEN_RENTS, ("Mill Lane", "999", "Ada", "Low", "1", None, "2025-01-01", None, "5", "0")])
    units, rents = landed.unit_export, landed.rent_roll_export
    source, store = str(tmp_path / "in"), RunStore(spark, str(tmp_path / "store"))
    schemas = {UNIT_EXPORT: units.schema, RENT_ROLL_EXPORT: rents.schema}

    def deliver(unit_lines, rent_lines, files=None):
        for name, rows in zip(EXPORTS, (unit_lines, rent_lines)):
            rows.coalesce(1).write.mode("append").parquet(f"{source}/{name}.parquet")
        migrate_streams(spark, source, str(tmp_path / "arrived"), str(tmp_path / "progress"), schemas, store, files)

    deliver(units.where("false"), rents.where("line_id <> 1001"))
    assert store.latest_run_id() is None
    # Only the last unit lines: one rental is published, the others wait for their units.
    deliver(units.where("line_id > 2"), rents.where("false"))
    first = store.tables()
    assert first["rentalContract"].count() == 1 and first["quarantine"].count() == 2
    # The rest, with lines that came before.
    deliver(units, rents, files=1)
    last = store.tables()
    for table, key in (("facility", "facilityid"), ("unit", "unitid")):
        name = "name" if table == "facility" else "number"
        kept = first[table].select(key, name)
        assert kept.exceptAll(last[table].select(key, name)).isEmpty()

    whole = RunStore(spark, str(tmp_path / "whole"))
    incremental.merge_delivery(RentalBuild.from_exports(landed), whole, first=True)
    expected = published.rent_roll_lines(whole.tables())
    assert expected.count() == 3 and same_rows(published.rent_roll_lines(last), expected)
    assert expected.schema.simpleString() == spark.createDataFrame([], published.RENTAL_LINES).schema.simpleString()
