"""Two legacy systems migrated together: agreed facility names, running ids and shared rows."""

from __future__ import annotations

import tempfile

from stowage.operators.publish import RunStore
from stowage.plans import staging, unified
from tests.rental_rows import exports

# Made-up exports: both systems list Quay House 1 and its tenant, each with its own spelling of the name.
FIRST_UNITS = [("Quay House", "1", "5x5x8 (WxLxH)", "Locker"), ("Quay House", "2", "5x5x8 (WxLxH)", "Locker"), (None, "3", None, None)]
FIRST_RENTS = [("quay house", "1", "Uma", "Bell", "555", None, "2025-01-01", None, "10", "0")]
SECOND_UNITS = [("QUAY HOUSE ", "01", "5x5x8 (WxLxH)", "Locker"), ("Fern Hill", "7", "5x5x8 (WxLxH)", "Locker")]
SECOND_RENTS = [
    ("Quay House ", "1", "Uma", "Bell", "555", None, "2025-01-01", None, "10", "0"),
    ("Fern Hill", "7", "Tom", "Hay", "556", None, "2025-01-01", None, "10", "0"),
    ("Fern Hill", "8", "Tom", "Hay", "556", None, "2025-01-01", None, "10", "0"),
]


def _system(spark, name, units, rents) -> unified.System:
    landed = exports(spark, units, rents)
    return unified.System(name, staging.stage_unit_lines(landed.unit_export), staging.stage_rent_rows(landed.rent_roll_export))


def test_unified_names(spark):
    schema = "facilityName string"
    units = ["Oak", "Oak", "OAK ", "oak", "Ash", "ash", "Élan", "Elan", None, "b a", "b  a"]
    rents = ["ash", "oak", "oak", "oak", " Élan"]
    got = unified.unified_names(spark.createDataFrame([(u,) for u in units], schema), spark.createDataFrame([(r,) for r in rents], schema))
    assert {tuple(r) for r in got.collect()} == {
        ("Oak", "Oak", 2, 0), ("OAK ", "Oak", 1, 0), ("oak", "Oak", 1, 3),
        ("Ash", "ash", 1, 0), ("ash", "ash", 1, 1),
        ("Élan", "Élan", 1, 0), (" Élan", "Élan", 0, 1), ("Elan", "Elan", 1, 0),
        ("b a", "b a", 1, 0), ("b  a", "b  a", 1, 0),
    }


def test_both_systems_make_one_set_of_tables(spark):
    systems = [_system(spark, "one", FIRST_UNITS, FIRST_RENTS), _system(spark, "two", SECOND_UNITS, SECOND_RENTS)]
    stage, target = (RunStore(spark, tempfile.mkdtemp(prefix="stowage-test-unified-")) for _ in range(2))
    _, report = unified.publish_together(unified.stage_together(systems, stage), target)
    assert {r["table_name"]: (r["rows"], r["shared"]) for r in report.collect()} == {
        "facility": (2, 1), "unit": (3, 1), "tenant": (2, 1), "rentalContract": (3, 0), "rentalInvoice": (3, 0), "quarantine": (2, 0),
    }
    assert sorted(r["id"] for r in stage.read("unit").collect()) == [1, 2, 3, 4, 5]
    assert sorted((r["id"], r["line_id"], r["source_system"]) for r in stage.read("rentRoll").collect()) == [
        (1, 1, "one"), (2, 2, "two"), (3, 3, "two"), (4, 4, "two"),
    ]
    # Three spellings with one unit line or none each give way to the one with two.
    assert {r["name"] for r in target.read("facility").collect()} == {"Quay House", "Fern Hill"}
    assert {(r["source"], r["source_system"], tuple(r["reasons"])) for r in target.read("quarantine").collect()} == {
        ("unit", "one", ("facility_missing",)), ("rent_roll", "two", ("unknown_unit",)),
    }
