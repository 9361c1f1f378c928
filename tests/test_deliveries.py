"""Manifest reconciliation, arrival lag and late lines on made-up deliveries."""

from __future__ import annotations

import datetime as dt

from stowage.plans import deliveries

D = dt.datetime
FILES_SCHEMA = "file_name string, kind string, source_system string, extracted_at timestamp_ntz, delivered_at timestamp_ntz, declared_rows bigint"
LINES_SCHEMA = "line_id bigint, file_name string, extracted_at timestamp_ntz"


def test_reconciliation_statuses(spark):
    files = spark.createDataFrame(
        [
            ("u1.csv", "unit", "a", D(2025, 1, 1), D(2025, 1, 1, 5), 2),
            ("r1.csv", "rent_roll", "a", D(2025, 1, 2), D(2025, 1, 2, 5), 5),
            ("r2.csv", "rent_roll", "a", D(2025, 1, 3), None, 3),
            ("legacy_unit_1.csv", "unit", "b", D(2025, 1, 4), D(2025, 1, 4, 1), None),
            ("legacy_unit_2.csv", "unit", "b", D(2025, 1, 5), D(2025, 1, 5, 1), 0),
        ],
        FILES_SCHEMA,
    )
    units = spark.createDataFrame([(1, "u1.csv", D(2025, 1, 1)), (2, "u1.csv", D(2025, 1, 1)), (2, "u1.csv", D(2025, 1, 1))], LINES_SCHEMA)
    rents = spark.createDataFrame([(7, "r1.csv", D(2025, 1, 2)), (8, "r9.csv", D(2025, 1, 2))], LINES_SCHEMA)
    lines = spark.createDataFrame(
        [("legacy_unit_1.csv", 1, "h"), ("legacy_unit_1.csv", 2, "x\r"), ("legacy_unit_1.csv", 3, "\r"), ("legacy_unit_1.csv", 4, "y"),
         ("legacy_unit_2.csv", 1, "h\r")],
        "file_name string, line_no int, line string",
    )
    got = {r["file_name"]: tuple(r)[1:] for r in deliveries.file_count_reconciliation(files, units, rents, lines).collect()}
    assert got == {
        "u1.csv": (2, 2, "match"),
        "r1.csv": (5, 1, "mismatch"),
        "r2.csv": (3, None, "missing"),
        "r9.csv": (None, 1, "unlisted"),
        "legacy_unit_1.csv": (None, 2, "undeclared"),
        "legacy_unit_2.csv": (0, 0, "match"),
    }


def test_delivery_lag_and_order(spark):
    files = spark.createDataFrame(
        [
            ("a1", "unit", "a", D(2025, 1, 1), D(2025, 1, 5), 1),
            ("a2", "unit", "a", D(2025, 1, 2), D(2025, 1, 3), 1),
            ("a3", "unit", "a", D(2025, 1, 3), D(2025, 1, 4), 1),
            ("b1", "unit", "b", D(2025, 1, 1), D(2025, 1, 1, 6), 1),
            ("a4", "unit", "a", D(2025, 1, 4), None, 1),
        ],
        FILES_SCHEMA,
    )
    got = {r["file_name"]: (r["lag_hours"], r["out_of_order"]) for r in deliveries.delivery_lag(files).collect()}
    assert got == {"a1": (96.0, True), "a2": (24.0, False), "a3": (24.0, False), "b1": (6.0, False)}


def test_late_lines(spark):
    lines = spark.createDataFrame(
        [(1, "f", D(2025, 1, 10)), (2, "f", D(2025, 1, 8, 23)), (2, "f", D(2025, 1, 8, 23)), (3, "f", D(2025, 1, 9)), (4, "g", D(2025, 1, 1))],
        LINES_SCHEMA,
    )
    got = [(r["line_id"], r["lag_hours"]) for r in deliveries.late_lines(lines).collect()]
    assert got == [(2, 25.0)]
