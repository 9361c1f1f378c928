"""Build small landed exports from CSV-like rows, for tests.

Every facility, person, phone and email here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from stowage.sources.exports import Exports

UNIT_SCHEMA = (
    "line_id bigint, file_name string, line_no int, facility_name string, unit_number string, "
    "unit_size string, unit_type string, extracted_at timestamp_ntz"
)
RENT_SCHEMA = (
    "line_id bigint, file_name string, line_no int, facility_name string, unit_number string, first_name string, "
    "last_name string, phone string, email string, rent_start_date string, rent_end_date string, monthly_rent string, "
    "current_rent_owed string, extracted_at timestamp_ntz"
)

# Three facilities, listed out of order.  Cedar Yard and Mill Lane both have a unit 58, which nobody rents.
GOLDEN_UNITS = [
    ("Mill Lane", "204", "12x20x10 (WxLxH)", "Vehicle"),
    ("Cedar Yard", "31", "8x6x4 (HxLxW)", "Locker"),
    ("Mill Lane", "58", "6x9x8 (WxLxH)", "Self-Storage"),
    ("Old Brewery", "7", "15x10x12 (LxWxH)", "Climate-Controlled"),
    ("Cedar Yard", "112", "9x9x9 (WxLxH)", "Self-Storage"),
    ("Cedar Yard", "58", "4x5x8 (WxLxH)", "Locker"),
]
# Noor rents twice; two rentals are open, and one balance is a credit.
GOLDEN_RENTS = [
    ("Old Brewery", "7", " Noor", "Ekström", "(303) 555 0144", "noor@example.org", "Mar 9, 2025", None, "95.75", "0"),
    ("Cedar Yard", "31", "Jules", "O'Dell", "303.555.0178", "jules@example.org", "12/30/2024", "01/15/2026", "40", "-12.5"),
    ("Mill Lane", "204", "Noor", "Ekström", "(303) 555 0144", "noor@example.org", "20250601", None, "310", "620"),
]

WHEN = dt.datetime(2025, 7, 1, 12, 0, 0)


def exports(spark, units, rents, when=WHEN) -> Exports:
    """Landed exports with line ids in the given order (rent lines numbered from 1000)."""
    u = [(i + 1, "units.csv", i + 2, *row, when) for i, row in enumerate(units)]
    r = [(1000 + i, "rentroll.csv", i + 2, *row, when) for i, row in enumerate(rents)]
    return Exports(spark.createDataFrame(u, UNIT_SCHEMA), spark.createDataFrame(r, RENT_SCHEMA))
