"""CSV records from raw lines: header binding, quotes, BOM, carriage returns, short and long rows."""

from __future__ import annotations

from stowage.sources.csv_lines import read_csv_lines

# Made-up raw file lines for the test, including deliberately malformed rows.
LINES = [
    ("legacy_unit_a.csv", 1, "\ufefffacilityName,unitNumber,unitSize,unitType\r"),
    ("legacy_unit_a.csv", 2, "North,1,10x10x8 (WxLxH),Self-Storage\r"),
    ("legacy_unit_a.csv", 3, "\r"),
    ("legacy_unit_a.csv", 4, '"North, Annex",2,"5x5x8 (WxLxH)","Say ""hi"""\r'),
    ("legacy_unit_a.csv", 5, "South,3\r"),
    ("legacy_unit_b.csv", 1, "unitType,notes,facilityName,unitNumber"),
    ("legacy_unit_b.csv", 2, "Climate-Controlled,gate code,West, 7 ,extra,fields"),
    ("legacy_unit_b.csv", 3, ",,East,"),
    ("legacy_rent_roll_c.csv", 1, "facilityName,unitNumber"),
    ("legacy_rent_roll_c.csv", 2, "ignored,1"),
]


def test_binds_by_header_name(spark):
    lines = spark.createDataFrame(LINES, "file_name string, line_no int, line string")
    got = read_csv_lines(lines, "legacy_unit_", ("facilityName", "unitNumber", "unitSize", "unitType"))
    assert got.rows == 5
    rows = [tuple(r) for r in got.df.orderBy("id").collect()]
    assert rows == [
        (1, "legacy_unit_a.csv", 2, "North", "1", "10x10x8 (WxLxH)", "Self-Storage"),
        (2, "legacy_unit_a.csv", 4, "North, Annex", "2", "5x5x8 (WxLxH)", 'Say "hi"'),
        (3, "legacy_unit_a.csv", 5, "South", "3", None, None),
        (4, "legacy_unit_b.csv", 2, "West", " 7 ", None, "Climate-Controlled"),
        (5, "legacy_unit_b.csv", 3, "East", None, None, None),
    ]
