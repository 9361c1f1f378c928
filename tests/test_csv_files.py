"""CSV files on disk keep their line numbers and bind columns by their own headers."""

from __future__ import annotations

import tempfile
from pathlib import Path

from stowage.operators.keys import assign_dense_key
from stowage.operators.publish import RunStore
from stowage.plans import jobs
from stowage.sources import csv_files
from stowage.sources.csv_files import read_csv_files, read_lines

UNIT_COLUMNS = ("facilityName", "unitNumber", "unitSize", "unitType")


def test_read_csv_files_binds_each_header(spark):
    base = Path(tempfile.mkdtemp(prefix="stowage-test-csv-"))
    # Made-up files: one with a byte-order mark and CRLF endings, one with reordered columns and a notes column.
    (base / "a.csv").write_bytes("\ufefffacilityName,unitNumber,unitSize,unitType\r\nNorth,1,10x10x8 (WxLxH),Self-Storage\r\n\r\nNorth,2,,\r\n".encode("utf-8"))
    (base / "b.csv").write_text('unitType,notes,facilityName,unitNumber\nClimate-Controlled,"gate, code",West,7\n', encoding="utf-8")
    got = read_csv_files(spark, str(base), UNIT_COLUMNS)
    rows = [tuple(r)[1:] for r in got.df.orderBy("id").collect()]
    assert rows == [
        ("a.csv", 2, "North", "1", "10x10x8 (WxLxH)", "Self-Storage"),
        ("a.csv", 4, "North", "2", None, None),
        ("b.csv", 2, "West", "7", None, "Climate-Controlled"),
    ]


def test_line_numbers_survive_split_files(spark):
    base = Path(tempfile.mkdtemp(prefix="stowage-test-csv-"))
    (base / "big.csv").write_text("".join(f"line {i}\n" for i in range(1, 20001)), encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        assert spark.read.text(str(base)).rdd.getNumPartitions() > 1
        lines = read_lines(spark, str(base))
        from pyspark.sql import functions as F

        bad = lines.where(F.col("line") != F.concat(F.lit("line "), F.col("line_no").cast("string"))).count()
        assert bad == 0 and lines.count() == 20000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_a_folder_of_csv_files_becomes_the_five_tables(spark):
    base, target = Path(tempfile.mkdtemp(prefix="stowage-test-csv-")), tempfile.mkdtemp(prefix="stowage-test-target-")
    # Made-up files; one facility name holds a line break.
    (base / "unit.csv").write_text(
        'facilityName,unitNumber,unitSize,unitType\n"East\nYard",4,5x10x8 (WxLxH),Self-Storage\nMill,9,10x10x8 (WxLxH),Self-Storage\n'
    )
    (base / "rentRoll.csv").write_bytes(
        "\ufeffunitNumber,facilityName,firstName,lastName,phone,email,rentStartDate,rentEndDate,monthlyRent,currentRentOwed\r\n"
        '4,"East\nYard",Ida,"Moss, Jr",201-555-0100,ida@mail.example,2025-03-09,,80,0\r\n'.encode()
    )
    found = {r["table_name"]: r["rows"] for r in jobs.csv_folder_migration(spark, str(base), target).collect()}
    assert found == {"facility": 2, "unit": 2, "tenant": 1, "rentalContract": 1, "rentalInvoice": 1, "quarantine": 0}


def test_each_folder_has_its_own_separator_quote_and_encoding(spark):
    """Made-up files: unit lists as usual, rent rolls in UTF-16 with semicolons and single quotes."""
    folder = Path(tempfile.mkdtemp(prefix="stowage-test-csv-"))
    (folder / "units").mkdir()
    (folder / "rents").mkdir()
    (folder / "units" / "a.csv").write_text('notes,facilityName,unitNumber,unitSize,unitType\n"a\nb","Elm ""9""",4,5x5x8 (WxLxH),\n', encoding="utf-8")
    header = "facilityName;unitNumber;firstName;lastName;phone;email;rentStartDate;rentEndDate;monthlyRent;currentRentOwed;notes"
    row = "Elm \"9\";4; Zoë;'O''Dell';555;;2025-01-01;;'10';0;'x;\ny'"
    (folder / "rents" / "b.csv").write_text(f"{header}\n{row}\n{row.replace('4;', '5;')}\n", encoding="utf-16")
    target = str(folder / "target")
    options = {"sep": ";", "quote": "'", "encoding": "UTF-16"}
    stored = jobs.migrate_csv_folders(spark, str(folder / "units"), str(folder / "rents"), target, rent_roll_options=options)
    assert {r["table_name"]: r["rows"] for r in stored.collect()} == {
        "facility": 1, "unit": 1, "tenant": 1, "rentalContract": 1, "rentalInvoice": 1, "quarantine": 1,
    }
    tenant = RunStore(spark, f"{target}/target").read("tenant").first()
    assert (tenant["firstname"], tenant["lastname"], tenant["email"]) == ("Zoë", "O'Dell", None)


def test_records_are_numbered_across_files_with_one_sort(spark, monkeypatch):
    """Made-up files, whose headers come between the records."""
    base = Path(tempfile.mkdtemp(prefix="stowage-test-csv-"))
    (base / "a.csv").write_text("facilityName,unitNumber\nNorth,1\nNorth,2\n")
    (base / "b.csv").write_text("unitNumber,facilityName\n3,West\n")
    (base / "c.csv").write_text("facilityName\n")
    (base / "d.csv").write_text("unitNumber\n4\n")
    sorted_rows = []

    def counted(df, *args, **options):
        keyed = assign_dense_key(df, *args, **options)
        sorted_rows.append(keyed.rows)
        return keyed

    monkeypatch.setattr(csv_files, "assign_dense_key", counted)
    got = csv_files.read_csv_records(spark, str(base), ("facilityName", "unitNumber"))
    rows = [tuple(r) for r in got.df.orderBy("id").collect()]
    assert rows == [(1, "a.csv", 2, "North", "1"), (2, "a.csv", 3, "North", "2"), (3, "b.csv", 2, "West", "3"), (4, "d.csv", 2, None, "4")]
    assert got.rows == 4
    # All lines once, then only the four headers.
    assert sorted_rows == [8, 4]
