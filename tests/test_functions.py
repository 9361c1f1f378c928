"""Column functions on the edge cases of each cleaning rule."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stowage.functions import casts, dates, dimensions, text


def one_col(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_strict_int(spark):
    got = one_col(spark, ["007", " 12 ", "", None, "A1", "12.0", "+5", "-3", "99999999999", "1_000"], casts.strict_int)
    assert got == [7, 12, None, None, None, None, 5, -3, None, None]


def test_strict_double(spark):
    got = one_col(spark, ["150", "150.00", "210.5", "$150", "1,200.00", "100000000", "-55.50", " 7 ", "5d", "1e3"], casts.strict_double)
    assert got == [150.0, 150.0, 210.5, None, None, 1e8, -55.5, 7.0, None, None]


def test_cast_failed_only_for_present_text(spark):
    df = spark.createDataFrame([("A1",), ("",), (None,), ("4",)], "v string")
    got = [r[0] for r in df.select(casts.cast_failed(casts.blank_to_null("v"), casts.strict_int("v"))).collect()]
    assert got == [True, False, False, False]


def test_money_rounds_half_away_from_zero_and_fits(spark):
    got = one_col(spark, [1.005, 2.675, -2.345, 99999999.994, 100000000.0, None], casts.money, "double")
    assert got == [Decimal("1.01"), Decimal("2.68"), Decimal("-2.35"), Decimal("99999999.99"), None, None]
    flags = one_col(spark, [99999999.994, 99999999.995, -100000000.0, None], casts.money_out_of_range, "double")
    assert flags == [False, True, True, False]


def test_double_text_is_plain(spark):
    assert one_col(spark, [100000000.0, 1.5, -2.0, None], casts.double_text, "double") == ["100000000.0", "1.5", "-2.0", None]


def test_clean_phone(spark):
    got = one_col(spark, ["+1 (555) 555-5555", "555.0100 x2", "a\tb c", "---", None, "201.555.0123"], text.clean_phone)
    assert got == ["15555555555", "5550100x2", "a\tbc", "", None, "2015550123"]


def test_strip_space_unicode_and_idempotent(spark):
    values = ["\tAna ", " Zoë ", "  ", "Mary Ann", None]
    once = one_col(spark, values, text.strip_space)
    assert once == ["Ana", "Zoë", "", "Mary Ann", None]
    assert one_col(spark, once, text.strip_space) == once


@pytest.mark.parametrize(
    "size,expected",
    [
        ("8x10x12 (HxWxL)", (10.0, 12.0, 8.0, True)),
        ("10X12X8  (wxlxh)", (10.0, 12.0, 8.0, True)),
        ("7.5X10X8  (wxlxh)", (7.5, 10.0, 8.0, True)),
        ("8x10x10 (HxWxL) ", (10.0, 10.0, 8.0, True)),
        (None, (None, None, None, True)),
        ("10x10x8", (None, None, None, False)),
        ("10x10x8(WxLxH)", (None, None, None, False)),
        ("10x10 (WxL)", (10.0, 10.0, None, False)),
        ("10x10x8   (WxLxH)", (None, None, None, False)),
        ("axbxc (WxLxH)", (None, None, None, False)),
    ],
)
def test_unit_dimensions(spark, size, expected):
    df = spark.createDataFrame([(size,)], "s string").select(dimensions.unit_dimensions("s").alias("d"), "s")
    r = df.select("d.*", dimensions.dimensions_resolved("s", "d")).first()
    assert tuple(r) == expected


def test_a_size_text_is_taken_apart_once(spark, capsys):
    lines = spark.createDataFrame([("8x10x12 (HxWxL)",)], "s string")
    lines.select(dimensions.unit_dimensions("s").alias("d")).select("d.*", dimensions.dimensions_resolved(F.lit("x"), "d")).explain()
    assert capsys.readouterr().out.count("upper(") == 1


def test_white_space_around_numbers_and_names(spark):
    # Made-up texts with unusual white space.
    odd = ["\u00a012\u2003", "\n12", "12\n", "+12", "1 2", "\u0661"]
    assert one_col(spark, odd, casts.strict_int) == [12, 12, 12, 12, None, None]
    assert one_col(spark, odd, casts.strict_double) == [12.0, 12.0, 12.0, 12.0, None, None]
    assert one_col(spark, ["\u00a0Zo\u00eb\n", "Ana\n", "A", "~ B ~", ""], text.strip_space) == ["Zo\u00eb", "Ana", "A", "~ B ~", ""]


def test_parse_date_layouts_and_order(spark):
    values = ["05/01/2025", "20/03/2025", "Apr 1, 2025", "September 3, 2024", "1 Sep 2024", "20250401",
              "2025-4-1", "2025-12-31 13:45:00", "2025-12-31T13:45:00", "12/31/2025 13:45", "2025/04/02",
              "2025-02-30", "00/00/0000", "soon", "TBD", None, "2025-04-01 25:00:00"]
    got = one_col(spark, values, dates.parse_date)
    D = dt.datetime
    assert got == [D(2025, 5, 1), D(2025, 3, 20), D(2025, 4, 1), D(2024, 9, 3), D(2024, 9, 1), D(2025, 4, 1),
                   D(2025, 4, 1), D(2025, 12, 31, 13, 45), D(2025, 12, 31, 13, 45), D(2025, 12, 31, 13, 45),
                   D(2025, 4, 2), None, None, None, None, None, None]
    patterns = one_col(spark, ["05/01/2025", "20/03/2025", None, "soon", "Apr 1, 2025"], dates.date_pattern)
    assert patterns == ["M/d/yyyy", "d/M/yyyy", "null", "unreadable", "MMM d, yyyy"]


def test_parse_date_ignores_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 02:30 on this day does not exist in New York; a wall-clock value must not move.
        got = one_col(spark, ["2025-03-09 02:30:00"], dates.parse_date)
        assert got == [dt.datetime(2025, 3, 9, 2, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_next_month_start(spark):
    D = dt.datetime
    values = [D(2025, 4, 1), D(2025, 1, 31), D(2025, 12, 31, 13, 45), None]
    got = one_col(spark, values, dates.next_month_start, "timestamp_ntz")
    assert got == [D(2025, 5, 1), D(2025, 2, 1), D(2026, 1, 1, 13, 45), None]


def test_ntz_instant_round_trip(spark):
    D = dt.datetime
    values = [D(2025, 3, 9, 2, 30), D(1999, 12, 31, 23, 59, 59)]
    got = one_col(spark, values, lambda c: dates.instant_as_ntz(dates.ntz_as_instant(c)), "timestamp_ntz")
    assert got == values


def test_width_drops_trailing_spaces_only(spark):
    assert one_col(spark, ["abc  ", "  abc", "a\t"], text.width) == [3, 5, 2]


def test_a_trailing_line_break_is_not_part_of_a_value(spark):
    # Made-up values with a line break at the end.
    df = spark.createDataFrame([("2025-04-01\n", "2015550123\n")], "day string, phone string")
    row = df.select(dates.parse_with("day", "yyyy-M-d").alias("day"), text.is_phone_shaped("phone").alias("phone")).first()
    assert row["day"] is None and row["phone"] is False


def test_parsed_dates_keep_generated_methods_short(spark, capsys):
    """The JVM does not compile methods of over 8,000 bytes, and all columns of a projection share one."""
    df = spark.createDataFrame([("2025-01-02", "1/2/2025")], "a string, b string")
    df.select(dates.parse_date("a"), dates.parse_date("b")).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert max(sizes, default=0) < 8000
