"""Typed staging of unit-list lines and rent-roll rows.

Landed exports may hold the same line twice (same ``line_id``); staging keeps
one row per ``line_id``.  Numbers are read with strict casts and a ``valid``
flag records any cast that failed.  ``line_id`` ascends in file order, so it
is the file-order column every builder ranks by; the dense staging ``id`` is
only attached where it is stored or shown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.functions.casts import blank_to_null, cast_failed, strict_double, strict_int
from stowage.functions.dates import parse_date
from stowage.functions.text import clean_phone, strip_space
from stowage.operators.keys import Keyed, assign_dense_key
from stowage.plans.schema import STAGE_RENT_ROLL, STAGE_UNIT

_PASS_THROUGH = ("file_name", "line_no", "extracted_at")


def _extra(df: DataFrame) -> list[str]:
    return [c for c in _PASS_THROUGH if c in df.columns]


def type_unit_lines(unit_export: DataFrame) -> DataFrame:
    """Typed unit lines: camel-case columns, strict integer unit number, ``valid`` flag.

    Keeps the landed ``unit_number`` text for diagnostics.
    """
    number_text = blank_to_null("unit_number")
    number = strict_int(number_text)
    return unit_export.select(
        "line_id",
        *_extra(unit_export),
        F.col("facility_name").alias("facilityName"),
        F.col("unit_number").alias("unit_number"),
        number.alias("unitNumber"),
        F.col("unit_size").alias("unitSize"),
        F.col("unit_type").alias("unitType"),
        (~cast_failed(number_text, number)).alias("valid"),
    )


def type_rent_roll(rent_roll_export: DataFrame) -> DataFrame:
    """Typed rent-roll rows: strict unit number and money, dates kept as text, ``valid`` flag."""
    number_text = blank_to_null("unit_number")
    rent_text = blank_to_null("monthly_rent")
    owed_text = blank_to_null("current_rent_owed")
    number, rent, owed = strict_int(number_text), strict_double(rent_text), strict_double(owed_text)
    return rent_roll_export.select(
        "line_id",
        *_extra(rent_roll_export),
        F.col("facility_name").alias("facilityName"),
        F.col("unit_number").alias("unit_number"),
        number.alias("unitNumber"),
        F.col("first_name").alias("firstName"),
        F.col("last_name").alias("lastName"),
        F.col("phone").alias("phone"),
        F.col("email").alias("email"),
        F.col("rent_start_date").alias("rentStartDate"),
        F.col("rent_end_date").alias("rentEndDate"),
        F.col("monthly_rent").alias("monthly_rent"),
        F.col("current_rent_owed").alias("current_rent_owed"),
        rent.alias("monthlyRent"),
        owed.alias("currentRentOwed"),
        (~(cast_failed(number_text, number) | cast_failed(rent_text, rent) | cast_failed(owed_text, owed))).alias(
            "valid"
        ),
    )


def with_tenant_cleaning(rent_rows: DataFrame) -> DataFrame:
    """Add the cleaned tenant columns and parsed dates every later builder uses.

    The cleaned names get names of their own: Spark resolves column names
    without regard to case, so ``firstname`` would replace ``firstName``.
    """
    return rent_rows.withColumns(
        {
            "first_clean": strip_space("firstName"),
            "last_clean": strip_space("lastName"),
            "phone_clean": clean_phone("phone"),
            "startdate": parse_date("rentStartDate"),
            "enddate": parse_date("rentEndDate"),
        }
    )


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per ``line_id``; rows sharing a line_id are copies of one landed line."""
    return df.dropDuplicates(["line_id"])


def key_lines(df: DataFrame, label: str, prepare=None) -> Keyed:
    """One row per ``line_id`` with ``id`` = rank of line_id, 1..N, in a single range shuffle.

    ``prepare`` (typing, cleaning) runs after the shuffle, once per kept line.
    """
    return assign_dense_key(df, ["line_id"], "id", dedup_on=["line_id"], prepare=prepare, label=label)


def _only(df: DataFrame, columns: tuple[str, ...] | None) -> DataFrame:
    return df if columns is None else df.select(*[c for c in df.columns if c in columns])


def stage_unit_lines(unit_export: DataFrame, columns: tuple[str, ...] | None = None) -> Keyed:
    """Typed unit staging with dense ids, materialised; of its columns all or those named."""
    return key_lines(unit_export, "stage-unit", lambda df: _only(type_unit_lines(df), columns))


def stage_rent_rows(rent_roll_export: DataFrame, columns: tuple[str, ...] | None = None) -> Keyed:
    """Typed and cleaned rent-roll staging with dense ids, materialised; of its columns all or those named."""
    return key_lines(rent_roll_export, "stage-rent-roll", lambda df: _only(with_tenant_cleaning(type_rent_roll(df)), columns))


# Landed text kept beside the typed staging columns, so audits can tell a
# missing value from one that failed its cast.
UNIT_LANDED_TEXT = ("unit_number",)
RENT_ROLL_LANDED_TEXT = ("unit_number", "monthly_rent", "current_rent_owed")


def stage_units_output(staged: DataFrame) -> DataFrame:
    return staged.select(*STAGE_UNIT.column_names)


def stage_rent_roll_output(staged: DataFrame) -> DataFrame:
    return staged.select(*STAGE_RENT_ROLL.column_names)


def stored_units(staged: DataFrame, *extra: str) -> DataFrame:
    """The unit staging table as stored: typed columns, the landed unit number text and any ``extra`` columns."""
    return staged.select(*STAGE_UNIT.column_names, *UNIT_LANDED_TEXT, *extra)


def stored_rent_roll(staged: DataFrame, *extra: str) -> DataFrame:
    """The rent-roll staging table as stored: typed columns, the landed number and money text and any ``extra`` columns."""
    return staged.select(*STAGE_RENT_ROLL.column_names, *RENT_ROLL_LANDED_TEXT, *extra)
