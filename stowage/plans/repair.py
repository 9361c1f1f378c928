"""A migration that first corrects quarantined values which are only written unusually."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.functions.casts import blank_to_null, cast_failed, strict_double, strict_int
from stowage.functions.repairs import repaired_amount, repaired_number, repaired_size
from stowage.operators.publish import RunStore
from stowage.plans import migration
from stowage.plans.build import RentalBuild


def _retyped(rows: DataFrame, casts: dict) -> DataFrame:
    """Cast each landed text anew into its typed column and renew the ``valid`` flag."""
    typed = rows.withColumns({column: cast(blank_to_null(text)) for text, (column, cast) in casts.items()})
    failed = F.lit(False)
    for text, (column, _) in casts.items():
        failed = failed | cast_failed(text, column)
    return typed.withColumn("valid", ~failed)


def repaired_units(units: DataFrame) -> DataFrame:
    """Staged unit lines with corrected unit numbers and sizes."""
    rows = units.withColumns({"unit_number": repaired_number("unit_number"), "unitSize": repaired_size("unitSize")})
    return _retyped(rows, {"unit_number": ("unitNumber", strict_int)})


def repaired_rent_rows(rent_rows: DataFrame) -> DataFrame:
    """Staged rent-roll rows with corrected unit numbers and amounts."""
    amounts = {c: repaired_amount(c) for c in ("monthly_rent", "current_rent_owed")}
    rows = rent_rows.withColumns({"unit_number": repaired_number("unit_number"), **amounts})
    return _retyped(
        rows,
        {
            "unit_number": ("unitNumber", strict_int),
            "monthly_rent": ("monthlyRent", strict_double),
            "current_rent_owed": ("currentRentOwed", strict_double),
        },
    )


def publish_repaired(build: RentalBuild, store: RunStore) -> DataFrame:
    """Judge all rows, correct them, judge them anew and publish; what became of every row faulted at first.

    Returns source, line_id, its ``reasons`` before and those ``remaining``, none where
    the row is now published.  Both judgements lie on the same rows, so the report needs no join.
    """
    migration.check_not_empty(build)
    first = migration.flag_rows(build, None)
    units = repaired_units(first.units.withColumnRenamed("reasons", "faults"))
    rents = repaired_rent_rows(first.rent_rows.withColumnRenamed("reasons", "faults"))
    again = migration.flag_rows(RentalBuild(units, rents, keyed=True), ("faults",))
    migration.publish_flagged(again, store)
    report = [
        rows.where(F.size("faults") > 0).select(
            F.lit(source).alias("source"), "line_id", F.col("faults").alias("reasons"), F.col("reasons").alias("remaining")
        )
        for source, rows in (("unit", again.units), ("rent_roll", again.rent_rows))
    ]
    return report[0].unionByName(report[1])
