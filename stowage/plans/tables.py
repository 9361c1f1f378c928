"""Builders of the five target tables, with the legacy migration's fan-outs corrected.

Every builder takes typed staging frames (see ``staging``) and returns a keyed
frame: the target columns plus the natural-key columns later builders join on.  ``line_id`` stands for file order throughout.
Given the keys ``issued`` before, a builder keeps them and numbers only new rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.functions.casts import blank_to_null, money
from stowage.functions.dates import next_month_start
from stowage.functions.dimensions import unit_dimensions
from stowage.operators.keys import Keyed, assign_dense_key, extend_key, extend_where, number_where
from stowage.operators.lookup import null_safe_join, text_key_join
from stowage.operators.materialize import materialize
from stowage.plans.schema import FACILITY, RENTAL_CONTRACT, RENTAL_INVOICE, UNIT

UNIT_KEY = ["facilityName", "unitNumber"]
TENANT_KEY = ["first_clean", "last_clean", "phone_clean", "email"]
# Staged columns that the builders below read.
UNIT_SOURCES = ("id", "line_id", *UNIT_KEY, "unitSize", "unitType")
RENTAL_SOURCES = ("id", "line_id", *UNIT_KEY, *TENANT_KEY, "rentStartDate", "startdate", "enddate", "monthlyRent", "currentRentOwed")


def unit_lines(units: DataFrame) -> DataFrame:
    """Unit lines that can make a unit: facility and integer number present."""
    return units.where(F.col("facilityName").isNotNull() & F.col("unitNumber").isNotNull())


def facility_names(units: DataFrame) -> DataFrame:
    """Distinct non-NULL facility names of the unit list, compared exactly."""
    return units.where(F.col("facilityName").isNotNull()).select(F.col("facilityName").alias("name")).distinct()


def _keyed(rows: DataFrame, natural: list[str], order: list[str], key: str, issued: DataFrame | None, label: str, prepare=None) -> Keyed:
    if issued is None:
        return assign_dense_key(rows, order, key, label=label, prepare=prepare)
    return extend_key(rows, natural, order, key, issued, label=label, prepare=prepare)


def build_facility(units: DataFrame, issued: DataFrame | None = None) -> Keyed:
    """One facility per distinct non-NULL facility name of the unit list, keyed in binary name order."""
    return _keyed(facility_names(units), ["name"], ["name"], "facilityid", issued, "facility")


def facility_lookup(facility: DataFrame) -> DataFrame:
    return facility.select(F.col("name").alias("facilityName"), "facilityid")


def latest_rents(rent_rows: DataFrame) -> DataFrame:
    """Per unit natural key, the non-NULL monthly rent of the highest rent-roll line."""
    return (
        rent_rows.where(F.col("monthlyRent").isNotNull() & F.col("facilityName").isNotNull() & F.col("unitNumber").isNotNull())
        .groupBy(*UNIT_KEY)
        .agg(F.max_by("monthlyRent", "line_id").alias("latest_rent"))
    )


def _found_units(units: DataFrame, rent_rows: DataFrame, facility: DataFrame) -> DataFrame:
    """One row per (facilityName, unitNumber) with its facility, first line and latest rent."""
    first = unit_lines(units).groupBy(*UNIT_KEY).agg(
        F.min(F.struct("line_id", "unitSize", "unitType")).alias("first_line")
    )
    return first.join(latest_rents(rent_rows), UNIT_KEY, "left").join(facility_lookup(facility), "facilityName", "left")


def _unit_attributes(found: DataFrame) -> DataFrame:
    """The columns of the unit table, read from each unit's first line and latest rent."""
    measured = found.withColumn("dims", unit_dimensions("first_line.unitSize"))
    return measured.withColumns(
        {
            "number": F.col("unitNumber").cast("string"),
            "unitwidth": F.col("dims.unitwidth"),
            "unitlength": F.col("dims.unitlength"),
            "unitheight": F.col("dims.unitheight"),
            "unittype": F.col("first_line.unitType"),
            "monthlyrent": money("latest_rent"),
        }
    ).drop("first_line", "dims")


def unit_rows(units: DataFrame, rent_rows: DataFrame, facility: DataFrame) -> DataFrame:
    """One row per (facilityName, unitNumber); attributes from its first line, rent from its latest row."""
    return _unit_attributes(_found_units(units, rent_rows, facility))


def build_unit(units: DataFrame, rent_rows: DataFrame, facility: DataFrame, issued: DataFrame | None = None) -> Keyed:
    """The unit table, keyed by facility name (binary) then unit number (numeric)."""
    return _keyed(_found_units(units, rent_rows, facility), UNIT_KEY, UNIT_KEY, "unitid", issued, "unit", _unit_attributes)


def unit_lookup(unit: DataFrame) -> DataFrame:
    return unit.select(*UNIT_KEY, "unitid")


def tenant_rows(rent_rows: DataFrame) -> DataFrame:
    """Distinct cleaned tenants (NULL equal to NULL) with the first line giving each."""
    return rent_rows.groupBy(*TENANT_KEY).agg(F.min("line_id").alias("first_line"))


def build_tenant(rent_rows: DataFrame, issued: DataFrame | None = None) -> Keyed:
    """Distinct cleaned tenants of every rent-roll row, keyed by first appearance."""
    return _keyed(tenant_rows(rent_rows), TENANT_KEY, ["first_line"], "tenantid", issued, "tenant")


def tenant_lookup(tenant: DataFrame) -> DataFrame:
    return tenant.select(*TENANT_KEY, "tenantid")


def with_tenant_id(rows: DataFrame, tenant: DataFrame) -> DataFrame:
    """Attach tenantid by the four cleaned tenant columns, NULL equal to NULL."""
    return null_safe_join(rows, tenant_lookup(tenant), TENANT_KEY, "left")


def with_unit_id(rows: DataFrame, unit: DataFrame) -> DataFrame:
    """Attach unitid by exact facility name and unit number; NULL when there is none."""
    return rows.join(unit_lookup(unit), UNIT_KEY, "left")


def build_contract(rent_rows: DataFrame, unit: DataFrame, tenant: DataFrame, issued: DataFrame | None = None) -> DataFrame:
    """One contract per rent-roll row with a start date text, keyed by file order.

    The lookups neither add nor drop rows, so contracts and their invoices (one
    per readable start date) are numbered together, after them.  Names, phones and
    emails only serve to find the tenant and aren't shuffled.
    """
    dated = rent_rows.where(blank_to_null("rentStartDate").isNotNull()).select(
        "id", "line_id", *UNIT_KEY, *TENANT_KEY, "startdate", "enddate", "monthlyRent", "currentRentOwed"
    )
    keys = {"rentalcontractid": F.lit(True), "invoiceid": F.col("startdate").isNotNull()}
    let = with_unit_id(text_key_join(dated, tenant_lookup(tenant), TENANT_KEY), unit).drop(*UNIT_KEY)
    numbered = number_where(let, "id", keys, dated) if issued is None else extend_where(let, "line_id", "id", keys, issued, dated)
    shaped = numbered.select(
        "rentalcontractid",
        "invoiceid",
        "line_id",
        "unitid",
        "tenantid",
        "startdate",
        "enddate",
        money("currentRentOwed").alias("currentamountowed"),
        "monthlyRent",
        "currentRentOwed",
    )
    return materialize(shaped, "contract")


def build_invoice(contract: DataFrame) -> DataFrame:
    """One invoice per contract with a readable start date, due the first of the next month."""
    return contract.where(F.col("invoiceid").isNotNull()).select(
        "invoiceid",
        "rentalcontractid",
        "line_id",
        next_month_start("startdate").alias("invoiceduedate"),
        money("monthlyRent").alias("invoiceamount"),
        money("currentRentOwed").alias("invoicebalance"),
        "monthlyRent",
        "currentRentOwed",
    )


def facility_output(df: DataFrame) -> DataFrame:
    return df.select(*FACILITY.column_names)


def unit_output(df: DataFrame) -> DataFrame:
    return df.select(*UNIT.column_names)


def tenant_output(df: DataFrame) -> DataFrame:
    return df.select(
        "tenantid",
        F.col("first_clean").alias("firstname"),
        F.col("last_clean").alias("lastname"),
        "email",
        F.col("phone_clean").alias("phone"),
    )


def contract_output(df: DataFrame) -> DataFrame:
    return df.select(*RENTAL_CONTRACT.column_names)


def invoice_output(df: DataFrame) -> DataFrame:
    return df.select(*RENTAL_INVOICE.column_names)
