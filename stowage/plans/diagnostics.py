"""Diagnostic reports over staged rows and built tables: what is incomplete, repeated or fanned out.

All of them are grouped aggregates or equi-joins with map-side partial
aggregation, so a hot facility or unit number is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.functions.casts import blank_to_null, cast_failed
from stowage.functions.dates import date_pattern
from stowage.functions.text import is_phone_shaped
from stowage.plans import compat
from stowage.plans.build import RentalBuild
from stowage.plans.tables import UNIT_KEY, facility_lookup, tenant_output, with_tenant_id

RENT_ROLL_TEXT = (
    "facility_name", "unit_number", "first_name", "last_name", "phone", "email",
    "rent_start_date", "rent_end_date", "monthly_rent", "current_rent_owed",
)


def incomplete_unit_lines(units: DataFrame) -> DataFrame:
    """Unit lines that make no unit, with the first reason: no facility, no number, or a non-integer number."""
    number_text = blank_to_null("unit_number")
    reason = (
        F.when(F.col("facilityName").isNull(), F.lit("facility_missing"))
        .when(number_text.isNull(), F.lit("number_missing"))
        .otherwise(F.lit("number_not_integer"))
    )
    return units.where(F.col("facilityName").isNull() | F.col("unitNumber").isNull()).select(
        "line_id", "id", "facilityName", "unit_number", reason.alias("reason")
    )


def undated_rentals(b: RentalBuild) -> DataFrame:
    """Rent-roll rows without a start date text, with their tenant key."""
    rows = b.rent_rows.where(blank_to_null("rentStartDate").isNull())
    return with_tenant_id(rows, b.tenant.df).select("line_id", "id", "facilityName", "unitNumber", "tenantid")


def unit_rent_history(rent_rows: DataFrame) -> DataFrame:
    """Each distinct (facility, number, rent), NULLs as values, with its row count and first and last ids."""
    return rent_rows.groupBy(*UNIT_KEY, "monthlyRent").agg(
        F.count(F.lit(1)).alias("rows"), F.min("id").alias("first_id"), F.max("id").alias("last_id")
    )


def multi_rent_units(b: RentalBuild) -> DataFrame:
    """Units whose rent-roll rows carry two or more distinct non-NULL rents."""
    per_unit = b.rent_rows.where(F.col("monthlyRent").isNotNull()).groupBy(*UNIT_KEY).agg(
        F.count_distinct("monthlyRent").alias("distinct_rents"),
        F.max_by("monthlyRent", "line_id").alias("latest_rent"),
    )
    rows = b.rent_rows.groupBy(*UNIT_KEY).agg(F.count(F.lit(1)).alias("rows"))
    return (
        per_unit.where(F.col("distinct_rents") >= 2)
        .join(rows, UNIT_KEY)
        .join(b.unit.df.select(*UNIT_KEY, "unitid"), UNIT_KEY)
        .select("unitid", "distinct_rents", "latest_rent", "rows")
    )


def repeated_unit_lines(units: DataFrame) -> DataFrame:
    """Units listed on two or more lines, and whether all their lines agree on size and type."""
    lines = units.where(F.col("facilityName").isNotNull() & F.col("unitNumber").isNotNull())
    content = F.struct("unitSize", "unitType")
    return (
        lines.groupBy(*UNIT_KEY)
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min("id").alias("first_id"),
            F.min(content).alias("lo"),
            F.max(content).alias("hi"),
        )
        .where(F.col("lines") >= 2)
        .select(*UNIT_KEY, "lines", "first_id", F.col("lo").eqNullSafe(F.col("hi")).alias("same_content"))
    )


def tenants_with_two_phones(tenant: DataFrame) -> DataFrame:
    """People (name and email) who appear as several tenants because of different phones."""
    t = tenant_output(tenant)
    return (
        t.groupBy("firstname", "lastname", "email")
        .agg(F.count(F.lit(1)).alias("tenants"), F.array_sort(F.collect_list("tenantid")).alias("tenantids"))
        .where(F.col("tenants") >= 2)
    )


def shared_unit_numbers(b: RentalBuild) -> DataFrame:
    """Unit numbers held by several facilities, with the invoice fan-out linking by number causes."""
    shared = (
        b.unit.df.groupBy("unitNumber", "number")
        .agg(F.count_distinct("facilityid").alias("facilities"))
        .where(F.col("facilities") >= 2)
    )
    counts = compat.compat_invoice_counts(b.rent_rows, b.contract_compat.df, b.unit_compat.df)
    return shared.join(counts, "unitNumber", "left").select(
        "number",
        "facilities",
        F.coalesce("rent_rows", F.lit(0)).alias("rent_rows"),
        F.coalesce("invoices", F.lit(0)).alias("compat_invoices"),
    )


def unknown_unit_rentals(b: RentalBuild) -> DataFrame:
    """Rent-roll rows that match no unit, with the first reason."""
    rows = b.rent_rows.join(b.unit.df.select(*UNIT_KEY, F.lit(True).alias("__unit")), UNIT_KEY, "left")
    rows = rows.join(facility_lookup(b.facility.df), "facilityName", "left")
    number_text = blank_to_null("unit_number")
    reason = (
        F.when(number_text.isNull(), F.lit("number_missing"))
        .when(cast_failed(number_text, F.col("unitNumber")), F.lit("number_not_integer"))
        .when(F.col("facilityid").isNull(), F.lit("facility_unknown"))
        .otherwise(F.lit("unit_unknown"))
    )
    return rows.where(F.col("__unit").isNull()).select("line_id", "facilityName", "unit_number", reason.alias("reason"))


def date_format_profile(rent_rows: DataFrame) -> DataFrame:
    """How start and end dates are written: rows per first matching layout, 'null' or 'unreadable'."""
    both = rent_rows.select(
        F.stack(
            F.lit(2),
            F.lit("rentStartDate"), date_pattern("rentStartDate"),
            F.lit("rentEndDate"), date_pattern("rentEndDate"),
        ).alias("column_name", "pattern")
    )
    return both.groupBy("column_name", "pattern").agg(F.count(F.lit(1)).alias("rows"))


def phone_length_flags(tenant: DataFrame) -> DataFrame:
    """Tenants whose cleaned phone is not 9 or 10 ASCII digits."""
    t = tenant_output(tenant)
    return t.where(F.col("phone").isNotNull() & ~is_phone_shaped("phone")).select(
        "tenantid", "phone", F.length("phone").alias("phone_length")
    )


def redelivered_rentals(rent_export: DataFrame) -> DataFrame:
    """Rentals exported more than once: groups of rows equal on all ten text columns."""
    lines = rent_export.dropDuplicates(["line_id"])
    return (
        lines.groupBy(*RENT_ROLL_TEXT)
        .agg(
            F.min("line_id").alias("first_line_id"),
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("file_name").alias("files"),
        )
        .where(F.col("copies") >= 2)
        .select("first_line_id", "copies", "files")
    )


def amount_owed_reconciliation(b: RentalBuild) -> DataFrame:
    """Each contract's amount owed against the sum of its invoice balances."""
    sums = b.invoice.groupBy("rentalcontractid").agg(
        F.sum("invoicebalance").cast("decimal(20,2)").alias("invoice_balance_sum")
    )
    c = b.contract.select("rentalcontractid", "currentamountowed").join(sums, "rentalcontractid", "left")
    return c.select(
        "rentalcontractid",
        "currentamountowed",
        "invoice_balance_sum",
        F.col("currentamountowed").cast("decimal(20,2)").eqNullSafe(F.col("invoice_balance_sum")).alias("matches"),
    )



def facility_occupancy(b: RentalBuild) -> DataFrame:
    """Per facility: units, units ever rented, open contracts (no end date) and the listed monthly rent."""
    contracts = b.contract.groupBy("unitid").agg(
        F.count(F.lit(1)).alias("contracts"), F.count_if(F.col("enddate").isNull()).alias("open")
    )
    units = b.unit.df.select("unitid", "facilityid", "monthlyrent").join(contracts, "unitid", "left")
    per_facility = units.groupBy("facilityid").agg(
        F.count(F.lit(1)).alias("units"),
        F.count_if(F.col("contracts") > 0).alias("rented_units"),
        F.coalesce(F.sum("open"), F.lit(0)).alias("open_contracts"),
        F.sum("monthlyrent").cast("decimal(20,2)").alias("listed_monthly_rent"),
    )
    return b.facility.df.select("facilityid", "name").join(per_facility, "facilityid", "left").select(
        "facilityid",
        "name",
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("rented_units", F.lit(0)).cast("bigint").alias("rented_units"),
        F.coalesce("open_contracts", F.lit(0)).cast("bigint").alias("open_contracts"),
        "listed_monthly_rent",
    )


def tenant_balances(b: RentalBuild) -> DataFrame:
    """Per tenant: contracts, open contracts and the total amount owed over them."""
    per_tenant = b.contract.groupBy("tenantid").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count_if(F.col("enddate").isNull()).alias("open_contracts"),
        F.sum("currentamountowed").cast("decimal(20,2)").alias("amount_owed"),
    )
    return tenant_output(b.tenant.df).select("tenantid").join(per_tenant, "tenantid", "left").select(
        "tenantid",
        F.coalesce("contracts", F.lit(0)).cast("bigint").alias("contracts"),
        F.coalesce("open_contracts", F.lit(0)).cast("bigint").alias("open_contracts"),
        "amount_owed",
    )
