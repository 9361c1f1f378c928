"""Reports over the published tables alone, as their readers see them."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.functions.casts import MONEY_TYPE
from stowage.operators.keys import assign_dense_key

RENTAL_LINES = (
    "line_id bigint, facility_name string, number string, unittype string, monthlyrent decimal(10,2), firstname string, "
    "lastname string, email string, phone string, startdate timestamp_ntz, enddate timestamp_ntz, "
    "currentamountowed decimal(10,2), invoiceduedate timestamp_ntz, invoiceamount decimal(10,2), invoicebalance decimal(10,2)"
)


def rent_roll(run: dict[str, DataFrame]) -> DataFrame:
    """Every contract of a published run with its facility, unit, tenant and invoice."""
    units = run["unit"].join(run["facility"].withColumnRenamed("name", "facility_name"), "facilityid", "left")
    # Ids and amounts are joined before texts, so that names and emails are shuffled once.
    return (
        run["rentalContract"]
        .join(run["rentalInvoice"].drop("invoiceid"), "rentalcontractid", "left")
        .join(units.select("unitid", "facility_name", "number", "unittype"), "unitid", "left")
        .join(run["tenant"], "tenantid", "left")
        .select(
            "rentalcontractid", "facility_name", "number", "unittype", "firstname", "lastname", "email", "phone",
            "startdate", "enddate", "currentamountowed", "invoiceduedate", "invoiceamount", "invoicebalance",
        )
    )


def rent_roll_lines(run: dict[str, DataFrame]) -> DataFrame:
    """The same rentals by the landed line of each, which stays the same however keys were issued, with the unit's rent."""
    lines = run["contractLine"].select("rentalcontractid", "line_id")
    rents = run["rentalContract"].join(run["unit"], "unitid").select("rentalcontractid", "monthlyrent")
    columns = [part.split()[0] for part in RENTAL_LINES.split(", ")]
    return rent_roll(run).join(lines, "rentalcontractid").join(rents, "rentalcontractid").select(*columns)


def _months_to(due: Column, limit: Column, included: bool) -> Column:
    """How many months after ``due``, a first of a month, another invoice is due up to the limit."""
    months = (F.year(limit) - F.year(due)) * 12 + F.month(limit) - F.month(due)
    there = F.timestamp_add("MONTH", months, due)
    return months - F.when(there <= limit if included else there < limit, 0).otherwise(1)


def monthly_invoices(run: dict[str, DataFrame], last: _dt.datetime) -> DataFrame:
    """One invoice per contract and month it runs, up to ``last``, with what is still unpaid of each.

    Payments settle the oldest invoices first, so what is owed lies on the newest, each
    up to its amount, and all that is left on the first.  Balances follow from an
    invoice's place alone, and ids from the number of invoices per contract, so the
    invoices themselves are neither sorted nor summed.
    """
    contracts = run["rentalContract"].select("rentalcontractid", "enddate", "currentamountowed")
    first = run["rentalInvoice"].select("rentalcontractid", "invoiceduedate", "invoiceamount").join(contracts, "rentalcontractid")
    due = F.col("invoiceduedate")
    reported = _months_to(due, F.lit(last).cast("timestamp_ntz"), True)
    # least() passes over the NULL of a contract without end.
    more = F.greatest(F.lit(0), F.least(reported, _months_to(due, F.col("enddate"), False)))
    counted = first.withColumn("invoices", (more + 1).cast("int"))
    rows = assign_dense_key(counted, ["rentalcontractid"], "first_id", weight="invoices", label="monthly-invoices").df
    month = rows.withColumn("month", F.explode(F.sequence(F.lit(0), F.col("invoices") - 1)))
    owed, amount = F.col("currentamountowed"), F.greatest(F.coalesce("invoiceamount", F.lit(0)), F.lit(0))
    newer = F.when(F.col("month") > 0, F.col("invoices") - 1 - F.col("month")).otherwise(F.col("invoices") - 1)
    left = owed - amount * newer
    balance = F.when(F.col("month") > 0, F.greatest(F.lit(0), F.least(amount, left))).when(owed < 0, owed).otherwise(F.greatest(F.lit(0), left))
    return month.select(
        (F.col("first_id") + F.col("month")).alias("invoiceid"),
        "rentalcontractid",
        F.timestamp_add("MONTH", F.col("month"), due).alias("invoiceduedate"),
        "invoiceamount",
        F.when(owed.isNotNull(), balance).cast(MONEY_TYPE).alias("invoicebalance"),
    )
