"""Target and staging layouts of the self-storage migration."""

from __future__ import annotations

from stowage.spec import ColumnSpec as C
from stowage.spec import ForeignKey, TableSpec

MONEY = "decimal(10,2)"
TS = "timestamp_ntz"

FACILITY = TableSpec(
    "facility",
    (C("facilityid", "bigint", False), C("name", "string", False, 100)),
    primary_key="facilityid",
    unique=("name",),
)

UNIT = TableSpec(
    "unit",
    (
        C("unitid", "bigint", False),
        C("facilityid", "bigint", False),
        C("number", "string", False, 10),
        C("unitwidth", "double"),
        C("unitlength", "double"),
        C("unitheight", "double"),
        C("unittype", "string", True, 20),
        C("monthlyrent", MONEY),
    ),
    primary_key="unitid",
    foreign_keys=(ForeignKey("facilityid", "facility", "facilityid"),),
)

TENANT = TableSpec(
    "tenant",
    (
        C("tenantid", "bigint", False),
        C("firstname", "string", True, 50),
        C("lastname", "string", True, 50),
        C("email", "string", True, 100),
        C("phone", "string", True, 20),
    ),
    primary_key="tenantid",
)

RENTAL_CONTRACT = TableSpec(
    "rentalContract",
    (
        C("rentalcontractid", "bigint", False),
        C("unitid", "bigint", False),
        C("tenantid", "bigint", False),
        C("startdate", TS, False),
        C("enddate", TS),
        C("currentamountowed", MONEY),
    ),
    primary_key="rentalcontractid",
    foreign_keys=(ForeignKey("unitid", "unit", "unitid"), ForeignKey("tenantid", "tenant", "tenantid")),
)

RENTAL_INVOICE = TableSpec(
    "rentalInvoice",
    (
        C("invoiceid", "bigint", False),
        C("rentalcontractid", "bigint", False),
        C("invoiceduedate", TS, False),
        C("invoiceamount", MONEY),
        C("invoicebalance", MONEY),
    ),
    primary_key="invoiceid",
    foreign_keys=(ForeignKey("rentalcontractid", "rentalContract", "rentalcontractid"),),
)

# Parents before children: the order tables are published in.
TARGETS = (FACILITY, UNIT, TENANT, RENTAL_CONTRACT, RENTAL_INVOICE)
TARGET_BY_NAME = {t.name: t for t in TARGETS}

# Typed staging tables ('unit' and 'rentRoll' in the raw layer).
STAGE_UNIT = TableSpec(
    "unit",
    (
        C("id", "bigint", False),
        C("line_id", "bigint", False),
        C("facilityName", "string"),
        C("unitNumber", "int"),
        C("unitSize", "string"),
        C("unitType", "string"),
        C("valid", "boolean", False),
    ),
    primary_key="id",
)

STAGE_RENT_ROLL = TableSpec(
    "rentRoll",
    (
        C("id", "bigint", False),
        C("line_id", "bigint", False),
        C("facilityName", "string"),
        C("unitNumber", "int"),
        C("firstName", "string"),
        C("lastName", "string"),
        C("phone", "string"),
        C("email", "string"),
        C("rentStartDate", "string"),
        C("rentEndDate", "string"),
        C("monthlyRent", "double"),
        C("currentRentOwed", "double"),
        C("valid", "boolean", False),
    ),
    primary_key="id",
)
