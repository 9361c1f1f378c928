"""Builders that reproduce the legacy migration's rows exactly, fan-outs included.

* a unit with r distinct rents becomes r unit rows, and repeated unit lines stay;
* tenants are looked up on first name, last name and email only, so a person
  with two phones doubles each of their contracts;
* invoices link rent-roll rows to contracts by unit number alone, across
  facilities, so k rows sharing a number give k*k invoices.

All of them are equi-joins followed by a dense key; the fan-out is the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.functions.casts import blank_to_null, money
from stowage.functions.dates import next_month_start
from stowage.functions.dimensions import unit_dimensions
from stowage.operators.keys import Keyed, assign_dense_key
from stowage.operators.materialize import materialize
from stowage.operators.lookup import hashed_keys, null_safe_join
from stowage.plans.tables import UNIT_KEY, facility_lookup, unit_lines

NAME_EMAIL = ["first_clean", "last_clean", "email"]


def distinct_rents(rent_rows: DataFrame) -> DataFrame:
    """Distinct (facilityName, unitNumber, monthlyRent), NULL rent counted, with the first line giving it."""
    return (
        rent_rows.where(F.col("facilityName").isNotNull() & F.col("unitNumber").isNotNull())
        .groupBy(*UNIT_KEY, "monthlyRent")
        .agg(F.min("line_id").alias("rent_first"))
    )


def build_unit_compat(units: DataFrame, rent_rows: DataFrame, facility: DataFrame) -> Keyed:
    """Every unit line paired with every distinct rent of its unit (one NULL pairing when unrented)."""
    pairs = unit_lines(units).join(distinct_rents(rent_rows), UNIT_KEY, "left").join(
        facility_lookup(facility), "facilityName", "left"
    )
    dims = unit_dimensions("unitSize")
    shaped = pairs.select(
        *UNIT_KEY,
        "line_id",
        "rent_first",
        "facilityid",
        F.col("unitNumber").cast("string").alias("number"),
        dims["unitwidth"].alias("unitwidth"),
        dims["unitlength"].alias("unitlength"),
        dims["unitheight"].alias("unitheight"),
        F.col("unitType").alias("unittype"),
        money("monthlyRent").alias("monthlyrent"),
    )
    return assign_dense_key(shaped, [*UNIT_KEY, "line_id", "rent_first"], "unitid", label="unit-compat")


def tenants_by_name_and_email(dated: DataFrame, tenant: DataFrame, block: int = 1000) -> DataFrame:
    """Each row with every tenant of its name and email, NULL equal to NULL; without the names and emails.

    A name and email of more than ``block`` tenants, as when both are missing, is cut
    into parts that each meet its rows in a task of their own.
    """
    tenants = tenant.select(*NAME_EMAIL, "tenantid")
    (dated, tenants), people = hashed_keys([dated, tenants], NAME_EMAIL, tenants.select(*NAME_EMAIL).distinct())
    crowds = tenants.groupBy(*people).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("parts")).where("parts > 1")
    if crowds.isEmpty():
        return null_safe_join(dated, tenants, people, "left").drop(*people)
    parts = F.coalesce("parts", F.lit(1))
    dealt = null_safe_join(tenants, crowds, people).withColumn("part", F.pmod(F.xxhash64("tenantid"), parts).cast("int")).drop("parts")
    rows = null_safe_join(dated, crowds, people).withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("parts")
    # Every row gave a tenant, so only parts without tenants find nothing.
    return null_safe_join(rows, dealt, [*people, "part"], "inner").drop(*people, "part")


def build_contract_compat(rent_rows: DataFrame, tenant: DataFrame, unit_compat: DataFrame) -> Keyed:
    """Dated rows x tenants equal on name and email x unit rows of the same facility and number."""
    dated = rent_rows.where(blank_to_null("rentStartDate").isNotNull())
    with_tenants = tenants_by_name_and_email(dated, tenant)
    units = unit_compat.select(*UNIT_KEY, "unitid")
    joined = with_tenants.join(units, UNIT_KEY, "left")
    shaped = joined.select(
        "line_id",
        "unitid",
        "tenantid",
        "startdate",
        "enddate",
        money("currentRentOwed").alias("currentamountowed"),
    )
    return assign_dense_key(shaped, ["line_id", "tenantid", "unitid"], "rentalcontractid", label="contract-compat")


def contracts_by_number(contract_compat: DataFrame, unit_compat: DataFrame) -> DataFrame:
    """Each compat contract with its unit's number (NULL without a unit) and that unit's rent."""
    units = unit_compat.select("unitid", F.col("unitNumber").alias("contract_number"), F.col("monthlyrent").alias("unit_rent"))
    return contract_compat.select("rentalcontractid", "unitid").join(units, "unitid", "left")


def contracts_ranked_by_number(contract_compat: DataFrame, unit_compat: DataFrame) -> DataFrame:
    """Compat contracts with their unit number and 1-based rank by rentalcontractid within that number."""
    contracts = contracts_by_number(contract_compat, unit_compat)
    ranked = assign_dense_key(contracts, ["contract_number", "rentalcontractid"], "__g", label="contract-by-number").df
    first = ranked.groupBy("contract_number").agg(F.min("__g").alias("__first"), F.count(F.lit(1)).alias("contracts"))
    return null_safe_join(ranked, first, ["contract_number"], "inner").select(
        "rentalcontractid", "contract_number", "unit_rent", "contracts", (F.col("__g") - F.col("__first") + 1).alias("within")
    )


def build_invoice_compat(
    rent_rows: DataFrame, contract_compat: DataFrame, unit_compat: DataFrame, block: int = 1000
) -> Keyed:
    """Every rent-roll row x every compat contract whose unit number equals its number, in any facility.

    Invoice ids follow (row line_id, rentalcontractid).  Each row owns a block of
    ids as long as its number of pairings; the block start is a weighted dense
    key over the rent-roll rows and the position in the block is the
    contract's rank within the unit number.  The pairs themselves come from one
    equi-join and are never sorted or materialised.  A number's contracts are cut
    into blocks of ``block`` that each meet its rows in a task of their own, so a
    number used everywhere doesn't make all its pairs in one task.
    """
    contracts = materialize(contracts_ranked_by_number(contract_compat, unit_compat), "contracts-by-number")
    per_number = contracts.groupBy(F.col("contract_number").alias("unitNumber")).agg(F.max("contracts").alias("contracts"))
    rows = rent_rows.select("line_id", "unitNumber", "startdate", "currentRentOwed")
    weighted = null_safe_join(rows, per_number, ["unitNumber"], "left").withColumn(
        "pairings", F.greatest(F.coalesce("contracts", F.lit(0)), F.lit(1))
    )
    blocks = assign_dense_key(weighted, ["line_id"], "first_invoice", weight="pairings", label="invoice-blocks")
    parts = F.sequence(F.lit(0), F.floor((F.col("pairings") - 1) / block).cast("int"))
    rows = blocks.df.drop("contracts").withColumn("part", F.explode(parts))
    cut = contracts.withColumn("contract_part", F.floor((F.col("within") - 1) / block).cast("int"))
    same = F.col("unitNumber").eqNullSafe(F.col("contract_number")) & (F.col("part") == F.col("contract_part"))
    pairs = rows.join(cut, same, "left")
    shaped = pairs.select(
        (F.col("first_invoice") + F.coalesce("within", F.lit(1)) - 1).alias("invoiceid"),
        "line_id",
        "rentalcontractid",
        next_month_start("startdate").alias("invoiceduedate"),
        F.col("unit_rent").alias("invoiceamount"),
        money("currentRentOwed").alias("invoicebalance"),
    )
    first = F.col("first_invoice")
    return Keyed(shaped, blocks.rows, blocks.df.select(first.alias("start"), (first + F.col("pairings")).alias("stop")))


def compat_invoice_counts(rent_rows: DataFrame, contract_compat: DataFrame, unit_compat: DataFrame) -> DataFrame:
    """Per unit number (NULL included): rent rows, compat contracts and the invoice pairings they make.

    The pairings are counted as rows x max(1, contracts) per number, so the
    quadratic invoice count is exact without materialising the pairs.
    """
    contracts = (
        contracts_by_number(contract_compat, unit_compat)
        .groupBy(F.col("contract_number").alias("unitNumber"))
        .agg(F.count(F.lit(1)).alias("contracts"))
    )
    rows = rent_rows.groupBy("unitNumber").agg(F.count(F.lit(1)).alias("rent_rows"))
    joined = null_safe_join(rows, contracts, ["unitNumber"], "left")
    return joined.select(
        "unitNumber",
        "rent_rows",
        F.coalesce("contracts", F.lit(0)).alias("contracts"),
        (F.col("rent_rows") * F.greatest(F.coalesce("contracts", F.lit(0)), F.lit(1))).alias("invoices"),
    )
