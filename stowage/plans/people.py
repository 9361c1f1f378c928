"""Who the tenants are: one person behind several tenants, and tenants whose names may not be shown."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.functions.text import strip_space
from stowage.operators.components import smallest_reachable
from stowage.operators.materialize import materialize
from stowage.operators.publish import PublishedRun, RunStore
from stowage.plans.migration import TARGET_TABLES
from stowage.plans.staging import with_tenant_cleaning
from stowage.plans.tables import TENANT_KEY

#: Columns of the tenant table that tell who somebody is, with the width of each mask.
PERSONAL = {"firstname": 32, "lastname": 32, "email": 32, "phone": 20}


def known_people(rent_rows: list[DataFrame]) -> DataFrame:
    """Every distinct tenant of several systems' rent rolls with the person it belongs to.

    Tenants with the same first and last name are one person if they share a phone
    or an email, directly or through other tenants.  Names and emails are compared
    without regard to case and surrounding white space.  Missing or empty values
    agree with nothing, so a tenant without a first or last name stands alone.
    Copies are dropped before anything is linked.
    """
    seen = [with_tenant_cleaning(rows).select(*TENANT_KEY, F.lit(1 << i).alias("system")) for i, rows in enumerate(rent_rows)]
    rows = seen[0]
    for more in seen[1:]:
        rows = rows.unionAll(more)
    distinct = rows.groupBy(*TENANT_KEY).agg(F.bit_or("system").alias("system"))
    # Stored at once, so that the ids stay with their tenants.
    tenants = materialize(distinct.withColumn("tenantid", F.monotonically_increasing_id()), "tenants")

    def compared(name: str) -> Column:
        return F.nullif(F.lower(strip_space(name)), F.lit(""))

    contacts = F.array(
        F.struct(F.lit("phone").alias("kind"), F.nullif("phone_clean", F.lit("")).alias("value")),
        F.struct(F.lit("email").alias("kind"), compared("email").alias("value")),
    )
    named = tenants.select("tenantid", compared("first_clean").alias("first"), compared("last_clean").alias("last"), F.explode(contacts).alias("contact"))
    shared = named.select("tenantid", "first", "last", "contact.*").dropna()
    people = smallest_reachable(shared, "tenantid", ["first", "last", "kind", "value"], "person")

    placed = tenants.join(people, "tenantid", "left").withColumn("person", F.coalesce("person", "tenantid"))
    sizes = placed.groupBy("person").agg(F.count("*").alias("tenants"), F.bit_count(F.bit_or("system")).alias("systems"))
    return placed.join(sizes, "person").select(
        F.col("first_clean").alias("firstname"), F.col("last_clean").alias("lastname"), F.col("phone_clean").alias("phone"), "email",
        "person", "tenants", "systems",
    )


def _mask(column: str, secret: str, width: int) -> Column:
    """A text that stands for a value and can't be found by trying values without the secret; NULL stays NULL.

    The value is hashed twice with the secret.  Columns differ in their masks, so a
    value in two columns can't be recognised.
    """
    inner = F.sha2(F.concat(F.lit(f"{secret}\n{column}\n"), F.col(column)), 256)
    digest = F.sha2(F.concat(F.lit(f"{secret}\n"), inner), 256)
    return F.substring(F.base64(F.unhex(digest)), 1, width)


def publish_masked(tables: dict[str, DataFrame], copy: RunStore, secret: str) -> PublishedRun:
    """Publish a copy of the five target tables in which names, emails and phones are masked.

    Equal values get equal masks, in every run with the same secret.  Keys, links and
    amounts stay.  The secret isn't stored in the copy, but it is part of the query
    plan: keep Spark's event logs from the copy's readers.
    """
    if not secret:
        raise ValueError("a secret is needed to mask personal data")
    masks = {column: _mask(column, secret, width) for column, width in PERSONAL.items()}
    return copy.publish({name: tables[name].withColumns(masks) if name == "tenant" else tables[name] for name in TARGET_TABLES})


def masked_tenants(run: dict[str, DataFrame]) -> DataFrame:
    """Every tenant of a masked copy with its number of contracts and what it owes in all."""
    owed = run["rentalContract"].groupBy("tenantid").agg(F.count("*").alias("contracts"), F.sum("currentamountowed").cast("decimal(20,2)").alias("amount_owed"))
    return run["tenant"].join(owed, "tenantid", "left").select("tenantid", *PERSONAL, F.coalesce("contracts", F.lit(0)).alias("contracts"), "amount_owed")
