"""Constraint audits of the five target tables and quarantine of unpublishable rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.functions.casts import blank_to_null, cast_failed, money_out_of_range
from stowage.functions.dimensions import dimensions_resolved, unit_dimensions
from stowage.functions.text import width
from stowage.operators import audit
from stowage.operators.materialize import materialize
from stowage.plans.build import RentalBuild
from stowage.plans.schema import FACILITY, RENTAL_CONTRACT, RENTAL_INVOICE, TARGET_BY_NAME, TARGETS, UNIT
from stowage.plans.tables import UNIT_KEY, tenant_output
from stowage.spec import TableSpec

# Staged double that feeds each DECIMAL(10,2) target column.
AMOUNT_SOURCES = {
    ("unit", "monthlyrent"): "latest_rent",
    ("rentalContract", "currentamountowed"): "currentRentOwed",
    ("rentalInvoice", "invoiceamount"): "monthlyRent",
    ("rentalInvoice", "invoicebalance"): "currentRentOwed",
}



def audit_frames(b: RentalBuild) -> dict[str, DataFrame]:
    """The five corrected tables with their target columns and the doubles behind each amount."""
    return {
        "facility": b.facility.df.select(*FACILITY.column_names),
        "unit": b.unit.df.select(*UNIT.column_names, "latest_rent"),
        "tenant": tenant_output(b.tenant.df),
        "rentalContract": b.contract.select(*RENTAL_CONTRACT.column_names, "currentRentOwed"),
        "rentalInvoice": b.invoice.select(*RENTAL_INVOICE.column_names, "monthlyRent", "currentRentOwed"),
    }


def compat_frames(b: RentalBuild) -> dict[str, DataFrame]:
    """The tables as the legacy migration builds them: compat units, contracts and invoices."""
    return {
        "facility": b.facility.df.select(*FACILITY.column_names),
        "unit": b.unit_compat.df.select(*UNIT.column_names),
        "tenant": tenant_output(b.tenant.df),
        "rentalContract": b.contract_compat.df.select(*RENTAL_CONTRACT.column_names),
        "rentalInvoice": b.invoice_compat.df.select(*RENTAL_INVOICE.column_names),
    }


def _amounts(spec: TableSpec) -> list[tuple[str, str]]:
    return [(c.name, AMOUNT_SOURCES[(spec.name, c.name)]) for c in spec.columns if (spec.name, c.name) in AMOUNT_SOURCES]


def not_null_report(frames: dict[str, DataFrame]) -> DataFrame:
    """NULL count of every NOT NULL column of the five tables."""
    return audit.union_all([audit.null_counts(frames[t.name], t.name, t.not_null) for t in TARGETS])


def unique_report(frames: dict[str, DataFrame], blocks: dict[str, DataFrame] | None = None) -> DataFrame:
    """Repeated primary keys, repeated facility names and repeated unit natural keys.

    ``blocks`` holds the key blocks of tables numbered that way; their rows are only grouped where blocks overlap.
    """
    rows = {t: audit.suspect_keys(frames[t], TARGET_BY_NAME[t].primary_key, b) for t, b in (blocks or {}).items()}
    parts = [audit.duplicate_values(rows.get(t.name, frames[t.name]), t.name, "primary_key", [t.primary_key]) for t in TARGETS]
    parts.append(audit.duplicate_values(frames["facility"], "facility", "unique", ["name"]))
    parts.append(audit.duplicate_values(frames["unit"], "unit", "natural_key", ["facilityid", "number"]))
    return audit.union_all(parts)


def orphan_report(frames: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose foreign key names no parent row."""
    parts = []
    for t in TARGETS:
        for fk in t.foreign_keys:
            parts.append(
                audit.orphans(frames[t.name], t.name, fk.column, t.primary_key, frames[fk.parent], fk.parent_column)
            )
    return audit.union_all(parts)


def limits_report(frames: dict[str, DataFrame]) -> DataFrame:
    """Text wider than its column and amounts beyond DECIMAL(10,2)."""
    parts = []
    for t in TARGETS:
        for c in t.widths:
            parts.append(audit.width_violations(frames[t.name], t.name, c.name, t.primary_key, c.max_length))
        for column, source in _amounts(t):
            parts.append(audit.decimal_violations(frames[t.name], t.name, column, t.primary_key, source))
    return audit.union_all(parts)


def _table_counts(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One aggregate over a table: NULL, width and decimal-range violations per column."""
    items: list[tuple[str, str, Column]] = []
    for c in spec.not_null:
        items.append(("not_null", c, F.count_if(F.col(c).isNull())))
    for c in spec.widths:
        items.append(("max_length", c.name, F.count_if(width(c.name) > c.max_length)))
    for column, source in _amounts(spec):
        items.append(("decimal_range", column, F.count_if(money_out_of_range(source))))
    wide = df.agg(*[agg.alias(f"v{i}") for i, (_, _, agg) in enumerate(items)])
    stacked = F.stack(
        F.lit(len(items)), *[x for i, (rule, col, _) in enumerate(items) for x in (F.lit(rule), F.lit(col), F.col(f"v{i}"))]
    )
    return wide.select(F.lit(spec.name).alias("table_name"), stacked.alias("rule", "column_name", "violations"))


def constraint_report(frames: dict[str, DataFrame]) -> DataFrame:
    """Every constraint of the five tables with its violation count, zero counts included."""
    parts = [_table_counts(frames[t.name], t) for t in TARGETS]
    for t in TARGETS:
        dups = audit.duplicate_values(frames[t.name], t.name, "primary_key", [t.primary_key])
        parts.append(audit.count_rows(dups, t.name, "primary_key", t.primary_key))
    names = audit.duplicate_values(frames["facility"], "facility", "unique", ["name"])
    parts.append(audit.count_rows(names, "facility", "unique", "name"))
    for t in TARGETS:
        for fk in t.foreign_keys:
            o = audit.orphans(frames[t.name], t.name, fk.column, t.primary_key, frames[fk.parent], fk.parent_column)
            parts.append(audit.count_rows(o, t.name, "foreign_key", fk.column))
    return audit.union_all(parts).select("table_name", "rule", "column_name", F.col("violations").cast("bigint"))


# quarantine ----------------------------------------------------------------

UNIT_REASONS = (
    "facility_missing", "number_missing", "number_not_integer", "facility_name_too_long", "size_unresolved", "type_too_long",
)
RENT_ROLL_REASONS = (
    "number_not_integer", "money_not_number", "money_out_of_range", "start_missing", "start_unreadable",
    "name_too_long", "email_too_long", "phone_too_long", "unknown_unit",
)


def _reasons(pairs: list[tuple[str, Column]]) -> Column:
    """The reasons that hold, sorted; rows without any, which are nearly all, need no array work."""
    found = F.array_sort(F.array_distinct(F.array_compact(F.array(*[F.when(cond, F.lit(r)) for r, cond in pairs]))))
    return F.when(reduce(lambda a, b: a | b, [cond for _, cond in pairs]), found).otherwise(F.array().cast("array<string>"))


def unit_line_reasons(units: DataFrame) -> DataFrame:
    """Staged unit lines with every reason they cannot be published (empty array when none)."""
    number_text = blank_to_null("unit_number")
    dims = unit_dimensions("unitSize")
    reasons = _reasons(
        [
            ("facility_missing", F.col("facilityName").isNull()),
            ("number_missing", number_text.isNull()),
            ("number_not_integer", ~F.col("valid")),
            ("facility_name_too_long", F.coalesce(width("facilityName") > 100, F.lit(False))),
            ("size_unresolved", ~dimensions_resolved("unitSize", dims)),
            ("type_too_long", F.coalesce(width("unitType") > 20, F.lit(False))),
        ]
    )
    return units.withColumn("reasons", reasons)


def rent_row_reasons(rent_rows: DataFrame, clean_unit_lines: DataFrame) -> DataFrame:
    """Staged rent-roll rows with every reason they cannot be published.

    ``clean_unit_lines`` are the unit lines without any reason; a row whose unit
    is not among them is an unknown unit.  The units that rows name but no line lists
    are found first: they are few, so the rows need not be shuffled to be told apart.
    """
    no_unit = F.col("facilityName").isNull() | F.col("unitNumber").isNull()
    named = rent_rows.where(~no_unit).select(*UNIT_KEY).distinct()
    unlisted = materialize(named.join(clean_unit_lines.select(*UNIT_KEY).distinct(), UNIT_KEY, "left_anti"), "unlisted-units")
    number_text = blank_to_null("unit_number")

    def too_long(c: str, n: int) -> Column:
        return F.coalesce(width(c) > n, F.lit(False))

    reasons = _reasons(
        [
            ("number_not_integer", cast_failed(number_text, F.col("unitNumber"))),
            ("money_not_number", cast_failed(blank_to_null("monthly_rent"), F.col("monthlyRent"))
             | cast_failed(blank_to_null("current_rent_owed"), F.col("currentRentOwed"))),
            ("money_out_of_range", money_out_of_range("monthlyRent") | money_out_of_range("currentRentOwed")),
            ("start_missing", blank_to_null("rentStartDate").isNull()),
            ("start_unreadable", blank_to_null("rentStartDate").isNotNull() & F.col("startdate").isNull()),
            ("name_too_long", too_long("first_clean", 50) | too_long("last_clean", 50)),
            ("email_too_long", too_long("email", 100)),
            ("phone_too_long", too_long("phone_clean", 20)),
        ]
    )
    rows = rent_rows.withColumn("reasons", reasons).join(unlisted.withColumn("__unlisted", F.lit(True)), UNIT_KEY, "left")
    with_unknown = F.array_sort(F.array_append("reasons", F.lit("unknown_unit")))
    unknown = no_unit | F.col("__unlisted").isNotNull()
    return rows.withColumn("reasons", F.when(unknown, with_unknown).otherwise(F.col("reasons"))).drop("__unlisted")


def quarantine(units_flagged: DataFrame, rents_flagged: DataFrame) -> DataFrame:
    """Flagged rows of both sources: source, line_id, id, reasons, and the source system where several are staged together."""
    columns = ["line_id", "id", "reasons", *[c for c in ("source_system",) if c in units_flagged.columns]]
    u = units_flagged.where(F.size("reasons") > 0).select(F.lit("unit").alias("source"), *columns)
    r = rents_flagged.where(F.size("reasons") > 0).select(F.lit("rent_roll").alias("source"), *columns)
    return u.unionByName(r)
