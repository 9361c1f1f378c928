"""One migration's staged and keyed tables, each built once and shared.

Every keyed table is materialised by the dense-key operator, so later
builders, audits and writers read it back instead of recomputing its lineage.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.operators.keys import Keyed
from stowage.plans import compat, staging, tables
from stowage.sources.exports import Exports


@dataclass(frozen=True)
class IssuedKeys:
    """The surrogate keys of a published run, each beside its natural key."""

    facility: DataFrame
    unit: DataFrame
    tenant: DataFrame
    contract: DataFrame

    @classmethod
    def of_run(cls, run: dict[str, DataFrame]) -> "IssuedKeys":
        """From the tables of one run, which has to hold ``contractLine``: the landed line of each contract."""
        units = run["unit"].join(run["facility"], "facilityid")
        return cls(
            run["facility"].select("name", "facilityid"),
            units.select(F.col("name").alias("facilityName"), F.col("number").cast("int").alias("unitNumber"), "unitid"),
            run["tenant"].select(
                F.col("firstname").alias("first_clean"), F.col("lastname").alias("last_clean"), F.col("phone").alias("phone_clean"), "email", "tenantid"
            ),
            run["contractLine"],
        )


class RentalBuild:
    """Builders of one migration over typed unit lines and rent-roll rows.

    ``units`` and ``rent_rows`` are the landed exports, which may hold copies
    of a line; staging types, cleans and keys them.  With ``keyed=True`` they
    are already staged: one row per line, a dense ``id`` and, for rent-roll
    rows, the cleaned tenant columns and parsed dates.  The corrected tables keep
    the keys ``issued`` by an earlier run.
    """

    def __init__(self, units: DataFrame, rent_rows: DataFrame, *, keyed: bool = False, issued: IssuedKeys | None = None):
        self._units = units
        self._rent_rows = rent_rows
        self._keyed = keyed
        self._issued = issued
        self._let: DataFrame | None = None
        self._staged_columns: tuple[str, ...] | None = None

    def with_rentals(self, rent_rows: DataFrame) -> "RentalBuild":
        """The same facilities, units and tenants, but contracts and invoices from these staged rows only."""
        other = RentalBuild(self._units, self._rent_rows, keyed=self._keyed, issued=self._issued)
        other.__dict__.update(facility=self.facility, unit=self.unit, tenant=self.tenant)
        other._let = rent_rows
        return other

    def _keys_of(self, table: str) -> DataFrame | None:
        return getattr(self._issued, table) if self._issued else None

    @classmethod
    def from_exports(cls, exports: Exports) -> "RentalBuild":
        return cls(exports.unit_export, exports.rent_roll_export)

    @classmethod
    def to_publish(cls, exports: Exports, *also: str) -> "RentalBuild":
        """A build that stages only what judging the rows and building the five tables take, and the columns in ``also``."""
        return cls.to_build(exports, *staging.UNIT_LANDED_TEXT, *staging.RENT_ROLL_LANDED_TEXT, "valid", *also)

    @classmethod
    def to_build(cls, exports: Exports, *also: str) -> "RentalBuild":
        """A build that stages only the columns that tables are built from, and those in ``also``."""
        build = cls.from_exports(exports)
        build._staged_columns = (*tables.UNIT_SOURCES, *tables.RENTAL_SOURCES, *also)
        return build

    # staging -------------------------------------------------------------
    @cached_property
    def staged_units(self) -> Keyed:
        if self._keyed:
            return Keyed(self._units, -1)
        return staging.stage_unit_lines(self._units, self._staged_columns)

    @cached_property
    def staged_rent_roll(self) -> Keyed:
        if self._keyed:
            return Keyed(self._rent_rows, -1)
        return staging.stage_rent_rows(self._rent_rows, self._staged_columns)

    @property
    def units(self) -> DataFrame:
        return self.staged_units.df

    @property
    def unit_lines(self) -> DataFrame:
        """Typed unit lines for builders that only aggregate them.

        Copies of a line change neither a distinct name nor the first line of a
        unit, so these builders need no deduplicated, keyed staging; the staged
        table is reused when a job has built it anyway.
        """
        if self._keyed or "staged_units" in self.__dict__:
            return self.units
        return staging.type_unit_lines(self._units)

    @property
    def rent_rows(self) -> DataFrame:
        return self.staged_rent_roll.df

    @property
    def rent_lines(self) -> DataFrame:
        """Typed, cleaned rent-roll rows for builders that only aggregate them.

        Copies of a line change neither a unit's latest rent, nor a tenant's
        first line, nor the distinct rents of a unit, so these builders read the
        rows lazily (Spark then computes only the columns they use); the staged
        table is reused when a job has built it anyway.
        """
        if self._keyed or "staged_rent_roll" in self.__dict__:
            return self.rent_rows
        return staging.with_tenant_cleaning(staging.type_rent_roll(self._rent_rows))

    # corrected tables ----------------------------------------------------
    @cached_property
    def facility(self) -> Keyed:
        return tables.build_facility(self.unit_lines, self._keys_of("facility"))

    @cached_property
    def unit(self) -> Keyed:
        return tables.build_unit(self.unit_lines, self.rent_lines, self.facility.df, self._keys_of("unit"))

    @cached_property
    def tenant(self) -> Keyed:
        return tables.build_tenant(self.rent_lines, self._keys_of("tenant"))

    @cached_property
    def contract(self) -> DataFrame:
        return tables.build_contract(self._let or self.rent_rows, self.unit.df, self.tenant.df, self._keys_of("contract"))

    @cached_property
    def invoice(self) -> DataFrame:
        return tables.build_invoice(self.contract)

    # legacy-compatible tables -------------------------------------------
    @cached_property
    def unit_compat(self) -> Keyed:
        return compat.build_unit_compat(self.units, self.rent_lines, self.facility.df)

    @cached_property
    def contract_compat(self) -> Keyed:
        return compat.build_contract_compat(self.rent_rows, self.tenant.df, self.unit_compat.df)

    @cached_property
    def invoice_compat(self) -> Keyed:
        return compat.build_invoice_compat(self.rent_rows, self.contract_compat.df, self.unit_compat.df)

    # published shapes ----------------------------------------------------
    def targets(self) -> dict[str, DataFrame]:
        """The five target tables in publishing order, with their target columns only."""
        return {
            "facility": tables.facility_output(self.facility.df),
            "unit": tables.unit_output(self.unit.df),
            "tenant": tables.tenant_output(self.tenant.df),
            "rentalContract": tables.contract_output(self.contract),
            "rentalInvoice": tables.invoice_output(self.invoice),
        }
