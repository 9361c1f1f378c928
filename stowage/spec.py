"""Declarative table specs: column types, nullability, text widths and keys.

A spec is the single source of truth for a target table.  It conforms a
DataFrame to the target layout and drives the constraint audits, since Parquet
tables enforce neither NOT NULL, keys, widths nor foreign keys.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    data_type: str  # Spark SQL type name, e.g. 'bigint', 'decimal(10,2)'
    nullable: bool = True
    max_length: int | None = None


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    primary_key: str
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def not_null(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]

    @property
    def widths(self) -> list[ColumnSpec]:
        return [c for c in self.columns if c.max_length is not None]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the spec's columns in order, each cast to its target type.

        A floating NaN becomes NULL, as a relational target stores it.
        """
        out = []
        for c in self.columns:
            v = F.col(c.name)
            if c.data_type in ("double", "float"):
                v = F.when(~F.isnan(v), v)
            out.append(v.try_cast(c.data_type).alias(c.name) if c.data_type != "string" else v.cast("string").alias(c.name))
        return df.select(*out)

    def ddl(self) -> str:
        """Spark DDL schema string of the conformed table."""
        return ", ".join(f"{c.name} {c.data_type}" for c in self.columns)
