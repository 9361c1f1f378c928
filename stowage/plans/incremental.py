"""Incremental loads that keep the keys already issued and number only new natural keys.

Load 1 takes the rows extracted before a cut-off; load 2 takes all rows.
Existing natural keys keep their ids; new ones are numbered after the
largest id of load 1, in the order the full build would rank them.  The
difference is a NULL-safe anti join, the new ids a dense key with an offset.

``merge_delivery`` does the same for all five tables at once: everything is built
and judged anew over all lines delivered so far, but keys already issued stay.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.operators.compare import version_changes
from stowage.operators.keys import assign_dense_key
from stowage.operators.lookup import null_safe_join
from stowage.operators.materialize import materialize
from stowage.operators.publish import PublishedRun, RunStore
from stowage.plans import migration, tables
from stowage.plans.build import IssuedKeys, RentalBuild
from stowage.plans.schema import TARGETS
from stowage.plans.tables import TENANT_KEY, UNIT_KEY
from stowage.sources.exports import Exports

DEFAULT_CUTOFF = _dt.datetime(2026, 1, 1)
UNIT_COLUMNS = ("unitid", "facilityid", "number", "unitwidth", "unitlength", "unitheight", "unittype", "monthlyrent")


def _before(df: DataFrame, cutoff: _dt.datetime) -> DataFrame:
    return df.where(F.col("extracted_at") < F.lit(cutoff).cast("timestamp_ntz"))


def exports_before(exports: Exports, cutoff: _dt.datetime = DEFAULT_CUTOFF) -> Exports:
    """The lines extracted before the cut-off."""
    return Exports(_before(exports.unit_export, cutoff), _before(exports.rent_roll_export, cutoff))


def merge_delivery(build: RentalBuild, store: RunStore, *, first: bool = False) -> PublishedRun:
    """Publish all lines delivered so far, keeping every key the current run has issued.

    Units follow their latest rent, and quarantined rentals are released once their
    unit is listed.  ``first`` starts over with new keys.
    """
    migration.check_not_empty(build)
    issued = None if first or store.latest_run_id() is None else IssuedKeys.of_run(store.tables())
    return migration.publish_flagged(migration.flag_rows(build), store, issued, with_lines=True)


def run_changes(store: RunStore, old: PublishedRun, new: PublishedRun) -> DataFrame:
    """Rows added, changed and removed per table between two runs that share their keys."""
    before, after = store.tables(old.run_id), store.tables(new.run_id)
    parts = [version_changes(before[t.name], after[t.name], [t.primary_key]).select(F.lit(t.name).alias("table_name"), "*") for t in TARGETS]
    held = version_changes(before["quarantine"], after["quarantine"], ["source", "line_id"], ["reasons"])
    parts.append(held.select(F.lit("quarantine").alias("table_name"), "*"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def incremental_tenants(rent_rows: DataFrame, store: RunStore, cutoff: _dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Tenant table after two loads; ``first_load`` marks tenants issued by load 1."""
    first = tables.build_tenant(_before(rent_rows, cutoff))
    first_table = tables.tenant_output(first.df)
    store.publish({"tenant": first_table})

    kept = store.read("tenant").select(
        "tenantid",
        F.col("firstname").alias("first_clean"),
        F.col("lastname").alias("last_clean"),
        "email",
        F.col("phone").alias("phone_clean"),
    )
    new = null_safe_join(tables.tenant_rows(rent_rows), kept.select(*TENANT_KEY), TENANT_KEY, "left_anti")
    numbered = assign_dense_key(new, ["first_line"], "tenantid", start=first.rows, label="tenant-new").df
    final = kept.withColumn("first_load", F.lit(True)).unionByName(
        numbered.select("tenantid", *TENANT_KEY, F.lit(False).alias("first_load"))
    )
    out = final.select(
        "tenantid",
        F.col("first_clean").alias("firstname"),
        F.col("last_clean").alias("lastname"),
        "email",
        F.col("phone_clean").alias("phone"),
        "first_load",
    )
    store.publish({"tenant": out})
    return store.read("tenant")


def incremental_units(units: DataFrame, rent_rows: DataFrame, store: RunStore, cutoff: _dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Unit table after two loads, facility and unit ids of load 1 kept; ``first_load`` marks load-1 units."""
    f1 = tables.build_facility(_before(units, cutoff))
    u1 = tables.build_unit(_before(units, cutoff), _before(rent_rows, cutoff), f1.df)
    store.publish(
        {
            "facility": f1.df.select("facilityid", "name"),
            "unit": u1.df.select(*UNIT_COLUMNS, F.lit(True).alias("first_load")),
            "unit_keys": u1.df.select(*UNIT_KEY, "unitid"),
        }
    )

    # Facilities: old ids kept, new names numbered after them in name order.
    old_f = store.read("facility")
    new_f = tables.facility_names(units).join(old_f.select("name"), "name", "left_anti")
    new_f = assign_dense_key(new_f, ["name"], "facilityid", start=f1.rows, label="facility-new").df
    facility = old_f.unionByName(new_f.select("facilityid", "name"))

    # Units: attributes recomputed from all rows, old ids kept, new units numbered after them.
    rows = tables.unit_rows(units, rent_rows, facility)
    old_u = store.read("unit_keys")
    new_keys = rows.select(*UNIT_KEY).join(old_u.select(*UNIT_KEY), UNIT_KEY, "left_anti")
    new_u = assign_dense_key(new_keys, UNIT_KEY, "unitid", start=u1.rows, label="unit-new").df
    ids = old_u.withColumn("first_load", F.lit(True)).unionByName(new_u.withColumn("first_load", F.lit(False)))
    final = materialize(rows.join(ids, UNIT_KEY), "unit-incremental")
    store.publish(
        {
            "facility": facility,
            "unit": final.select(*UNIT_COLUMNS, "first_load"),
            "unit_keys": final.select(*UNIT_KEY, "unitid"),
        }
    )
    return store.read("unit")
