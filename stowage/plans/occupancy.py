"""When units are let: overlapping contracts and rented units per month."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.operators import intervals


def let_ranges(contract: DataFrame) -> DataFrame:
    """The contracts with a unit and a start date, as ranges of that unit."""
    return contract.where(F.col("unitid").isNotNull() & F.col("startdate").isNotNull()).select("unitid", "startdate", "enddate")


def contract_overlaps(contract: DataFrame) -> DataFrame:
    """Units let twice at the same time, with the number of contracts concerned and the first such instant."""
    return intervals.overlapping(let_ranges(contract), ["unitid"], "startdate", "enddate").select(
        "unitid", F.col("overlapping").alias("contracts"), "first_overlap"
    )


def _month(ts: Column) -> Column:
    """Months since year 0."""
    return F.year(ts) * 12 + F.month(ts) - 1


def monthly_occupancy(unit: DataFrame, contract: DataFrame, last: _dt.datetime) -> DataFrame:
    """Rented units per facility and month, up to the month of ``last``.

    The months of a unit's contracts are merged first, so that several contracts, or
    the same one exported again, count the unit once.
    """
    start, end = F.col("startdate"), F.col("enddate")
    # A contract that ends at the very start of a month doesn't reach into it.
    after_end = _month(end - F.expr("INTERVAL 1 MICROSECOND")) + 1
    reported = F.lit(last.year * 12 + last.month)
    months = (
        let_ranges(contract)
        .where(intervals.runs("startdate", "enddate"))
        .select("unitid", _month(start).alias("first"), F.least(F.coalesce(after_end, reported), reported).alias("stop"))
    )
    let = intervals.merged(months, ["unitid"], "first", "stop").join(unit.select("unitid", "facilityid"), "unitid")
    rented = intervals.count_per_step(let, ["facilityid"], "first", "stop", "step", "rented_units")
    units = unit.groupBy("facilityid").agg(F.count(F.lit(1)).alias("units"))
    return rented.join(units, "facilityid").select(
        "facilityid",
        F.make_date(F.floor(F.col("step") / 12).cast("int"), (F.col("step") % 12 + 1).cast("int"), F.lit(1)).alias("month"),
        "rented_units",
        "units",
        (F.col("rented_units") / F.col("units")).alias("occupancy"),
    )
