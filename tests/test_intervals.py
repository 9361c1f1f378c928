"""Date ranges: overlaps, merged ranges and monthly counts against plain pairwise versions."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from stowage.operators import intervals
from stowage.plans import occupancy

DAY = dt.timedelta(days=1)
START = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def ranges():
    """Random ranges of 12 units: some touch, some are empty or open, some are there twice."""
    rng = random.Random(3)
    rows = []
    for unit in range(12):
        for _ in range(rng.randint(1, 9)):
            start = START + rng.randint(0, 300) * DAY
            end = None if rng.random() < 0.08 else start + rng.choice([-3, 0, 1, 7, 7, 30, 90]) * DAY
            rows += [(unit, start, end)] * rng.choice([1, 1, 1, 2])
    rows += [(50, START, START + 5 * DAY), (50, START + 5 * DAY, START + 9 * DAY), (51, START, None), (52, None, START), (None, START, None)]
    return rows


@pytest.fixture(scope="module")
def contracts(spark, ranges):
    return spark.createDataFrame(ranges, "unitid long, startdate timestamp_ntz, enddate timestamp_ntz")


def running(ranges):
    return [(u, s, e or dt.datetime.max) for u, s, e in ranges if u is not None and s and (e is None or e > s)]


def test_overlaps_match_all_pairs(ranges, contracts):
    rows, expected = running(ranges), {}
    for i, (u, s, e) in enumerate(rows):
        shared = [max(s, s2) for j, (u2, s2, e2) in enumerate(rows) if i != j and u == u2 and max(s, s2) < min(e, e2)]
        if shared:
            n, first = expected.get(u, (0, dt.datetime.max))
            expected[u] = (n + 1, min(first, *shared))
    got = {r["unitid"]: (r["contracts"], r["first_overlap"]) for r in occupancy.contract_overlaps(contracts).collect()}
    assert got == expected and 50 not in got and len(got) > 5


def test_merged_ranges_hold_the_same_days(ranges, contracts):
    rows = running(ranges)
    last = START + 500 * DAY
    days = {(u, s + i * DAY) for u, s, e in rows for i in range((min(e, last) - s).days)}
    found = intervals.merged(contracts.where("unitid is not null"), ["unitid"], "startdate", "enddate").collect()
    assert {(r[0], r[1] + i * DAY) for r in found for i in range((min(r[2] or last, last) - r[1]).days)} == days
    # Neither overlapping nor touching any more.
    starts = {(u, d) for u, d in days if (u, d - DAY) not in days}
    assert sorted((r[0], r[1]) for r in found) == sorted(starts)


def test_monthly_occupancy(spark, ranges, contracts):
    last = dt.datetime(2024, 12, 15)
    units = [(u, u % 3) for u in [*range(12), 50, 51, 52, 53]]
    expected: dict[tuple, set] = {}
    for u, s, e in running(ranges):
        for year, month in [(2024, m) for m in range(1, 13)]:
            first, after = dt.datetime(year, month, 1), dt.datetime(year + month // 12, month % 12 + 1, 1)
            if s < after and e > first:
                expected.setdefault((u % 3, first.date()), set()).add(u)
    unit = spark.createDataFrame(units, "unitid long, facilityid long")
    for rows in (contracts, contracts.union(contracts)):
        got = {(r["facilityid"], r["month"]): r for r in occupancy.monthly_occupancy(unit, rows, last).collect()}
        assert {k: r["rented_units"] for k, r in got.items()} == {k: len(v) for k, v in expected.items()}
        sizes = {f: sum(g == f for _, g in units) for f in range(3)}
        assert all(r["units"] == sizes[f] and r["occupancy"] == r["rented_units"] / sizes[f] for (f, _), r in got.items())


def test_no_ranges(spark, contracts):
    none = contracts.limit(0)
    assert occupancy.contract_overlaps(none).count() == 0
    unit = spark.createDataFrame([(1, 1)], "unitid long, facilityid long")
    assert occupancy.monthly_occupancy(unit, none, START).count() == 0
