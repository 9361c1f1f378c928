"""Streaming ingest survives a stop and restart without loss or doubling."""

from __future__ import annotations

import tempfile

from stowage.plans import jobs, staging
from stowage.streaming import rent_roll
from tests.rental_rows import RENT_SCHEMA, WHEN


def _rows(first, last, when=WHEN):
    # Made-up rent-roll lines for the test.
    return [
        (i, "rr.csv", i, "Harbor East", str(i % 7), "A", "B", "555", None, "2025-01-01", None, "10", "0", when)
        for i in range(first, last)
    ]


def test_restart_resumes_and_drops_copies(spark):
    base = tempfile.mkdtemp(prefix="stowage-test-stream-")
    src, out, ckpt = f"{base}/in", f"{base}/out", f"{base}/ckpt"
    schema = spark.createDataFrame([], RENT_SCHEMA).schema
    spark.createDataFrame(_rows(0, 30), RENT_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    spark.createDataFrame(_rows(30, 50), RENT_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    rent_roll.ingest_rent_roll(spark, src, out, ckpt, schema, max_files_per_trigger=1)
    assert spark.read.parquet(out).count() == 50
    # A later delivery repeats ten lines already ingested and adds new ones; the stream restarts.
    spark.createDataFrame(_rows(40, 70), RENT_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    rent_roll.ingest_rent_roll(spark, src, out, ckpt, schema, max_files_per_trigger=1)
    final = spark.read.parquet(out)
    assert final.count() == 70 and final.select("line_id").distinct().count() == 70
    expected = staging.type_rent_roll(spark.read.parquet(src).dropDuplicates(["line_id"])).select(*rent_roll.STREAM_COLUMNS)
    assert final.exceptAll(expected).isEmpty() and expected.exceptAll(final).isEmpty()


def test_hourly_counts_drop_lines_behind_watermark(spark):
    import datetime as dt

    base = tempfile.mkdtemp(prefix="stowage-test-hours-")
    src = f"{base}/in"
    schema = spark.createDataFrame([], RENT_SCHEMA).schema
    t0 = dt.datetime(2025, 3, 1, 10, 15)
    day, hour = dt.timedelta(days=1), dt.timedelta(hours=1)
    # One file per micro-batch.  A batch judges lateness by the watermark that
    # the batches before it established, so the last file, two days behind the
    # newest line of earlier batches, is behind a one-day watermark.
    for first, last, when in [(0, 5, t0), (5, 8, t0 + 3 * day), (8, 9, t0 + 3 * day + hour), (9, 11, t0 + day)]:
        spark.createDataFrame(_rows(first, last, when), RENT_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    rent_roll.count_lines_per_hour(spark, src, f"{base}/out", f"{base}/ckpt", schema, watermark="1 day")
    got = {r["hour_start"]: r["lines"] for r in rent_roll.latest_hour_counts(spark, f"{base}/out").collect()}
    assert got == {dt.datetime(2025, 3, 1, 10): 5, dt.datetime(2025, 3, 4, 10): 3, dt.datetime(2025, 3, 4, 11): 1}


def test_hourly_counts_are_the_same_with_a_stop_after_each_delivery(spark):
    import datetime as dt

    t0, day = dt.datetime(2025, 3, 1, 10, 15), dt.timedelta(days=1)
    deliveries = [(0, 6, t0), (6, 10, t0 + 3 * day), (10, 14, t0 + day), (14, 18, t0 + day), (18, 20, t0 + 3 * day)]
    base = tempfile.mkdtemp(prefix="stowage-test-deliveries-")
    for first, last, when in deliveries:
        rows = spark.createDataFrame(_rows(first, last, when), RENT_SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(f"{base}/whole/rent_roll_export.parquet")
        # The same delivery in two files.
        rows.repartition(2, "line_id").write.mode("append").parquet(f"{base}/parts/rent_roll_export.parquet")
        stopped = jobs.streaming_late_lines(spark, f"{base}/parts", f"{base}/stopped", by_delivery=True)
    at_once = jobs.streaming_late_lines(spark, f"{base}/whole", f"{base}/at-once")
    got = {r["hour_start"]: r["lines"] for r in stopped.collect()}
    assert got == {r["hour_start"]: r["lines"] for r in at_once.collect()}
    # The third delivery is judged by the first one's watermark, the fourth by the second one's.
    assert got == {t0.replace(minute=0): 6, (t0 + 3 * day).replace(minute=0): 6, (t0 + day).replace(minute=0): 4}
