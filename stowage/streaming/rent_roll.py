"""Streaming ingest of the rent roll and hourly line counts.

Both jobs read landed Parquet files as a file stream, so new files are picked
up as they arrive and progress (files seen, deduplication and window state)
is saved in a checkpoint folder.  Stopping a query and starting it again with
the same checkpoint resumes where it left off: no file is read twice and no
line is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.functions.dates import instant_as_ntz, ntz_as_instant
from stowage.plans import staging
from stowage.plans.schema import STAGE_RENT_ROLL
from stowage.sources.exports import stream_location

EMPTY_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
STREAM_COLUMNS = [c for c in STAGE_RENT_ROLL.column_names if c != "id"]


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """File stream over a Parquet table stored either as a folder of parts or as one file."""
    folder, name = stream_location(spark, path)
    reader = spark.readStream.schema(schema)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def typed_rent_roll_stream(stream: DataFrame) -> DataFrame:
    """Typed staging rows of a rent-roll stream, one per line_id across all batches.

    ``dropDuplicates`` keeps every line_id seen in the checkpointed state, so a
    copy arriving in a later batch is dropped too.
    """
    typed = staging.type_rent_roll(stream).dropDuplicates(["line_id"])
    return typed.select(*STREAM_COLUMNS)


def ingest_rent_roll(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    checkpoint_path: str,
    schema,
    max_files_per_trigger: int | None = None,
):
    """Run the ingest until the files present are consumed; returns the finished query."""
    stream = typed_rent_roll_stream(read_stream(spark, source_path, schema, max_files_per_trigger))
    query = (
        stream.writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def hourly_line_counts(stream: DataFrame, watermark: str = "24 hours") -> DataFrame:
    """Lines per extraction hour; lines behind the watermark on extracted_at are dropped.

    Copies of a line share its extraction time, so deduplicating on
    (line_id, event time) counts each line once while the watermark expires the
    deduplication state and passes through unchanged to the hourly counts.
    """
    events = stream.select("line_id", ntz_as_instant("extracted_at").alias("event_time"))
    return (
        events.withWatermark("event_time", watermark)
        .dropDuplicates(["line_id", "event_time"])
        .groupBy(F.window("event_time", "1 hour").alias("hour"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(
            instant_as_ntz("hour.start").alias("hour_start"), instant_as_ntz("hour.end").alias("hour_end"), "lines"
        )
    )


def count_lines_per_hour(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    checkpoint_path: str,
    schema,
    watermark: str = "24 hours",
    max_files_per_trigger: int | None = 1,
):
    """Run the hourly count in update mode; each micro-batch appends its updated hours with its batch id.

    A replayed batch rewrites only its own folder, so the stored history is exact
    after any restart; the latest row per hour is the current count.

    Batches without data are left out: one at the end of a run would move the
    watermark on, and a stop between two files would change which lines are late.
    """
    counts = hourly_line_counts(read_stream(spark, source_path, schema, max_files_per_trigger), watermark)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{output_path}/batch_id={batch_id}"
        )

    empty_batches = spark.conf.get(EMPTY_BATCHES)
    spark.conf.set(EMPTY_BATCHES, "false")
    try:
        query = (
            counts.writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        spark.conf.set(EMPTY_BATCHES, empty_batches)
    query.awaitTermination()
    return query


def latest_hour_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """Current count per hour: the row of the latest micro-batch that updated it."""
    history = spark.read.parquet(output_path)
    return history.groupBy("hour_start", "hour_end").agg(F.max_by("lines", "batch_id").alias("lines"))
