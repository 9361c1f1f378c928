"""The five published tables, kept up to date while both exports arrive as streams.

One streaming query reads both exports, so that a single checkpoint holds the
progress of both.  Each micro-batch first lands its lines in a folder of its own,
then all lines arrived so far are migrated and published as one new run, with every
key kept that an earlier run has issued.  A batch that is replayed after a stop
overwrites only its own folder, and the run it publishes again is the same.

A batch costs as much as a migration of all lines so far: a rental may name a unit
of any earlier batch, and a unit's rent is that of its highest line.  Let batches be large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.operators.materialize import owned_scratch
from stowage.operators.publish import RunStore
from stowage.plans import incremental
from stowage.plans.build import RentalBuild
from stowage.sources.exports import RENT_ROLL_EXPORT, UNIT_EXPORT, Exports
from stowage.streaming.rent_roll import read_stream

EXPORTS = (UNIT_EXPORT, RENT_ROLL_EXPORT)


def _both_streams(streams: dict[str, DataFrame]) -> DataFrame:
    """One stream of both exports: each line in the column of its export, NULL in the other."""
    parts = []
    for name, stream in streams.items():
        columns = [
            (F.struct(*s.columns) if other == name else F.lit(None).cast(s.schema)).alias(other) for other, s in streams.items()
        ]
        parts.append(stream.select(*columns))
    return parts[0].unionByName(parts[1])


def migrate_streams(
    spark: SparkSession,
    source_dir: str,
    arrived_path: str,
    checkpoint_path: str,
    schemas: dict,
    store: RunStore,
    max_files_per_trigger: int | None = None,
):
    """Take in all lines present, publishing after every batch once both exports have lines; returns the finished query."""
    source = source_dir.rstrip("/")
    streams = {n: read_stream(spark, f"{source}/{n}.parquet", schemas[n], max_files_per_trigger) for n in EXPORTS}

    @owned_scratch()
    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        for name in EXPORTS:
            lines = batch.where(F.col(name).isNotNull()).select(f"{name}.*")
            lines.write.mode("overwrite").parquet(f"{arrived_path}/{name}/batch_id={batch_id}")
        arrived = [spark.read.schema(schemas[n]).parquet(f"{arrived_path}/{n}/batch_id=*") for n in EXPORTS]
        if any(lines.isEmpty() for lines in arrived):
            return
        incremental.merge_delivery(RentalBuild.to_publish(Exports(*arrived)), store)

    query = (
        _both_streams(streams)
        .writeStream.foreachBatch(publish_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
