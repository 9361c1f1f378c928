"""Groups of rows that are linked through shared keys, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.operators.materialize import materialize


def smallest_reachable(rows: DataFrame, row_id: str, keys: list[str], label: str) -> DataFrame:
    """``(row_id, label)``: the smallest id that each row reaches over rows with equal ``keys``.

    A row may come with several keys, once for each.  Rows of one key are linked with
    the smallest of them, never with each other, so a key with many rows makes as many
    links.  Labels then spread over the links; each round also takes over the label of
    the row a label names, which shortens long chains.
    """
    hubs = rows.groupBy(*keys).agg(F.min(row_id).alias("hub"))
    links = materialize(rows.join(hubs, keys).select(F.col(row_id).alias("id"), "hub").distinct(), "links")
    labels = materialize(links.groupBy("id").agg(F.min("hub").alias("label")), "labels")
    changed = True
    while changed:
        lowest = links.join(labels, "id").groupBy("hub").agg(F.min("label").alias("label"))
        spread = links.join(lowest, "hub").groupBy("id").agg(F.min("label").alias("near"))
        named = labels.select(F.col("id").alias("near"), F.col("label").alias("far"))
        after = materialize(
            spread.join(named, "near").join(labels, "id").select("id", F.least("near", "far").alias("label"), (F.least("near", "far") < F.col("label")).alias("moved")),
            "labels",
        )
        changed = not after.where("moved").isEmpty()
        labels = after.select("id", "label")
    return labels.select(F.col("id").alias(row_id), F.col("label").alias(label))
