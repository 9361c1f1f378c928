"""Exact copies, found by a lasting index of text digests.

The index is a Parquet table with one row per text seen so far, bucketed and sorted by
digest.  Each batch is reduced to one row per digest, set against the index by a
sort-merge anti-join, and what is new is appended.  Only digests are shuffled, never
texts, and the index itself isn't shuffled at all.
"""

from __future__ import annotations

import string
import zlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.operators.materialize import materialize

# A text with more than this share of a batch's rows has its copies marked without a shuffle.
HOT_SHARE = 1000


def plain_text(text: str) -> Column:
    """The text with A-Z in lower case and all else as it is; null becomes empty."""
    content = F.coalesce(F.col(text), F.lit(""))
    ascii_only = F.octet_length(content) == F.length(content)
    # lower() would change other letters too, so only ASCII texts take this faster way.
    return F.when(ascii_only, F.lower(content)).otherwise(F.translate(content, string.ascii_uppercase, string.ascii_lowercase))


@dataclass(frozen=True)
class DigestIndex:
    """The digests under ``path``, with the id of the document that stands for each and the batch that brought it.

    ``buckets`` is fixed when an index is made and has to be the same each time it is
    opened; a bucket should fit the memory of a task.
    """

    spark: SparkSession
    path: str
    id_type: str = "bigint"
    buckets: int = 64

    @property
    def name(self) -> str:
        return f"text_digests_{zlib.crc32(self.path.encode()):08x}"

    def table(self) -> DataFrame:
        location = self.path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (digest BINARY, keep_id {self.id_type}, batch STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        return self.spark.table(self.name)

    def add(self, texts: DataFrame, batch: str) -> None:
        """Append the ``(digest, keep_id)`` rows whose digest isn't in the index yet."""
        new = texts.join(self.table().select("digest").hint("merge"), "digest", "left_anti")
        # One task per bucket, so that each append adds one file to it.
        new.select("digest", "keep_id", F.lit(batch).alias("batch")).repartition(self.buckets, "digest").write.insertInto(self.name)


def mark_copies(docs: DataFrame, index: DigestIndex, batch: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of a batch.

    Texts are equal if they are identical after lower-casing A-Z; null counts as empty.
    Of equal texts in a batch the row with the largest id stays, and exactly one of rows
    that are equal throughout.  If an earlier batch has brought the text, none stays and
    ``keep_id`` names the document of that batch.  ``group_size`` counts the rows of this
    batch with the text.  Null ids come before all others.  An empty batch gives no rows.
    A batch that is run again under its name, after a failure for example, gets the same
    result.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.unhex(F.sha2(plain_text(text), 256)).alias("digest"))
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()), "digests")
    groups = rows.groupBy("digest").agg(F.max(F.struct("id", "row")).alias("last"), F.count("*").alias("copies"))
    groups = materialize(groups, "texts")
    index.add(groups.select("digest", F.col("last.id").alias("keep_id")), batch)

    seen = index.table().withColumn("new", F.col("batch") == batch).drop("batch")
    # Texts that are new and occur once need no look at their group.
    groups = groups.join(seen.hint("merge"), "digest").where("copies > 1 or not new")
    groups = materialize(groups.select("digest", "keep_id", "copies", F.when(F.col("new"), F.col("last.row")).alias("stays")), "copies")
    # At most HOT_SHARE texts can have more than that share of the rows.
    hot = F.col("copies") > F.lit(rows.count() / HOT_SHARE)
    marked = rows.join(F.broadcast(groups.where(hot)), "digest", "left")
    rest = marked.where("copies is null").select("id", "digest", "row").join(groups.where(~hot), "digest", "left")
    found = marked.where("copies is not null").unionByName(rest)
    single = F.col("copies").isNull()
    return found.select(
        F.col("id").alias(doc_id),
        F.when(single, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        (single | F.coalesce(F.col("stays") == F.col("row"), F.lit(False))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
