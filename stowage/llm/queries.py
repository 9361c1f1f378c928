"""Text-preparation jobs over a folder of Parquet tables.

Each function takes (spark, source_dir) and applies one operator, with its
production parameters, to the whole of its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm import (
    balanced_shards,
    decontamination,
    exact_copies,
    hard_negatives,
    host_reputation,
    language_model,
    length_buckets,
    near_duplicates,
    page_text,
    quality_rules,
    ranked_search,
    repeated_passages,
    token_codes,
)
from stowage.operators.materialize import new_scratch_path


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's quality measurements, the rules it fails and whether it is kept."""
    rows = quality_rules.ledger(_table(spark, source_dir, "documents"), ["doc_id"])
    return rows.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.passes(quality_rules.BASE)).alias("base_failed"),
        quality_rules.passes(quality_rules.WEB_TEXT).alias("kept"),
        F.col("failed").alias("failed_rules"),
        F.lit(quality_rules.WEB_TEXT.version).alias("policy"),
    )


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's group of near copies and whether it is the one that stays."""
    return near_duplicates.near_duplicate_groups(_table(spark, source_dir, "documents"))


def document_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and the hash of what is left."""
    return repeated_passages.repeated_bytes(_table(spark, source_dir, "documents"), ["doc_id"])


def document_token_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document's token ids lie in the stored codes, with their number and checksum."""
    return token_codes.stored_documents(_table(spark, source_dir, "documents"), end=2)


def document_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document's tokens lie in training batches of similar lengths."""
    return length_buckets.packed_batches(_table(spark, source_dir, "documents"), with_ids=False)


def document_benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark passage found in a document, with its place and the edits in it."""
    return decontamination.leaked_passages(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"), ["doc_id"])


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether every page's URL is allowed, by fixed rules or by its host's reputation.

    A page has the label of the document with its text; low quality and toxic both count as bad.
    """
    labels, pages = _table(spark, source_dir, "labels"), _table(spark, source_dir, "pages")
    outcomes = labels.select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return host_reputation.judge_urls(
        pages,
        page_text.page_outcomes(pages, _table(spark, source_dir, "documents"), outcomes),
        allow=["org/", "com/fr/"],
        block=["example.org/es/", "example.org/en/1", "com/de/"],
    )


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in 40 shards of equal row counts."""
    placed = balanced_shards.assign_shards(_table(spark, source_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely every document is under a language model trained on six sevenths of them."""
    return language_model.held_out_scores(_table(spark, source_dir, "documents"))


def page_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_text(_table(spark, source_dir, "pages"))


def document_exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's group of equal texts and whether it is the one that stays, by way of a new digest index."""
    index = exact_copies.DigestIndex(spark, new_scratch_path(spark, "digest-index"))
    return exact_copies.mark_copies(_table(spark, source_dir, "documents"), index, "documents")


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    index = ranked_search.build_index(_table(spark, source_dir, "documents"))
    return ranked_search.rank_documents(index, _table(spark, source_dir, "benchmark"))


def embedding_hard_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector; every seventh vector counts to the next of ten labels."""
    vectors = _table(spark, source_dir, "embeddings")
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(vectors.withColumn("label", shifted), F.col("vec_id") % 100 == 0)
