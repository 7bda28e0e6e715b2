"""Turns a table of documents into token ids for training, step by step.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written before the next
stage reads it. All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import benchmark_leaks, byte_pairs, queries, repeated_passages, shingle_join, toxicity, vocabulary
from ledgerlens.llm.scratch import written
from ledgerlens.sources.tables import table_path


def _with_text(docs: DataFrame, columns: list[str], text: str) -> DataFrame:
    """``columns`` of ``docs`` with the new text and its length."""
    changed = docs.withColumn("text", F.col(text))
    if "n_chars" in columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not score as toxic."""
    network = queries.toxicity_network(spark, docs, data_dir)
    scored = toxicity.score(docs, network, into="_toxicity")
    return scored.where(F.col("_toxicity") < queries.TOXIC).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the first in storage order."""
    numbered = written(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    linked = shingle_join.join_similar(numbered, "_row")
    first = linked.where("_row = component_id").select("_row")
    return numbered.join(first, "_row", "left_semi").select(*docs.columns)


def drop_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the long passages that stand in one with a smaller id."""
    return _with_text(repeated_passages.remove_repeats(docs, as_text=True), docs.columns, "kept")


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the evaluation items."""
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    return _with_text(benchmark_leaks.cut_leaks(docs, items), docs.columns, "text")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    decoded = byte_pairs.encode_and_decode(docs, vocabulary.default_path())
    exact = F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return decoded.select("doc_id", "lang", "source", n_tokens, "token_ids", exact.alias("decodes_to_text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", drop_near_copies),
    ("suffix-array dedup", drop_repeats),
    ("benchmark decontamination", drop_leaks),
    ("byte-level BPE encoding and decoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), "stage")
    return docs
