"""Corpus jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    benchmark_leaks,
    byte_pairs,
    license_notices,
    personal_data,
    phrases,
    piece_counts,
    repeated_passages,
    shingle_join,
    shuffled_shards,
    toxicity,
    url_rules,
    vector_links,
    vocabulary,
)
from ledgerlens.sources.tables import table_path

SHARDS = 40
#: Scores from which a document counts as toxic.
TOXIC = 0.3
#: Rules of the crawl: verdict and host with the start of the path; the longest one decides.
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def shuffled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 40 randomly ordered shards of equal row counts."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(16)
    place = F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    documents = _table(spark, data_dir, "documents").select("doc_id", "text", place.alias("_place"))
    shuffled = shuffled_shards.shuffle_into_shards(documents, SHARDS, size, F.col("_place"))
    return shuffled.select(
        "doc_id",
        size.cast("long").alias("size"),
        F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of the text decoded from them."""
    ranks = vocabulary.default_path()
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return byte_pairs.encode_and_decode(documents, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces and greedy longest-match tokens of every document."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return piece_counts.count_tokens(documents, vocabulary.default_path()).drop("text")


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document shares with the evaluation items."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = benchmark_leaks.find_leaks(documents, _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("leaked_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaked_items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document: identifiers, their number and wording differences."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return license_notices.find_notices(documents).select(
        "doc_id",
        F.array_join("notices.license", ",").alias("licenses"),
        F.size("notices").cast("long").alias("n_licenses"),
        F.aggregate("notices.differences", F.lit(0), lambda a, b: a + b).cast("long").alias("n_differences"),
    )


def held_out() -> Column:
    """Whether a document is in the quarter, by a checksum of its id, that training never sees."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2


def toxicity_network(spark: SparkSession, documents: DataFrame, data_dir: str) -> toxicity.ToxicityNetwork:
    """A network fitted to the labelled documents that are not held out."""
    return toxicity.train_on_labels(documents, _table(spark, data_dir, "labels"), ~held_out())


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a network that has not seen the held-out labels."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(documents, toxicity_network(spark, documents, data_dir), into="score")
    return scored.select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near copies and its number of direct links."""
    return shingle_join.join_similar(_table(spark, data_dir, "documents")).select(
        "doc_id", F.col("component_id").alias("class_id"), "n_links"
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's direct links and component; the smallest id of each component is kept."""
    linked = vector_links.link_vectors(_table(spark, data_dir, "embeddings"))
    return linked.select("vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = repeated_passages.remove_repeats(documents)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def _is_kind(name: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == name


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document, with counts and a digest of those that need no context."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(documents).select("doc_id", "personal_data")
    plain = [kind.name for kind in personal_data.PLAIN_KINDS]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *(F.size(F.filter("personal_data", _is_kind(kind))).cast("long").alias(f"n_{kind}") for kind in plain),
        F.sha2(listed(F.filter("personal_data", lambda s: s["kind"].isin(plain))).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("personal_data")).alias("spans"),
    )


def language_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.find_phrases(_table(spark, data_dir, "documents"))
