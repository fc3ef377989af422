"""Corpus jobs: one function per job, each taking ``(spark, source_dir)``.

``source_dir`` is a folder with the Parquet tables ``documents`` (doc_id,
text, lang, source, n_chars), ``benchmark`` (item_id, text), ``labels``
(doc_id, quality), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id,
url, html); each job reads only those it needs, whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlake.llm import (
    decontaminate,
    extraction,
    language,
    licenses,
    neighbours,
    packing,
    quality,
    ranking,
    shards,
    simhash,
    substrings,
    tokens,
    whitening,
)
from receiptlake.llm.storage import numbered, ship_package

#: One document in so many is held out from learning, by a checksum of its id.
FOLDS = 5
SHARDS = 40
#: Documents that score less are rejected.
LEAST_QUALITY = 0.3


def _read(spark: SparkSession, source_dir: str, table: str, *columns: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet").select(*columns)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning, so that results can be judged on it."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0


def identify_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that are not held out."""
    documents = _read(spark, source_dir, "documents", "doc_id", "text", "lang")
    trees = language.train(documents.where(~held_out()).select(F.col("doc_id").alias("id"), "text", "lang"))
    return language.identify(documents.select("doc_id", "text"), trees).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def group_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_read(spark, source_dir, "documents", "doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def count_document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document, and whether it exceeds 512 tokens."""
    documents = _read(spark, source_dir, "documents", "doc_id", "text")
    return tokens.count_tokens(documents, "byte_bpe_50k.json").select("doc_id", "n_bytes", "n_tokens", "over_limit")


def pack_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of every document in training sequences of 4096 tokens."""
    return packing.pack(_read(spark, source_dir, "documents", "doc_id", "text"), "word_bpe_49k.json")


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in 40 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    documents = _read(spark, source_dir, "documents", "doc_id", "text").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return shards.assign_shards(documents, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "home_shard",
    )


def find_benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that repeat 13 consecutive words of a benchmark item, and whether they are too many."""
    documents = _read(spark, source_dir, "documents", "doc_id", "text")
    passages = decontaminate.find_passages(documents, _read(spark, source_dir, "benchmark", "item_id", "text"))
    return decontaminate.judged(passages).select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
        F.size("near_item_ids").alias("n_near_items"),
    )


def search_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, among all embeddings."""
    vectors = _read(spark, source_dir, "embeddings", "vec_id", "embedding")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of documents that are not held out."""
    documents = _read(spark, source_dir, "documents", "doc_id", "text")
    return judge_quality(documents, documents, _read(spark, source_dir, "labels", "doc_id", "quality")).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def judge_quality(documents: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` plus ``score`` and ``predicted`` (1: keep), by a classifier fitted on ``labelled`` texts."""
    model = quality.train(labelled, labels.where(~held_out()))
    return quality.score(documents, model).withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def find_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    found = licenses.scan_licenses(_read(spark, source_dir, "documents", "doc_id", "text"))
    return found.select(
        "doc_id", "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def remove_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document outside passages of 35 words that occur again, as counts and a digest.

    Every row is a document of its own, also where its doc_id is null or repeated.
    """
    rows = numbered(_read(spark, source_dir, "documents", "doc_id", "text"))
    found = substrings.find_repeats(rows.select(F.col("row_id").alias("doc_id"), "text")).withColumnRenamed("doc_id", "row_id")
    return rows.select("row_id", "doc_id").join(found, "row_id").select("doc_id", "n_words", "n_removed", "kept_sha256")


def rank_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that answer each benchmark item best, by the terms they share."""
    documents = _read(spark, source_dir, "documents", "doc_id", "text")
    return ranking.rank(documents, _read(spark, source_dir, "benchmark", "item_id", "text"))


def extract_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article on every web page as plain text, and its length."""
    found = extraction.extract_text(_read(spark, source_dir, "pages", "page_id", "url", "html"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def whiten_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding along the sixteen strongest components, at unit variance."""
    return whitening.whiten(_read(spark, source_dir, "embeddings", "vec_id", "embedding"))
