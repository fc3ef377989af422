"""From raw documents to packed training sequences.

Five stages, each a function ``(spark, docs, source_dir) -> DataFrame`` over all
that the stage before it kept.  ``docs`` has the columns of the ``documents``
table (doc_id, text, lang, source, n_chars); all stages but the last return the
same columns.  Stages that compare documents number the rows first and go by
these numbers, so a ``doc_id`` may be null or repeated.  ``run`` applies them in order, with every stage's result written
as a table, so that a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlake.llm import decontaminate, jobs, packing, simhash, substrings
from receiptlake.llm.storage import numbered, ship_package, stored


def _numbered(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as ``row``, with its own ``row_id``, so that new columns cannot meet those of docs."""
    return numbered(docs.select(F.struct("*").alias("row")), "row.doc_id")


def _without(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents of numbered ``rows`` except those with one of the ``ids`` (row_id).

    The ids are written first, so that Spark knows their size and broadcasts
    them only if they are few.
    """
    return rows.join(stored(ids), "row_id", "left_anti").select("row.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{source_dir.rstrip('/')}/labels.parquet").select("doc_id", "quality")
    rows = docs.select("text", F.struct("*").alias("row"))  # new columns cannot meet those of docs
    return jobs.judge_quality(rows, docs.select("doc_id", "text"), labels).where("predicted = 1").select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one row of every group of near duplicates: that with the smallest id, and of its copies the first."""
    rows = _numbered(docs)
    order = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), F.col("row.doc_id").alias("doc_id"), "row_id")
    groups = simhash.near_duplicates(rows.select(order.alias("doc_id"), "row.text"))
    return _without(rows, groups.where("doc_id.row_id <> component_id.row_id").select("doc_id.row_id"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages out of texts that occur more than once.

    Texts without such a passage stay as they are; of the others the remaining
    words stay, joined by one space, and ``n_chars`` follows.
    """
    rows = _numbered(docs)
    found = substrings.find_repeats(rows.select(F.col("row_id").alias("doc_id"), "row.text")).where("n_removed > 0")
    rows = rows.join(stored(found.select(F.col("doc_id").alias("row_id"), "removed")), "row_id", "left")
    text = F.when(
        F.col("removed").isNotNull(),
        substrings.kept_text(F.col("row.text").cast("binary"), F.coalesce("removed", F.array().cast(substrings.SPANS))),
    )
    new = {"text": F.coalesce("cut", "row.text"), "n_chars": F.coalesce(F.length("cut").cast("long"), "row.n_chars")}
    return rows.withColumn("cut", text).select([new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that repeat too much of the benchmark."""
    items = spark.read.parquet(f"{source_dir.rstrip('/')}/benchmark.parquet").select("item_id", "text")
    rows = _numbered(docs)
    passages = decontaminate.find_passages(rows.select(F.col("row_id").alias("doc_id"), "row.text"), items)
    return _without(rows, decontaminate.judged(passages).where("contaminated").select(F.col("doc_id").alias("row_id")))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place of every remaining document in training sequences."""
    return packing.pack(docs.select("doc_id", "text"), "word_bpe_49k.json")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("sequence packing", pack_into_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``source_dir``."""
    ship_package(spark)
    docs = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, source_dir))
    return STAGES[-1][1](spark, docs, source_dir)
